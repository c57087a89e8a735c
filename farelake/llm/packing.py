"""Packing documents into training sequences with bounded-space online best-fit bin packing.

Pieces are hash-partitioned into streams, and one task packs each stream in a single pass. The task
keeps a fixed number of sequences open and tracks only their free space, so memory use does not grow
with the stream. The result depends only on the input rows, so task retries are deterministic.
"""

import re
from collections import defaultdict, deque
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    flatten,
    floor,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from farelake.llm import bpe
from farelake.llm.batches import ColumnBatch, map_batches
from farelake.llm.columns import let
from farelake.schemas import LONG, struct_of

CONTEXT_LENGTH = 2048
MAX_OPEN_SEQUENCES = 1024
PIECES_PER_STREAM = 16_384

_BYTES_PER_TOKEN = 4
_SEQUENCES_PER_STREAM = 2**32


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    context: int = CONTEXT_LENGTH,
    packed: bool = False,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split into pieces every `context` tokens.

    Each row has `doc_id`, the `piece` index, its `start` and `length` in the document, and its
    `token_ids`. Other columns are dropped. A null or empty text yields one piece with only `end_id`.
    """
    texts = docs.select("doc_id", "text")
    encoded = bpe.encode(texts, tokenizer_path, end_id=end_id, packed=packed)

    def build_piece(ids: Column, start: Column, index: Column) -> Column:
        length = least(col("n_tokens") - start, lit(context))
        width = bpe.TOKEN_ID_DTYPE.itemsize if packed else 1
        slice_fn = substring if packed else F.slice
        piece_tokens = slice_fn(
            ids, (start * width + 1).cast("int"), (length * width).cast("int")
        )
        fields = {
            "piece": index,
            "start": start,
            "length": length,
            "token_ids": piece_tokens,
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    starts = sequence(lit(0), col("n_tokens") - 1, lit(context))
    pieces = let(
        col("token_ids"), lambda ids: transform(starts, partial(build_piece, ids))
    )
    return encoded.select("doc_id", inline(pieces))


def estimate_stream_count(docs: DataFrame, context: int = CONTEXT_LENGTH) -> int:
    """Estimate a stream count that balances parallelism against underfilled final sequences."""
    full_pieces = floor(zeroifnull(octet_length("text")) / (context * _BYTES_PER_TOKEN))
    (estimated_pieces,) = docs.agg(F.sum(full_pieces + 1)).first()
    return -(-(estimated_pieces or 1) // PIECES_PER_STREAM)


def pack_pieces(
    pieces: DataFrame,
    streams: int,
    context: int = CONTEXT_LENGTH,
    max_open_sequences: int = MAX_OPEN_SEQUENCES,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence, leaving no gaps.

    `pieces` must have `doc_id`, `piece` and a `length` from 1 to `context`. Every row gets its own
    position, including duplicates and rows with a null ID. Ties between sequences are broken in
    FIFO order. Empty input gives empty output, and output columns overwrite input columns of the
    same name.
    """
    piece_hash = xxhash64("doc_id", "piece")
    stream = pmod(piece_hash, lit(streams)).cast("int")
    hashed_pieces = pieces.drop("sequence_id", "offset").select(
        stream.alias("stream"), piece_hash.alias("lot"), struct("*").alias("row")
    )
    # Sorting by hash mixes long and short pieces, regardless of the input order.
    sort_keys = "stream", "lot", _content_hash(hashed_pieces.schema["row"].dataType)
    sorted_pieces = hashed_pieces.repartitionById(
        streams, "stream"
    ).sortWithinPartitions(*sort_keys)
    schema = struct_of(
        row=hashed_pieces.schema["row"].dataType, sequence_id=LONG, offset=LONG
    )
    placements = map_batches(
        sorted_pieces, partial(_place_pieces, context, max_open_sequences), schema
    )
    return placements.select("row.*", "sequence_id", "offset")


def assemble_sequences(placements: DataFrame) -> DataFrame:
    """Concatenate unpacked `token_ids` per `sequence_id`, and collect `doc_ids` and `offsets`."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        placements.groupBy("sequence_id")
        .agg(sorted_pieces.alias("members"))
        .select(
            "sequence_id",
            flatten("members.token_ids").alias("token_ids"),
            col("members.doc_id").alias("doc_ids"),
            col("members.offset").alias("offsets"),
        )
    )


class BestFitPacker:
    """Best-fit bin packer with at most `most_open` open bins.

    Bit n of the bitset is set when some open bin has a free capacity of exactly n.
    """

    def __init__(self, capacity: int, most_open: int):
        self._capacity = capacity
        self._most_open = most_open
        self._bitset = 0
        self._bins_by_free: dict[int, deque[int]] = defaultdict(deque)
        self._open = self._started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fitting bin and return the bin ID and the item's offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens has no place in {self._capacity}"
            )
        if free_space := self._least_free(length):
            bin_id = self._take(free_space)
        else:
            bin_id, free_space = self._started, self._capacity
            self._started += 1
        if free_space > length:
            if self._open == self._most_open:
                self._close_fullest()
            self._put(bin_id, free_space - length)
        return bin_id, self._capacity - free_space

    def _least_free(self, min_space: int) -> int | None:
        fit_mask = self._bitset >> min_space
        return min_space + (fit_mask & -fit_mask).bit_length() - 1 if fit_mask else None

    def _close_fullest(self) -> None:
        self._take(self._least_free(1))

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_free[free_space]
        if len(bins) == 1:
            self._bitset ^= 1 << free_space
        self._open -= 1
        return bins.popleft()

    def _put(self, bin_id: int, free_space: int) -> None:
        self._bins_by_free[free_space].append(bin_id)
        self._bitset |= 1 << free_space
        self._open += 1


def _content_hash(row_schema: StructType) -> Column:
    """Hash the row to break ties on document ID, skipping maps and variants Spark cannot hash."""
    field_types = {field.name: field.dataType.simpleString() for field in row_schema}
    hashable_fields = [
        name
        for name, dtype in field_types.items()
        if not re.search("map<|variant", dtype)
    ]
    return xxhash64(*[col("row")[name] for name in hashable_fields])


def _place_pieces(
    context: int, most_open: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    current_stream, packer = None, None
    for batch in batches:
        placements = np.empty((2, len(batch)), np.int64)
        streams = batch["stream"].to_pylist()
        lengths = batch["row"].field("length").to_pylist()
        for row, (stream, length) in enumerate(zip(streams, lengths, strict=True)):
            if stream != current_stream:
                current_stream = stream
                packer = BestFitPacker(context, most_open)
            bin_id, offset = packer.place(length)
            placements[:, row] = stream * _SEQUENCES_PER_STREAM + bin_id, offset
        yield {
            "row": batch["row"],
            "sequence_id": placements[0],
            "offset": placements[1],
        }
