"""Byte-level BPE: encode text to token IDs and offsets, and decode IDs, without a shuffle.

IDs are an `array<int>` or, if `packed`, a `binary` of little-endian unsigned 32-bit integers, which
Spark can copy and hash without iterating over IDs. Every operator that reads IDs accepts both.
"""

import codecs

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from farelake.llm.batches import (
    ColumnBatch,
    WorkerLocal,
    binaries,
    lengths_to_offsets,
    flatten_bytes,
    lists,
    with_batch_columns,
)
from farelake.llm.columns import sanitize_text
from farelake.llm.encoder import Encoder
from farelake.llm.vocabulary import load_tokenizer_json, token_bytes

TOKEN_ID_DTYPE = np.dtype("<i4")

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_UNKNOWN_TOKEN = "\N{REPLACEMENT CHARACTER}".encode()


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int | None = None,
    offsets: bool = False,
    packed: bool = False,
) -> DataFrame:
    """Tokenize each `text` in full, append `end_id` if given, and add `token_ids` and `n_tokens`.

    With `offsets`, token i spans the code points from `token_starts[i]` up to `token_ends[i]`.
    Tokens that share a character each span the whole character, and the end ID has an empty span.

    Null or empty text produces no tokens other than `end_id`. Rows are processed independently, so
    duplicates are preserved and empty input stays empty. Outputs replace input columns of the same
    name.
    """
    tokenizer_json = load_tokenizer_json(tokenizer_path)
    encoder = WorkerLocal(docs.sparkSession, Encoder, tokenizer_json)
    byte_lengths = (
        np.array(list(map(len, token_bytes(tokenizer_json))), np.int32)
        if offsets
        else None
    )

    def encode_batch(texts: pa.Array) -> ColumnBatch:
        ids, bounds = encoder.get().encode(texts)
        offset_columns = {}
        if offsets:
            lengths_and_bounds = append_terminator(
                byte_lengths[ids], bounds, None if end_id is None else 0
            )
            offset_columns = _character_offsets(texts, *lengths_and_bounds)
        ids, bounds = append_terminator(ids, bounds, end_id)
        return {
            "token_ids": build_token_id_array(ids, bounds, packed),
            "n_tokens": np.diff(bounds),
            **offset_columns,
        }

    schema = f"token_ids {token_ids_sql_type(packed)}, n_tokens long"
    if offsets:
        schema += ", token_starts array<int>, token_ends array<int>"
    return with_batch_columns(docs, sanitize_text(), encode_batch, schema)


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `token_ids`, adding the exact bytes as `decoded` and the text as `decoded_text`.

    A slice of a longer sequence can start or end mid-character. Those bytes are excluded from the
    text and returned as `split_head` and `split_tail`: one row's tail and the next row's head form
    the split character. Other invalid bytes, and null or unknown IDs, decode as U+FFFD. A null
    sequence is treated as empty. Rows and column name collisions are handled as in `encode`.
    """
    tokens = [*token_bytes(load_tokenizer_json(tokenizer_path)), _UNKNOWN_TOKEN]
    vocabulary = WorkerLocal(
        df.sparkSession, lambda t: pa.array(t, pa.large_binary()), tokens
    )
    unknown_id = len(tokens) - 1

    def decode_batch(sequences: pa.Array) -> ColumnBatch:
        ids, bounds = flatten_token_ids(sequences)
        data, token_bounds = flatten_bytes(
            vocabulary.get().take(np.minimum(ids.view("<u4"), unknown_id))
        )
        decoded = binaries(data, token_bounds[bounds])
        heads, texts, tails = zip(
            *map(_split_utf8_boundaries, decoded.to_pylist()), strict=True
        )
        return {
            "decoded": decoded,
            "decoded_text": texts,
            "split_head": heads,
            "split_tail": tails,
        }

    schema = "decoded binary, decoded_text string, split_head binary, split_tail binary"
    return with_batch_columns(df, col("token_ids"), decode_batch, schema)


def token_ids_sql_type(packed: bool) -> str:
    """Return the SQL type of a token ID column."""
    return "binary" if packed else "array<int>"


def build_token_id_array(ids: np.ndarray, bounds: np.ndarray, packed: bool) -> pa.Array:
    """Build an Arrow array of token ID sequences by splitting `ids` at `bounds`."""
    return (binaries if packed else lists)(
        ids.astype(TOKEN_ID_DTYPE, copy=False), bounds
    )


def flatten_token_ids(sequences: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a column's flattened token IDs and the sequence bounds. Null IDs become -1."""
    if pa.types.is_list(sequences.type) or pa.types.is_large_list(sequences.type):
        lengths = pc.list_value_length(sequences).fill_null(0).to_numpy()
        return sequences.flatten().cast(pa.int32()).fill_null(
            -1
        ).to_numpy(), lengths_to_offsets(lengths)
    data, bounds = flatten_bytes(sequences.fill_null(b""))
    if (bounds % TOKEN_ID_DTYPE.itemsize).any():
        raise ValueError(
            f"Packed token IDs must take {TOKEN_ID_DTYPE.itemsize} bytes each"
        )
    return data.view(TOKEN_ID_DTYPE), bounds // TOKEN_ID_DTYPE.itemsize


def append_terminator(
    values: np.ndarray, bounds: np.ndarray, terminator: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Append `terminator`, unless it is None, to each sequence of values."""
    if terminator is None:
        return values, bounds
    return np.insert(values, bounds[1:], terminator), bounds + np.arange(len(bounds))


def _character_offsets(
    texts: pa.Array, byte_lengths: np.ndarray, bounds: np.ndarray
) -> ColumnBatch:
    """Compute token character offsets from token byte lengths and UTF-8 lead bytes.

    This relies on tokens covering the bytes of their text with no gaps or overlaps.
    """
    data, text_bounds = flatten_bytes(texts)
    is_char_start = np.append(data & 0xC0 != 0x80, True)
    chars_before = np.cumsum(is_char_start, dtype=np.int32) - is_char_start
    byte_offsets = lengths_to_offsets(byte_lengths)
    text_starts = np.repeat(chars_before[text_bounds[:-1]], np.diff(bounds))
    starts = (
        chars_before[byte_offsets[:-1]]
        - ~is_char_start[byte_offsets[:-1]]
        - text_starts
    )
    ends = chars_before[byte_offsets[1:]] - text_starts
    return {"token_starts": lists(starts, bounds), "token_ends": lists(ends, bounds)}


def _split_utf8_boundaries(data: bytes) -> tuple[bytes, str, bytes]:
    """Return the leading continuation bytes, decoded text and any trailing partial character."""
    head_length = len(data[:3]) - len(data[:3].lstrip(_CONTINUATION_BYTES))
    text, consumed = codecs.utf_8_decode(data[head_length:], "replace", False)
    return data[:head_length], text, data[head_length + consumed :]
