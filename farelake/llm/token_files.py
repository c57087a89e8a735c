"""Write and read a corpus as a single stream of token IDs ordered by `doc_id`.

The stream is split into files under `shards/` (see `token_shards`), and the Parquet table
`manifest/` records their stream offsets. Each task attempt uses unique file names. The manifest is
written last and lists only successful attempts, so files orphaned by a lost executor are never read.
"""

import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from farelake.errors import LakeError
from farelake.llm import bpe
from farelake.llm.batches import ColumnBatch, iter_rows, map_batches
from farelake.llm.token_shards import ShardReader, ShardWriter
from farelake.relational.ordered import (
    WindowAggregate,
    WindowFrame,
    with_window_aggregates,
)
from farelake.relational.skew import shuffle_partitions
from farelake.session import materialize
from farelake.sources.store import Store, escape_glob
from farelake.sources.task_files import resolve_file_system

TOKENS_PER_BLOCK = 2**16
TOKENS_PER_SHARD = 2**26

_TOKENS_PER_BATCH = 2**20
_SHARD_INDEX_SCHEMA = (
    "shard string, task int, part int, first_doc long, last_doc long, n_tokens long"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    encode: Callable[[DataFrame], DataFrame] | None = None,
    *,
    plane_bits: int = 8,
    block_ids: int = TOKENS_PER_BLOCK,
    shard_ids: int = TOKENS_PER_SHARD,
) -> None:
    """Write the `token_ids` of all documents to `folder`, which must not already contain a stream.

    For raw text, pass an `encode` transform that adds token IDs to each row. It runs once, after
    the sort, so the shuffle carries text, which is smaller than its token IDs. `plane_bits` is 8
    for byte planes or 1 for bit planes. Shards roll over after the batch that reaches `shard_ids`.

    Every row is written, including duplicates. Ties on `doc_id` are broken by a content hash, and
    null IDs sort last. Null `token_ids` are treated as empty, and long documents span multiple
    blocks. Empty input produces an empty stream. Other columns are ignored.
    """
    if plane_bits not in (1, 8):
        raise ValueError("Planes hold 1 or 8 bits of each ID")
    store = Store(docs.sparkSession, folder)
    folder = store.qualify(folder)
    if store.exists(f"{folder}/manifest"):
        raise LakeError(f"{folder} already holds token files")
    store.make_folder(f"{folder}/shards")

    content_col = "text" if encode else "token_ids"
    sort_keys = asc_nulls_last("doc_id"), xxhash64(content_col)
    df = docs.select(col("doc_id").cast("long"), content_col)
    df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    tokens = (encode(df) if encode else df).select("doc_id", "token_ids")
    write = partial(_write_shards, folder, block_ids, plane_bits, shard_ids)
    shards = materialize(
        map_batches(
            tokens.withColumn("task", spark_partition_id()), write, _SHARD_INDEX_SCHEMA
        )
    )

    end_offset = WindowAggregate("sum", col("n_tokens"), WindowFrame.UP_TO_HERE)
    manifest = with_window_aggregates(
        shards, [], ["task", "part"], stop=end_offset
    ).selectExpr(
        "shard", "first_doc", "last_doc", "stop - n_tokens AS start", "n_tokens"
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession,
    folder: str,
    doc_range: tuple[int, int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read each document's `doc_id`, stream offset `start`, `n_tokens` and `token_ids`.

    `doc_range` is an inclusive (min, max) filter on `doc_id`. Only matching shards and chunks are
    read. A corrupt file raises an error.
    """
    folder = Store(spark, folder).qualify(folder)
    shards = spark.read.parquet(escape_glob(f"{folder}/manifest"))
    if doc_range:
        min_id, max_id = doc_range
        shards = shards.filter(
            (col("last_doc") >= min_id) & (col("first_doc") <= max_id)
        )
    return map_batches(
        shards.select("shard", "start").repartition(
            shuffle_partitions(shards), "shard"
        ),
        partial(_read_shards, folder, doc_range, packed),
        f"doc_id long, start long, n_tokens long, token_ids {bpe.token_ids_sql_type(packed)}",
    )


def _write_shards(
    folder: str,
    block_ids: int,
    plane_bits: int,
    shard_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ColumnBatch]:
    fs, folder = resolve_file_system(folder)
    for part, first_batch in enumerate(batches):
        file_name, doc_id_bounds = f"{uuid.uuid4().hex}.tok", []
        with fs.open_output_stream(f"{folder}/shards/{file_name}") as stream:
            writer = ShardWriter(stream, block_ids, plane_bits)
            for batch in chain([first_batch], batches):
                writer.add(batch["doc_id"], *bpe.flatten_token_ids(batch["token_ids"]))
                doc_id_bounds.extend(pc.min_max(batch["doc_id"]).as_py().values())
                if writer.n_tokens + writer.n_docs >= shard_ids:
                    break
            writer.finish()
        doc_ids = [doc_id for doc_id in doc_id_bounds if doc_id is not None]
        yield {
            "shard": [file_name],
            "task": first_batch["task"][:1],
            "part": [part],
            "first_doc": [min(doc_ids, default=None)],
            "last_doc": [max(doc_ids, default=None)],
            "n_tokens": [writer.n_tokens],
        }


def _read_shards(
    folder: str,
    doc_range: tuple[int, int] | None,
    packed: bool,
    shards: Iterator[pa.RecordBatch],
) -> Iterator[ColumnBatch]:
    fs, folder = resolve_file_system(folder)
    for shard in iter_rows(shards):
        with fs.open_input_file(f"{folder}/shards/{shard['shard']}") as file:
            reader = ShardReader(file)
            start, range_stop = _find_row_range(reader.doc_ids, doc_range)
            while start < range_stop:
                max_stop = np.searchsorted(
                    reader.bounds, reader.bounds[start] + _TOKENS_PER_BATCH
                )
                stop = min(range_stop, int(max_stop))
                offsets = reader.bounds[start : stop + 1]
                token_ids = reader.read(offsets[0], offsets[-1])
                yield {
                    "doc_id": reader.doc_ids[start:stop],
                    "start": shard["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": bpe.build_token_id_array(
                        token_ids, offsets - offsets[0], packed
                    ),
                }
                start = stop


def _find_row_range(
    doc_ids: pa.Array, doc_range: tuple[int, int] | None
) -> tuple[int, int]:
    if doc_range is None:
        return 0, len(doc_ids)
    non_null_ids = doc_ids.drop_null().to_numpy()
    return int(non_null_ids.searchsorted(doc_range[0])), int(
        non_null_ids.searchsorted(doc_range[1], "right")
    )
