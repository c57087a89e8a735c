"""Replay a static table through a streaming query, for backfills or testing."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from farelake.functions.batch_names import extract_batch_id
from farelake.relational.skew import sample_by_hash_bucket
from farelake.session import scratch_path
from farelake.sources.landing import land_lines
from farelake.sources.store import Store
from farelake.streaming.triggers import (
    StreamOptions,
    parquet_stream,
    run_until_terminated,
)

NUM_REPLAY_CHUNKS = 3

_SAMPLED_BATCHES = 64


class ReplaySource:
    """A source that emits all rows of a table to `stream`, unchanged, one chunk at a time."""

    def __init__(self, df: DataFrame):
        self.spark = df.sparkSession
        self._folder = scratch_path(self.spark, "feed")
        self._store = Store(self.spark, self._folder)
        chunked_df = df.withColumn(
            "instalment", pmod(xxhash64(*df.columns), lit(NUM_REPLAY_CHUNKS))
        )
        chunked_df.write.partitionBy("instalment").parquet(f"{self._folder}/held")
        self._store.make_folder(f"{self._folder}/released")
        self.stream = parquet_stream(
            self.spark, f"{self._folder}/released/*", df.schema
        )

    def release(self, chunk_index: int) -> None:
        """Move a chunk into the stream's input directory."""
        staged_path = f"{self._folder}/held/instalment={chunk_index}"
        if self._store.exists(staged_path):
            self._store.move(staged_path, f"{self._folder}/released/{chunk_index}")


class BatchReplaySource:
    """A source that writes complete Bronze batches to a landing directory in chunks, oldest first."""

    def __init__(self, lines_df: DataFrame, landing_dir: str):
        self.spark = lines_df.sparkSession
        self._folder = landing_dir
        self._lines = lines_df.withColumn("batch", extract_batch_id("path"))
        sample_df = sample_by_hash_bucket(
            self._lines.select("batch"), xxhash64("batch"), _SAMPLED_BATCHES
        )
        batch_ids = ["", *[row.batch for row in sample_df.collect()]]
        self._first_ids = [
            batch_ids[len(batch_ids) * i // NUM_REPLAY_CHUNKS]
            for i in range(NUM_REPLAY_CHUNKS)
        ]

    def release(self, chunk_index: int) -> None:
        """Write the batches from this chunk's first ID up to, but excluding, the next chunk's."""
        chunk_df = self._lines.filter(col("batch") >= self._first_ids[chunk_index])
        if chunk_index + 1 < NUM_REPLAY_CHUNKS:
            chunk_df = chunk_df.filter(col("batch") < self._first_ids[chunk_index + 1])
        land_lines(chunk_df, self._folder)


def replay(
    start_stream: Callable[[StreamOptions], StreamingQuery],
    *sources: ReplaySource | BatchReplaySource,
) -> None:
    """Replay all sources. The query stops after each chunk and restarts from its checkpoint."""
    spark = sources[0].spark
    parallelism = spark.sparkContext.defaultParallelism
    options = StreamOptions(scratch_path(spark, "stream"), state_partitions=parallelism)
    for chunk_index in range(NUM_REPLAY_CHUNKS):
        for source in sources:
            source.release(chunk_index)
        run_until_terminated(spark, partial(start_stream, options))
