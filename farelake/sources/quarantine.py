"""Quarantine storage for rejected records, overwritten per batch whenever it is re-ingested.

Loads with few batches write one partition per batch under its day, so overwriting a batch does not
touch the others. For a backlog this would create too many small files, so its batches go to the
pool, a table partitioned only by day. Overwriting a pooled batch rewrites only that day's partition.

Large batches can be further partitioned by `event_date`. That layout never uses the pool.
"""

from dataclasses import dataclass
from typing import Literal, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, ifnull, isnull, lit
from pyspark.sql.types import ArrayType

from farelake.errors import LakeError
from farelake.functions.batch_names import batch_day
from farelake.relational.joins import join_null_safe
from farelake.schemas import QUARANTINE, STRING, extend_schema
from farelake.session import create_df_from_rows, create_empty_df, materialize
from farelake.sources.scattered import NestedPartitionTable
from farelake.sources.store import Store
from farelake.sources.tables import Table

Layout = Literal["batch", "batch_and_date"]

# Casting turns invalid values into null, so also store the raw line and the rules it failed.
STORED_REJECT = extend_schema(
    QUARANTINE, failed_rules=ArrayType(STRING), raw_line=STRING
)

# Loads with more batches than this are written to the pool.
MAX_BATCH_PARTITIONS = 200

_BATCH_PARTITION_COLUMNS = ("batch_day", "source_batch_id")
_PARTITION_COLUMNS_BY_LAYOUT = {
    "batch": _BATCH_PARTITION_COLUMNS,
    "batch_and_date": (*_BATCH_PARTITION_COLUMNS, "event_date"),
}


@dataclass(frozen=True)
class Quarantine:
    """A lake's rejected records, partitioned by batch in `table` and by day in an optional `pool`."""

    table: NestedPartitionTable
    pool: Table | None = None

    @classmethod
    def at(cls, spark: SparkSession, root: str, layout: Layout | None = None) -> Self:
        """Open the quarantine under `root`. Its partition layout is fixed by the first write."""
        schema = extend_schema(STORED_REJECT, batch_day=STRING)
        tables = {
            layout_name: NestedPartitionTable(
                spark, f"{root}/by_{layout_name}", schema, columns
            )
            for layout_name, columns in _PARTITION_COLUMNS_BY_LAYOUT.items()
        }
        pools = {"batch": Table(spark, f"{root}/by_day", schema, ("batch_day",))}
        candidates = [*tables.items(), *pools.items()]
        existing_layout = next(
            (name for name, table in candidates if table.exists()), None
        )
        if existing_layout and layout and existing_layout != layout:
            raise LakeError(
                f"The quarantine under {root} is laid out by {existing_layout}, not by {layout}"
            )
        resolved_layout = existing_layout or layout or "batch"
        return cls(tables[resolved_layout], pools.get(resolved_layout))

    def read(self, batch_id: str | None = None) -> DataFrame:
        """Read all rejected records, or only those of `batch_id` using partition pruning."""
        # An empty partition value is read back as null, but batch IDs are never null.
        source_batch_id = ifnull("source_batch_id", lit(""))
        rejects_df = (
            self.table.read()
            if batch_id is None
            else self.table.read_where(source_batch_id == batch_id)
        )
        if self.pool:
            pooled_df = self.pool.read()
            if batch_id is not None:
                day_filter = (col("batch_day") == batch_day(lit(batch_id))) | isnull(
                    "batch_day"
                )
                pooled_df = pooled_df.filter(day_filter & (source_batch_id == batch_id))
            rejects_df = rejects_df.unionByName(pooled_df)
        return rejects_df.withColumn("source_batch_id", source_batch_id).select(
            *STORED_REJECT.names
        )

    def append(self, rejects_df: DataFrame) -> None:
        """Append rejected records, keeping any existing rows for the same batches."""
        if self._pools(rejects_df.select("source_batch_id")):
            self.pool.recover()
            self.pool.append(_with_batch_day(rejects_df))
        else:
            self.table.append(_with_batch_day(rejects_df))

    def replace(self, batches_df: DataFrame, rejects_df: DataFrame) -> None:
        """Overwrite each `batch_id` in `batches_df` with `rejects_df`, leaving other batches intact.

        When a batch moves into or out of the pool, its new rows are written before the old ones are
        deleted. If interrupted between the two steps, rerun the operation to complete it.
        """
        partitions_df = batches_df.select(batch_day("batch_id"), col("batch_id")).toDF(
            *_BATCH_PARTITION_COLUMNS
        )
        replacement_df = _with_batch_day(rejects_df).to(self.table.schema)
        empty_df = create_empty_df(self.table.spark, self.table.schema)
        if self._pools(partitions_df):
            self._replace_pooled(partitions_df, replacement_df)
            if self.table.exists():
                self._replace_folders(partitions_df, empty_df)
        else:
            self._replace_folders(partitions_df, replacement_df)
            if (stale_batches_df := self._pooled_among(partitions_df)) is not None:
                self.pool.merge(stale_batches_df, empty_df)

    def _pools(self, batches_df: DataFrame) -> bool:
        """Return whether a load should go to the pool, based on its distinct batch count."""
        return (
            self.pool is not None
            and batches_df.distinct().count() > MAX_BATCH_PARTITIONS
        )

    def _replace_pooled(
        self, partitions_df: DataFrame, replacement_df: DataFrame
    ) -> None:
        if (stale_batches_df := self._pooled_among(partitions_df)) is None:
            self.pool.append(replacement_df)
        else:
            self.pool.merge(stale_batches_df, replacement_df)

    def _pooled_among(self, partitions_df: DataFrame) -> DataFrame | None:
        """Recover any interrupted pool rewrite, then return the matching pooled batches, or None."""
        if self.pool is None or not self.pool.exists():
            return None
        self.pool.recover()
        pooled_batches_df = (
            self.pool.read_partitions(partitions_df)
            .select(*_BATCH_PARTITION_COLUMNS)
            .distinct()
        )
        matched_df = materialize(
            join_null_safe(
                pooled_batches_df, partitions_df, _BATCH_PARTITION_COLUMNS, "left_semi"
            )
        )
        return None if matched_df.isEmpty() else matched_df

    def _replace_folders(
        self, partitions_df: DataFrame, replacement_df: DataFrame
    ) -> None:
        if self.table.open_to_tasks():
            self.table.replace_folders(partitions_df, replacement_df)
        else:
            self._clear_through_hadoop(partitions_df)
            self.table.append(replacement_df)

    def _clear_through_hadoop(self, partitions_df: DataFrame) -> None:
        # This holds one key per partition of the load on the driver, as Spark does during a commit.
        target_partitions = set(map(tuple, partitions_df.collect()))
        spark, root = self.table.spark, self.table.path
        store = Store(spark, root)
        existing_partitions = {
            (day, batch_id)
            for day in {day for day, _ in target_partitions}
            for batch_id in store.partitions(
                f"{root}/batch_day={day}", "source_batch_id"
            )
        }
        if stale_partitions := target_partitions & existing_partitions:
            self.table.clear_partitions(
                create_df_from_rows(spark, stale_partitions, partitions_df.schema)
            )


def _with_batch_day(rejects_df: DataFrame) -> DataFrame:
    return rejects_df.withColumn("batch_day", batch_day("source_batch_id"))
