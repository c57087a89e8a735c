"""Temporary lakes restored from a snapshot, for dry-running jobs without modifying the snapshot."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import NoReturn

from pyspark.sql import DataFrame, SparkSession

from farelake.errors import LakeError
from farelake.session import run_writes_concurrently, scratch_path
from farelake.sources.bronze import BronzeArchive
from farelake.sources.lake import Lake
from farelake.sources.landing import land_lines
from farelake.sources.quarantine import Layout
from farelake.sources.snapshot import BRONZE_PREFIX, read_lines_for_parsing, read_table
from farelake.sources.store import temporary_path
from farelake.sources.tables import Table

# Snapshot tables that contain the output of previous runs.
HISTORY_TABLES = (
    "silver_trips",
    "quarantine_trips",
    "published_metrics",
    "batch_audit",
    "batch_attempts",
)


def restore(
    spark: SparkSession,
    snapshot: str,
    *table_names: str,
    quarantine_layout: Layout | None = None
) -> Lake:
    """Create a lake in the shared scratch directory with only the specified snapshot tables.

    Jobs never modify Bronze, so the lake reads those lines directly from the snapshot.
    """
    listing_df = read_table(spark, snapshot, "bronze_listing")
    bronze = BronzeArchive(
        read_lines_for_parsing(spark, snapshot), listing_df, BRONZE_PREFIX
    )
    root = scratch_path(spark, "sandbox")
    lake = Lake.at(spark, root, bronze=bronze, quarantine_layout=quarantine_layout)
    writers = {
        "silver_trips": lake.silver.append,
        "quarantine_trips": lake.quarantine.append,
        "published_metrics": lake.published.append,
        "batch_audit": lake.audit.append,
        "batch_attempts": lake.attempts.put,
    }
    copy_jobs = [
        partial(writers[name], read_table(spark, snapshot, name))
        for name in table_names
    ]
    run_writes_concurrently(spark, *copy_jobs)
    return lake


def with_silver_overlay(lake: Lake, snapshot: str) -> Lake:
    """Return a sandbox with a zero-copy, append-only overlay on the snapshot's Silver table."""
    silver_table = lake.silver
    base_df = read_table(lake.spark, snapshot, "silver_trips")
    overlay = _AppendOnlyOverlay(
        silver_table.spark,
        silver_table.path,
        silver_table.schema,
        silver_table.partition_by,
        base=base_df,
    )
    return replace(lake, silver=overlay)


@dataclass(frozen=True, kw_only=True)
class _AppendOnlyOverlay(Table):
    base: DataFrame

    def read(self) -> DataFrame:
        return self.base.unionByName(super().read())

    def _refuse(self, *_args: object) -> NoReturn:
        raise LakeError(
            "Part of this table lies in the snapshot; restore it into the sandbox"
        )

    overwrite = clear_partitions = rewrite_partitions = register = _refuse


@contextmanager
def bronze_files(spark: SparkSession, snapshot: str) -> Iterator[str]:
    """Yield a temporary directory containing the snapshot's Bronze lines as batch files."""
    with temporary_path(spark) as temp_dir:
        land_lines(read_table(spark, snapshot, "bronze_lines"), temp_dir)
        yield temp_dir
