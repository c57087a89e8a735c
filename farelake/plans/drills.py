"""Recovery drills: inject a storage failure mid-job, then rerun the job and report the results.

Drills perform real writes, so run them in a sandbox.
"""

from contextlib import suppress
from dataclasses import replace
from datetime import datetime, timedelta
from typing import NoReturn

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from farelake.errors import DataQualityError
from farelake.plans import gold, ingest, runs
from farelake.schemas import INT, LONG, STRING, struct_of
from farelake.session import create_df_from_rows, materialize
from farelake.sources.lake import Lake
from farelake.sources.quarantine import Quarantine
from farelake.sources.revisions import MergeOnReadTable
from farelake.sources.tables import Table
from farelake.sources.versions import VersionedTable

_INGEST_STATE_SCHEMA = struct_of(
    run_no=INT,
    appended_rows=LONG,
    silver_rows=LONG,
    silver_events=LONG,
    quarantine_rows=LONG,
    audit_rows=LONG,
)
_RUN_STATE_SCHEMA = struct_of(
    run_no=INT,
    batch_id=STRING,
    attempt_status=STRING,
    failure_reason=STRING,
    appended_rows=LONG,
    silver_rows=LONG,
    audit_rows=LONG,
    attempt_rows=LONG,
    published_rows=LONG,
)


class StorageOutage(OSError):
    """Simulated storage failure injected by a drill."""


class _UnavailableTable:
    """Table stub that raises `StorageOutage` on any operation."""

    def __getattr__(self, _operation: str) -> NoReturn:
        raise StorageOutage("the table is unavailable")


class _CommitFailingTable(VersionedTable):
    """Table that writes a new version but fails before committing it."""

    def switch_to(self, version: int) -> NoReturn:
        raise StorageOutage("the publication could not be completed")


def stop_and_resume_ingest(lake: Lake, lines: DataFrame, now: datetime) -> DataFrame:
    """Return row counts for an ingest that fails after its Silver append, a retry and a rerun."""
    silver_rows, results = _size(lake.silver), []
    for run_no, run_lake in enumerate(
        [replace(lake, quarantine=_UnavailableTable()), lake, lake], 1
    ):
        with suppress(StorageOutage):
            ingest.ingest_lines(run_lake, lines, now)
        rows_before = silver_rows
        counts = lake.silver.read().agg(count("*"), count_distinct("event_id"))
        silver_rows, event_count = counts.first()
        other_counts = map(_size, (lake.quarantine, lake.audit))
        results.append(
            (run_no, silver_rows - rows_before, silver_rows, event_count, *other_counts)
        )
    return create_df_from_rows(lake.spark, results, _INGEST_STATE_SCHEMA)


def fail_and_retry_run(lake: Lake, now: datetime, retry_delay: timedelta) -> DataFrame:
    """Return the attempt and row counts for an automatic run failing at Gold and the next run."""
    silver_rows, results = _size(lake.silver), []
    scenarios = [
        (replace(lake, gold=_UnavailableTable()), lambda: now),
        (lake, lambda: now + retry_delay),
    ]
    for run_no, (run_lake, clock) in enumerate(scenarios, 1):
        run = runs.build_next_batch_run(run_lake, clock)
        # Both error types are recorded in the ledger, which is read below.
        with suppress(StorageOutage, DataQualityError):
            run.execute()
        if (attempt := run.recorded().first()) is None:
            break
        outcome = (attempt.batch_id, attempt.status, attempt.failure_reason)
        rows_before = silver_rows
        silver_rows = _size(lake.silver)
        other_counts = map(_size, (lake.audit, lake.attempts, lake.published))
        results.append(
            (run_no, *outcome, silver_rows - rows_before, silver_rows, *other_counts)
        )
    return create_df_from_rows(lake.spark, results, _RUN_STATE_SCHEMA)


def stop_and_resume_publish(lake: Lake) -> DataFrame:
    """Return the rows visible to SQL after a publish that fails to commit, and after its retry."""
    table_name = lake.register_published()
    results = []
    failing_lake = replace(lake, published=_CommitFailingTable(**vars(lake.published)))
    for run_no, run_lake in enumerate([failing_lake, lake], 1):
        with suppress(StorageOutage):
            gold.silver_to_gold(run_lake)
        results.append(
            materialize(
                lake.spark.table(table_name).select(lit(run_no).alias("run_no"), "*")
            )
        )
    return DataFrame.union(*results)


def _size(table: Table | Quarantine | MergeOnReadTable | VersionedTable) -> int:
    return table.read().count()
