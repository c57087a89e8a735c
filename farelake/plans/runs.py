"""Pipeline runs: process batches from Bronze to verified Gold, recording one attempt per batch."""

import logging
from collections.abc import Callable
from datetime import datetime
from enum import StrEnum, auto

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, uuid

from farelake.errors import (
    InvalidBatchPathError,
    DataQualityError,
    OutcomeRejectedError,
)
from farelake.functions.instants import instant, utc_now
from farelake.operators import manifest
from farelake.plans import gold, ingest, ledger
from farelake.schemas import FAILED, SUCCESS
from farelake.session import create_empty_df, materialize
from farelake.sources.lake import Lake

log = logging.getLogger(__name__)

Clock = Callable[[], datetime]


class Outcome(StrEnum):
    """Run result reported to the scheduler."""

    NO_BATCHES = auto()
    NOTHING_PENDING = auto()
    FAILED = auto()
    PROCESSED = auto()


class Run:
    """A pipeline run over a set of batches, identified by `batch_id` and `path`.

    `attempts` holds each batch with its `attempt_id`, and `size` is the number of batches.
    `ingested` is the ingest summary, which remains available if a later stage fails.
    """

    def __init__(self, lake: Lake, batches: DataFrame, clock: Clock = utc_now):
        self.lake, self._clock = lake, clock
        self.attempts = materialize(
            batches.select(uuid().alias("attempt_id"), "batch_id", "path")
        )
        self.size = self.attempts.count()
        self.ingested = create_empty_df(lake.spark, ingest.INGEST_SUMMARY)

    def execute(self) -> bool:
        """Run every stage, stopping at the first failure. Returns False if there are no batches.

        Failures are recorded and re-raised. An error while recording success also propagates,
        leaving the attempts RUNNING for the stale-attempt check to detect.
        """
        if self.size == 0:
            log.info("No batch is waiting")
            return False
        starts = self.attempts.withColumn("started_at", instant(self._clock()))
        ledger.open_attempts(self.lake, starts, self.size)
        try:
            self._run_stages()
        except Exception as error:
            self._record_failure(error)
            raise
        self._close()
        log.info("Run complete: Gold is published and verified")
        return True

    def execute_on_schedule(self) -> Outcome:
        """Call `execute` and return an `Outcome`: success, a failed check, or why nothing ran."""
        try:
            if self.execute():
                return Outcome.PROCESSED
        except DataQualityError as error:
            log.error("The run stopped at a check: %s", error)
            return Outcome.FAILED
        bronze = self.lake.bronze
        if manifest.eligible_batches(bronze.listing(), bronze.prefix).isEmpty():
            log.warning("No well-named batch lies under %s", bronze.prefix)
            return Outcome.NO_BATCHES
        return Outcome.NOTHING_PENDING

    def recorded(self) -> DataFrame:
        """Return the current ledger rows for this run's attempts."""
        return ledger.find_attempts(self.lake, self.attempts, self.size)

    def _run_stages(self) -> None:
        lake = self.lake
        lake.register_attempts()
        self.ingested = ingest.ingest_batches(
            lake, self.attempts, self._clock(), newest_first=True
        )
        _publish_and_verify(lake)
        ingest.verify_audits(lake, self.attempts, self.size)
        gold.verify_totals(lake)

    def _record_failure(self, error: Exception) -> None:
        try:
            self._close(error)
        except Exception as ledger_error:
            log.exception("The failure could not be recorded")
            error.add_note(f"Recording this failure failed too: {ledger_error!r}")

    def _close(self, error: Exception | None = None) -> None:
        outcomes = self.attempts.select(
            "attempt_id",
            lit(FAILED if error else SUCCESS).alias("status"),
            instant(self._clock()).alias("finished_at"),
            lit(type(error).__name__ if error else "").alias("error_type"),
            lit(str(error) if error else "").alias("error_message"),
        )
        if rejected := ledger.finalize_attempts(self.lake, outcomes, self.size).first():
            raise OutcomeRejectedError(
                f"Attempt {rejected.attempt_id} was not closed: {rejected.reason}"
            )


def find_pending_batches(lake: Lake) -> DataFrame:
    """Return the `batch_id` and `path` of every Bronze batch that still needs processing."""
    attempts = lake.attempts.read()
    audit = lake.audit.read()
    return manifest.pending_batches(
        lake.bronze.listing(), attempts, audit, lake.bronze.prefix
    )


def build_named_batch_run(lake: Lake, path: str, clock: Clock = utc_now) -> Run:
    """Build a run to (re)process one batch. Raises `InvalidBatchPathError` if `path` is invalid."""
    path_df = lake.spark.range(1, numPartitions=1).select(lit(path).alias("path"))
    batch = manifest.validate_batch_paths(path_df, lake.bronze.prefix)
    if error := batch.first().error:
        raise InvalidBatchPathError(
            f"{path} is not a batch under {lake.bronze.prefix}: {error}"
        )
    return Run(lake, batch, clock)


def build_next_batch_run(lake: Lake, clock: Clock = utc_now) -> Run:
    """Build a run for the newest pending batch."""
    return Run(lake, manifest.next_batch(find_pending_batches(lake)), clock)


def build_backlog_run(lake: Lake, clock: Clock = utc_now) -> Run:
    """Build a run for all pending batches.

    It produces the same Silver as repeated `build_next_batch_run` runs, but rebuilds Gold only once.
    """
    return Run(lake, find_pending_batches(lake), clock)


def load_to_gold(lake: Lake, path: str, now: datetime) -> None:
    """Build or rebuild a lake from all batches at `path`, oldest first, recording no attempts."""
    ingest.bronze_to_silver(lake, path, now)
    _publish_and_verify(lake)


def _publish_and_verify(lake: Lake) -> None:
    lake.register_silver()
    lake.register_audit()
    silver = lake.silver.read()
    gold.silver_to_gold(lake, silver)
    gold.verify_published(lake, silver)
