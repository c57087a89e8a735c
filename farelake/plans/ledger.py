"""Writing to the attempt ledger. A caller that knows the `count` of its entries saves a job."""

from datetime import datetime

from pyspark.sql import DataFrame

from farelake.operators import attempts
from farelake.relational.joins import prefilter_by_keys
from farelake.session import materialize
from farelake.sources.lake import Lake


def open_attempts(lake: Lake, starts: DataFrame, count: int | None = None) -> None:
    """Record a RUNNING attempt for each requested run that is new and names a well-formed path."""
    known = _prefilter_ledger(lake, starts, count)
    lake.attempts.put(attempts.build_new_attempts(known, starts, lake.bronze.prefix))


def finalize_attempts(
    lake: Lake, outcomes: DataFrame, count: int | None = None
) -> DataFrame:
    """Close each RUNNING attempt with its first outcome. Returns the outcomes that were refused."""
    ledger = lake.attempts.current(_prefilter_ledger(lake, outcomes, count))
    judged = attempts.ValidatedOutcomes(ledger, outcomes)
    lake.attempts.put(judged.closed())
    return judged.refused()


def expire_stale_attempts(
    lake: Lake, now: datetime, stale_minutes: int = attempts.STALE_MINUTES
) -> DataFrame:
    """Close the stale attempts as FAILED, and return them as they were found.

    A run that died keeps its batch out of automatic selection for good; this makes it pending
    again. Only call it when those runs are known to be dead.
    """
    stale = materialize(
        attempts.stale_attempts(lake.attempts.read(), now, stale_minutes)
    )
    lake.attempts.put(
        attempts.ValidatedOutcomes(
            stale, attempts.build_timeout_outcomes(stale, now)
        ).closed()
    )
    return stale


def find_attempts(lake: Lake, wanted: DataFrame, count: int | None = None) -> DataFrame:
    """The ledger's row for each `attempt_id` in `wanted`."""
    candidates = lake.attempts.current(_prefilter_ledger(lake, wanted, count))
    return candidates.join(wanted, "attempt_id", "left_semi")


def _prefilter_ledger(lake: Lake, entries: DataFrame, count: int | None) -> DataFrame:
    """At least the ledger's rows for these attempts. A few entries do not shuffle all the rest."""
    return prefilter_by_keys(lake.attempts.history(), entries, "attempt_id", count)
