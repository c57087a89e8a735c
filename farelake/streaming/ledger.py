"""Maintain the attempt ledger from a stream of run starts and a stream of run outcomes."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct
from pyspark.sql.streaming import StreamingQuery

from farelake.functions.batch_names import extract_batch_id
from farelake.operators.attempts import (
    OUTCOME_ORDER,
    START_ORDER,
    filter_valid_starts,
    failure_reason,
)
from farelake.schemas import RUNNING
from farelake.sources.revisions import MergeOnReadTable
from farelake.streaming.triggers import StreamOptions, revise, start


def attempt_ledger(
    starts_df: DataFrame, outcomes_df: DataFrame, prefix: str
) -> DataFrame:
    """Return one row per started attempt with its first outcome, from static or streaming inputs.

    Both inputs feed one aggregation that takes the minimum start and outcome. The result is
    unaffected by ordering or duplicates, and an early outcome stays in state until its start arrives.
    """
    valid_starts_df = filter_valid_starts(starts_df, prefix)
    start_events_df = valid_starts_df.select(
        "attempt_id", struct(*START_ORDER).alias("start")
    )
    outcome_events_df = outcomes_df.select(
        "attempt_id", struct(*OUTCOME_ORDER).alias("outcome")
    )
    return (
        start_events_df.unionByName(outcome_events_df, allowMissingColumns=True)
        .groupBy("attempt_id")
        .agg(F.min("start").alias("start"), F.min("outcome").alias("outcome"))
        .filter("start IS NOT NULL")
        .select("attempt_id", "start.*", "outcome.*")
        .select(
            "attempt_id",
            extract_batch_id("path").alias("batch_id"),
            coalesce("status", lit(RUNNING)).alias("status"),
            "started_at",
            "finished_at",
            failure_reason().alias("failure_reason"),
        )
    )


def start_attempt_ledger(
    starts_df: DataFrame,
    outcomes_df: DataFrame,
    prefix: str,
    table: MergeOnReadTable,
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query that upserts `attempt_ledger` into `table`. Fails if another writer has used it."""
    return start(
        attempt_ledger(starts_df, outcomes_df, prefix), partial(revise, table), options
    )
