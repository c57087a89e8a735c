"""Silver to Gold: build, publish, reconcile and repair the metrics."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, struct, to_json

from farelake.errors import DataQualityError
from farelake.functions.instants import instant
from farelake.operators import reconciliation
from farelake.operators.metrics import check_gold, daily_zone_metrics
from farelake.schemas import GOLD_KEYS
from farelake.session import materialize
from farelake.sources.lake import Lake

log = logging.getLogger(__name__)


def silver_to_gold(lake: Lake, silver: DataFrame | None = None) -> dict[str, int]:
    """Rebuild Gold from all of Silver, publish it, and return the row counts of both layers.

    Publishing starts only once Gold is complete, so a failed rebuild does not affect readers.
    Pass `silver` if it was just read, to avoid listing its files again.
    """
    if silver is None:
        lake.silver.recover()
        silver = lake.silver.read()
    lake.gold.overwrite(daily_zone_metrics(silver))
    gold = publish_gold(lake)
    # Every Silver row belongs to exactly one group, so trip counts sum to the Silver row count.
    counts = gold.selectExpr(
        "coalesce(sum(trip_count), 0) AS silver", "count(*) AS gold"
    )
    row_counts = counts.first().asDict()
    log.info(
        "Published %(gold)d Gold rows built from %(silver)d Silver rows", row_counts
    )
    return row_counts


def publish_gold(lake: Lake) -> DataFrame:
    """Atomically overwrite the published table with the stored Gold data, and return that data."""
    gold = lake.gold.read()
    lake.publish(gold)
    return gold


@dataclass(frozen=True)
class ReconciliationResult:
    """A summary row (`verdict`), the full mismatch `report`, and a JSON `sample` of mismatches."""

    verdict: Row
    report: DataFrame
    sample: list[str]

    def require_passed(self) -> None:
        """Raise `DataQualityError` on any mismatch, or if Silver is empty."""
        if self.verdict.expected_groups == 0:
            raise DataQualityError(
                "Silver is empty, so the published metrics cannot be confirmed"
            )
        if not self.verdict.passed:
            raise DataQualityError(
                f"{self.verdict.mismatches} published groups disagree with Silver"
            )


def reconcile(silver: DataFrame, published: DataFrame) -> ReconciliationResult:
    """Compare the published metrics with Silver, and log the counts and a sample of mismatches.

    Logs at WARNING level if the reconciliation fails.
    """
    aligned = materialize(
        reconciliation.align_metrics(daily_zone_metrics(silver), published)
    )
    summary = reconciliation.check_reconciliation(aligned).first()
    report = reconciliation.mismatch_report(aligned)
    sample_json = reconciliation.mismatch_sample(report).select(to_json(struct("*")))
    sample = [text for (text,) in sample_json.collect()] if summary.mismatches else []

    level = logging.INFO if summary.passed else logging.WARNING
    counts = (summary.expected_groups, summary.actual_groups, summary.mismatches)
    log.log(level, "%d groups expected, %d published, %d mismatched", *counts)
    for mismatch in sample:
        log.warning("Mismatch: %s", mismatch)
    return ReconciliationResult(summary, report, sample)


def verify_published(lake: Lake, silver: DataFrame | None = None) -> None:
    """Reconcile the published table against Silver, and raise if the reconciliation fails."""
    silver = lake.silver.read() if silver is None else silver
    reconcile(silver, lake.published.read()).require_passed()


def verify_totals(lake: Lake) -> None:
    """Raise unless the published table is non-empty with a finite, non-negative total revenue."""
    totals = check_gold(lake.published.read()).first()
    if not totals.passed:
        raise DataQualityError(
            f"Gold has {totals.gold_rows} rows and revenue {totals.total_revenue}"
        )


def upsert_gold_groups(lake: Lake, since: datetime) -> None:
    """Republish only the groups affected by new or corrected trips at or after `since`.

    The scan for affected groups skips old files using Parquet statistics on the ingestion time.
    """
    lake.silver.recover()
    ingested = lake.silver.read().filter(col("ingestion_timestamp") >= instant(since))
    corrected = lake.corrected_groups.read().filter(
        col("corrected_at") >= instant(since)
    )
    affected_groups = ingested.select(*GOLD_KEYS).union(corrected.select(*GOLD_KEYS))
    restate_groups(lake, materialize(affected_groups.distinct()))


def restate_groups(lake: Lake, groups: DataFrame) -> None:
    """Republish the given distinct groups from Silver, deleting those with no trips.

    Only their date partitions are read and rewritten. `groups` is reused, so materialize it first.
    """
    lake.published.recover()
    metrics = daily_zone_metrics(lake.silver.read_partitions(groups))
    lake.published.merge(
        groups, materialize(metrics.join(groups, list(GOLD_KEYS), "left_semi"))
    )
    lake.register_published()


def repair_published(lake: Lake) -> tuple[DataFrame, ReconciliationResult]:
    """Repair only the incorrect published groups, and return the changes and a new reconciliation.

    The reconciliation can still fail, because no published value matches a Silver metric that is
    NaN or infinite.
    """
    lake.silver.recover()
    lake.published.recover()
    silver = lake.silver.read()
    aligned = reconciliation.align_metrics(
        daily_zone_metrics(silver), lake.published.read()
    )
    changes = materialize(reconciliation.repair_actions(aligned))
    lake.published.merge(
        changes.select(*GOLD_KEYS), changes.filter("action != 'delete'")
    )
    lake.register_published()
    return changes, reconcile(silver, lake.published.read())
