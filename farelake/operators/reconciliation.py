"""Reconcile the published metrics against metrics recomputed from Silver."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnotnull, isnull, lit, when

from farelake.relational.joins import join_lookup
from farelake.schemas import GOLD_KEYS
from farelake.session import materialize

# Maximum absolute difference allowed between a published sum or mean and its recomputed value.
TOLERANCE = 0.01

# Maps each Gold metric to its report alias, which is prefixed with `expected_` or `actual_`.
_METRIC_ALIASES = {
    "trip_count": "trip_count",
    "total_revenue": "revenue",
    "avg_fare": "avg_fare",
    "avg_distance_km": "avg_distance_km",
    "avg_duration_min": "avg_duration_min",
}


def align_metrics(
    expected: DataFrame, actual: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Full outer join expected and published rows by key, and classify mismatches in `problem`.

    Null keys never match, and duplicate published rows are compared individually. A corrupt table
    can have any number of duplicates per key and Spark cannot split a skewed full outer join, so
    the join is implemented as a lookup join plus an anti join.
    """
    keys = list(GOLD_KEYS)
    expected_metrics = materialize(_prefix_metrics(expected, "expected"))
    actual_metrics = _prefix_metrics(actual, "actual").withColumn(
        "published", lit(True)
    )
    joined = join_lookup(
        actual_metrics, expected_metrics.dropna(subset=keys), keys, "left"
    )
    missing = expected_metrics.join(actual.select(*keys).distinct(), keys, "left_anti")
    aligned = joined.unionByName(missing, allowMissingColumns=True)
    problem = (
        when(isnull("expected_trip_count"), "unexpected")
        .when(isnull("actual_trip_count"), "missing")
        .when(_metrics_differ(tolerance), "different")
    )
    return aligned.withColumn("problem", problem)


def _prefix_metrics(gold: DataFrame, prefix: str) -> DataFrame:
    return gold.selectExpr(
        *GOLD_KEYS,
        *[f"{m} AS {prefix}_{alias}" for m, alias in _METRIC_ALIASES.items()],
    )


def _metrics_differ(tolerance: float) -> Column:
    """Flag unequal counts, and sums or means that are null, non-finite or outside the tolerance."""

    def exceeds_tolerance(alias: str) -> Column:
        # NaN exceeds any tolerance, and the difference is NaN or infinite whenever either side is.
        abs_diff = expr(f"abs(expected_{alias} - actual_{alias})")
        # Rounding removes the floating-point error that makes 100.01 - 100.00 exceed 0.01.
        return abs_diff.isNull() | (
            (abs_diff > tolerance) & (F.round(abs_diff, 6) > tolerance)
        )

    checks = [
        exceeds_tolerance(alias)
        for alias in _METRIC_ALIASES.values()
        if alias != "trip_count"
    ]
    return reduce(or_, checks, expr("expected_trip_count != actual_trip_count"))


def unmatched_groups(aligned: DataFrame) -> DataFrame:
    """Return the report rows for groups present on only one side."""
    return mismatch_report(aligned).filter(col("problem") != "different")


def metric_mismatches(aligned: DataFrame) -> DataFrame:
    """Return the report rows for groups present on both sides with different metric values."""
    return mismatch_report(aligned).filter(col("problem") == "different")


def mismatch_report(aligned: DataFrame) -> DataFrame:
    """Return every mismatched row with its keys and its expected and actual metric values."""
    columns = [
        f"{side}_{alias}"
        for alias in _METRIC_ALIASES.values()
        for side in ("expected", "actual")
    ]
    return aligned.filter(isnotnull("problem")).select(*GOLD_KEYS, "problem", *columns)


def mismatch_sample(report: DataFrame, n: int = 20) -> DataFrame:
    """Return the first `n` rows of the sorted mismatch report, for logging."""
    return report.orderBy(*report.columns).limit(n)


def check_reconciliation(aligned: DataFrame) -> DataFrame:
    """Return a one-row summary of counts. It passes if Silver has groups and nothing mismatches."""
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in GOLD_KEYS)
    counts = _summarize_mismatches_by_key(aligned).selectExpr(
        "coalesce(sum(trip_count), 0) AS silver_rows",
        "count(trip_count) AS expected_groups",
        "coalesce(sum(published_rows), 0) AS actual_groups",
        "coalesce(sum(missing + unexpected + different), 0) AS mismatches",
        "coalesce(sum(missing), 0) AS missing_groups",
        "coalesce(sum(unexpected), 0) AS unexpected_groups",
        "coalesce(sum(different), 0) AS different_groups",
        f"count_if(published_rows > 1 AND {keys_not_null}) AS repeated_keys",
    )
    return counts.withColumn("passed", expr("expected_groups > 0 AND mismatches = 0"))


def repair_actions(aligned: DataFrame) -> DataFrame:
    """Return one `insert`, `replace` or `delete` per incorrect key, with its expected metrics."""
    action = (
        when(isnull("trip_count"), "delete")
        .when(col("published_rows") == 0, "insert")
        .otherwise("replace")
    )
    removed_rows = col("published_rows").alias("removed_rows")
    return (
        _summarize_mismatches_by_key(aligned)
        .filter("published_rows > 1 OR missing + unexpected + different > 0")
        .select(*GOLD_KEYS, action.alias("action"), removed_rows, *_METRIC_ALIASES)
    )


def _summarize_mismatches_by_key(aligned: DataFrame) -> DataFrame:
    """Aggregate the expected metrics, published row count and mismatch counts for each key."""
    problems = ("missing", "unexpected", "different")
    return aligned.groupBy(*GOLD_KEYS).agg(
        *[
            expr(f"max(expected_{alias}) AS {metric}")
            for metric, alias in _METRIC_ALIASES.items()
        ],
        count_if("published").alias("published_rows"),
        *[
            expr(f"count_if(problem = '{problem}') AS {problem}")
            for problem in problems
        ],
    )
