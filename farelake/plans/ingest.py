"""Bronze to Silver: cast, validate, quarantine, deduplicate, append and audit.

One set of Spark jobs ingests any number of batches, with the same result as sequential ingestion.
The three writes are separate commits. The first two are idempotent and the audit is written last,
so a run that fails at any point can be completed by rerunning it.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from farelake.errors import DataQualityError
from farelake.functions.batch_names import extract_batch_id
from farelake.operators import audit, quality
from farelake.operators.incremental import new_events
from farelake.relational.joins import prefilter_by_keys
from farelake.schemas import AUDIT, DOUBLE, LONG, extend_schema
from farelake.session import create_empty_df, materialize
from farelake.sources.bronze import read_lines
from farelake.sources.lake import Lake
from farelake.sources.tables import staged

INGEST_SUMMARY = extend_schema(AUDIT, new_records=LONG, new_revenue=DOUBLE)


def bronze_to_silver(lake: Lake, path: str, now: datetime) -> DataFrame:
    """Ingest the batch file or directory of batches at `path`. See `ingest_lines`."""
    return ingest_lines(lake, read_lines(lake.spark, [path]), now)


def ingest_batches(
    lake: Lake, batches: DataFrame, now: datetime, newest_first: bool = False
) -> DataFrame:
    """Ingest each Bronze `path` listed in `batches`. See `ingest_lines`."""
    scans = lake.bronze.scans(batches, newest_first)
    summaries = [ingest_lines(lake, lines, now, newest_first) for lines in scans]
    return reduce(
        DataFrame.union, summaries, create_empty_df(lake.spark, INGEST_SUMMARY)
    )


def ingest_lines(
    lake: Lake, lines: DataFrame, now: datetime, newest_first: bool = False
) -> DataFrame:
    """Ingest the `lines` of complete batches, keeping each event from the first batch that has it.

    Returns the appended audit rows, with the `new_records` and `new_revenue` that each batch added
    to Silver.
    """
    lake.silver.recover()
    with staged(_classify_for_ingest(lines)) as classified:
        to_append = new_events(
            classified.filter("is_valid"), lake.silver.read(), newest_first
        )
        # Stage before appending: if recomputed afterwards, these events would no longer be new.
        with staged(to_append) as new:
            summary = materialize(_summarize(classified, new, now))
            _require_balanced_counts(summary)
            lake.silver.append(quality.with_ingestion_columns(new, now))
        lake.quarantine.replace(summary, _build_quarantine_rows(classified, now))
    lake.audit.append(summary)
    return summary


def rebuild_quarantine(lake: Lake, lines: DataFrame, now: datetime) -> None:
    """Replace quarantined rows for the batches in `lines` without modifying Silver or the audit."""
    batches = materialize(
        lines.select(extract_batch_id("path").alias("batch_id")).distinct()
    )
    with staged(_build_quarantine_rows(_classify_for_ingest(lines), now)) as rejected:
        lake.quarantine.replace(batches, rejected)


def verify_audits(lake: Lake, batches: DataFrame, count: int | None = None) -> None:
    """Raise unless each batch's latest audit row is valid. `count` is the number of batches."""
    audit_rows = prefilter_by_keys(lake.audit.read(), batches, "batch_id", count)
    if failure := audit.check_audits(batches, audit_rows).filter("NOT passed").first():
        raise DataQualityError(
            f"The audit of {failure.batch_id} is unsound: {failure.error}"
        )


def _classify_for_ingest(lines: DataFrame) -> DataFrame:
    """Classify lines, keeping `raw_line` only for those that may be quarantined."""
    classified = quality.classify_lines(lines.select("path", "raw_line")).drop("path")
    return classified.withColumn("raw_line", when(~col("is_valid"), col("raw_line")))


def _build_quarantine_rows(classified: DataFrame, now: datetime) -> DataFrame:
    return quality.with_ingestion_columns(
        classified.filter("is_record AND NOT is_valid"), now
    )


def _summarize(classified: DataFrame, new: DataFrame, now: datetime) -> DataFrame:
    new_totals = new.groupBy(col("source_batch_id").alias("batch_id")).agg(
        F.count("*").alias("new_records"), F.sum("fare_inr").alias("new_revenue")
    )
    counts = audit.batch_counts(classified).join(new_totals, "batch_id", "left")
    zero_filled = {name: zeroifnull(name) for name in ("new_records", "new_revenue")}
    return audit.batch_audit(counts.withColumns(zero_filled), now).select(
        *INGEST_SUMMARY.names
    )


def _require_balanced_counts(counts: DataFrame) -> None:
    if failure := audit.check_classification(counts).filter("NOT balanced").first():
        raise DataQualityError(
            f"{failure.batch_id} has {failure.bronze_records} records, but "
            f"{failure.valid_records} valid and {failure.invalid_records} invalid ones"
        )
