"""Reports on pending Bronze data and the expected outcome of ingesting it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lit,
    map_keys,
    posexplode,
    regexp_replace,
    size,
    struct,
    substr,
    when,
    xxhash64,
)
from pyspark.sql.types import MapType

from farelake.functions.instants import utc_date
from farelake.functions.parsing import is_blank, with_json_object
from farelake.operators import incremental, quality
from farelake.relational.joins import join_lookup, prefilter_by_keys
from farelake.relational.ranking import top_per_key
from farelake.schemas import STRING, TRIP_FIELDS
from farelake.session import materialize

# Pattern matching a JSON string from its opening quote, and the marker prepended to its content.
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_STRING_MARKER = "'"

# Maps a value's first character to its JSON type. Any other character indicates a number.
_JSON_TYPES = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def classify_ingest_outcomes(lines: DataFrame, silver: DataFrame) -> DataFrame:
    """Dry-run ingestion, labelling each line `new` or with the first reason it would be skipped."""
    parsed = quality.parse_lines(lines).withColumn("blank", is_blank(col("raw_line")))
    records = materialize(
        parsed.withColumn("valid", quality.is_valid()).drop("raw_line")
    )
    valid = records.filter("valid")

    existing_ids = incremental.distinct_event_ids(
        prefilter_by_keys(silver, valid, "event_id")
    )
    events = (
        valid.groupBy("event_id")
        .agg(F.min("source_batch_id").alias("first_batch"))
        .join(existing_ids.withColumn("known", lit(True)), "event_id", "left")
    )
    deduped_outcome = (
        when(col("known"), "in_silver")
        .when(expr("source_batch_id != first_batch"), "in_earlier_batch")
        .otherwise("new")
    )
    deduped = join_lookup(
        incremental.dedupe_batch(valid, "path", "line_no"),
        materialize(events),
        ["event_id"],
    )
    outcome = (
        when(col("blank"), "blank")
        .when(~col("valid"), "rejected")
        .otherwise(coalesce("fate_of_kept", lit("repeat_in_batch")))
    )
    return records.join(
        deduped.select("path", "line_no", deduped_outcome.alias("fate_of_kept")),
        ["path", "line_no"],
        "left",
    ).select("path", "line_no", "event_id", outcome.alias("fate"))


def count_rejects_by_rule(lines: DataFrame) -> DataFrame:
    """Count, per batch and failed rule, the records that failed it and those that failed only it."""
    records = quality.classify(quality.bronze_records(lines, quality.CHECKED_FIELDS))

    def count_failures(rule: str) -> Column:
        has_failed = array_contains("failed_rules", rule)
        return struct(
            lit(rule).alias("rule"),
            count_if(has_failed).alias("failed_records"),
            count_if(has_failed & (size("failed_rules") == 1)).alias("sole_failures"),
        )

    return (
        records.groupBy("source_batch_id")
        .agg(
            count("*").alias("records"),
            array(*map(count_failures, quality.TRIP_RULES)).alias("rules"),
        )
        .select("source_batch_id", "records", inline("rules"))
        .filter("failed_records > 0")
        .withColumn("failed_share", expr("failed_records / records"))
        .drop("records")
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Report each top-level key and JSON type sent by producers, and the batches containing it."""
    per_batch = (
        _extract_json_keys(lines).groupBy("key", "json_type", "source_batch_id").count()
    )
    field = substr("key", lit(len(_STRING_MARKER) + 1))
    return (
        per_batch.withColumn("field", field)
        .groupBy(
            "field", "json_type", col("field").isin(*TRIP_FIELDS).alias("declared")
        )
        .agg(
            F.sum("count").alias("records"),
            count("*").alias("batches"),
            F.min("source_batch_id").alias("first_batch"),
            F.max("source_batch_id").alias("last_batch"),
        )
    )


def _extract_json_keys(lines: DataFrame) -> DataFrame:
    """Return one row per line and marked top-level `key`, with the `json_type` of its last value."""
    # "1" and 1 are indistinguishable when parsed as text, so prefix each string with a marker first.
    marked = regexp_replace("raw_line", _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1')
    marked_lines = quality.with_source_batch_id(lines).select(
        "source_batch_id", marked.alias("marked")
    )
    objects = (
        with_json_object(marked_lines, "parsed", col("marked"), MapType(STRING, STRING))
        .select("source_batch_id", explode(array("parsed")).alias("object"))
        .withColumn("keys", map_keys("object"))
        .withColumn(
            "repeating", expr("IF(size(array_distinct(keys)) < size(keys), keys, NULL)")
        )
    )
    has_later_duplicate = (
        "array_contains(slice(repeating, pos + 2, size(repeating)), key)"
    )
    return (
        objects.select("source_batch_id", "repeating", posexplode("object"))
        .filter(f"repeating IS NULL OR NOT {has_later_duplicate}")
        .select(
            "source_batch_id", "key", _infer_json_type(col("value")).alias("json_type")
        )
    )


def _infer_json_type(marked_value: Column) -> Column:
    json_type = when(marked_value.isNull(), "null")
    for first_character, type_name in _JSON_TYPES.items():
        json_type = json_type.when(marked_value.startswith(first_character), type_name)
    return json_type.otherwise("number")


def profile_batches(lines: DataFrame) -> DataFrame:
    """Report each batch's event time range and counts of missing or mismatched batch IDs."""
    records = quality.bronze_records(lines, ["event_timestamp", "batch_id"])
    return records.groupBy("source_batch_id").agg(
        count("*").alias("records"),
        F.min("event_timestamp").alias("first_event_at"),
        F.max("event_timestamp").alias("last_event_at"),
        count_distinct(utc_date("event_timestamp")).alias("event_dates"),
        expr("count_if(batch_id IS NULL) AS unlabelled_records"),
        expr("count_if(batch_id != source_batch_id) AS foreign_records"),
    )


def find_conflicting_replays(lines: DataFrame, silver: DataFrame) -> DataFrame:
    """Find replayed events that differ from their stored version. Ingestion drops these corrections."""
    replays = materialize(
        incremental.dedupe_batch(quality.valid_trips(quality.bronze_records(lines)))
    )
    stored = incremental.stored_versions(silver, replays).join(
        incremental.distinct_event_ids(replays), "event_id", "left_semi"
    )
    return (
        join_lookup(replays, materialize(stored), ["event_id"])
        .select(
            "source_batch_id",
            "event_id",
            incremental.changed_fields().alias("changed_fields"),
            col("stored_event_date").alias("stored_date"),
            utc_date("event_timestamp").alias("replayed_date"),
            col("stored_fare_inr").alias("stored_fare"),
            col("fare_inr").alias("replayed_fare"),
        )
        .filter("size(changed_fields) > 0")
    )


def sample_rejects(
    lines: DataFrame, samples_per_rule: int = 100, seed: int = 1
) -> DataFrame:
    """Sample rejected lines uniformly, stratified by their first failed rule.

    Lines are ranked by a hash of the seed, path and line number, so row order does not matter.
    """
    invalid = quality.invalid_trips(
        quality.bronze_records(lines, quality.CHECKED_FIELDS)
    )
    rejects = materialize(
        invalid.selectExpr("failed_rules[0] AS rule", "path", "line_no", "raw_line")
    )
    sort_keys = [xxhash64(lit(seed), "path", "line_no"), "path", "line_no"]
    sampled = top_per_key(rejects, ["rule"], sort_keys, samples_per_rule, "draw").drop(
        "draw"
    )
    rule_counts = rejects.groupBy("rule").agg(count("*").alias("rule_lines"))
    return sampled.join(broadcast(rule_counts), "rule")
