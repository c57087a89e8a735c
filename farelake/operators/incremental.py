"""Event deduplication and change detection for incremental loads into Silver.

Deduplication uses a total order over record values, so reruns and task retries deterministically
select the same record.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    asc,
    broadcast,
    col,
    count,
    desc,
    expr,
    size,
    struct,
    xxhash64,
)

from farelake.relational.joins import hashes_fit_broadcast, prefilter_by_keys
from farelake.relational.ranking import first_per_key
from farelake.schemas import TRIP_FACTS, TRIP_FIELDS
from farelake.session import materialize

# For duplicates within a batch, keep the earliest trip. Break ties on the other fields, ascending.
_DEDUPE_ORDER = [name for name in TRIP_FIELDS if name != "event_id"]


def dedupe_batch(valid_records: DataFrame, *tiebreakers: str) -> DataFrame:
    """Deduplicate to one record per batch and event, with the original row count in `copies`.

    `tiebreakers` are extra columns to keep; they break ties between otherwise identical records.
    """
    first_record = F.min(struct(*_DEDUPE_ORDER, *tiebreakers))
    return (
        valid_records.groupBy("source_batch_id", "event_id")
        .agg(first_record.alias("winner"), count("*").alias("copies"))
        .select("source_batch_id", "event_id", "winner.*", "copies")
    )


def dedupe_across_batches(
    valid_records: DataFrame, newest_first: bool = False
) -> DataFrame:
    """Deduplicate by event ID, as if the batches were loaded one at a time in batch ID order."""
    batch_order = desc("source_batch_id") if newest_first else asc("source_batch_id")
    records = valid_records.select("source_batch_id", *TRIP_FIELDS)
    return first_per_key(records, ["event_id"], [batch_order, *_DEDUPE_ORDER])


def dedupe_by_first_load(silver: DataFrame) -> DataFrame:
    """Deduplicate Silver by event ID, keeping the earliest ingested row."""
    return first_per_key(
        silver, ["event_id"], ["ingestion_timestamp", *_DEDUPE_ORDER, "event_date"]
    )


def find_duplicate_id_hashes(silver: DataFrame) -> DataFrame:
    """Find and materialize the `id_hash` values shared by multiple rows.

    A hash collision only adds a harmless false positive.
    """
    hash_counts = silver.groupBy(xxhash64("event_id").alias("id_hash")).count()
    return materialize(hash_counts.filter("count > 1").drop("count"))


def dedupe_silver(
    silver: DataFrame, duplicate_hashes: DataFrame | None = None
) -> DataFrame:
    """Deduplicate a full Silver table, with the same result as `dedupe_by_first_load`.

    Pass `duplicate_hashes` to reuse the output of `find_duplicate_id_hashes`. Duplicates are
    accidental and rare, so full rows are normally shuffled only for duplicate candidates.
    """
    duplicate_hashes = (
        find_duplicate_id_hashes(silver)
        if duplicate_hashes is None
        else duplicate_hashes
    )
    if not hashes_fit_broadcast(duplicate_hashes):
        return dedupe_by_first_load(silver)
    hash_matches = xxhash64("event_id") == col("id_hash")
    candidates = silver.join(broadcast(duplicate_hashes), hash_matches, "left_semi")
    return silver.join(broadcast(duplicate_hashes), hash_matches, "left_anti").union(
        dedupe_by_first_load(candidates)
    )


def distinct_event_ids(trips: DataFrame) -> DataFrame:
    """Return the distinct event IDs. Partial aggregation reduces duplicates before the shuffle."""
    return trips.select("event_id").distinct()


def new_events(
    valid_records: DataFrame, silver: DataFrame, newest_first: bool = False
) -> DataFrame:
    """Return the first record of each event not yet in Silver. Reads `valid_records` three times.

    All Silver date partitions are searched, because a replay can have a different timestamp.
    Silver's IDs are prefiltered so that only possible matches for the incoming load are shuffled.
    """
    existing_ids = distinct_event_ids(
        prefilter_by_keys(silver, valid_records, "event_id")
    )
    candidates = dedupe_across_batches(valid_records, newest_first)
    return candidates.join(existing_ids, "event_id", "left_anti").select(
        *candidates.columns
    )


def stored_versions(silver: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return one Silver row per event to compare with `incoming`, prefixing values `stored_`."""
    stored = dedupe_by_first_load(prefilter_by_keys(silver, incoming, "event_id"))
    prefixed_cols = [f"{name} AS stored_{name}" for name in (*TRIP_FACTS, "event_date")]
    return stored.selectExpr("event_id", *prefixed_cols)


def changed_fields() -> Column:
    """List the fact columns that differ from the stored version, using null-safe equality."""
    changes = [
        expr(f"IF({name} <=> stored_{name}, '', '{name}')") for name in TRIP_FACTS
    ]
    return array_remove(array(*changes), "")


def find_new_or_changed_events(incoming: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the incoming records that are new or differ from their stored version.

    `incoming` must have one record per event. `stored_event_date` and `stored_pickup_zone` locate
    the row being replaced and are null for new events.
    """
    return (
        incoming.join(stored_versions(silver, incoming), "event_id", "left")
        .filter(size(changed_fields()) > 0)
        .select(*TRIP_FIELDS, "stored_event_date", "stored_pickup_zone")
    )
