"""Approximate analytics using mergeable sketches to avoid shuffling every trip."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from farelake.functions.instants import week_start
from farelake.functions.numbers import is_finite
from farelake.relational.joins import prefilter_by_keys
from farelake.schemas import LONG, struct_of

BLOOM_FILTER_SCHEMA = struct_of(word=LONG, bits=LONG, words=LONG)

MEASURES = ("fare_inr", "distance_km", "duration_min")
KEY_FIELDS = ("pickup_zone", "dropoff_zone", "driver_id", "batch_id")

# Four IDs per 64-bit word, with six bits each, give a false positive rate of about 1 in 250.
_IDS_PER_WORD = 4
_BITS_PER_ID = 6

# 2 ** 13 HyperLogLog registers give a standard error of about 1.2%.
_REGISTER_BITS = 13


def build_event_id_bloom_filter(silver: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of event IDs as a table of 64-bit words, at two bytes per ID.

    All bits for an ID fall in one word, so the build is a bitwise OR aggregation and the probe is
    an equi-join. No single node needs to hold the entire filter.
    """
    num_words = silver.count() // _IDS_PER_WORD + 1
    return (
        _with_bloom_word_and_mask(silver, num_words)
        .groupBy("word")
        .agg(bit_or("mask").alias("bits"), lit(num_words).cast("long").alias("words"))
    )


def probe_event_id_bloom_filter(
    events: DataFrame, bloom_filter: DataFrame
) -> DataFrame:
    """Add a `maybe_seen` membership flag, with no false negatives and rare false positives.

    `events` must have one row per ID and is scanned three times.
    """
    first_row = bloom_filter.first()
    probes = _with_bloom_word_and_mask(events, first_row.words if first_row else 1)
    candidate_words = prefilter_by_keys(bloom_filter, probes, "word")
    maybe_seen = expr("(bits & mask) <=> mask").alias("maybe_seen")
    return probes.join(candidate_words, "word", "left").select(
        *events.columns, maybe_seen
    )


def _with_bloom_word_and_mask(events: DataFrame, num_words: int) -> DataFrame:
    bit_exprs = [
        f"shiftleft(1L, int(shiftright(xxhash64(event_id, 1), {6 * index}) & 63))"
        for index in range(_BITS_PER_ID)
    ]
    word_expr = f"pmod(xxhash64(event_id), {num_words}L) AS word"
    return events.selectExpr("*", word_expr, f"{' | '.join(bit_exprs)} AS mask")


def estimate_active_drivers(silver: DataFrame) -> DataFrame:
    """Count trips and estimate distinct drivers per week and zone, per week, per zone and overall.

    HyperLogLog sketches are built once at the finest grain and merged for the other grouping sets.
    """
    # Hash IDs first so that empty strings are counted; the sketch would otherwise skip them.
    driver_hash = when(isnotnull("driver_id"), xxhash64("driver_id"))
    pre_aggregated = silver.groupBy(
        week_start("event_date").alias("week_start"), "pickup_zone"
    ).agg(
        count("*").alias("trips"),
        hll_sketch_agg(driver_hash, _REGISTER_BITS).alias("sketch"),
    )
    return pre_aggregated.cube("week_start", "pickup_zone").agg(
        F.sum("trips").alias("trip_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("drivers"),
    )


def estimate_zone_quantiles(silver: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Compute exact min and max and approximate p50, p90 and p99 per pickup zone and measure."""

    def summarize_measure(measure: str) -> Column:
        value = when(
            is_finite(col(measure).cast("double")), col(measure).cast("double")
        )
        quantiles = percentile_approx(value, [0.5, 0.9, 0.99], round(1 / rank_error))
        return struct(
            lit(measure).alias("measure"),
            count(value).alias("value_count"),
            F.min(value).alias("min_value"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ],
            F.max(value).alias("max_value"),
        )

    return (
        silver.groupBy("pickup_zone")
        .agg(array(*map(summarize_measure, MEASURES)).alias("summaries"))
        .select("pickup_zone", inline("summaries"))
        .filter("value_count > 0")
    )


def find_hot_keys(
    silver: DataFrame, fields: Sequence[str] = KEY_FIELDS, min_support: float = 0.01
) -> DataFrame:
    """Find values of `fields` that each occur in at least a `min_support` fraction of all trips.

    A frequent-items sketch returns at most `2 / min_support` candidates per field, with no false
    negatives. Only candidates are counted, which avoids shuffling the long tail of drivers and
    batches.
    """
    total_rows = silver.count()
    hashes = silver.select(*[xxhash64(field).alias(field) for field in fields])
    candidates = set().union(*hashes.freqItems(list(fields), min_support / 2).first())
    return (
        silver.unpivot([], list(fields), "field", "value")
        .filter(isnotnull("value") & xxhash64("value").isin(candidates))
        .groupBy("field", "value")
        .agg(
            count("*").alias("approx_rows"),
            lit(total_rows).cast("long").alias("total_rows"),
        )
        .filter(col("approx_rows") / total_rows >= min_support)
    )
