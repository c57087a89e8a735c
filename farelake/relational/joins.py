"""Joins that broadcast tables measured to be small enough, and salt hot keys otherwise."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from farelake.relational import bloom
from farelake.relational.skew import NUM_SALT_BUCKETS, build_hot_key_predicate, salt

BROADCAST_LIMIT_SETTING = "spark.farelake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024

# Hash table overhead: entry and header per row, slot and padding per value.
_ROW_BYTES = 32
_VALUE_BYTES = 16
_HASH_BYTES = _ROW_BYTES + _VALUE_BYTES
_PAGE_ROW_BYTES = 3 * _HASH_BYTES + bloom.PAGE_BYTES

# At this size per key, the Bloom filter's false positive rate is at most about one in a million.
_MAX_BLOOM_BYTES_PER_KEY = 8


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes, defaulting to 0 if broadcasts are disabled."""
    is_disabled = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    default = 0 if is_disabled else DEFAULT_BROADCAST_BYTES
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(default)))


def estimate_broadcast_bytes(df: DataFrame) -> int:
    """Estimate the size in bytes of a flat DataFrame as a broadcast hash table."""
    row_bytes = reduce(add, map(_value_bytes, df.schema), lit(_ROW_BYTES).cast("long"))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _value_bytes(field: StructField) -> Column | int:
    if isinstance(field.dataType, StringType | BinaryType):
        return expr(f"coalesce(octet_length(`{field.name}`), 0) + {_VALUE_BYTES}")
    if isinstance(field.dataType, AtomicType):
        return _VALUE_BYTES
    raise TypeError(f"Cannot measure the nested column {field.name}")


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns of `left_df`."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return left_df.join(right_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


class LookupJoiner:
    """Joins a possibly skewed `df` to lookup tables that have one row per key.

    If `table_bytes` is within the broadcast limit, the lookup table is broadcast and `df` is not
    shuffled. Otherwise hot keys are salted and their lookup rows are replicated to every salt
    bucket. The strategy is chosen once, so a loop can join many tables of the same size. Hot key
    detection scans `df`, or `like` if a cheaper DataFrame has the same hot keys.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        table_bytes: int,
        like: DataFrame | None = None,
    ):
        self._rows, self._keys = df, list(keys)
        self._broadcast = table_bytes <= broadcast_limit(df.sparkSession)
        sample_source = df if like is None else like
        self._is_hot = (
            None if self._broadcast else build_hot_key_predicate(sample_source, keys)
        )

    def join(self, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        """Perform a null-safe inner, left, left semi or left anti join with `lookup_df`."""
        if self._broadcast:
            return join_null_safe(self._rows, broadcast(lookup_df), self._keys, how)
        if self._is_hot is None:
            return join_null_safe(self._rows, lookup_df.hint("merge"), self._keys, how)
        salt_values = sequence(
            lit(0), when(self._is_hot, NUM_SALT_BUCKETS - 1).otherwise(0)
        )
        return join_null_safe(
            self._rows.withColumn("_salt", salt(self._rows, self._is_hot)),
            lookup_df.withColumn("_salt", explode(salt_values)).hint("merge"),
            [*self._keys, "_salt"],
            how,
        ).drop("_salt")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Estimate the size of `lookup_df` and join it using `LookupJoiner`.

    `lookup_df` is read twice, so materialize it if it is expensive to compute.
    """
    return LookupJoiner(df, keys, estimate_broadcast_bytes(lookup_df)).join(
        lookup_df, how
    )


def hashes_fit_broadcast(df: DataFrame) -> bool:
    """Check whether one hash per row can be broadcast. Hashes are fixed-width, so a count suffices."""
    return df.count() * _HASH_BYTES <= broadcast_limit(df.sparkSession)


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, num_keys: int | None = None
) -> DataFrame:
    """Prefilter `df` to the keys in `keys_df` without shuffling it.

    False positives are possible, so an exact join must follow. The keys are broadcast as hashes if
    those fit the limit, and otherwise as a Bloom filter sized to fit. If that leaves less than one
    byte per key, `df` is returned unfiltered. Pass `num_keys` to avoid counting `keys_df`.
    """
    num_keys = keys_df.count() if num_keys is None else num_keys
    limit = broadcast_limit(df.sparkSession)
    if num_keys * _HASH_BYTES <= limit:
        hashes = keys_df.select(xxhash64(key).alias("_wanted"))
        return df.join(broadcast(hashes), xxhash64(key) == col("_wanted"), "left_semi")
    num_pages = (
        min(num_keys * _MAX_BLOOM_BYTES_PER_KEY + _PAGE_ROW_BYTES, limit)
        // _PAGE_ROW_BYTES
    )
    if num_pages * bloom.PAGE_BYTES < num_keys:
        return df
    return bloom.apply_bloom_filter(df, keys_df, key, num_pages)
