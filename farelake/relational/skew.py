"""Hot key detection and salting for skewed data."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, IntegralType, StringType, TimestampType

NUM_SALT_BUCKETS = 1024

_SAMPLES_PER_PARTITION = 32
_MAX_SAMPLES = 65_536
_MIN_HOT_KEY_HITS = 16


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of `df`."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sample_by_hash_bucket(df: DataFrame, row_hash: Column, size: int) -> DataFrame:
    """Return a sorted sample of at most `size` rows, in one pass and without a row count.

    Rows are assigned to `size` buckets by `row_hash`, and each bucket keeps its lowest-hash row.
    """
    agg_exprs = [min_by(name, "_lot").alias(name) for name in df.columns]
    buckets = df.withColumn("_lot", row_hash).groupBy(pmod("_lot", lit(size)))
    return buckets.agg(*agg_exprs).select(*df.columns).orderBy(*df.columns).limit(size)


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Build a predicate that matches hot keys, or return None if there are none.

    A key is hot if it would fill half a shuffle partition on its own, as estimated from a sample
    of key hashes. The sample only affects load balancing, never the result.
    """
    key_hash = xxhash64(*keys)
    row_hash = xxhash64(monotonically_increasing_id())
    sample_size = min(shuffle_partitions(df) * _SAMPLES_PER_PARTITION, _MAX_SAMPLES)
    sample_df = sample_by_hash_bucket(
        df.select(key_hash.alias("hash")), row_hash, sample_size
    )
    hash_counts = Counter(row.hash for row in sample_df.collect())
    hot_hashes = [
        value for value, count in hash_counts.items() if count >= _MIN_HOT_KEY_HITS
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def salt(df: DataFrame, is_hot: Column) -> Column:
    """Return a salt below `NUM_SALT_BUCKETS` for rows with a hot key, and 0 for other rows.

    The hash includes the input partition ID to spread exact duplicates. It excludes floating-point
    columns, because a retried task must assign the same salts and a sum may differ in its last bit.
    """
    stable_types = StringType | IntegralType | DateType | TimestampType
    columns = [
        field.name for field in df.schema if isinstance(field.dataType, stable_types)
    ]
    salt_bucket = pmod(xxhash64(spark_partition_id(), *columns), lit(NUM_SALT_BUCKETS))
    return when(is_hot, salt_bucket.cast("int")).otherwise(0)
