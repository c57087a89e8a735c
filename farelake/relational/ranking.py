"""Top-N selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

_PRE_RANK_BUCKETS = 256


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key according to `order_by`.

    Spark also applies the rank limit before the shuffle, so each task emits one row per key
    regardless of how many duplicates it read.
    """
    return _rank_and_limit(df, keys, order_by, 1, "_rank").drop("_rank")


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows for each of a few large keys, numbered from 1 in `rank_col`.

    Rows are pre-ranked within buckets of input partitions, so the task that ranks a key receives
    at most `n` rows per bucket instead of `n` per input partition.
    """
    bucketed_df = df.withColumn("_heat", spark_partition_id() % _PRE_RANK_BUCKETS)
    candidates = _rank_and_limit(
        bucketed_df, [*keys, "_heat"], order_by, n, rank_col
    ).drop("_heat", rank_col)
    return _rank_and_limit(candidates, keys, order_by, n, rank_col)


def _rank_and_limit(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)
