"""Running aggregates and exact quantiles over groups of any size.

A window processes each group in one task, which fails when one group holds a third of the data.
This module uses a fixed-size sample to detect large groups and range-partition them into slices of
similar size. Each slice gets its own window, and a table with one row per slice propagates partial
aggregates across slice boundaries. The sample only affects load balancing, never the result.

The input is read for the sample, for the result and, if a group is large, for the slice totals.
Materialize it if it is expensive to compute.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from itertools import groupby
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    expr,
    from_json,
    get,
    greatest,
    least,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from farelake.relational.joins import join_null_safe
from farelake.relational.skew import shuffle_partitions, sample_by_hash_bucket

_SLICE = "_slice"
_SLICES_PER_PARTITION = 4
_FEWEST_SLICES, _MOST_SLICES = 128, 8192
_SAMPLES_PER_SLICE = 8
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


class WindowFrame(Enum):
    """The rows of a group that an aggregate covers, relative to the current sort position."""

    HERE = auto()
    UP_TO_HERE = auto()
    FROM_HERE = auto()
    WHOLE_GROUP = auto()


@dataclass(frozen=True)
class WindowAggregate:
    """The sum, minimum or maximum of `value` over a window frame. Nulls are ignored."""

    function: Literal["sum", "min", "max"]
    value: Column
    span: WindowFrame

    def aggregate(self, name: str) -> Column:
        """Aggregate a column. Raw rows and partial aggregates give the same result."""
        return call_function(self.function, name)

    def over(
        self, name: str, keys: Sequence[str], order_by: Sequence[str], end_offset: int
    ) -> Column:
        """Aggregate over the frame. A running frame ends `end_offset` rows from the current row."""
        direction = desc if self.span is WindowFrame.FROM_HERE else asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        end = (
            Window.unboundedFollowing
            if self.span is WindowFrame.WHOLE_GROUP
            else end_offset
        )
        return self.aggregate(name).over(
            window.rowsBetween(Window.unboundedPreceding, end)
        )

    def carry_in(self, local: Column, cross_slice: Column) -> Column:
        """Merge a slice-local result with the aggregate computed across the group's slices."""
        if self.span is WindowFrame.WHOLE_GROUP:
            return coalesce(cross_slice, local)
        if self.function == "sum":
            return coalesce(local + cross_slice, local, cross_slice)
        return (
            least(local, cross_slice)
            if self.function == "min"
            else greatest(local, cross_slice)
        )


def with_window_aggregates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggs: WindowAggregate
) -> DataFrame:
    """Add a column for each window aggregate. Rows must be unique on `keys` and `order_by`.

    If `keys` is empty, the whole DataFrame is one group.
    """
    return _compute_window_aggregates(df, keys, order_by, aggs, combine_ties=False)


def window_aggregates_by_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggs: WindowAggregate
) -> DataFrame:
    """Return one row per distinct `keys` and `order_by`, with a column for each window aggregate.

    Tied rows are pre-aggregated before the shuffle, so any number of ties is supported.
    """
    return _compute_window_aggregates(df, keys, order_by, aggs, combine_ties=True)


def _compute_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggs: Mapping[str, WindowAggregate],
    combine_ties: bool,
) -> DataFrame:
    sliced_df, is_large = _with_slices(df, keys, order_by)
    sliced_df = sliced_df.withColumns({name: agg.value for name, agg in aggs.items()})
    slice_keys = [*keys, _SLICE]
    window_aggs = {
        name: agg for name, agg in aggs.items() if agg.span is not WindowFrame.HERE
    }

    positions = (
        _folded(sliced_df, [*slice_keys, *order_by], aggs)
        if combine_ties
        else sliced_df
    )
    local_df = positions.withColumns(
        {
            name: agg.over(name, slice_keys, order_by, 0)
            for name, agg in window_aggs.items()
        }
    )
    if is_large is None:
        return local_df.drop(_SLICE)

    cross_slice_cols, merged_cols = {}, {}
    for name, agg in window_aggs.items():
        cross_slice_cols[f"_carried_{name}"] = agg.over(name, keys, [_SLICE], -1)
        merged_cols[name] = agg.carry_in(col(name), col(f"_carried_{name}"))
    # One row per slice of a large group, so about `_MOST_SLICES` rows at most.
    slice_totals = _folded(sliced_df.filter(is_large), slice_keys, window_aggs)
    cross_slice_df = slice_totals.withColumns(cross_slice_cols).drop(*window_aggs)
    joined_df = join_null_safe(local_df, broadcast(cross_slice_df), slice_keys, "left")
    return joined_df.withColumns(merged_cols).drop(_SLICE, *cross_slice_cols)


def _folded(
    df: DataFrame, keys: Sequence[str], aggs: Mapping[str, WindowAggregate]
) -> DataFrame:
    agg_exprs = [agg.aggregate(name).alias(name) for name, agg in aggs.items()]
    return df.groupBy(*keys).agg(*agg_exprs)


def _with_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, Column | None]:
    """Return `df` with a slice ID column, and a predicate for large groups (None if there are none).

    A group is large if it would fill half a shuffle partition on its own.
    """
    num_partitions = shuffle_partitions(df)
    num_slices = min(
        max(num_partitions * _SLICES_PER_PARTITION, _FEWEST_SLICES), _MOST_SLICES
    )
    group_col = (xxhash64(*keys) if keys else lit(0)).alias("_group")
    sample_df = sample_by_hash_bucket(
        df.select(group_col, *order_by),
        xxhash64("_group", *order_by),
        num_slices * _SAMPLES_PER_SLICE,
    )
    # JSON round-trips boundaries of any type into the plan losslessly, and as a single literal.
    json_col = to_json(struct(*sample_df.columns), _JSON_OPTIONS)
    sample_rows = sample_df.select("_group", json_col).collect()

    min_samples = max(2 * _SAMPLES_PER_SLICE, len(sample_rows) / (2 * num_partitions))
    large_groups, boundaries = [], []
    for group_hash, group_rows in groupby(sample_rows, key=lambda row: row[0]):
        positions = [position for _, position in group_rows]
        if len(positions) >= min_samples:
            large_groups.append(group_hash)
            boundaries.extend(positions[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE])
    if not boundaries:
        return df.withColumn(_SLICE, lit(0)), None

    is_large = group_col.isin(large_groups)
    sliced_df = df.withColumn(_SLICE, when(is_large, 0))
    # Binary search over the boundaries. Each level of the search tree adds one bit to the slice ID.
    for bit in reversed(range(len(boundaries).bit_length())):
        level_json = lit(f"[{','.join(boundaries[2**bit - 1 :: 2 ** (bit + 1)])}]")
        boundary = get(
            from_json(level_json, ArrayType(sample_df.schema), _JSON_OPTIONS), _SLICE
        )
        slice_bit = when(boundary <= struct(group_col, *order_by), 1).otherwise(0)
        sliced_df = sliced_df.withColumn(_SLICE, 2 * col(_SLICE) + slice_bit)
    return sliced_df, is_large


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percentiles: Mapping[str, int],
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute exact nearest-rank percentiles of `column` for each key.

    Percentile p is the value at rank ceil(n * p / 100) among the n non-null values. `percentiles`
    and `sums` are keyed by output column name. The sums are computed in the same pass.
    """
    sums = sums or {}
    non_null_flag = col(column).isNotNull().cast("long")
    ranked_df = window_aggregates_by_position(
        df,
        keys,
        [column],
        _rank=WindowAggregate("sum", non_null_flag, WindowFrame.UP_TO_HERE),
        _size=WindowAggregate("sum", non_null_flag, WindowFrame.WHOLE_GROUP),
        **{
            name: WindowAggregate("sum", value, WindowFrame.HERE)
            for name, value in sums.items()
        },
    )
    return ranked_df.groupBy(*keys).agg(
        *[
            expr(
                f"min(`{column}`) FILTER (WHERE _rank * 100 >= _size * {percentile})"
            ).alias(name)
            for name, percentile in percentiles.items()
        ],
        *[F.sum(name).alias(name) for name in sums],
    )
