"""Interval overlap counts without a pairwise join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, zeroifnull

from farelake.relational.ordered import (
    WindowAggregate,
    WindowFrame,
    window_aggregates_by_position,
)


def count_overlaps(
    intervals: DataFrame, other_intervals: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """For each `id_col` in `intervals`, count the overlapping `other_intervals` with equal keys.

    Both inputs have inclusive integer bounds `first` and `last`. An interval that ends before it
    starts has zero `overlaps`. The count is the number started by the interval's end minus the
    number ended before its start, so a single sweep-line pass handles all intervals.
    """
    probes = intervals.filter("first <= last").selectExpr(
        *keys, id_col, "stack(2, last, true, first - 1, false) AS (at, at_end)"
    )
    events = other_intervals.selectExpr(
        *keys, "stack(2, first, 1, 0, last, 0, 1) AS (at, begins, ends)"
    )
    # Events have a null ID and nulls sort first, so a probe counts events at its own position.
    timeline = window_aggregates_by_position(
        probes.unionByName(events, allowMissingColumns=True),
        keys,
        ["at", id_col, "at_end"],
        begun=WindowAggregate("sum", zeroifnull("begins"), WindowFrame.UP_TO_HERE),
        ended=WindowAggregate("sum", zeroifnull("ends"), WindowFrame.UP_TO_HERE),
    )
    signed_counts = timeline.filter(isnotnull(id_col)).selectExpr(
        id_col, "IF(at_end, begun, -ended) n"
    )
    empty_intervals = intervals.filter("first > last").selectExpr(id_col, "0L AS n")
    return (
        signed_counts.unionByName(empty_intervals)
        .groupBy(id_col)
        .agg(F.sum("n").alias("overlaps"))
    )
