"""Sums and means that are exact to the cent, regardless of row order.

Floating-point sums depend on row order, so a mean that falls on half a cent can round either way
between runs. Decimal sums are exact but slow. This module splits each value into digit groups that
are summed as integers, and uses decimals only to combine very large totals. NaN, infinity and
magnitudes of 10 ** 27 or more, whose totals do not fit in a decimal, are summed as doubles.
"""

from functools import reduce

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log, struct, when

_MILLIONTHS_PER_CENT = 10_000

# The integer fields of an exact total, mapped to their scale in millionths.
_PART_SCALES = {
    "millionths": 1,
    "ones": 10**6,
    "billions": 10**15,
    "quintillions": 10**24,
}

# Totals up to this limit fit in a long as millionths and in a double as cents.
_MOST_ONES = 10**12


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite."""
    return F.abs(value) < float("inf")


def safe_log(column: str) -> Column:
    """Return the natural logarithm of a positive, finite value, or null otherwise."""
    return when((col(column) > 0) & is_finite(column), log(column))


def exact_sum(column: str) -> Column:
    """Aggregate a column into an exact total struct for `rounded_sum` or `rounded_mean`.

    Inputs are rounded half up to six decimal places.
    """
    value = f"double(`{column}`)"
    # Rounding and splitting large values both use decimal arithmetic, which few values need.
    rounded = f"IF(rint({value} * 1e6) / 1e6 = {value}, {value}, round({value}, 6))"
    as_decimal = f"IF(abs({value}) >= 1e27, 0, CAST({value} AS DECIMAL(33, 6)))"
    is_small = f"abs({value}) < 1e9"
    millionths = f"bigint(rint(({rounded} - rint({value})) * 1e6))"

    def sum_large_values(part: str) -> str:
        return f"coalesce(sum({part}) FILTER (WHERE NOT {is_small}), 0)"

    return expr(f"""struct(
        sum(IF({is_small}, {millionths}, bigint({as_decimal} % 1 * {10**6}))) AS millionths,
        sum(IF({is_small}, bigint(rint({value})), bigint({as_decimal} % {10**9}))) AS ones,
        {sum_large_values(f"{as_decimal} div {10**9} % {10**9}")} AS billions,
        {sum_large_values(f"{as_decimal} div {10**18}")} AS quintillions,
        {sum_large_values(f"IF(abs({value}) < 1e27, 0, {value})")} AS beyond
    )""")


def exact_integer_sum(column: str) -> Column:
    """Compute `exact_sum` for a column of 32-bit integers, which need no splitting."""
    zero_fields = "0L AS billions, 0L AS quintillions, 0D AS beyond"
    return expr(f"struct(0L AS millionths, sum(`{column}`) AS ones, {zero_fields})")


def exact_sum_over(total: str, window: WindowSpec) -> Column:
    """Sum exact totals over a window frame, returning another exact total struct."""
    parts = (*_PART_SCALES, "beyond")
    return struct(
        *[F.sum(f"{total}.{part}").over(window).alias(part) for part in parts]
    )


def rounded_sum(total: str) -> Column:
    """Round an exact total half up to two decimal places."""
    return rounded_mean(total, count="1")


def rounded_mean(total: str, count: str) -> Column:
    """Divide an exact total by a row count and round half up to two decimal places."""
    fits_in_long = f"""
        {total}.billions = 0 AND {total}.quintillions = 0 AND {total}.beyond = 0
        AND {total}.ones BETWEEN -{_MOST_ONES} AND {_MOST_ONES}
        AND {total}.millionths BETWEEN -{_MOST_ONES * 10**6} AND {_MOST_ONES * 10**6}
    """
    return expr(
        f"IF({fits_in_long}, {_integer_mean_sql(total, count)}, {_general_mean_sql(total, count)})"
    )


def _integer_mean_sql(total: str, count: str) -> str:
    millionths = f"({total}.ones * {10**6}L + {total}.millionths)"
    half_divisor = f"{count} * {_MILLIONTHS_PER_CENT // 2}L"
    away_from_zero = f"({millionths} + IF({millionths} < 0, -1, 1) * {half_divisor})"
    return f"({away_from_zero} div ({count} * {_MILLIONTHS_PER_CENT}L)) / 100D"


def _general_mean_sql(total: str, count: str) -> str:
    terms = [
        f"try_multiply({total}.{part}, {scale}BD)"
        for part, scale in _PART_SCALES.items()
    ]
    millionths = reduce(lambda acc, term: f"try_add({acc}, {term})", terms)
    # Truncate to tenths of a cent first, because decimal division applies its own rounding.
    divisor = f"({count} * {_MILLIONTHS_PER_CENT // 10}L)"
    truncated = f"({millionths} - {millionths} % {divisor})"
    exact_mean = f"round(CAST({truncated} * 0.000001BD AS DECIMAL(38, 6)) / {count}, 2)"
    approx_sum = " + ".join(
        f"{total}.{part} * {scale / 10**6:e}" for part, scale in _PART_SCALES.items()
    )
    approx_mean = f"({total}.beyond + {approx_sum}) / {count}"
    return (
        f"coalesce(IF({total}.beyond = 0, double({exact_mean}), NULL), {approx_mean})"
    )
