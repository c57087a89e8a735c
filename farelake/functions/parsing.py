"""Strict parsers for raw text. Invalid input yields null instead of raising an error."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    left,
    lit,
    md5,
    octet_length,
    regexp_count,
    regexp_replace,
    repeat,
    size,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from farelake.schemas import DOUBLE, INT, STRING, TIMESTAMP, struct_of

_BYTE_ORDER_MARK = "\ufeff"
_BLANK_LINE_PATTERN = rf"\A{_BYTE_ORDER_MARK}?[ \t\r]*+\z"

# Accepted number formats.
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_NON_FINITE_PATTERN = r"NaN|[+-]?Infinity"
_NUMBER_PATTERN = rf"\A *+(?:{_DECIMAL_PATTERN}|{_NON_FINITE_PATTERN}) *+\z"

# Number of significant digits that a double always preserves.
_SAFE_DIGITS = 15

# The JSON parser rejects numbers with more characters than this.
_MAX_NUMBER_LENGTH = 1000

# Captures the text from the previous match to the next unquoted JSON number, then the number.
_BARE_NUMBER = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d+NI-]++)*+)'
    rf"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|{_NON_FINITE_PATTERN})(?=\s*+[,\]}}])"
)

# Accepted ISO-8601 formats: a date in year 1 or later, an optional time and an optional offset.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_UTC_OFFSET_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"
_FULL_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}[T ]\d\d:\d\d:\d\d(?:\.\d++)?(?:{_UTC_OFFSET_PATTERN})\z"
)
_LENIENT_TIMESTAMP_PATTERN = rf"\A({_DATE_PATTERN})(?:[T ](\d\d)(?::(\d\d)(?::(\d\d)(?:[.,](\d++))?)?)?)?({_UTC_OFFSET_PATTERN})?\z"


def is_blank(line: Column) -> Column:
    """Check whether a line contains only spaces, tabs and carriage returns."""
    return ~line.startswith("{") & line.rlike(_BLANK_LINE_PATTERN)


def with_json_object(
    df: DataFrame, name: str, line: Column, schema: StructType | MapType
) -> DataFrame:
    """Parse `line` into column `name`, which is null unless the line is exactly one JSON object."""
    return _with_single_json_value(df, name, line, _parse_as_json_array(line, schema))


def with_json_string_fields(
    df: DataFrame, name: str, line: Column, field_types: Mapping[str, DataType]
) -> DataFrame:
    """Like `with_json_object`, but read each key in `field_types` as a string, preserving numbers.

    The JSON parser converts unquoted numbers to doubles and rejects very long ones. The few lines
    that may be affected are reparsed with their numbers quoted and prefixed with a marker.
    The marker is the line's own digest, so it cannot occur in the line.
    """
    schema = struct_of(**dict.fromkeys(field_types, STRING))

    def parse_with_quoted_numbers(marker: Column) -> Column:
        replacement = concat(lit('$1"'), marker, lit('$2"'))
        marker_pattern = concat(lit('"'), marker, lit('([^"]*+)"|'), marker)
        return transform(
            _parse_as_json_array(
                regexp_replace(line, lit(_BARE_NUMBER), replacement), schema
            ),
            lambda record: struct(
                *[
                    regexp_replace(record[key], marker_pattern, lit("$1")).alias(key)
                    for key in field_types
                ]
            ),
        )

    first_record = get(name, 0)
    precision_checks = [
        _may_have_lost_precision(first_record[key], data_type)
        for key, data_type in field_types.items()
    ]
    needs_reparse = reduce(
        or_,
        precision_checks,
        first_record.isNull() & (octet_length(line) > _MAX_NUMBER_LENGTH),
    )
    values = when(
        needs_reparse, transform(array(md5(line)), parse_with_quoted_numbers)[0]
    ).otherwise(col(name))
    return _with_single_json_value(
        df.withColumn(name, _parse_as_json_array(line, schema)), name, line, values
    )


def _parse_as_json_array(line: Column, schema: StructType | MapType) -> Column:
    """Parse a line wrapped in an array, since `from_json` ignores text after the first value."""
    text = when(line.startswith(_BYTE_ORDER_MARK), substr(line, lit(2))).otherwise(line)
    json_array = concat(
        lit("["), text, repeat(lit(",null"), _build_null_padding(line)), lit("]")
    )
    return from_json(json_array, ArrayType(schema), {"allowSingleQuotes": "false"})


def _build_null_padding(line: Column) -> Column:
    """Return the number of nulls to append to the wrapping array.

    A `]` could close the array early. Detecting that takes more nulls than the line has commas.
    """
    return when(line.contains("]"), regexp_count(line, lit(",")) + 1).otherwise(0)


def _with_single_json_value(
    df: DataFrame, name: str, line: Column, values: Column
) -> DataFrame:
    single_value = when(size(name) == _build_null_padding(line) + 1, get(name, 0))
    return df.withColumn(name, values).withColumn(name, single_value)


def _may_have_lost_precision(text: Column, data_type: DataType) -> Column:
    """Check whether conversion to a double may have changed the value of `text` as `data_type`."""
    if data_type == STRING:
        is_fractional = text.contains(".") & text.rlike(r"\A-?\d++\.")
        return is_fractional | (text == "0") | left(text, lit(1)).isin('"', "[", "{")
    # The parser returns NaN and infinity wrapped in quotes.
    return text.contains(".") if data_type == INT else text.startswith('"')


def to_double(text: Column) -> Column:
    """Parse a decimal number, NaN or Infinity, ignoring leading and trailing spaces."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def to_int(text: Column) -> Column:
    """Parse a number and truncate toward zero. Return null if non-finite or outside int32 range."""
    # A double would round 4.99999999999999999 up, so zero out the digits beyond its precision.
    safe_prefix_pattern = rf"\A[ +0.-]*+(?:\d\.?){{0,{_SAFE_DIGITS}}}+"
    truncated = regexp_replace(text, rf"({safe_prefix_pattern}|(?!\A)\G\.?)\d", r"$1\0")
    safe_text = when(octet_length(text) <= _SAFE_DIGITS, text).otherwise(truncated)
    return when(
        text.rlike(_NUMBER_PATTERN), safe_text.try_cast("double").try_cast("int")
    )


def to_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 date with an optional time and offset, defaulting to midnight and UTC."""
    # Use few expressions so the generated code for a record is small enough for the JVM to compile.
    expanded = regexp_replace(text, _LENIENT_TIMESTAMP_PATTERN, r"$1T$2:$3:$4.$5\0$6")
    with_time = regexp_replace(expanded, r"(?<=[T:])(?=[:.])", "00")
    with_offset = regexp_replace(with_time, r"\.\d++\z", "$0Z")
    normalized = when(text.rlike(_FULL_TIMESTAMP_PATTERN), text).when(
        text.rlike(_LENIENT_TIMESTAMP_PATTERN), with_offset
    )
    return normalized.try_cast("timestamp")


def cast_string(text: Column, data_type: DataType) -> Column:
    """Cast a string column to one of the supported trip field types."""
    if data_type == STRING:
        return text
    return {DOUBLE: to_double, INT: to_int, TIMESTAMP: to_timestamp}[data_type](text)
