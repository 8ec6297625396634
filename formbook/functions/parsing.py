"""Strict parsers for text from data providers. Malformed values become null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    make_dt_interval,
    nanvl,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    substr,
    to_timestamp_ntz,
    transform,
    trim,
    try_to_timestamp,
    when,
)

ISO_8601 = "iso"

_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
_ISO_TIMESTAMP_PATTERN = r"^(\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?)(?:Z|([+-])(\d\d):?(\d\d)?)?\z"
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = (
    r"(?U)^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"
)
_CSV_FIELD_PATTERN = r'\G((?:[^,"]++|"[^"]*+")*+),'


def parse_time(text: Column, time_format: str | None = None) -> Column:
    """Parse ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` as a timestamp without time zone.

    For other formats, set ``time_format`` to a Spark datetime pattern or to ``iso`` for ISO 8601. ISO
    timestamps with an offset are converted to UTC. The result is independent of the session time zone.
    """
    if time_format == ISO_8601:
        local_ts, sign, hours, minutes = (
            regexp_extract(text, _ISO_TIMESTAMP_PATTERN, group) for group in range(1, 5)
        )
        offset_parts = (
            concat(sign, lit("0"), digits).cast("int") for digits in (hours, minutes)
        )
        return local_ts.try_cast("timestamp_ntz") - make_dt_interval(
            lit(0), *offset_parts
        )
    if time_format:
        pattern = lit(time_format)
        return when(
            try_to_timestamp(text, pattern).isNotNull(), to_timestamp_ntz(text, pattern)
        )
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite double with optional sign, decimal point and exponent, ignoring surrounding whitespace."""
    number = regexp_extract(text, _DECIMAL_PATTERN, 1).try_cast("double")
    return when(F.abs(number) < float("inf"), number)


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null. Providers use NaN for missing values, but Spark orders it above all other numbers."""
    return nanvl(number, lit(None))


def csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted, trimmed fields. Empty fields become null.

    Returns null if the line has an unclosed quote. ``from_csv`` is unsuitable here because it needs
    the number of fields in advance and silently accepts unclosed quotes.
    """

    def clean_field(raw: Column) -> Column:
        field = trim(raw)
        unquoted = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        value = when(field.like('"%"'), trim(unquoted)).otherwise(field)
        return when(value != "", value)

    fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1)
    return when(regexp_count(line, lit('"')) % 2 == 0, transform(fields, clean_field))
