"""Cast provider columns to the types the library expects, regardless of their source type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from formbook.functions.parsing import nan_to_null, parse_decimal, parse_time


def text_column(col_name: str | None) -> Column:
    """Cast the column to string, or return nulls if no column is given."""
    return expr(f"cast({col_name or 'null'} as string)")


def number_column(df: DataFrame, col_name: str | None) -> Column:
    """Cast the column to double, returning null for NaN, unparseable strings, or if no column is given."""
    if col_name and isinstance(df.schema[col_name].dataType, NumericType):
        return nan_to_null(expr(f"cast({col_name} as double)"))
    return parse_decimal(text_column(col_name))


def time_column(
    df: DataFrame, col_name: str | None, time_format: str | None = None
) -> Column:
    """Cast the column to ``timestamp_ntz``, returning null for unparseable strings or if no column is given."""
    if col_name and isinstance(
        df.schema[col_name].dataType, DateType | TimestampType | TimestampNTZType
    ):
        return expr(f"cast({col_name} as timestamp_ntz)")
    return parse_time(text_column(col_name), time_format)
