"""Date arithmetic on timestamps without time zone, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, date_add, extract, lit, make_date


def week_calendar(season: Column, week: Column) -> Column:
    """Return a fallback for a missing date: 1 January of the season plus seven days per week."""
    year_start = make_date(season, lit(1), lit(1))
    return date_add(year_start, coalesce(week, lit(0)) * 7).cast("timestamp_ntz")


def whole_days_between(start: Column, end: Column) -> Column:
    """Count the full 24-hour periods between two timestamps. For example, 6 days and 17 hours returns 6."""
    return extract(lit("DAY"), end - start)
