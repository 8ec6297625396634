"""Infer a provider's timestamp format."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from formbook.functions.parsing import ISO_8601, parse_time
from formbook.operators.columns import text_column

log = logging.getLogger(__name__)

# Sentinel value that enables format inference.
AUTO_DETECT = "auto"

# Candidate formats in priority order: the default, ISO 8601, and common date patterns with an
# optional 24-hour time.
_DATE_FORMATS = (
    "M/d/yyyy",
    "d/M/yyyy",
    "yyyy/M/d",
    "d.M.yyyy",
    "yyyyMMdd",
    "MMM d, yyyy",
    "MMMM d, yyyy",
    "d MMM yyyy",
)
KNOWN_FORMATS = (
    None,
    ISO_8601,
    *(f"{date_format}[ H:mm[:ss]]" for date_format in _DATE_FORMATS),
)


def count_parsable_times(df: DataFrame, column: str | None) -> dict[str | None, int]:
    """Count the values in the full column that each known format can parse. Values are deduplicated before parsing."""
    value_counts = df.groupBy(text_column(column).alias("text")).count()
    matches = (
        when(parse_time(col("text"), fmt).isNotNull(), col("count"))
        for fmt in KNOWN_FORMATS
    )
    return dict(
        zip(
            KNOWN_FORMATS,
            value_counts.select(*(zeroifnull(F.sum(n)) for n in matches)).first(),
            strict=True,
        )
    )


def infer_time_format(df: DataFrame, column: str | None) -> str | None:
    """Return the format that parses the most values in the full column, so outliers and row order don't decide it.

    Month-first is assumed if no day is greater than 12.
    """
    counts = count_parsable_times(df, column)
    best = max(counts, key=counts.get)
    log.info(
        "reading %s in the format %s, which fits %d values",
        column,
        best or "yyyy-MM-dd[ HH:mm:ss]",
        counts[best],
    )
    return best
