"""Parse schedule files from league offices. Each input row holds one CSV file with its own header."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, split

from formbook.functions.parsing import (
    csv_fields,
    parse_decimal,
    parse_integer,
    parse_time,
)
from formbook.schema import TIME_COLUMN_ALIASES, require_columns

# Output column -> parser; None leaves the value as a string.
_COLUMN_PARSERS = {
    "game_id": None,
    "season": parse_integer,
    "week": parse_integer,
    "game_type": None,
    "game_time": parse_time,
    "home_team": None,
    "away_team": None,
    "home_score": parse_decimal,
    "away_score": parse_decimal,
}
GAME_COLUMNS = tuple(_COLUMN_PARSERS)

ACCEPTED_SCHEMA = (
    "file_id bigint, line_no int, game_id string, season int, week int, game_type string, game_time timestamp_ntz, "
    "home_team string, away_team string, home_score double, away_score double"
)
REJECTED_SCHEMA = "file_id bigint, line_no int, raw_text string, reason string"

_STATUS_EXPR = """case
    when not well_formed then 'malformed'
    when game_id is null or season is null or home_team is null or away_team is null then 'no_key'
    else 'ok'
end"""


def normalize_files(raw_files: DataFrame) -> DataFrame:
    """Select each file's id, cast to bigint, and its CSV text."""
    require_columns(raw_files, ("file_id", "csv_text"), "the table of schedule files")
    return raw_files.selectExpr("cast(file_id as bigint) as file_id", "csv_text")


def parse_schedule_files(files: DataFrame) -> DataFrame:
    """Parse files into one row per non-empty data line, with a ``status`` of ok, malformed or no_key.

    Valid lines populate the typed game columns; rejected lines keep their ``raw_text`` instead.
    """
    # Parse the header once per file, and pass only its width and the required field positions to each line.
    files_with_positions = (
        files.select("file_id", split("csv_text", r"\r?\n").alias("lines"))
        .withColumn("header", csv_fields(expr("lines[0]")))
        .selectExpr(
            "file_id",
            "lines",
            "array_size(header) as width",
            *map(_header_position_expr, GAME_COLUMNS),
        )
    )
    # Parsing costs far more than a shuffle, so repartition first to spread a large file's lines across all tasks.
    data_lines = (
        files_with_positions.selectExpr(
            "* except (lines)", "posexplode_outer(lines) as (index, raw_text)"
        )
        .filter("index > 0 and raw_text != ''")
        .repartition("file_id", "index")
        .withColumn("fields", csv_fields(col("raw_text")))
    )
    raw_fields = {
        name: expr(f"try_element_at(fields, {name}_at)") for name in GAME_COLUMNS
    }
    return (
        data_lines.withColumns(
            {
                name: parser(raw_fields[name]) if parser else raw_fields[name]
                for name, parser in _COLUMN_PARSERS.items()
            }
        )
        .selectExpr("*", "coalesce(array_size(fields) = width, false) as well_formed")
        .selectExpr("*", f"{_STATUS_EXPR} as status")
        .selectExpr(
            "file_id",
            "index + 1 as line_no",
            "status",
            *(f"if(status = 'ok', {name}, null) as {name}" for name in GAME_COLUMNS),
            "if(status = 'ok', null, raw_text) as raw_text",
        )
    )


def _header_position_expr(column: str) -> str:
    aliases = TIME_COLUMN_ALIASES if column == "game_time" else [column]
    position_exprs = ", ".join(
        f"nullif(array_position(header, '{name}'), 0)" for name in aliases
    )
    return f"int(coalesce({position_exprs})) as {column}_at"
