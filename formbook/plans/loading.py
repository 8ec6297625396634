"""Plans for ingesting provider tables: type casting, storage and data quality checks."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from formbook.operators import quality
from formbook.operators.columns import number_column, text_column
from formbook.operators.keys import lookup_join
from formbook.operators.lines import (
    summarize_line_versions,
    normalize_lines,
    cast_line_keys,
)
from formbook.operators.schedule import (
    deduplicate_games,
    filter_seasons,
    normalize_games,
)
from formbook.operators.schedule_files import (
    ACCEPTED_SCHEMA,
    GAME_COLUMNS,
    REJECTED_SCHEMA,
    parse_schedule_files,
    normalize_files,
)
from formbook.operators.teams import count_team_versions, normalize_teams
from formbook.schema import (
    FEED_ID_AND_TIME_COLUMNS,
    LINE_KEYS,
    SPREAD_COLUMN_ALIASES,
    find_first_column,
    require_columns,
)
from formbook.settings import FIRST_SEASON, LAST_SEASON, TEAM_TABLES, season_range
from formbook.sources.inputs import Inputs
from formbook.sources.tables import AppendTable, SeasonTable, store
from formbook.workspace import materialize, resolve_output_folder


def scan_games(
    spark: SparkSession,
    data_dir: str,
    *,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Read normalized schedule rows for a season range, without deduplicating or storing them."""
    return filter_seasons(
        Inputs(spark, data_dir).games, season_range(first_season, last_season)
    )


def scan_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Read normalized betting lines for a season range, without deduplicating or storing them."""
    return filter_seasons(
        Inputs(spark, data_dir).lines, season_range(first_season, last_season)
    )


def scan_teams_fallback(
    spark: SparkSession, data_dir: str, *, sources: Sequence[str] = TEAM_TABLES
) -> DataFrame:
    """Read normalized rows from the first usable team source, including duplicates."""
    return normalize_teams(Inputs(spark, data_dir).raw_teams(sources))


def harmonize_schema(
    spark: SparkSession, data_dir: str, *, source: str = "team_directory"
) -> DataFrame:
    """Normalize one team source to the canonical five-column team schema."""
    return normalize_teams(Inputs(spark, data_dir).raw(source))


def distinct_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate teams on all five columns and count the source rows for each distinct row."""
    return count_team_versions(Inputs(spark, data_dir).teams)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the betting lines' spread and total columns to numbers, with null for invalid values."""
    raw_lines = Inputs(spark, data_dir).raw("betting_lines")
    numeric_columns = [
        name
        for name in (*SPREAD_COLUMN_ALIASES, "total_line")
        if name in raw_lines.columns
    ]
    return raw_lines.withColumns(
        {name: number_column(raw_lines, name) for name in numeric_columns}
    )


def load_schedules(
    spark: SparkSession,
    data_dir: str,
    *,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
    output_dir: str | None = None,
) -> DataFrame:
    """Normalize, deduplicate and store the schedule, with one row per game.

    The table is partitioned by season, so each season can be read or reloaded independently.
    """
    seasons = season_range(first_season, last_season)
    raw_games = require_columns(
        Inputs(spark, data_dir).raw("games"), ["game_type"], "the schedule"
    )
    extra_columns = {
        name: text_column(find_first_column(raw_games, [name]))
        for name in ("stadium", "notes")
    }
    games = deduplicate_games(
        filter_seasons(
            normalize_games(
                raw_games.withColumns(extra_columns), keep=list(extra_columns)
            ),
            seasons,
        )
    )
    table = SeasonTable(
        resolve_output_folder(spark, output_dir) / "schedules", games.schema
    )
    table.replace(games, seasons)
    return table.read(seasons)


def load_betting_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
    output_dir: str | None = None,
) -> DataFrame:
    """Store one betting line per game whose source rows agree, and quarantine conflicting rows.

    Conflicting lines would otherwise cause join fan-out. Returns one row per input game, with counts of its
    source rows and distinct lines.
    """
    seasons = season_range(first_season, last_season)
    output = resolve_output_folder(spark, output_dir)
    raw_lines = require_columns(
        Inputs(spark, data_dir).raw("betting_lines"),
        LINE_KEYS,
        "the table of betting lines",
    )
    raw_lines = filter_seasons(cast_line_keys(raw_lines), seasons)
    line_summary = materialize(summarize_line_versions(normalize_lines(raw_lines)))
    valid_lines = line_summary.filter("versions = 1").drop("source_rows", "versions")
    conflicting_lines = lookup_join(
        raw_lines, line_summary.filter("versions > 1"), LINE_KEYS, "left_semi"
    )
    SeasonTable(output / "betting_lines", valid_lines.schema).replace(
        valid_lines, seasons
    )
    SeasonTable(output / "betting_lines_quarantine", conflicting_lines.schema).replace(
        conflicting_lines, seasons
    )
    return line_summary


def load_team_info(
    spark: SparkSession, data_dir: str, *, sources: Sequence[str] = TEAM_TABLES
) -> DataFrame:
    """Return distinct team rows from the first readable, non-empty source.

    Each source is a table name in ``data_dir`` or a path. If none is usable, the result is empty, so an
    outage disables the geography features without failing the run.
    """
    return scan_teams_fallback(spark, data_dir, sources=sources).distinct()


def ingest_schedule_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Append games from new CSV schedules to a season-partitioned table, and quarantine invalid rows.

    Returns every row ingested so far with its status. Reruns are idempotent: loaded files are skipped.
    """
    output = resolve_output_folder(spark, output_dir)
    files = normalize_files(Inputs(spark, data_dir).raw("schedule_files"))
    games_table = AppendTable(
        output / "schedule_files", ACCEPTED_SCHEMA, partition_by="season"
    )
    quarantine_table = AppendTable(
        output / "schedule_files_quarantine", REJECTED_SCHEMA
    )

    parsed_rows = materialize(
        parse_schedule_files(_filter_new_files(files, games_table))
    )
    # Write the games last, so a file counts as loaded only after its invalid rows are quarantined.
    rejected_rows = parsed_rows.filter("status != 'ok'").withColumnRenamed(
        "status", "reason"
    )
    quarantine_table.append(_filter_new_files(rejected_rows, quarantine_table))
    games_table.append(parsed_rows.filter("status = 'ok'"))

    valid_rows = games_table.read().selectExpr(
        "file_id", "line_no", "'ok' as status", *GAME_COLUMNS
    )
    quarantined_rows = quarantine_table.read().selectExpr(
        "file_id", "line_no", "reason as status"
    )
    return valid_rows.unionByName(quarantined_rows, allowMissingColumns=True)


def _filter_new_files(df: DataFrame, target_table: AppendTable) -> DataFrame:
    return lookup_join(
        df, target_table.read().select("file_id").distinct(), ["file_id"], "left_anti"
    )


def input_quality_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run ten data quality checks on schedules, lines and teams, and store the failing keys.

    Features silently default to 0 on invalid input; the violation count per check shows how often that happens.
    """
    inputs = Inputs(spark, data_dir)
    violations = quality.input_faults(inputs.games, inputs.lines, inputs.teams)
    return quality.count_violations(
        store(violations, resolve_output_folder(spark, output_dir) / "input_faults")
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lateness and duplicate deliveries by feed and month to monitor data freshness."""
    inputs = Inputs(spark, data_dir)
    reports = (
        quality.summarize_feed_lateness(inputs.raw(name), name)
        for name in FEED_ID_AND_TIME_COLUMNS
    )
    return reduce(DataFrame.unionByName, reports)
