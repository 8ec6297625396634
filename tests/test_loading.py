import csv
import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from formbook.operators.features import conform_features
from formbook.operators.lines import normalize_lines
from formbook.plans import loading
from formbook.plans.sql import load_statement
from formbook.schema import TEAM_COLUMN_ALIASES, TIME_COLUMN_ALIASES, SchemaError
from formbook.settings import TRAINING_SEASONS
from formbook.sources import inputs
from formbook.sources.tables import AppendTable, SeasonTable, SnapshotTable
from formbook.workspace import create_literal_df
from tests.made_up import create_arrow_table, make_game, write_tables

HEADER = (
    "game_id,season,week,home_team,away_team,home_score,away_score,start_time,gameday"
)

# Synthetic CSV files with intentionally malformed content.
FILES = [
    (
        1,
        f'{HEADER}\r\ng1,2023,1," A, ""B"" ",C,7,NA,2001-01-01,2023-09-10 13:00:00\r\n\r\n'
        f"{HEADER}\r\ng2,2023,wk3,A,B,,1e1,,",
    ),
    (
        2,
        f'{HEADER}\ng3,2023,1,"A,B,1,2,,\ng4,2023\n \n,2023,1,A,B,1,2,,\ng5,2023,1,A,B,1,2,,,\n',
    ),
    (3, "away_team,home_team,season,game_id\nB,A,2024,g6\nB,A,2024,g6\n"),
    (4, HEADER),
    (5, ""),
    (6, None),
    (7, 'game_id,"season\ng7,2023'),
]


def reference_csv_rows(file_id, text):
    """Yield the expected rows for one file, parsed with Python's csv module."""

    def parse_fields(line):
        return (
            None
            if line.count('"') % 2
            else [value.strip(" ") or None for value in next(csv.reader([line]))]
        )

    def try_cast(pattern, convert, value):
        try:
            return convert(value) if re.fullmatch(pattern, value or "") else None
        except ValueError:
            return None

    header_line, *lines = re.split(r"\r?\n", text or "")
    header = parse_fields(header_line)
    for line_no, line in enumerate(lines, 2):
        if not line:
            continue
        values = parse_fields(line)
        if header is None or values is None or len(values) != len(header):
            yield (file_id, line_no, "malformed", *[None] * 9)
            continue
        row = dict(zip(header, values, strict=True))
        season, week = (
            try_cast(r"[+-]?\d+", int, row.get(name)) for name in ("season", "week")
        )
        teams = row.get("home_team"), row.get("away_team")
        if None in (row.get("game_id"), season, *teams):
            yield (file_id, line_no, "no_key", *[None] * 9)
            continue
        time_text = next(
            (row[name] for name in TIME_COLUMN_ALIASES if name in row), None
        )
        time = try_cast(
            r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", datetime.fromisoformat, time_text
        )
        scores = (
            try_cast(r"[\d.eE+-]+", float, row.get(name))
            for name in ("home_score", "away_score")
        )
        yield (
            file_id,
            line_no,
            "ok",
            row["game_id"],
            season,
            week,
            row.get("game_type"),
            time,
            *teams,
            *scores,
        )


def test_schedule_file_parsing_matches_python_csv_reader(spark, medium_dir):
    files = pq.read_table(f"{medium_dir}/schedule_files.parquet").to_pylist()
    expected = [
        line
        for file in files
        for line in reference_csv_rows(file["file_id"], file["csv_text"])
    ]
    assert sorted(loading.ingest_schedule_files(spark, medium_dir).collect()) == sorted(
        expected
    )


def test_ingestion_quarantines_invalid_lines_and_is_idempotent(spark, tmp_path, folder):
    for run, files in enumerate([FILES[:2], FILES, FILES]):
        data_dir = write_tables(tmp_path / f"run{run}", schedule_files=files)
        rows = loading.ingest_schedule_files(
            spark, data_dir, output_dir=folder.path
        ).collect()
        assert sorted(rows) == [
            row for file in files for row in reference_csv_rows(*file)
        ]
    assert min(rows).home_team == 'A, "B"'
    quarantine_df = AppendTable(folder / "schedule_files_quarantine").read()
    assert quarantine_df.filter("file_id = 2 and line_no = 3").select(
        "raw_text", "reason"
    ).collect() == [("g4,2023", "malformed")]


def test_ingests_all_rows_of_large_file(spark, tmp_path):
    text = "\n".join(
        [
            "game_id,season,home_team,away_team",
            *(f"g{i},2023,A,B" for i in range(100_000)),
        ]
    )
    ingested_df = loading.ingest_schedule_files(
        spark, write_tables(tmp_path, schedule_files=[(1, text)])
    )
    assert ingested_df.filter("game_id = concat('g', line_no - 2)").count() == 100_000


def test_reload_overwrites_only_requested_season(spark, tmp_path, folder):
    old_dir = write_tables(
        tmp_path / "a",
        games=[
            make_game(f"old{year}", year, 1, None, "A", "B") for year in (2020, 2021)
        ],
    )
    new_dir = write_tables(
        tmp_path / "b",
        games=[
            make_game(f"new{year}", year, 1, None, "A", "B") for year in (2020, 2021)
        ],
    )
    loading.load_schedules(spark, old_dir, output_dir=folder.path)
    loading.load_schedules(
        spark, new_dir, first_season=2021, last_season=2021, output_dir=folder.path
    )
    assert {
        row.game_id for row in SeasonTable(folder / "schedules").read().collect()
    } == {"old2020", "new2021"}


def test_rejects_schedule_without_game_type_column(spark, tmp_path):
    pq.write_table(
        create_arrow_table("games", []).drop_columns("game_type"),
        tmp_path / "games.parquet",
    )
    with pytest.raises(SchemaError, match="game_type"):
        loading.load_schedules(spark, str(tmp_path))


def test_conflicting_betting_lines_are_quarantined_unchanged(spark, tmp_path, folder):
    consistent = [("g1", 2020, 1, 3, 40, "A"), ("g1", 2020, 2, 3, 41, "A")]
    conflicting = [
        ("g2", 2020, 1, 3, 40, "A"),
        ("g2", 2020, 1, 3, 40, "A"),
        ("g2", 2020, 1, 3, 40, "a"),
    ]
    loading.load_betting_lines(
        spark,
        write_tables(tmp_path, betting_lines=consistent + conflicting),
        output_dir=folder.path,
    )
    valid_df = SeasonTable(folder / "betting_lines").read()
    assert valid_df.select("game_id", "season", "spread_line").collect() == [
        ("g1", 2020, 3)
    ]
    quarantine_df = SeasonTable(folder / "betting_lines_quarantine").read()
    assert (
        sorted(
            quarantine_df.select(
                *create_arrow_table("betting_lines", []).column_names
            ).collect()
        )
        == conflicting
    )


def test_normalize_lines_casts_game_id_to_string_and_uses_first_spread_alias(spark):
    raw_df = create_literal_df(
        spark,
        [(17, 2020, 3.0, None)],
        "game_id long, season int, spread_open double, spread double",
    )
    assert normalize_lines(raw_df).collect() == [("17", 2020, None)]


def test_skips_missing_corrupt_and_empty_team_sources(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, team_directory=[(None, "town", "X", " 1.5 ", "n/a")]
    )
    (tmp_path / "broken.parquet").write_text("made up: this is not Parquet")
    unusable_sources = ["missing", "broken", "teams"]
    teams_df = loading.load_team_info(
        spark, data_dir, sources=[*unusable_sources, "team_directory"]
    )
    assert teams_df.collect() == [(None, "X", None, 1.5, None)]
    empty_df = loading.load_team_info(spark, data_dir, sources=unusable_sources)
    assert (empty_df.count(), empty_df.columns, empty_df.dtypes) == (
        0,
        list(TEAM_COLUMN_ALIASES),
        teams_df.dtypes,
    )


def test_executor_failure_is_not_treated_as_corrupt_source(
    spark, sample_dir, monkeypatch
):
    failing_df = spark.range(1).filter(
        "raise_error('made-up loss of an executor') is null"
    )
    monkeypatch.setattr(inputs, "read_table", lambda *_: failing_df)
    with pytest.raises(Exception, match="loss of an executor"):
        loading.load_team_info(spark, sample_dir)


def test_rejects_feed_with_missing_column(spark, tmp_path):
    pq.write_table(
        create_arrow_table("line_quotes", []).drop_columns("spread"),
        tmp_path / "line_quotes.parquet",
    )
    with pytest.raises(SchemaError, match="spread"):
        inputs.Inputs(spark, str(tmp_path)).raw("line_quotes")


def test_quality_report_stores_keys_that_fail_checks(spark, tmp_path, folder):
    data_dir = write_tables(
        tmp_path,
        games=[make_game("g1", 2020, 1, "2020-09-01", "A", "B", 3)] * 3,
        betting_lines=[("g1", 2021, 1, 1, 40, "A")],
        teams=[
            ("A", "", "X", "n", 0, 0),
            ("A", "", "Y", "n", 0, 0),
            ("B", "", "X", "n", 0, 0),
        ],
    )
    assert (
        loading.input_quality_report(spark, data_dir, output_dir=folder.path).count()
        == 10
    )
    assert sorted(SnapshotTable(folder / "input_faults").read().collect()) == [
        ("conflicting_teams", 1, None, None, "A"),
        ("no_line", 1, "g1", 2020, None),
        ("one_score", 1, "g1", 2020, None),
        ("orphan_lines", 1, "g1", 2021, None),
        ("repeated_games", 2, "g1", 2020, None),
    ]
