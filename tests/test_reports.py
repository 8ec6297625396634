"""Check that reports are written as sorted CSV files and are not overwritten by later runs or retries."""

import csv
import logging
from datetime import datetime
from pathlib import Path

import pytest

from formbook.folders import Folder
from formbook.plans import markets, prediction
from formbook.plans.sql import load_statement
from formbook.sources import reports
from formbook.sources.registry import SavedModel, get_serving_registry

HEADER = [
    "season",
    "week",
    "game_id",
    "away_team",
    "home_team",
    "pred_winner",
    "win_prob",
]
MORNING = datetime(2025, 9, 25, 8, 5, 9)
EVENING = datetime(2025, 9, 25, 20)


def parse_csv_report(report_dir: Path) -> list[dict]:
    rows = []
    for part in sorted(report_dir.glob("*.csv")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            rows.extend(csv.DictReader(csv_file))
    return rows


def assert_sorted(rows: list[dict]) -> None:
    keys = [
        (int(row["season"]), int(row["week"] or 999), row["game_id"]) for row in rows
    ]
    assert keys and keys == sorted(keys)


def test_writes_one_sorted_report_per_run_time(spark, odd_dir, folder):
    for run_time in (MORNING, EVENING, MORNING):
        result_df = prediction.predict_week(
            spark, odd_dir, week=3, run_time=run_time, output_dir=folder.path
        )
    names = (folder / "reports").names()
    assert names == [
        "week_2025_3_predictions_20250925_080509",
        "week_2025_3_predictions_20250925_200000",
    ]
    rows = parse_csv_report(Path(folder.path, "reports", names[0]))
    assert list(rows[0]) == HEADER
    assert_sorted(rows)
    assert sorted(tuple(row.values()) for row in rows) == sorted(
        tuple(map(str, row)) for row in result_df.collect()
    )


def test_week_without_games_returns_empty_report_and_logs_accuracy(
    spark, odd_dir, folder, caplog
):
    get_serving_registry(folder).save(
        SavedModel(Folder(spark, odd_dir)).load(), {"accuracy": 0.6789}
    )
    with caplog.at_level(logging.INFO, "formbook"):
        assert (
            prediction.predict_week(
                spark, odd_dir, season=1999, output_dir=folder.path
            ).count()
            == 0
        )
    assert "0.679" in caplog.text


def test_writes_one_sorted_report_per_forecaster(spark, odd_dir, folder):
    markets.latest_picks_report(
        spark, odd_dir, run_time=MORNING, output_dir=folder.path
    )
    parsed_reports = [
        parse_csv_report(path)
        for path in Path(folder.path).glob(
            "reports/forecaster_picks_20250925_080509/report=*"
        )
    ]
    assert sorted(
        name for rows in parsed_reports for name in {row["forecaster"] for row in rows}
    ) == ["", "F", "f", "é/ "]
    for rows in parsed_reports:
        assert_sorted(rows)
