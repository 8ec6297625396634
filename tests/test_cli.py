from datetime import datetime

import pytest

from formbook import cli, settings
from formbook.plans import prediction
from formbook.plans.sql import load_statement
from formbook.workspace import session_setting
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        (
            "train_evaluate data",
            {"first_season": 2010, "last_season": 2024, "held_out": 2},
        ),
        ("predict_week data", {"season": 2025, "week": 1, "run_time": None}),
        (
            "update_then_predict data --run-time 2025-10-15T09:00",
            {"run_time": datetime(2025, 10, 15, 9)},
        ),
        ("predict_week data --season 2024 --week 7", {"season": 2024, "week": 7}),
        (
            "trailing_form data --length 5 --across-seasons",
            {"length": 5, "across_seasons": True},
        ),
        (
            "rest_days data --time-format iso",
            {settings.TIME_FORMAT_KEY: "iso", settings.TEAM_SOURCES_KEY: None},
        ),
        ("join_teams data --team-sources a b", {settings.TEAM_SOURCES_KEY: ["a", "b"]}),
        ("load_team_info data --sources a b", {"sources": ["a", "b"]}),
    ],
)
def test_parses_job_options_from_flags(line, expected):
    options = vars(cli.build_parser().parse_args(line.split()))
    assert {name: options[name] for name in expected} == expected


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.all_jobs())


def test_invalid_option_exits_with_error_message(spark, sample_dir, folder):
    with pytest.raises(
        SystemExit, match="train_evaluate: at least one season must be held out"
    ):
        cli.main(
            [
                "train_evaluate",
                sample_dir,
                "--held-out",
                "0",
                "--output-dir",
                folder.path,
            ]
        )


def test_train_and_predict_share_model_via_required_output_dir(
    spark, sample_dir, folder, tmp_path
):
    for job in ("train_evaluate", "predict_week"):
        with pytest.raises(SystemExit, match="give --output-dir"):
            cli.main([job, sample_dir])
    with session_setting(spark, settings.OUTPUT_DIR_KEY, folder.path):
        cli.main(["train_evaluate", sample_dir])
        cli.main(["predict_week", sample_dir, "--save-as", str(tmp_path / "picks")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "picks")),
        prediction.train_then_predict(spark, sample_dir),
    )
