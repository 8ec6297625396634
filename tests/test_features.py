"""Test feature engineering on a league small enough to compute the expected values by hand."""

from datetime import date, datetime

import pytest

from formbook import settings
from formbook.operators.features import conform_features, game_features
from formbook.operators.keys import add_new_columns, lookup_join
from formbook.operators.lines import normalize_lines
from formbook.operators.schedule import (
    needs_fallback_calendar,
    normalize_games,
    with_label,
)
from formbook.plans import features, loading, schedule, training
from formbook.plans.sql import load_statement
from formbook.schema import FEATURE_GROUPS, FEATURES, SchemaError
from formbook.sources.inputs import Inputs
from formbook.sources.registry import get_serving_registry
from formbook.workspace import create_literal_df
from tests.compare import assert_same_rows
from tests.made_up import make_game, write_tables

GAMES = [
    make_game("g1", 2023, 1, "2023-09-10", "A", "B", 24, 17),
    make_game("g2", 2023, 2, "2023-09-17", "C", "A", 20, 20),
    make_game("g3", 2023, 3, "2023-09-21", "B", "A", 30, 10),
    make_game("g4", 2023, 4, "2023-10-01", "A", "D"),
    make_game("g5", 2023, 19, "2024-01-14", "A", "B", 35, 0, "POST"),
    make_game("g6", 2024, 1, "2024-09-08", "A", "C", 21, 14),
    make_game("g7", 2024, 2, "TBD", "B", "A"),
]
LINES = [
    ("g1", 2023, -2, -3, 40, "A"),
    ("g1", 2023, -2, -3, 44, "A"),
    ("g2", 2023, 1, 2.5, 40, "A"),
    ("g2", 2023, 1, None, 40, "A"),
    ("g3", 2023, 4, -1, 40, None),
    ("g6", 2024, -6, -6.5, 40, "A"),
]
TEAMS = [
    ("A", "Ants", "X", "X1", 0, 0),
    ("A", "The Ants", "X", "X1", 0, 0),
    ("B", "Bees", "X", "X1", 0, 90),
    ("C", "Cats", "X", "X2", 0, 1),
    ("D", "Dogs", "X", "X1", 5, 5),
    ("D", "Dogs", "Y", None, 5, 5),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("paper"),
        games=GAMES + GAMES[:2],
        betting_lines=LINES,
        teams=TEAMS,
    )


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    return Inputs(spark, data_dir)


def by_id(df, *columns):
    return {row[0]: tuple(row[1:]) for row in df.select("game_id", *columns).collect()}


def build_features(games_df, lines_df, teams_df):
    return game_features(
        games_df, lines_df, teams_df, [2023, 2024], across_seasons=True
    )


def test_training_history_spans_seasons_and_conflicts_are_reported(
    spark, data_dir, folder
):
    rows = by_id(
        features.training_frame(spark, data_dir, output_dir=folder.path), *FEATURES
    )
    assert sorted(rows) == ["g1", "g2", "g3", "g4", "g6", "g7"]
    assert rows["g6"] == pytest.approx(
        [-6.5, 1, 0.25, -3.25, 0, 0, 0, -20 / 3, 0, 0, 343, 357, -14, 0, 1, 111.194927]
    )
    conflicts_df = spark.read.parquet((folder / "disagreements").path).select(
        "check_name", "game_id", "team"
    )
    assert set(conflicts_df.collect()) == {
        ("conflicting_lines", "g2", None),
        ("conflicting_teams", None, "D"),
    }


def test_inference_history_resets_each_season(spark, data_dir):
    rows = by_id(
        features.inference_frame(spark, data_dir, season=2024, week=1), *FEATURES
    )
    assert rows == {
        "g6": pytest.approx(
            [-6.5, 1, 0.25, -3.25, 0, 0, 0, 0, 0, 0, 14, 14, 0, 0, 1, 111.194927]
        )
    }


def test_season_before_range_affects_only_prior_season_features(spark, data_dir):
    features_df = features.training_frame(spark, data_dir, first_season=2024)
    assert by_id(features_df, "home_prev_pdpg", "home_recent_pdpg_3", "home_days_rest")[
        "g6"
    ] == (-3.25, 0, 14)


def test_undated_game_sorts_last(spark, data_dir):
    form_df = features.trailing_form(
        spark, data_dir, length=2, across_seasons=True
    ).filter("team = 'A'")
    assert by_id(form_df, "prior_games", "prior_wins", "prior_pdpg")["g7"] == (
        2,
        1,
        3.5,
    )


def test_score_change_affects_only_later_games(inputs):
    modified_df = inputs.games.selectExpr(
        "* except (home_score)", "if(game_id = 'g3', 0, home_score) as home_score"
    )
    before, after = (
        by_id(build_features(df, inputs.lines, inputs.teams), *FEATURES)
        for df in (inputs.games, modified_df)
    )
    assert {game_id for game_id in before if before[game_id] != after[game_id]} == {
        "g4",
        "g6",
        "g7",
    }


def test_features_handle_missing_dates_closing_spreads_favorites_and_teams(
    spark, data_dir, inputs
):
    features_df = build_features(
        normalize_games(inputs.raw("games").drop("gameday")),
        normalize_lines(
            inputs.raw("betting_lines").drop("spread_close", "team_favorite_id")
        ),
        loading.load_team_info(spark, data_dir, sources=[]),
    )
    rows = by_id(
        features_df,
        *FEATURE_GROUPS["market"],
        "away_days_rest",
        *FEATURE_GROUPS["geography"],
    )
    assert rows["g1"] == (-2, 1, 14, 0, 0, 0)
    assert rows["g2"] == (1, 0, 7, 0, 0, 0)
    assert rows["g3"] == (4, 0, 7, 0, 0, 0)


def test_dated_season_before_range_does_not_disable_fallback_calendar(inputs):
    games_df = inputs.games.selectExpr(
        "* except (game_time)", "if(season = 2023, game_time, null) as game_time"
    )
    features_df = game_features(
        games_df, None, inputs.teams, [2024], across_seasons=True
    )
    assert by_id(features_df, "away_days_rest")["g7"] == (7,)


@pytest.mark.parametrize(
    ("line_columns", "expected"),
    [(["spread_close"], (-1, 1)), (["team_favorite_id"], (-9, 0)), ([], (-9, 1))],
)
def test_falls_back_to_schedule_spread_when_lines_lack_spread_column(
    inputs, line_columns, expected
):
    games_df = inputs.games.selectExpr("*", "-9D as spread_line")
    lines_df = normalize_lines(
        inputs.raw("betting_lines").select("game_id", "season", *line_columns)
    )
    assert (
        by_id(
            build_features(games_df, lines_df, inputs.teams), *FEATURE_GROUPS["market"]
        )["g3"]
        == expected
    )


def test_normalize_games_casts_columns_to_expected_types(spark):
    schema = (
        "game_id long, season string, week double, game_date date, gameday string, "
        "home_team string, away_team string, home_score string, away_score string"
    )
    raw_df = create_literal_df(
        spark,
        [(7, "2023", 2.0, date(2023, 9, 1), "1999-01-01", "A", "B", "9", "10")],
        schema,
    )
    row = with_label(normalize_games(raw_df)).first()
    assert (row.game_id, row.season, row.week, row.game_type, row.home_win) == (
        "7",
        2023,
        2,
        "REG",
        0,
    )
    assert row.game_time.date() == date(2023, 9, 1)


def test_csv_and_parquet_inputs_produce_same_features(
    spark, data_dir, inputs, tmp_path
):
    for name in ("games", "betting_lines", "teams"):
        inputs.raw(name).write.csv(str(tmp_path / f"{name}.csv"), header=True)
    assert_same_rows(
        features.training_frame(spark, str(tmp_path)),
        features.training_frame(spark, data_dir),
    )


def test_travel_distance_falls_back_to_team_directory_when_configured(spark, tmp_path):
    team_directory = [("A", "town", "X", "0", "0"), ("C", "town", "X", "0", " 1.0")]
    data_dir = write_tables(tmp_path, games=GAMES, team_directory=team_directory)
    session = spark.newSession()
    session.conf.set(settings.TEAM_SOURCES_KEY, "teams, team_directory")
    assert by_id(features.travel_distance(session, data_dir), "away_travel_km")[
        "g6"
    ] == pytest.approx([111.194927])
    assert by_id(features.travel_distance(spark, data_dir), "away_travel_km")["g6"] == (
        0,
    )


@pytest.mark.parametrize(("first", "last"), [(2010, 2023), (2009, 2024), (2012, 2024)])
def test_stored_features_season_mismatch_raises_without_saving_model(
    spark, odd_dir, folder, first, last
):
    features.store_training_features(
        spark, odd_dir, first_season=first, last_season=last, output_dir=folder.path
    )
    session = spark.newSession()
    session.conf.set(settings.STORED_FEATURES_KEY, (folder / "training_features").path)
    with pytest.raises(
        ValueError,
        match=rf"holds features for the seasons \[{first}, .* {last}\], not \[2010",
    ):
        training.train_evaluate(session, odd_dir, output_dir=folder.path)
    assert get_serving_registry(folder).latest() is None


def test_features_fall_back_to_team_directory_only_when_teams_table_is_empty(
    spark, tmp_path
):
    team_directory = [("A", "town", "X", "0", "0"), ("C", "town", "X", "0", " 1.0")]
    for teams, expected in [
        ([], (0, 1, 111.194927)),
        ([("A", "name", "X", "N", 0, 0)], (0, 0, 0)),
    ]:
        data_dir = write_tables(
            tmp_path / str(len(teams)),
            games=GAMES,
            teams=teams,
            team_directory=team_directory,
        )
        features_df = features.training_frame(spark, data_dir)
        assert by_id(features_df, *FEATURE_GROUPS["geography"])["g6"] == pytest.approx(
            expected
        )


@pytest.mark.parametrize(
    ("absent", "expected"), [("season", (-3, 1)), ("game_id", (0, 0))]
)
def test_features_handle_missing_join_key_in_lines(
    spark, data_dir, inputs, caplog, absent, expected
):
    incomplete_inputs = Inputs(
        spark, data_dir, {"betting_lines": inputs.raw("betting_lines").drop(absent)}
    )
    assert (
        by_id(
            incomplete_inputs.reconciled([2023]).build_features([2023]),
            *FEATURE_GROUPS["market"],
        )["g1"]
        == expected
    )
    assert ("without the betting lines" in caplog.text) == (absent == "game_id")


@pytest.mark.parametrize(
    ("time_format", "text", "expected"),
    [
        (None, "2023-09-10T17:00:00Z", None),
        ("iso", "2023-09-10T17:00:00Z", datetime(2023, 9, 10, 17)),
        ("iso", "2023-09-10T23:00-04:30", datetime(2023, 9, 11, 3, 30)),
        ("iso", "2023-09-10 17:00:00.5+02", datetime(2023, 9, 10, 15, 0, 0, 500_000)),
        ("iso", "2025-03-09T02:30:00", datetime(2025, 3, 9, 2, 30)),
        ("iso", "2023-09-10", datetime(2023, 9, 10)),
        ("iso", "2023-11-31T17:00:00Z", None),
        ("iso", "TBD", None),
        ("MM/dd/yyyy HH:mm", "03/09/2025 02:30", datetime(2025, 3, 9, 2, 30)),
        ("MM/dd/yyyy HH:mm", "2023-09-10", None),
    ],
)
def test_parses_timestamps_with_configured_format(
    spark, data_dir, inputs, caplog, time_format, text, expected
):
    raw_df = inputs.raw("games").selectExpr(
        "* except (gameday)", f"'{text}' as start_time_utc"
    )
    games_df = Inputs(spark, data_dir, {"games": raw_df}, time_format).games
    assert games_df.first().game_time == expected
    needs_fallback_calendar(games_df)
    assert ("no game time is readable" in caplog.text) == (expected is None)


def test_schema_error_reports_missing_column(inputs):
    with pytest.raises(SchemaError, match="home_score"):
        normalize_games(inputs.raw("games").drop("home_score"))


def test_conform_features_fills_missing_values_with_zero(spark):
    schema = "game_id string, spread_line double, home_favorite int, rest_diff int, unrelated int"
    df = create_literal_df(spark, [("g", float("nan"), None, 3, 1)], schema)
    assert conform_features(df).first().asDict() == {
        "game_id": "g",
        **dict.fromkeys(FEATURES, 0.0),
        "rest_diff": 3.0,
    }


def test_add_new_columns_preserves_existing_target_columns(spark):
    target_df = create_literal_df(spark, [(1, "own"), (2, "own")], "id int, a string")
    lookup_df = create_literal_df(
        spark, [(1, "other", "new")], "id int, a string, b string"
    )
    assert sorted(add_new_columns(target_df, lookup_df, ["id"]).collect()) == [
        (1, "own", "new"),
        (2, "own", None),
    ]


def test_lookup_join_raises_on_join_key_type_mismatch(spark):
    with pytest.raises(TypeError, match="season"):
        lookup_join(
            create_literal_df(spark, [(2020,)], "season int"),
            create_literal_df(spark, [(2020,)], "season long"),
            ["season"],
        )


def test_temporal_split_supports_non_consecutive_holdout_seasons(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        games=[
            make_game(str(year), year, 1, None, "A", "B") for year in (2018, 2020, 2023)
        ],
    )
    split = by_id(schedule.temporal_split(spark, data_dir), "split_name")
    assert split == {
        "2018": ("train",),
        "2020": ("validation",),
        "2023": ("validation",),
    }
    assert set(
        by_id(
            schedule.temporal_split(spark, data_dir, held_out=5), "split_name"
        ).values()
    ) == {("validation",)}
    with pytest.raises(ValueError, match="at least one season"):
        schedule.temporal_split(spark, data_dir, held_out=0)
