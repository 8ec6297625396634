"""Test raw line joins, week slices, team deduplication and incomplete provider data against hand-computed results."""

import random
from collections import Counter
from datetime import datetime
from math import log, nan

import pyarrow.parquet as pq
import pytest

from formbook.operators.lines import join_raw_lines, normalize_lines
from formbook.operators.time_formats import AUTO_DETECT
from formbook.plans import features, loading, prediction, schedule
from formbook.schema import FEATURE_GROUPS, FEATURES
from formbook.sources.inputs import Inputs
from formbook.workspace import create_literal_df
from tests.made_up import create_arrow_table, make_game, write_tables

GAMES = [
    make_game("twice", 2024, 1, None, "A", "B"),
    make_game("twice", 2024, 1, None, "A", "B"),
    make_game("no line", 2024, 1, None, "C", "D"),
    make_game("no line", 2024, 1, None, "C", "D"),
    make_game("nan", 2024, 2, None, "E", "F"),
    make_game("unnamed", 2008, None, None, "G", "H", game_type="PRE"),
    make_game("level", 2024, 3, None, "I", "J"),
]
LINES = [
    ("twice", 2024, 1, -3, 40, "A"),
    ("twice", 2024, 1, -3, 40, "A"),
    ("twice", 1999, 1, 2.5, 40, "a"),
    ("NO LINE", 2024, -1, -1, 40, "C"),
    ("no line ", 2024, -1, -1, 40, "C"),
    ("orphan", 2024, -1, -1, 40, "A"),
    ("nan", 2024, -7, nan, 40, "E"),
    ("unnamed", 2008, 4, -0.5, 40, None),
    ("level", 2024, None, -0.0, 40, "EVEN"),
]


def collect_row_counts(df):
    return Counter(map(tuple, df.collect()))


def test_join_lines_fans_out_on_duplicates_and_keeps_unmatched_games(
    any_session, tmp_path
):
    joined_df = features.join_lines(
        any_session, write_tables(tmp_path, games=GAMES, betting_lines=LINES)
    )
    assert collect_row_counts(joined_df) == {
        ("twice", "A", -3, "A", 1, 1): 4,
        ("twice", "A", 2.5, "a", 0, 0): 2,
        ("no line", "C", None, None, 0, 0): 2,
        ("nan", "E", None, "E", 1, 0): 1,
        ("unnamed", "G", -0.5, None, 0, 1): 1,
        ("level", "I", 0, "EVEN", 0, 0): 1,
    }


@pytest.mark.parametrize(
    ("absent", "rows", "expected"),
    [
        (["spread_close"], 11, (-7, "E", 1, 1)),
        (["spread_close", "spread_open"], 11, (None, "E", 1, 0)),
        (["spread_close", "team_favorite_id", "season"], 11, (-7, None, 0, 1)),
        (["game_id"], 7, (None, None, 0, 0)),
    ],
)
def test_join_lines_handles_missing_columns(
    spark, tmp_path, caplog, absent, rows, expected
):
    data_dir = write_tables(tmp_path, games=GAMES)
    pq.write_table(
        create_arrow_table("betting_lines", LINES).drop_columns(absent),
        tmp_path / "betting_lines.parquet",
    )
    row_counts = collect_row_counts(features.join_lines(spark, data_dir))
    assert (row_counts.total(), row_counts["nan", "E", *expected]) == (rows, 1)
    assert ("without the betting lines" in caplog.text) == ("game_id" in absent)


def test_join_on_numeric_keys_skewed_on_both_sides_matches_nested_loop_join(cramped):
    rng = random.Random(1)
    games = [
        (str(rng.choice([0, 1, rng.randrange(60)])), rng.choice("AB"))
        for _ in range(150)
    ]
    lines = [
        (rng.choice([0, 2, rng.randrange(60)]), rng.randint(-1, 1), rng.choice("AB"))
        for _ in range(150)
    ]
    expected = Counter(
        (game_id, home, spread, favorite, int(favorite == home), int((spread or 0) < 0))
        for game_id, home in games
        for spread, favorite in [line[1:] for line in lines if str(line[0]) == game_id]
        or [(None, None)]
    )
    raw_lines_df = create_literal_df(
        cramped, lines, "game_id long, spread int, team_favorite_id string"
    )
    joined_df = join_raw_lines(
        create_literal_df(cramped, games, "game_id string, home_team string"),
        normalize_lines(raw_lines_df),
    )
    assert collect_row_counts(joined_df) == expected


def test_week_slice_flags_target_week_within_regular_season(spark, tmp_path):
    games = [
        make_game("target", 2025, 1, None, "A", "B"),
        make_game("target", 2025, 1, None, "A", "B"),
        make_game("played", 2025, 1, None, "C", "D", 7, 0),
        make_game("later", 2025, 2, None, "B", "A"),
        make_game("no week", 2025, None, None, "A", "C"),
        make_game("other season", 2024, 1, None, "A", "D"),
        *(
            make_game(f"type {game_type}", 2025, 1, None, "A", "B", game_type=game_type)
            for game_type in ("PRE", "reg", "REG ", None)
        ),
    ]
    data_dir = write_tables(tmp_path, games=games)
    assert collect_row_counts(schedule.week_slice(spark, data_dir)) == {
        (2025, 1, "target", "A", "B", True): 1,
        (2025, 1, "played", "C", "D", True): 1,
        (2025, 2, "later", "B", "A", False): 1,
        (2025, None, "no week", "A", "C", False): 1,
    }
    unscheduled_week_df = schedule.week_slice(spark, data_dir, season=2024, week=2)
    assert unscheduled_week_df.collect() == [(2024, 1, "other season", "A", "D", False)]
    assert schedule.week_slice(spark, data_dir, season=2023).isEmpty()
    inference_df = features.inference_frame(spark, data_dir, week=1).select("game_id")
    assert collect_row_counts(inference_df) == {("target",): 1, ("played",): 1}


def test_teams_are_deduplicated_only_when_all_five_columns_match(spark, tmp_path):
    teams = [
        ("copy", "name", "X", "North", 1, 2),
        ("copy", "name", "X", "North", 1, 2),
        ("renamed", "old name", "X", "North", 0.0, 2),
        ("renamed", None, "X", "North", -0.0, 2),
        ("gap", "name", "X", "North", 1, 2),
        ("gap", "name", "X", None, 1, 2),
        ("gap", "name", "X", "NORTH", 1, 2),
        ("nowhere", "name", None, None, nan, None),
        ("nowhere", "name", None, None, None, nan),
    ]
    expected = {
        ("copy", "X", "North", 1, 2): 2,
        ("renamed", "X", "North", 0, 2): 2,
        ("gap", "X", "North", 1, 2): 1,
        ("gap", "X", None, 1, 2): 1,
        ("gap", "X", "NORTH", 1, 2): 1,
        ("nowhere", None, None, None, None): 2,
    }
    data_dir = write_tables(tmp_path, teams=teams)
    assert collect_row_counts(loading.distinct_teams(spark, data_dir)) == {
        (*row, count): 1 for row, count in expected.items()
    }
    assert collect_row_counts(loading.load_team_info(spark, data_dir)) == dict.fromkeys(
        expected, 1
    )


def test_missing_team_code_column_leaves_all_teams_unknown(spark, tmp_path, caplog):
    teams = [("A", "name", "X", "North", 0, 0), ("B", "name", "X", "North", 0, 1)]
    team_directory = [(code, "town", "X", "0", "0") for code in "AB"]
    data_dir = write_tables(tmp_path, games=GAMES[:1], team_directory=team_directory)
    pq.write_table(
        create_arrow_table("teams", teams).drop_columns("team_abbr"),
        tmp_path / "teams.parquet",
    )
    assert features.training_frame(spark, data_dir).select(
        *FEATURE_GROUPS["geography"]
    ).collect() == [(0, 0, 0)]
    assert "all teams are unknown" in caplog.text


@pytest.mark.parametrize(
    ("texts", "expected"),
    [
        (["2023-09-10", "2023-09-17 13:00:00", "9/24/2023"], datetime(2023, 9, 10)),
        (["2023-09-10T17:00:00-04:00", "2023-09-17", "TBD"], datetime(2023, 9, 10, 21)),
        (["03/09/2025 02:30", "10/1/2025"], datetime(2025, 3, 9, 2, 30)),
        (["03/09/2025 02:30", "17/9/2025"], datetime(2025, 9, 3, 2, 30)),
        (["Sep 10, 2023", None, "13:30"], datetime(2023, 9, 10)),
        (["20230910", "20230917"], datetime(2023, 9, 10)),
        (["2023-09-10", "17.9.2023", "24.9.2023"], None),
        (["TBD"], None),
    ],
)
def test_auto_detect_infers_time_format_from_entire_column(
    spark, tmp_path, texts, expected
):
    data_dir = write_tables(
        tmp_path,
        games=[
            make_game(f"g{i}", 2023, 1, text, "A", "B") for i, text in enumerate(texts)
        ],
    )
    assert (
        Inputs(spark, data_dir, time_format=AUTO_DETECT)
        .games.filter("game_id = 'g0'")
        .first()
        .game_time
        == expected
    )


def test_backup_feeds_produce_rest_conference_and_travel_features(spark, tmp_path):
    """Use a model that triples the home odds per extra rest day and weights the spread, so any joined line would show."""
    weights = {"rest_diff": log(3), "spread_line": 5}
    model_rows = [
        (name, 0, 1, weights.get(name, 0)) for name in (*FEATURES, "intercept")
    ]
    games = [
        make_game("a", 2025, 3, "2025-09-21T17:00:00Z", "A", "X"),
        make_game("b", 2025, 3, "2025-09-21T13:01:00-04:00", "B", "Y"),
        make_game("rested", 2025, 4, "2025-09-28T17:00:00Z", "B", "A"),
        make_game("unknown", 2025, 4, None, "C", "D"),
    ]
    team_directory = [
        ("A", "town", "X", "0", "0"),
        ("B", "town", "X", "0", " 1.0"),
        ("D", "town", "X", "5", "5"),
    ]
    team_directory += [("C", "town", "X", "1", "1"), ("C", "town", "X", "2", "2")]
    data_dir = write_tables(
        tmp_path, team_directory=team_directory, saved_model=model_rows
    )
    games_table = create_arrow_table("games", games).rename_columns(
        {"gameday": "start_time_utc"}
    )
    pq.write_table(games_table, tmp_path / "games.parquet")
    lines_table = create_arrow_table(
        "betting_lines", [("rested", 2025, 9, 9, 40, "B")]
    ).drop_columns("game_id")
    pq.write_table(lines_table, tmp_path / "betting_lines.parquet")
    assert sorted(prediction.predict_from_backup_feeds(spark, data_dir).collect()) == [
        (2025, 4, "rested", "A", "B", "A", 75.0, 6, 7, 1, pytest.approx(111.194927)),
        (2025, 4, "unknown", "D", "C", "C", 50.0, 14, 14, 0, 0),
    ]
