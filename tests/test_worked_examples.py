"""Tests with hand-calculated expected results for the rules that are easiest to misinterpret."""

from datetime import datetime, timedelta
from math import log, nan

import pytest

from formbook.plans import league, markets, monitoring, prediction, updates
from formbook.schema import FEATURES
from tests.made_up import DOWNLOADED_AT, make_game, update, write_tables

KICKOFF = datetime(2025, 9, 7, 13)

# Intercept-only model that gives every home team a 75% win probability.
HOME_MODEL = [*((name, 0, 1, 0) for name in FEATURES), ("intercept", 0, 1, log(3))]


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given tables, and return its rows as sorted tuples."""

    def run_job(job, *columns, **tables):
        result_df = job(spark, write_tables(tmp_path, **tables))
        return sorted(map(tuple, result_df.select(*columns or "*").collect()))

    return run_job


def make_game_on_day(day, home, away, *score, season=2025, name=None):
    return make_game(
        name or f"g{day}", season, day, f"{season}-09-{day:02}", home, away, *score
    )


def make_quote(quote_id, book, spread, offset_minutes, game_id="g"):
    quoted_at = KICKOFF + timedelta(minutes=offset_minutes)
    return quote_id, game_id, book, spread, quoted_at, quoted_at


def in_division(team_codes, division="North"):
    return [(code, "name", "X", division, 0, 0) for code in team_codes]


def test_teams_equal_on_all_tiebreakers_share_a_rank(run):
    results = [("A", "Z", 10, 3), ("B", "Z", 7, 0), ("C", "D", 1, 0), ("E", "Z", 2, 2)]
    games = [make_game_on_day(day, *result) for day, result in enumerate(results, 1)]
    teams = in_division("ABCDE")
    assert run(
        league.division_standings,
        "team",
        "division_wins",
        "place",
        games=games,
        teams=teams,
    ) == [
        ("A", 0, 2),
        ("B", 0, 2),
        ("C", 1, 1),
        ("D", 0, 5),
        ("E", 0, 4),
    ]


def test_win_streaks_picks_earliest_longest_streak_and_ignores_unplayed_games(run):
    scores = [(1, 0), (None, None), (1, 0), (2, 2), (1, 0), (1, 0)]
    games = [
        make_game_on_day(day, "A", "B", *score) for day, score in enumerate(scores, 1)
    ]
    assert run(league.win_streaks, games=games) == [
        ("A", 5, 2, "g1", "g3", 2),
        ("B", 5, 0, None, None, 0),
    ]


def test_history_excludes_games_with_the_same_kickoff_time(run):
    games = [
        make_game_on_day(1, "A", "B", 10, 0, season=2024),
        make_game_on_day(2, "A", "B", 3, 7, name="twin1"),
        make_game_on_day(2, "B", "A", 5, 5, name="twin2"),
        make_game_on_day(3, "B", "A"),
    ]
    assert run(league.head_to_head_history, games=games) == [
        ("g1", 0, 0, 0, None, None),
        ("g3", 3, 1, 1, -2, datetime(2025, 9, 2)),
        ("twin1", 1, 1, 0, 10, datetime(2024, 9, 1)),
        ("twin2", 1, 0, 1, -10, datetime(2024, 9, 1)),
    ]
    rows_with_history = [
        row
        for row in run(league.season_to_date_form, games=games)
        if row[3:] != (0, 0, 0, 0)
    ]
    assert rows_with_history == [
        ("g3", "away", "A", 2, 0, 0, -2),
        ("g3", "home", "B", 2, 1, 0.5, 2),
    ]


def test_closing_consensus_excludes_quotes_at_kickoff_and_interpolates_even_count_median(
    run,
):
    quotes = [
        make_quote(1, "a", -7, -9),
        make_quote(2, "a", 9, 0),
        make_quote(4, "b", -1, -5),
        make_quote(3, "b", 8, -5),
    ]
    quotes += [
        make_quote(5, "c", 2, -8),
        make_quote(6, "c", nan, -1),
        make_quote(7, "d", 3, -60),
        make_quote(7, "d", 3, -60),
    ]
    games = [make_game("g", 2025, 1, str(KICKOFF), "A", "B")]
    assert run(markets.closing_consensus_line, games=games, line_quotes=quotes) == [
        ("g", 4, 0.5, -7, 3, KICKOFF - timedelta(minutes=5), 0)
    ]


def test_line_movement_counts_favorite_flip_on_move_to_zero_but_not_from_zero(run):
    quotes = [
        make_quote(quote_id, "a", spread, quote_id // 2)
        for quote_id, spread in enumerate([-3, -3, None, 0, 2, -0.5])
    ]
    assert run(
        markets.line_movement,
        line_quotes=[*quotes, quotes[3], make_quote(9, "A", 4, 0)],
    ) == [
        ("g", "A", 1, 4, 4, 0, 0, 0),
        ("g", "a", 5, -3, -0.5, 3, 7.5, 2),
    ]


def test_version_history_keeps_zero_duration_versions_and_treats_reverts_as_new_versions(
    run,
):
    game = make_game_on_day(1, "A", "B")
    game_updates = [
        update(1, game, 1),
        update(2, game, 2, home_score=nan),
        update(3, game, 3, home_score=7),
    ]
    game_updates += [update(4, game, 3), update(5, game, 4, week=9)]
    hour_1, hour_3 = (DOWNLOADED_AT + timedelta(hours=hours) for hours in (1, 3))
    columns = "version_no", "home_score", "valid_from", "valid_to"
    assert run(updates.game_version_history, *columns, game_updates=game_updates) == [
        (1, None, hour_1, hour_3),
        (2, 7, hour_3, hour_3),
        (3, None, hour_3, None),
    ]


def test_strength_of_schedule_excludes_head_to_head_games_and_counts_opponents_once_per_game(
    run,
):
    matchups = ["AB", "AB", "BC", "CA", "CD"]
    games = [
        make_game_on_day(day, winner, loser, 1, 0)
        for day, (winner, loser) in enumerate(matchups, 1)
    ]
    assert run(
        league.strength_of_schedule,
        "team",
        "rated_games",
        "opponent_win_pct",
        games=games,
    ) == [
        ("A", 3, pytest.approx((1 + 1 + 0.5) / 3)),
        ("B", 3, pytest.approx((0 + 0 + 1) / 3)),
        ("C", 2, 0.5),
        ("D", 1, 0.5),
    ]


def test_ranking_quality_gives_half_credit_for_tied_scores(run):
    cases = [(-3, 1), (0, 1), (0, 0), (0, 0), (4, 0)]
    games = [
        make_game_on_day(day, f"H{day}", f"V{day}", home_win, 0, season=2024)
        for day, (_, home_win) in enumerate(cases, 1)
    ]
    lines = [
        (f"g{day}", 2024, None, spread, None, None)
        for day, (spread, _) in enumerate(cases, 1)
    ]
    assert run(
        monitoring.model_ranking_quality,
        games=games,
        betting_lines=lines,
        saved_model=HOME_MODEL,
    ) == [
        ("validation", "model", 2, 3, 0.5, 0),
        ("validation", "spread", 2, 3, pytest.approx(5 / 6), 0.5),
    ]


def test_feature_drift_floors_bin_indices_and_clamps_outliers(run):
    # The training spreads have mean 0 and standard deviation 1, and fall into bins -2 and 2.
    cases = [(2022, -1), (2022, 1), (2023, -0.6), (2023, 1.4), (2024, 50), (2024, 2)]
    games = [
        make_game_on_day(day, "A", "B", season=season)
        for day, (season, _) in enumerate(cases, 1)
    ]
    lines = [
        (f"g{day}", season, None, spread, None, None)
        for day, (season, spread) in enumerate(cases, 1)
    ]
    drift = [
        row
        for row in run(monitoring.feature_drift, games=games, betting_lines=lines)
        if row[1] == "spread_line"
    ]
    assert drift == [
        (2023, "spread_line", 0, pytest.approx(0.4), 0),
        (2024, "spread_line", 0, 26, pytest.approx(2 / 7 * log(3) + 2 / 7 * log(5))),
    ]


def test_title_odds_account_for_head_to_head_games_ties_and_elimination(
    spark, tmp_path
):
    # A leads B by one win and hosts it. C hosts two non-division opponents, and D has no games left.
    games = [
        make_game_on_day(1, "A", "D", 1, 0),
        make_game_on_day(2, "A", "B"),
        make_game_on_day(3, "C", "Y"),
        make_game_on_day(4, "C", "Z"),
    ]
    teams = [*in_division("ABCD"), *in_division("Y", "South"), *in_division("Z", None)]
    data_dir = write_tables(tmp_path, games=games, teams=teams, saved_model=HOME_MODEL)
    odds = sorted(prediction.division_title_odds(spark, data_dir).collect())
    assert [row[3:5] for row in odds] == [(1, 1), (0, 1), (0, 2), (0, 0), (0, 1)]
    # C wins 0, 1 or 2 games with probabilities 1/16, 6/16 and 9/16.
    upset_title_prob = 1 / 4 * (1 / 16 / 2 + 6 / 16 / 3)
    leader_title_prob = 3 / 4 * (7 / 16 + 9 / 16 / 2) + upset_title_prob
    title_probs = [row.title_chance for row in odds]
    assert title_probs[:3] == pytest.approx(
        [leader_title_prob, upset_title_prob, 1 - leader_title_prob - upset_title_prob],
        abs=0.02,
    )
    assert (sum(title_probs[:3]), *title_probs[3:]) == (pytest.approx(1), 0, 1)
    assert sorted(prediction.division_title_odds(spark, data_dir).collect()) == odds
    assert (
        sorted(prediction.division_title_odds(spark, data_dir, seed=1).collect())
        != odds
    )


def test_track_record_preserves_and_reevaluates_existing_reports(
    spark, tmp_path, folder
):
    def run_track_record(name, game_updates, weeks, **tables):
        data_dir = write_tables(
            tmp_path / name,
            games=[make_game_on_day(1, "A", "B"), tied_game],
            game_updates=game_updates,
            **tables,
        )
        first_run = DOWNLOADED_AT + timedelta(hours=1)
        result_df = prediction.season_track_record(
            spark, data_dir, weeks=weeks, first_run=first_run, output_dir=folder.path
        )
        return sorted(result_df.drop("run_time").collect())

    tied_game = make_game_on_day(1, "C", "D", 3, 3, name="tie")
    late_arriving_game = make_game_on_day(1, "E", "F", name="late")
    game_updates = [
        update(1, late_arriving_game, 1),
        update(2, make_game_on_day(2, "B", "A", 0, 1), 100),
    ]
    assert run_track_record("first", game_updates, 1, saved_model=HOME_MODEL) == [
        (1, 2, 1, 0, 0.75, 0, 0)
    ]

    away_model = [*HOME_MODEL[:-1], ("intercept", 0, 1, -log(4))]
    game_updates.append(update(3, make_game_on_day(1, "A", "B", 9, 0), 900))
    reevaluated_rows = run_track_record(
        "second", game_updates, 3, saved_model=away_model
    )
    assert reevaluated_rows == [
        (1, 2, 2, 1, 1.5, 0.5, 0.5),
        (2, 1, 1, 1, 0.8, 1, 2 / 3),
    ]
    assert (folder / "track_record").names() == [
        "week_2025_1_predictions_20250920_010000",
        "week_2025_2_predictions_20250927_010000",
    ]
