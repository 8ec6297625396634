"""Test that incremental Elo refreshes match a full replay and recompute only the affected weeks."""

import random
from collections import defaultdict
from statistics import fmean

import pytest

from formbook.plans.updates import refresh_elo_ratings
from formbook.sources import elo_store
from formbook.sources.elo_store import EloStore
from formbook.workspace import create_literal_df
from tests.made_up import make_game, update, write_tables

RESULTS_SCHEMA = "season int, week int, home_team string, away_team string, home_score double, away_score double"


def reference_elo(results):
    ratings = defaultdict(lambda: 1500.0)
    expected = {}
    for season, week in sorted(
        {result[:2] for result in results if result[1] is not None}
    ):
        residuals = defaultdict(list)
        for home, away, home_score, away_score in (
            result[2:] for result in results if result[:2] == (season, week)
        ):
            p_home = 1 / (
                1 + 10 ** ((ratings[season, away] - ratings[season, home]) / 400)
            )
            residual = (
                (home_score > away_score) + (home_score == away_score) / 2 - p_home
            )
            residuals[home].append(residual)
            residuals[away].append(-residual)
        for team, team_residuals in residuals.items():
            rating_before = ratings[season, team]
            ratings[season, team] += 20 * fmean(team_residuals)
            expected[season, week, team] = pytest.approx(
                (len(team_residuals), rating_before, ratings[season, team]), rel=1e-12
            )
    return expected


def refresh_and_verify_store(store, results):
    """Refresh the store, check all rows against the reference Elo, and return the replayed (season, week) pairs."""
    version = store.refresh(
        create_literal_df(store.versions.root.spark, results, RESULTS_SCHEMA)
    )
    rows = store.read().collect()
    expected = reference_elo(results)
    assert len(rows) == len(expected)
    assert {row[:3]: row[3:6] for row in rows} == expected
    return {row[:2] for row in rows if row.version == version}


@pytest.fixture
def results():
    """Return two seasons of results with a hot-key team, ties, a team that plays only once, and a null week."""
    rng = random.Random(3)
    weeks = [(season, week) for season in (2020, 2021) for week in (1, 2, 4)]
    matchups = [
        (*week, *pair)
        for week in weeks
        for pair in (rng.sample("ABCé", 2), ("A", "TOUR"), ("B", "TOUR"))
    ]
    completed_games = [(*matchup, 7.0 * rng.randint(0, 2), 7.0) for matchup in matchups]
    return [
        *completed_games,
        (2021, 1, "idle", "A", 9.0, 0.0),
        (2021, None, "A", "B", 1.0, 0.0),
    ]


def test_refresh_replays_only_from_first_changed_week(folder, results):
    store = EloStore(folder)
    assert len(refresh_and_verify_store(store, results)) == 6

    results.append((2021, 5, "idle", "new", 0.0, 3.0))
    assert refresh_and_verify_store(store, results) == {(2021, 5)}

    results[-1] = 2021, 5, "idle", "new", 1.0, 30.0
    assert refresh_and_verify_store(store, results) == set()
    assert store.versions.numbers() == [0, 1]

    results += [(2020, 2, "A", "C", 1.0, 0.0)] * 2 + [(2021, 4, "C", "TOUR", 2.0, 2.0)]
    assert refresh_and_verify_store(store, results) == {
        (2020, 2),
        (2020, 4),
        (2021, 4),
        (2021, 5),
    }
    assert not any("version=1" in path for path in store.read().inputFiles())

    # Delete all of 2020 and the last week of 2021.
    assert (
        refresh_and_verify_store(
            store,
            [result for result in results if result[0] == 2021 and result[1] != 5],
        )
        == set()
    )
    assert refresh_and_verify_store(store, []) == set()


def test_failed_refresh_preserves_ratings_and_can_be_retried(folder, monkeypatch):
    store = EloStore(folder)
    results = [(2020, 1, "A", "B", 1.0, 0.0), (2020, 2, "B", "A", 1.0, 0.0)]
    refresh_and_verify_store(store, results[:1])
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(
            elo_store,
            "weekly_elo",
            lambda games_df, _: games_df.filter("raise_error('stopped') is null"),
        )
        refresh_and_verify_store(store, results)
    assert store.versions.numbers() == [0]
    assert refresh_and_verify_store(store, results) == {(2020, 2)}


def test_refresh_job_applies_change_feed(cramped, tmp_path):
    games = [
        make_game("g1", 2025, 1, None, "A", "B", 3, 0),
        make_game("g2", 2025, 2, None, "B", "A"),
    ]
    score_update = update(1, games[1], 5, home_score=7, away_score=0)
    results = [(2025, 1, "A", "B", 3, 0), (2025, 2, "B", "A", 7, 0)]
    for week, updates in enumerate([[], [score_update, score_update]], 1):
        data_dir = write_tables(
            tmp_path / f"week{week}", games=games * 2, game_updates=updates
        )
        rows = refresh_elo_ratings(
            cramped, data_dir, output_dir=str(tmp_path / "out")
        ).collect()
        assert {row[:3]: row[3:6] for row in rows} == reference_elo(results[:week])
        assert [row.week for row in rows if row.replayed] == [week, week]
