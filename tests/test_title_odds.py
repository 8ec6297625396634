"""Test the Monte Carlo season simulation under different partitionings of the divisions."""

import pytest

from formbook.operators.title_odds import simulate_title_odds
from tests.traffic import traffic


def season(session):
    """Return games and 12 teams in three divisions. Team 0 is a hot key, and every tenth game is completed."""
    games_df = session.range(120).selectExpr(
        "string(id) as game_id",
        "string(1 + id % 11) as home_team",
        "string(if(id < 60, 0, 1 + (id + 3) % 11)) as away_team",
        "if(id % 10 = 0, 1D, null) as home_score",
        "0D as away_score",
        "if(id < 60, 0.82D, 0.2D + id % 7 / 10) as p_home",
    )
    return games_df, session.range(12).selectExpr(
        "string(id) as team", "'X' as conference", "string(id % 3) as division"
    )


def test_title_odds_match_brute_force_simulation(any_session):
    games_df, teams_df = season(any_session)
    home_win_expr = "home_score is not null or xxhash64(xxhash64(7, game_id), trial) < (p_home - 0.5D) * pow(2, 64)"
    trials_df = games_df.selectExpr("*", "explode(sequence(1, 90)) as trial")
    winners = trials_df.selectExpr(
        "trial", f"if({home_win_expr}, home_team, away_team) as team"
    ).toPandas()
    wins = winners.groupby(["team", "trial"]).size().unstack(fill_value=0)
    divisions = wins.index.astype(int) % 3
    is_leader = wins == wins.groupby(divisions).transform("max")
    expected = (is_leader / is_leader.groupby(divisions).transform("sum")).mean(axis=1)
    assert 0 < expected["0"] < 1
    actual_df = simulate_title_odds(games_df, teams_df, seed=7, trials=90).select(
        "team", "title_chance"
    )
    assert dict(actual_df.collect()) == pytest.approx(expected.to_dict(), abs=1e-12)


def test_trials_are_not_shuffled_or_written(spark):
    with traffic(spark) as metrics:
        assert (
            len(simulate_title_odds(*season(spark), seed=7, trials=6000).collect())
            == 12
        )
    assert 0 < metrics.shuffled_rows + metrics.written_rows < 6000
