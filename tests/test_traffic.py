"""Check that shuffle and write volumes stay within a small multiple of the data each job processes."""

from datetime import timedelta

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql.functions import spark_partition_id

from formbook import settings
from formbook.folders import Folder
from formbook.models.fitting import fit_boosted_trees
from formbook.models.profiling import compare_feature_tables
from formbook.operators import keys
from formbook.operators.track_record import get_schedules_as_of_runs
from formbook.plans import monitoring
from formbook.ratings import bradley_terry, linear
from formbook.schema import FEATURES
from formbook.sources.inputs import Inputs
from formbook.sources.tables import KeyedTable
from tests import by_hand
from tests.compare import assert_same_rows
from tests.made_up import DOWNLOADED_AT, make_game, update, write_tables
from tests.traffic import traffic

LEAGUE_GAMES = 12_000


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins disabled to mimic large tables."""
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return isolated_session


@pytest.fixture
def leagues(session):
    """Return results for 100 leagues of 16 teams, with a few inter-league games and 10% against one hot-key team."""
    session.conf.set(settings.BLOCK_ROWS_KEY, "600")
    home_df = session.range(LEAGUE_GAMES).selectExpr(
        "id", "id div 120 as league", "pmod(hash(id), 16) as host"
    )
    away_team_expr = "(league + int(id % 97 = 0)) || ':' || pmod(host + 1 + pmod(hash(id, 1), 15), 16)"
    return home_df.selectExpr(
        "2020 as season",
        "league || ':' || host as home_team",
        f"if(id % 10 = 0, 'TOUR', {away_team_expr}) as away_team",
        "double(pmod(hash(id, 2), 30) + host) as home_score",
        "double(pmod(hash(id, 3), 40)) as away_score",
    )


def test_team_strengths_do_not_shuffle_edges_every_iteration(session, leagues):
    with traffic(session) as metrics:
        ratings = bradley_terry.fit_team_strengths(leagues).toPandas().set_index("team")
    games = leagues.toPandas()
    logits = games.home_team.map(
        ratings.strength + ratings.home_advantage
    ) - games.away_team.map(ratings.strength)
    residuals = (games.home_score > games.away_score) - by_hand.sigmoid(logits)
    team_residuals = (
        residuals.groupby(games.home_team)
        .sum()
        .sub(residuals.groupby(games.away_team).sum(), fill_value=0)
    )
    assert (team_residuals - ratings.strength).abs().max(skipna=False) <= 0.001
    assert metrics.shuffled_rows < 18 * LEAGUE_GAMES


def test_adjusted_margins_do_not_shuffle_edges_every_iteration(session, leagues):
    with traffic(session) as metrics:
        ratings = (
            linear.compute_adjusted_margins(leagues).toPandas().set_index("team").rating
        )
    games = leagues.toPandas()
    residuals = (
        games.home_score
        - games.away_score
        - games.home_team.map(ratings)
        + games.away_team.map(ratings)
    )
    team_residuals = (
        residuals.groupby(games.home_team)
        .sum()
        .sub(residuals.groupby(games.away_team).sum(), fill_value=0)
    )
    assert (team_residuals - ratings).abs().max(skipna=False) <= 0.005
    assert metrics.shuffled_rows < 18 * LEAGUE_GAMES


def test_pagerank_does_not_shuffle_edges_every_iteration(session, leagues):
    with traffic(session) as metrics:
        ranks = linear.compute_win_graph_pagerank(leagues).toPandas().set_index("team")
    edge_expr = "if(home_score > away_score, array(home_team, away_team), array(away_team, home_team))"
    edges_df = leagues.where("home_score != away_score").selectExpr(
        f"{edge_expr}[0] as winner", f"{edge_expr}[1] as loser"
    )
    games = edges_df.toPandas()
    contribs = (
        games.loser.map(ranks.strength / ranks.losses).groupby(games.winner).sum()
    )
    contribs = contribs.reindex(ranks.index, fill_value=0) + ranks.strength[
        ranks.losses == 0
    ].sum() / len(ranks)
    assert list(ranks.strength) == pytest.approx(
        list(0.15 + 0.85 * contribs), rel=0.0008
    )
    assert metrics.shuffled_rows < 18 * LEAGUE_GAMES


def test_read_after_upsert_shuffles_only_potentially_changed_rows(session, tmp_path):
    table = KeyedTable(Folder(session, str(tmp_path)), "id long, value int", ["id"])
    table.initialize(
        session.range(20_000).selectExpr("nullif(id, 1) as id", "1 as value")
    )
    table.upsert(
        session.range(0, 20_000, 200).selectExpr("id", "2 as value"),
        delete_where="id = 0",
    )
    with traffic(session) as metrics:
        assert table.read().toPandas().value.value_counts().to_dict() == {
            1: 19_900,
            2: 99,
        }
    assert metrics.shuffled_rows < 1000


def test_undersized_bloom_filter_does_not_lose_rows(session, monkeypatch):
    monkeypatch.setattr(keys, "SIEVE_WORDS", 4)
    df = session.range(1000).selectExpr("id", "1 as value")
    updates_df = session.range(99).selectExpr("id", "2 as value")
    assert 99 < keys.apply_bloom_filter(df, updates_df, ["id"]).count() < 1000
    assert sorted(keys.upserted(df, updates_df, ["id"]).collect()) == [
        (key, 1 + (key < 99)) for key in range(1000)
    ]


def write_multi_season_tables(folder, **tables):
    """Write 20 seasons of games in which the same 100 pairs of teams play five times per season."""
    games = [
        make_game(
            f"{season}-{week}-{pair}",
            season,
            week,
            f"{season}-09-0{week}",
            f"H{pair}",
            f"V{pair}",
            season % 7,
            week,
        )
        for season in range(2006, 2026)
        for week in range(1, 6)
        for pair in range(100)
    ]
    return write_tables(folder, games=games, **tables)


def test_incremental_features_do_not_shuffle_older_seasons(session, tmp_path):
    inputs = Inputs(session, write_multi_season_tables(tmp_path))
    predicate = "(season = 2025 and week = 5) or (home_team = 'H0' and week = 2)"
    with traffic(session) as metrics:
        features_df = inputs.build_features(
            range(2006, 2026), across_seasons=False, only=inputs.games.where(predicate)
        )
        rows = sorted(features_df.collect())
    assert rows == sorted(
        inputs.serving_features(range(2006, 2026)).where(predicate).collect()
    )
    assert metrics.shuffled_rows < 12_000


def test_train_serve_skew_shuffles_less_than_separate_feature_builds(session, tmp_path):
    data_dir = write_multi_season_tables(tmp_path)
    inputs = Inputs(session, data_dir)
    with traffic(session) as separate_metrics:
        feature_dfs = inputs.training_features(), inputs.serving_features(
            settings.TRAINING_SEASONS
        )
        expected = compare_feature_tables(*feature_dfs).toArrow()
    with traffic(session) as shared_metrics:
        assert_same_rows(monitoring.train_serve_skew(session, data_dir), expected)
    assert shared_metrics.shuffled_bytes < 0.75 * separate_metrics.shuffled_bytes


def test_boosted_trees_train_on_all_rows_with_bounded_partition_size(
    session, monkeypatch
):
    session.conf.set(settings.TASK_ROWS_KEY, 100 * len(FEATURES))
    feature_exprs = (
        f"double(pmod(hash(id, '{name}'), 9)) as {name}" for name in FEATURES
    )
    partition_sizes = []
    train_df = session.range(0, 1050, 1, 1).selectExpr(
        *feature_exprs, "int(id % 2) as home_win"
    )

    def spy_fit(estimator, df, original_fit=GBTClassifier.fit):
        partition_sizes.extend(
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        )
        return original_fit(estimator, df)

    monkeypatch.setattr(GBTClassifier, "fit", spy_fit)
    assert fit_boosted_trees(train_df, seed=1, trees=2).getNumTrees == 2
    assert (sum(partition_sizes), max(partition_sizes)) == (1050, 100)


def test_point_in_time_schedules_do_not_shuffle_older_seasons(session, tmp_path):
    moved_out = make_game("2025-1-0", 2010, 1, None, "A", "B")
    moved_in = make_game("2010-1-0", 2025, 1, None, "A", "B")
    feed = [
        update(1, moved_out, 2),
        update(2, moved_in, 2),
        update(3, moved_in | {"game_id": "2011-1-0"}, -1),
    ]
    inputs = Inputs(session, write_multi_season_tables(tmp_path, game_updates=feed))
    run_times = {
        1: DOWNLOADED_AT + timedelta(hours=1),
        3: DOWNLOADED_AT + timedelta(hours=3),
    }
    with traffic(session) as metrics:
        schedules = get_schedules_as_of_runs(
            inputs.raw("games"), inputs.updates, 2025, run_times
        ).toPandas()
    first_ids, last_ids = (
        set(schedules.game_id[schedules.run == run]) for run in run_times
    )
    assert (len(schedules), first_ids - last_ids, last_ids - first_ids) == (
        2000,
        {"2025-1-0"},
        {"2010-1-0"},
    )
    assert metrics.shuffled_rows < 8000
