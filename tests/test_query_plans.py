"""Check that the physical query plans scale to large tables."""

import re

import pytest

from formbook.operators.keys import drop_conflicting_rows, lookup_join
from formbook.operators.lines import join_raw_lines
from formbook.plans import features, league, markets, monitoring
from formbook.ratings.graph import Graph
from formbook.sources.inputs import Inputs


@pytest.fixture
def final_plan(capsys):
    """Return a function that executes a DataFrame and returns its final physical plan."""

    def explain(df):
        df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def session(spark):
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    isolated_session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return isolated_session


def test_training_features_scan_each_input_once_without_python_udfs(
    session, sample_dir, final_plan
):
    plan = final_plan(Inputs(session, sample_dir).training_features())
    scans = re.findall(
        r"FileScan parquet .*/(\w+)\.parquet.*PushedFilters: (.*), ReadSchema: (.*)",
        plan,
    )
    assert sorted(name for name, _, _ in scans) == ["betting_lines", "games", "teams"]
    _, pushed_filters, read_schema = next(scan for scan in scans if scan[0] == "games")
    assert "EqualTo(game_type,REG)" in pushed_filters and "In(season" in pushed_filters
    assert "notes" not in read_schema and "stadium" not in read_schema
    assert not re.search("Python|Arrow|Broadcast|Cartesian|SinglePartition", plan)


def test_training_frame_does_not_rescan_lines_and_teams(
    session, sample_dir, final_plan
):
    plan = final_plan(features.training_frame(session, sample_dir))
    assert re.findall(r"FileScan parquet .*/(\w+)\.parquet", plan) == ["games"]
    assert not re.search(
        "SortAggregate|Python|Arrow|Broadcast|Cartesian|SinglePartition", plan
    )


def test_rating_iterations_shuffle_only_team_values(session, final_plan):
    edges_df = session.range(100).selectExpr(
        "2020 as season", "string(id) as team", "string(99 - id) as opponent"
    )
    with Graph(edges_df) as graph:
        plans = [
            final_plan(graph.facing(graph.teams.selectExpr("*", f"{value}D as value")))
            for value in (1, 2)
        ]
    for plan in plans:
        above_join, edges_side = plan.split("InMemoryTableScan")[0].split(
            "SortMergeJoin"
        )
        assert "Exchange" not in above_join + edges_side
        assert "string" not in plan


def test_season_totals_prune_date_column(session, sample_dir, final_plan):
    assert "gameday" not in final_plan(league.team_season_totals(session, sample_dir))


def test_as_of_quote_lookup_avoids_join(session, sample_dir, final_plan):
    assert "Join" not in final_plan(
        markets.forecast_against_market(session, sample_dir)
    )


def test_top_ten_limit_is_applied_before_shuffle(session, sample_dir, final_plan):
    assert re.search(
        "WindowGroupLimit.*Partial",
        final_plan(monitoring.costliest_misses(session, sample_dir)),
    )


@pytest.fixture
def splitting(session):
    """Return a session with AQE thresholds low enough to treat small partitions as skewed."""
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    return session


def test_join_raw_lines_uses_skew_join_for_hot_game_id(splitting, final_plan):
    games_df = splitting.range(0, 30_000, 1, 8).selectExpr(
        "string(id) as game_id", "'A' as home_team"
    )
    lines_df = games_df.selectExpr(
        "if(game_id % 3 = 0, '0', game_id) as game_id",
        "sha1(game_id) as team_favorite_id",
    )
    assert "skew=true" in final_plan(join_raw_lines(games_df, lines_df))


def test_lookup_join_uses_skew_join_with_aggregated_dimension(splitting, final_plan):
    fact_df = splitting.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) as key", "sha1(string(id)) as payload"
    )
    dim_df = drop_conflicting_rows(
        splitting.range(0, 60_000, 1, 8).selectExpr("id % 30000 as key", "1 as detail"),
        ["key"],
    )
    assert "skew=true" not in final_plan(fact_df.join(dim_df, "key", "left"))
    assert "skew=true" in final_plan(lookup_join(fact_df, dim_df, ["key"]))
