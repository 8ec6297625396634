"""Check that Timeline matches standard window functions regardless of how it is split into blocks."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from formbook import settings
from formbook.operators.timeline import BLOCK_COLUMN, Timeline, with_preceding_totals
from formbook.workspace import session_setting, create_literal_df
from tests.compare import assert_same_rows

ORDER = ("moment is null", "moment", "id")
WINDOW = "partition by key order by moment nulls last, id"


@pytest.fixture(scope="module")
def events(cramped):
    """Return events with three hot keys (one null), several small groups, and many tied timestamps and nulls."""
    rng = random.Random(3)
    keys = ["hot", "hot", None, 'ü"\\', *"abcxyz"]
    timestamps = [
        None,
        *(
            datetime(2025, 3, 9, 2, 30) + timedelta(microseconds=offset)
            for offset in range(5)
        ),
    ]
    rows = [
        (
            rng.choice(keys if i % 10 == 0 else keys[:4]),
            rng.choice(timestamps),
            f"é{i}",
            value,
        )
        for i, value in enumerate(rng.choices([None, *range(-5, 9)], k=1200))
    ]
    return create_literal_df(
        cramped, rows, "key string, moment timestamp_ntz, id string, value int"
    )


@pytest.fixture(scope="module")
def timeline(events):
    return Timeline(events, ["key"], ORDER)


def test_large_groups_are_split_into_bounded_blocks(timeline):
    assert timeline.is_cut
    assert (
        timeline.in_blocks()
        .groupBy("key", BLOCK_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        == 32
    )


@pytest.mark.parametrize("length", [1, 3, 50, 5000])
def test_look_back_matches_sliding_window(events, timeline, length):
    aggregates = {"seen": "count(1)", "total": "sum(value)", "previous": "last(id)"}
    window = f"over ({WINDOW} rows between {length} preceding and 1 preceding)"
    expected_df = events.selectExpr(
        "*", *(f"{sql} {window} as {name}" for name, sql in aggregates.items())
    )
    assert_same_rows(timeline.look_back(length, aggregates), expected_df)


@pytest.mark.parametrize(
    ("span", "bounds"),
    [
        ("so_far", "unbounded preceding and current row"),
        ("before", "unbounded preceding and 1 preceding"),
        ("after", "1 following and unbounded following"),
    ],
)
@pytest.mark.parametrize("condition", ["true", "value = 8 and moment is not null"])
def test_running_totals_match_window_even_with_empty_blocks(
    events, timeline, span, bounds, condition
):
    filtered_df = events.filter(condition)
    window = f"over ({WINDOW} rows between {bounds})"
    expected_df = filtered_df.selectExpr(
        "*",
        f"coalesce(sum(value) {window}, 0) as total",
        f"max(id) {window} as high",
        f"min(value) {window} as low",
    )
    aggregates = {
        "total": ("sum", "value"),
        "high": ("max", "id"),
        "low": ("min", "value"),
    }
    assert_same_rows(timeline.running(aggregates, span, filtered_df), expected_df)


def test_preceding_totals_exclude_rows_with_same_timestamp(events):
    df = events.filter("moment is not null")
    expected_df = df.selectExpr(
        "*", "rank() over (partition by key order by moment) - 1L as earlier"
    )
    assert_same_rows(
        with_preceding_totals(df, ["key"], ["moment"], "id", {"earlier": ("sum", "1")}),
        expected_df,
    )


def test_block_boundaries_are_downsampled_to_max_blocks(events):
    with session_setting(events.sparkSession, settings.MAX_BLOCKS_KEY, 8):
        capped_timeline = Timeline(events, ["key"], ORDER)
    assert 1 < capped_timeline.in_blocks().select(BLOCK_COLUMN).distinct().count() <= 8
    expected_df = events.selectExpr(
        "*",
        f"sum(value) over ({WINDOW} rows between 3 preceding and 1 preceding) as total",
    )
    assert_same_rows(capped_timeline.look_back(3, {"total": "sum(value)"}), expected_df)


def test_default_settings_split_hot_key(spark):
    skewed_df = spark.range(1_000_000).selectExpr(
        "if(id % 3 = 0, -1, id div 20) as key", "id"
    )
    split_timeline = Timeline(skewed_df, ["key"], ["id"])
    max_block_size = (
        split_timeline.in_blocks()
        .groupBy("key", BLOCK_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_block_size < 2 * settings.get_block_rows(spark)
    hot_key_df = split_timeline.look_back(1, {"previous": "last(id)"}).filter(
        "key = -1"
    )
    assert hot_key_df.filter("not (previous <=> nullif(id - 3, -3))").count() == 0


def test_empty_input_produces_empty_timeline(events):
    assert (
        Timeline(events.filter("false"), ["key"], ORDER)
        .running({"total": ("sum", "value")})
        .count()
        == 0
    )
