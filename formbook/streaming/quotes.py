"""Summaries, signals and picks updated incrementally from the spread quote feed."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, window

from formbook.folders import Folder
from formbook.models.linear import LinearModel
from formbook.operators.keys import add_new_columns, key_range_predicate, latest
from formbook.operators.lines import FAVORITE_BY_SIGN
from formbook.operators.picks import with_pick
from formbook.operators.quotes import QUOTE_STRUCT, QUOTE_ORDER, filter_valid_quotes
from formbook.sources.tables import KeyedTable
from formbook.streaming.feeds import deduplicate_messages
from formbook.streaming.live_table import (
    LiveTable,
    create_live_table,
    upsert_aggregates,
)
from formbook.workspace import ScratchTable, create_empty_df

# A session ends after a gap longer than BURST_PAUSE_MINUTES. It is reported as a burst if it has at least
# BURST_MIN_QUOTES quotes and a spread range of at least BURST_MIN_RANGE points.
BURST_PAUSE_MINUTES = 30
BURST_MIN_QUOTES = 3
BURST_MIN_RANGE = 1

_SUMMARY_AGGREGATES = (
    "count(1) as quotes",
    f"min({QUOTE_STRUCT}) as first_quote",
    f"max({QUOTE_STRUCT}) as last_quote",
    "min(spread) as min_spread",
    "max(spread) as max_spread",
)


def line_windows(quotes: DataFrame, output: Folder) -> LiveTable:
    """Aggregate each game's quotes in one-hour tumbling windows. A late quote updates its window."""
    hourly_stats = (
        deduplicate_messages(filter_valid_quotes(quotes), "quote_id")
        .groupBy("game_id", window("quoted_at", "1 hour"))
        .agg(*map(expr, _SUMMARY_AGGREGATES), expr("avg(spread) as mean_spread"))
        .selectExpr(
            "game_id",
            "window.start as window_start",
            "quotes",
            "first_quote.spread as first_spread",
            "last_quote.spread as last_spread",
            "min_spread",
            "max_spread",
            "mean_spread",
        )
    )
    table = KeyedTable(
        output / "windows", hourly_stats.schema, ["game_id", "window_start"]
    )
    return create_live_table(
        hourly_stats, output, partial(upsert_aggregates, table), table.read
    )


def quote_bursts(quotes: DataFrame, output: Folder) -> LiveTable:
    """Detect bursts: sessions of closely spaced quotes in which a game's spread moves.

    Spark's session windows can't update a session once it is emitted, which late quotes require.
    Every session is therefore stored with mergeable aggregates. Each batch aggregates its quotes across
    all books into time slots the length of the session gap, then merges them with adjacent sessions only.
    """
    deduplicated = deduplicate_messages(filter_valid_quotes(quotes), "quote_id")
    keys = ["game_id", "burst_start"]
    table = KeyedTable(
        output / "runs",
        _merge_sessions(
            _slots(create_empty_df(output.spark, deduplicated.schema))
        ).schema,
        keys,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with ScratchTable(_slots(batch)) as slots:
            existing_sessions = table.read(batch_id - 1).filter(
                key_range_predicate(slots, "game_id")
            )
            with ScratchTable(
                _find_adjacent_sessions(slots, existing_sessions)
            ) as adjacent_sessions:
                merged = _merge_sessions(
                    slots.drop("slot").unionByName(
                        adjacent_sessions.drop("burst_start")
                    )
                )
                table.upsert(
                    merged.join(adjacent_sessions.select(*keys), keys, "full"),
                    batch_id,
                    "quotes is null",
                )

    return create_live_table(
        deduplicated, output, process_batch, lambda: _select_bursts(table.read())
    )


def _time_slot_expr(timestamp_column: str) -> str:
    """Return SQL for the slot index. Uses calendar fields, as timestamp differences depend on the session time zone."""
    minutes_expr = f"(unix_date(date({timestamp_column})) * 24L + hour({timestamp_column})) * 60 + minute({timestamp_column})"
    return f"floor(({minutes_expr}) / {BURST_PAUSE_MINUTES})"


def _slots(quotes: DataFrame) -> DataFrame:
    """Aggregate quotes by game and time slot. Quotes in the same slot always belong to the same session."""
    grouped = quotes.groupBy("game_id", expr(f"{_time_slot_expr('quoted_at')} as slot"))
    return grouped.agg(
        *map(expr, _SUMMARY_AGGREGATES), expr("collect_set(book) as books")
    )


def _find_adjacent_sessions(slots: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the sessions that overlap one of the given slots or an adjacent slot."""
    slot_range_expr = f"explode(sequence({_time_slot_expr('burst_start')} - 1, {_time_slot_expr('last_quote.quoted_at')} + 1)) as slot"
    matched_keys = sessions.selectExpr("game_id", "burst_start", slot_range_expr).join(
        slots, ["game_id", "slot"], "left_semi"
    )
    return sessions.join(matched_keys, ["game_id", "burst_start"], "left_semi")


def _merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge slots and sessions. The window processes at most a few rows per game and slot in the batch."""
    window_spec = "partition by game_id order by first_quote"
    previous_end = f"max(last_quote.quoted_at) over ({window_spec} rows between unbounded preceding and 1 preceding)"
    is_new_session = f"first_quote.quoted_at > {previous_end} + interval {BURST_PAUSE_MINUTES} minutes"
    return (
        partial_sessions.selectExpr("*", f"{is_new_session} as after_pause")
        .selectExpr(
            "*",
            f"count_if(after_pause) over ({window_spec} rows unbounded preceding) as run",
        )
        .groupBy("game_id", "run")
        .agg(
            expr("min(first_quote.quoted_at) as burst_start"),
            expr("sum(quotes) as quotes"),
            expr("min(first_quote) as first_quote"),
            expr("max(last_quote) as last_quote"),
            expr("min(min_spread) as min_spread"),
            expr("max(max_spread) as max_spread"),
            expr("array_distinct(flatten(collect_set(books))) as books"),
        )
        .drop("run")
    )


def _select_bursts(sessions: DataFrame) -> DataFrame:
    return sessions.selectExpr(
        "game_id",
        "burst_start",
        "last_quote.quoted_at as burst_end",
        "quotes",
        "bigint(size(books)) as books",
        "max_spread - min_spread as spread_range",
        "last_quote.spread - first_quote.spread as net_move",
    ).filter(f"quotes >= {BURST_MIN_QUOTES} and spread_range >= {BURST_MIN_RANGE}")


def rescored_games(
    quotes: DataFrame, output: Folder, features: DataFrame, model: LinearModel
) -> LiveTable:
    """Maintain the pick for each game in the static ``features`` table using its latest quoted spread."""
    latest_lines = (
        latest(filter_valid_quotes(quotes).drop("book"), ["game_id"], QUOTE_ORDER)
        .withColumnRenamed("spread", "spread_line")
        .withColumn("home_favorite", expr(FAVORITE_BY_SIGN))
    )
    predictions = model.predict(
        add_new_columns(latest_lines, features, ["game_id"], "inner")
    )
    picks = with_pick(predictions).select(
        "game_id", "quote_id", "spread_line", "p_home", "pred_winner"
    )
    table = KeyedTable(output / "picks", picks.schema, ["game_id"])
    return create_live_table(
        picks, output, partial(upsert_aggregates, table), table.read
    )
