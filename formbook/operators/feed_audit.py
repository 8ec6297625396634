"""Reconcile the change feed against a full schedule download to detect missing updates."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from formbook.operators.keys import latest
from formbook.operators.updates import (
    STATE_COLUMNS,
    UPDATE_ORDER,
    build_download_states,
)

AGREE = "agree"

_COMPARED_COLUMNS = STATE_COLUMNS[1:]

# The first matching condition determines a game's status; the default is AGREE.
_STATUS_RULES = (
    ("feed is null", "only_download"),
    ("download is null and feed.removed", AGREE),
    ("download is null", "only_feed"),
    ("feed.removed", "removed_in_feed"),
    ("differing != ''", "differs"),
)


def audit_feed(
    raw_games: DataFrame, updates: DataFrame, downloaded_at: datetime
) -> DataFrame:
    """Compare each game's ``download`` state with its ``feed`` state as of ``downloaded_at``.

    Updates are selected by event time, so late arrivals still count. Games last changed before the
    feed started are not expected in it, and are excluded unless the feed contains them anyway.
    """
    updates_as_of = updates.filter(f"updated_at <= timestamp_ntz '{downloaded_at}'")
    latest_states = latest(
        updates_as_of.select(*STATE_COLUMNS, *UPDATE_ORDER, "removed"),
        ["game_id"],
        UPDATE_ORDER,
    )
    feed = latest_states.selectExpr("game_id", "struct(* except (game_id)) as feed")
    download = build_download_states(raw_games).select(
        "game_id", struct(*_COMPARED_COLUMNS, "updated_at").alias("download")
    )
    expected_in_feed = (
        col("download.updated_at") >= updates.agg(F.min("updated_at")).scalar()
    )

    diff_sql = ", ".join(
        f"if(download.{name} <=> feed.{name}, null, '{name}')"
        for name in _COMPARED_COLUMNS
    )
    when_clauses = " ".join(
        f"when {condition} then '{status}'" for condition, status in _STATUS_RULES
    )
    return (
        download.join(feed, "game_id", "full")
        .filter(col("feed").isNotNull() | expected_in_feed)
        .withColumn("differing", expr(f"concat_ws(',', {diff_sql})"))
        .withColumn("status", expr(f"case {when_clauses} else '{AGREE}' end"))
        .selectExpr(
            "game_id",
            "status",
            "if(status = 'differs', differing, null) as differing_columns",
            "download.updated_at as download_updated_at",
            "feed.updated_at as feed_updated_at",
            "download is not null and coalesce(feed.updated_at < download.updated_at, true) as feed_behind",
            "download",
            "feed",
        )
    )
