"""Process the schedule's change data capture (CDC) feed. Each update contains a game's full new state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.operators.columns import number_column, text_column
from formbook.operators.keys import drop_exact_duplicates, latest, lookup_join
from formbook.operators.schedule import (
    SCORE_COLUMNS,
    deduplicate_games,
    played,
    regular_season,
    filter_timed_games,
    normalize_games,
    with_label,
)
from formbook.operators.sides import build_team_log
from formbook.operators.timeline import Timeline
from formbook.schema import (
    FEATURE_TOLERANCE,
    FEATURES,
    GAME_STATE_SCHEMA,
    LABEL,
    TEAM_SEASON_KEYS,
    TIME_COLUMN_ALIASES,
    find_first_column,
)
from formbook.workspace import materialize

UPDATE_ORDER = ("updated_at", "update_id")
STATE_COLUMNS = (
    "game_id",
    "season",
    "week",
    "game_type",
    "gameday",
    "home_team",
    "away_team",
    *SCORE_COLUMNS,
)

# Storage schema for games. Deleted games are kept as tombstones (``removed``) so an older update can't
# restore them. ``replaced`` holds the previous state, which derived per-team tables must retract.
_REPLACED_STATE_TYPE = f"struct<{GAME_STATE_SCHEMA}, removed boolean>"
_STATE_STRUCT = f"struct({', '.join(STATE_COLUMNS)}, removed)"
STORED_GAME_SCHEMA = (
    f"{GAME_STATE_SCHEMA}, updated_at timestamp_ntz, update_id bigint, removed boolean, "
    f"origin string, replaced {_REPLACED_STATE_TYPE}"
)

# Downloaded states get the maximum update ID, so only an update with a later timestamp replaces them.
_DOWNLOAD_UPDATE_ID = 2**63 - 1


def normalize_updates(feed: DataFrame) -> DataFrame:
    """Replace NaN scores in the feed with null."""
    return feed.withColumns(
        {score: number_column(feed, score) for score in SCORE_COLUMNS}
    )


def get_reported_results(updates: DataFrame) -> DataFrame:
    """Return the updates that have both scores and are not deletes, with the label added."""
    return with_label(played(updates.filter("not removed")))


def build_download_states(raw_games: DataFrame) -> DataFrame:
    """Convert a downloaded schedule to the storage schema, deduplicated to one row per game."""
    games = raw_games.withColumn(
        "gameday", text_column(find_first_column(raw_games, TIME_COLUMN_ALIASES))
    )
    return deduplicate_games(
        normalize_games(games, keep=["gameday", "updated_at"])
    ).selectExpr(
        *STATE_COLUMNS,
        "cast(updated_at as timestamp_ntz) as updated_at",
        f"{_DOWNLOAD_UPDATE_ID}L as update_id",
        "false as removed",
        "'kept' as origin",
        f"cast(null as {_REPLACED_STATE_TYPE}) as replaced",
    )


def get_newer_states(
    stored: DataFrame, updates: DataFrame, download: DataFrame | None = None
) -> DataFrame:
    """Return the rows to upsert: each game's latest update or downloaded state, if newer than the stored one.

    The result uses the storage schema. Timestamp ties are broken by the highest update ID.
    """
    columns = (*STATE_COLUMNS, *UPDATE_ORDER, "removed")
    candidates = updates.selectExpr(*columns, "false as downloaded")
    if download is not None:
        candidates = candidates.unionByName(
            download.selectExpr(*columns, "true as downloaded")
        )
    existing = stored.selectExpr(
        "game_id",
        "struct(updated_at, update_id) as known",
        "origin",
        f"{_STATE_STRUCT} as replaced",
    )
    origin = "case when downloaded then 'kept' when origin in ('kept', 'updated') then 'updated' else 'inserted' end"
    return (
        latest(candidates, ["game_id"], UPDATE_ORDER)
        .join(existing, "game_id", "left")
        .filter("known is null or struct(updated_at, update_id) > known")
        .selectExpr(*columns, f"{origin} as origin", "replaced")
    )


def build_state_deltas(changes: DataFrame) -> DataFrame:
    """Convert the output of ``get_newer_states`` to deltas: ``sign`` is 1 for additions and -1 for retractions."""
    deltas = changes.selectExpr(
        f"stack(2, 1, {_STATE_STRUCT}, -1, replaced) as (sign, state)"
    )
    return deltas.filter("not state.removed").select("sign", "state.*")


def build_version_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each game, with version numbers and validity intervals."""
    tracked_cols = ("game_type", "gameday", *SCORE_COLUMNS, "removed")
    state_expr = f"struct({', '.join(tracked_cols)})"
    deduplicated = drop_exact_duplicates(
        updates.select("game_id", *UPDATE_ORDER, *tracked_cols), "update_id"
    )
    timeline = Timeline(deduplicated, ["game_id"], UPDATE_ORDER)
    changes = timeline.look_back(1, {"previous": f"last({state_expr})"}).filter(
        f"not (previous <=> {state_expr})"
    )
    versions = timeline.running({"version_no": ("sum", "1")}, rows=changes)
    history = timeline.running(
        {"valid_to": ("min", "updated_at")}, span="after", rows=versions
    )
    return history.selectExpr(
        "game_id",
        "int(version_no) as version_no",
        *tracked_cols,
        "updated_at as valid_from",
        "valid_to",
    )


def compute_record_at_kickoff(updates: DataFrame) -> DataFrame:
    """Return the team's point-in-time season record at kickoff for each regular-season game and side.

    The record is a running sum of result deltas, evaluated at each kickoff. Any deltas that a game
    produced before its own kickoff are subtracted.
    """
    latest_states = latest(
        updates.select(*STATE_COLUMNS, *UPDATE_ORDER, "removed"),
        ["game_id"],
        UPDATE_ORDER,
    )
    scheduled = filter_timed_games(
        regular_season(normalize_games(latest_states.filter("not removed")))
    )
    kickoffs = materialize(
        build_team_log(scheduled).select(
            *TEAM_SEASON_KEYS, "game_id", "side", "game_time"
        )
    )
    deltas = materialize(_build_result_deltas(updates))

    metrics = ("games", "wins", "point_diff")
    kickoff_events = kickoffs.withColumnRenamed("game_time", "moment").selectExpr(
        "*", "game_id as id"
    )
    events = kickoff_events.unionByName(
        deltas.drop("game_id"), allowMissingColumns=True
    )
    timeline = Timeline(events, ["team", "season"], ["moment", "side is null", "id"])
    totals = timeline.running(
        {f"all_{name}": ("sum", name) for name in metrics}
    ).filter("side is not null")

    same_game_totals = (
        lookup_join(deltas, kickoffs, [*TEAM_SEASON_KEYS, "game_id"], "inner")
        .filter("moment < game_time")
        .groupBy("game_id", "side")
        .agg(*(F.sum(name).alias(f"own_{name}") for name in metrics))
    )
    record_exprs = (
        f"all_{name} - coalesce(own_{name}, 0) as known_{name}" for name in metrics
    )
    return totals.join(same_game_totals, ["game_id", "side"], "left").selectExpr(
        "game_id", "side", "team", *record_exprs
    )


def _build_result_deltas(updates: DataFrame) -> DataFrame:
    """Build deltas to team records in arrival order: each newer update retracts the prior state and adds its own."""
    columns = (
        *UPDATE_ORDER,
        "season",
        "game_type",
        "home_team",
        "away_team",
        *SCORE_COLUMNS,
        "removed",
    )
    deduplicated = drop_exact_duplicates(
        updates.select("game_id", "received_at", *columns), "update_id"
    )
    events = deduplicated.selectExpr(
        "game_id", "received_at", "update_id", f"struct({', '.join(columns)}) as state"
    )
    state_deltas = (
        Timeline(events, ["game_id"], ["received_at", "update_id"])
        .running({"known": ("max", "state")}, span="before")
        .filter("known is null or state > known")
        .selectExpr(
            "game_id", "received_at", "stack(2, 1, state, -1, known) as (sign, signed)"
        )
        .select("game_id", "received_at", "sign", "signed.*")
    )
    return build_team_log(
        get_reported_results(regular_season(state_deltas))
    ).selectExpr(
        *TEAM_SEASON_KEYS,
        "game_id",
        "received_at as moment",
        "concat_ws(':', update_id, sign) as id",
        "sign as games",
        "sign * win as wins",
        "sign * margin as point_diff",
    )


def diff_features(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the games that differ between two feature tables, with their new values (old values if dropped).

    Adds ``change_type`` and, for a changed game, the number of ``changed_features``.
    """
    base_cols = ("season", "week", "home_team", "away_team", LABEL)
    base_cols_match = " and ".join(f"old.{name} <=> new.{name}" for name in base_cols)
    changed_count = " + ".join(
        f"int(abs(new.{name} - old.{name}) > {FEATURE_TOLERANCE})" for name in FEATURES
    )
    return (
        before.selectExpr("game_id", "struct(* except (game_id)) as old")
        .join(
            after.selectExpr("game_id", "struct(* except (game_id)) as new"),
            "game_id",
            "full",
        )
        .selectExpr("*", f"{changed_count} as changed_features")
        .filter(
            f"old is null or new is null or changed_features > 0 or not ({base_cols_match})"
        )
        .selectExpr(
            "game_id",
            *(
                f"if(new is null, old.{name}, new.{name}) as {name}"
                for name in (*base_cols, *FEATURES)
            ),
            "case when old is null then 'added' when new is null then 'dropped' else 'changed' end as change_type",
            "changed_features",
        )
    )
