"""Game and team tables updated incrementally from the schedule's change feed.

Streaming aggregations don't support retractions. The team tables therefore merge each batch into a stored
schedule and compute their updates from the before and after states of each changed game.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.folders import Folder
from formbook.operators.form import RECENT_GAMES, with_rates
from formbook.operators.keys import key_range_predicate, latest
from formbook.operators.recent_results import (
    NEEDS_REBUILD,
    RECENT_RESULTS_SCHEMA,
    compute_current_form,
    rebuild_recent_results,
    apply_result_changes,
)
from formbook.operators.schedule import (
    played,
    regular_season,
    filter_timed_games,
    normalize_games,
)
from formbook.operators.sides import build_team_log
from formbook.operators.updates import (
    STATE_COLUMNS,
    UPDATE_ORDER,
    build_state_deltas,
    normalize_updates,
)
from formbook.schema import TEAM_SEASON_KEYS
from formbook.sources.schedule_store import ScheduleStore
from formbook.sources.tables import KeyedTable
from formbook.streaming.live_table import (
    LiveTable,
    create_live_table,
    upsert_aggregates,
)
from formbook.workspace import ScratchTable

# Number of most recent results stored per team.
MAX_RETAINED_RESULTS = 8

_TOTALS_SCHEMA = "season int, team string, games long, wins long, points_for double, points_against double"


def current_games(updates: DataFrame, output: Folder) -> LiveTable:
    """Maintain the latest state of each game, excluding removed games. A batch writes only changed rows."""
    messages = normalize_updates(updates).select(
        *STATE_COLUMNS, "update_id", "updated_at", "removed"
    )
    latest_states = latest(messages, ["game_id"], UPDATE_ORDER)
    table = KeyedTable(
        output / "games", latest_states.drop("removed").schema, ["game_id"]
    )
    return create_live_table(
        latest_states,
        output,
        partial(upsert_aggregates, table, delete_where="removed"),
        table.read,
    )


def _build_signed_team_log(
    changes: DataFrame, game_filter: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Build the team log of changes passing ``game_filter``, with ``sign`` 1 for new states and -1 for old ones."""
    return build_team_log(
        game_filter(normalize_games(build_state_deltas(changes), keep=["sign"]))
    )


def team_totals(updates: DataFrame, output: Folder) -> LiveTable:
    """Maintain regular-season totals and rates per team and season by applying each batch's signed deltas."""
    schedule = ScheduleStore(output / "schedule")
    table = KeyedTable(output / "teams", _TOTALS_SCHEMA, TEAM_SEASON_KEYS)
    metric_exprs = {
        "games": "1L",
        "wins": "win",
        "points_for": "points_for",
        "points_against": "points_against",
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        deltas = _build_signed_team_log(
            schedule.merge(batch, batch_id), regular_season
        ).selectExpr(
            *TEAM_SEASON_KEYS,
            *(
                f"sign * coalesce({expr}, 0) as {name}"
                for name, expr in metric_exprs.items()
            ),
        )
        totals_in_range = table.read(batch_id - 1).filter(
            key_range_predicate(deltas, *TEAM_SEASON_KEYS)
        )
        previous_totals = totals_in_range.join(
            deltas.select(*TEAM_SEASON_KEYS).distinct(),
            list(TEAM_SEASON_KEYS),
            "left_semi",
        )
        sums = (F.sum(name).alias(name) for name in metric_exprs)
        table.upsert(
            previous_totals.unionByName(deltas).groupBy(*TEAM_SEASON_KEYS).agg(*sums),
            batch_id,
            "games = 0",
        )

    return create_live_table(
        normalize_updates(updates),
        output,
        process_batch,
        lambda: with_rates(table.read()),
    )


def team_form(
    updates: DataFrame, output: Folder, kept: int = MAX_RETAINED_RESULTS
) -> LiveTable:
    """Maintain each team's form over its last three regular-season results.

    The latest ``kept`` results are stored per team and updated incrementally by each batch. The schedule
    is scanned for older games only when retractions leave a team with fewer than three.
    """
    if kept < RECENT_GAMES:
        raise ValueError(
            f"the form needs {RECENT_GAMES} results to be kept, not {kept}"
        )
    schedule = ScheduleStore(output / "schedule")
    table = KeyedTable(output / "teams", RECENT_RESULTS_SCHEMA, ["team"])

    def filter_eligible_games(games: DataFrame) -> DataFrame:
        return filter_timed_games(played(regular_season(games)))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        team_log = _build_signed_team_log(
            schedule.merge(batch, batch_id), filter_eligible_games
        )
        with ScratchTable(
            apply_result_changes(table.read(batch_id - 1), team_log, kept)
        ) as teams:
            if not (teams_to_rebuild := teams.filter(NEEDS_REBUILD)).isEmpty():
                history = build_team_log(
                    filter_eligible_games(normalize_games(schedule.games(batch_id)))
                )
                teams = teams.filter(f"not {NEEDS_REBUILD}").unionByName(
                    rebuild_recent_results(teams_to_rebuild, history, kept)
                )
            table.upsert(teams, batch_id, delete_where="results = 0")

    return create_live_table(
        normalize_updates(updates),
        output,
        process_batch,
        lambda: compute_current_form(table.read()),
    )
