"""Incremental refresh: find the training features affected by input changes and recompute them.

A changed result affects the game itself, both teams' next three games, and their next season. In those downstream
games only that team's features change, so opponents keep their stored values and their histories are not recomputed.
"""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, row_number, struct

from formbook.operators.features import conform_features
from formbook.operators.form import (
    FORM_FEATURES,
    RECENT_GAMES,
    season_totals,
    with_history,
    with_rates,
)
from formbook.operators.keys import lookup_join, apply_bloom_filter, with_bloom_flag
from formbook.operators.lines import filter_lines_by_season, with_market_features
from formbook.operators.schedule import (
    SCORE_COLUMNS,
    filter_seasons,
    needs_fallback_calendar,
    regular_season,
    with_fallback_calendar,
    with_label,
)
from formbook.operators.sides import (
    GAME_ORDER,
    GAME_SORT_KEY,
    SIDES,
    join_sides,
    build_team_log,
    with_team_prefilter_flag,
)
from formbook.operators.teams import with_geography, with_team_details
from formbook.operators.timeline import Timeline
from formbook.schema import TEAM_SEASON_KEYS
from formbook.workspace import ScratchTable, as_struct_type, materialize

# All per-game inputs to the features. Games that are not ``featured`` only feed the next season's priors.
FACTS_SCHEMA = """game_id string, week int, game_time timestamp_ntz, home_team string, away_team string,
    home_score double, away_score double, featured boolean, spread_line double, home_favorite int, season int"""

# The fact columns that other games' features depend on.
_GAME_HISTORY_COLUMNS = (
    "season",
    "game_time",
    "home_team",
    "away_team",
    *SCORE_COLUMNS,
    "featured",
)
_HISTORY_FEATURES = [
    f"{side}_{name}"
    for side in SIDES
    for name in ("prev_win_pct", "prev_pdpg", *FORM_FEATURES)
]


class FeatureInputs:
    """The normalized games and lines used to build the training features for ``seasons``."""

    def __init__(
        self, games: DataFrame, lines: DataFrame | None, seasons: Collection[int]
    ):
        self._featured = list(seasons)
        self._seasons = sorted({*seasons, *(season - 1 for season in seasons)})
        self._games = filter_seasons(regular_season(games), self._seasons).drop(
            "game_type"
        )
        self._lines = filter_lines_by_season(lines, seasons)
        self._undated = needs_fallback_calendar(filter_seasons(self._games, seasons))

    @cached_property
    def digests(self) -> dict[int, str]:
        """Per-season checksums for detecting changed facts. Requires a scan, but shuffles no input rows."""
        digest_parts = {season: [season in self._featured] for season in self._seasons}
        tables = [
            self._games.withColumn("undated", self._undated),
            *([] if self._lines is None else [self._lines]),
        ]
        # Hash the row as JSON, because a hash of the raw values can't distinguish which column is null.
        digest = expr("sum(cast(xxhash64(to_json(struct(*))) as decimal(28)))")
        for table in tables:
            has_season = "season" in table.columns
            checksums = dict(
                table.groupBy("season" if has_season else lit("all"))
                .agg(digest)
                .collect()
            )
            for season in self._seasons:
                digest_parts[season].append(
                    checksums.get(season if has_season else "all")
                )
        return {
            season: " ".join(map(str, parts)) for season, parts in digest_parts.items()
        }

    def facts(self, seasons: Collection[int]) -> DataFrame:
        """Build the fact rows for the given seasons, conforming to ``FACTS_SCHEMA``."""
        # Deduplicate on the lines' join keys so that both steps share one shuffle.
        games = with_fallback_calendar(
            filter_seasons(self._games, seasons).dropDuplicates(["game_id", "season"]),
            self._undated,
        )
        games_with_lines = with_market_features(
            games, filter_lines_by_season(self._lines, seasons)
        )
        flagged_games = games_with_lines.withColumn(
            "featured", col("season").isin(self._featured)
        )
        return flagged_games.to(as_struct_type(FACTS_SCHEMA))


def diff_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return the changed keys with their ``old`` row (null for inserts) and ``new`` row (null for deletes)."""
    row_struct = struct(*after.drop(key).columns)
    joined = before.select(key, row_struct.alias("old")).join(
        after.select(key, row_struct.alias("new")), key, "full"
    )
    return joined.filter(f"{key} is not null and not old <=> new")


def diff_facts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Apply ``diff_rows`` to two fact tables, prefiltering so that most unchanged rows shuffle only a hash."""
    digest = expr(
        f"xxhash64({', '.join(f'{name}, {name} is null' for name in after.columns)})"
    )
    old, new = (facts.withColumn("digest", digest) for facts in (before, after))
    signed_digests = old.selectExpr("digest", "-1 as sign").union(
        new.selectExpr("digest", "1 as sign")
    )
    unmatched = (
        signed_digests.groupBy("digest")
        .agg(expr("sum(sign) as balance"))
        .filter("balance != 0")
    )
    return diff_rows(
        *(
            apply_bloom_filter(facts, unmatched, ["digest"]).drop("digest")
            for facts in (old, new)
        ),
        "game_id",
    )


def find_affected_games(
    facts: DataFrame, changed_games: DataFrame, changed_teams: DataFrame
) -> DataFrame:
    """Return the featured games whose features may have changed, with the priors and form of each affected side."""
    change_log = _build_signed_team_log(changed_games)
    form = _compute_affected_form(
        facts.filter("featured"), change_log.filter("featured")
    )
    priors = materialize(_compute_affected_priors(facts, change_log))
    detail_changes = materialize(
        changed_teams.selectExpr("team", "true as details_moved")
    )

    affected_ids = changed_games.select("game_id").union(form.select("game_id"))
    games = with_bloom_flag(
        facts.filter("featured"), ["game_id"], affected_ids, "by_id"
    )
    games = with_team_prefilter_flag(
        with_team_prefilter_flag(games, priors.filter("priors_moved"), "by_priors"),
        detail_changes,
        "by_details",
    )
    games = games.filter("by_id or by_priors or by_details")

    games = games.join(
        changed_games.selectExpr("game_id", "true as changed"), "game_id", "left"
    )
    games = join_sides(
        join_sides(games.join(form, "game_id", "left"), priors), detail_changes
    )
    side_conditions = (
        f"{side}_days_rest is not null or {side}_priors_moved or {side}_details_moved"
        for side in SIDES
    )
    return games.filter(" or ".join(["changed", *side_conditions])).select(
        *facts.columns, *_HISTORY_FEATURES
    )


def recompute_features(
    affected_games: DataFrame, stored_features: DataFrame, teams: DataFrame
) -> DataFrame:
    """Recompute features for the output of ``find_affected_games``. Unaffected sides keep their stored values."""
    joined = affected_games.join(
        stored_features.select("game_id", struct(*_HISTORY_FEATURES).alias("stored")),
        "game_id",
        "left",
    )
    merged = joined.withColumns(
        {name: coalesce(name, f"stored.{name}") for name in _HISTORY_FEATURES}
    )
    enriched = with_label(with_geography(with_team_details(merged, teams)))
    return conform_features(
        enriched.withColumn("rest_diff", expr("home_days_rest - away_days_rest"))
    )


def _build_signed_team_log(changed_games: DataFrame) -> DataFrame:
    """Build a team log of history changes, with ``sign`` 1 for added rows and -1 for retracted rows."""
    history_changes = changed_games.filter(
        " or ".join(f"not old.{name} <=> new.{name}" for name in _GAME_HISTORY_COLUMNS)
    )
    signed_rows = history_changes.selectExpr(
        "game_id", "stack(2, 1, new, -1, old) as (sign, state)"
    ).filter("state is not null")
    return build_team_log(signed_rows.select("game_id", "sign", "state.*"))


def _compute_affected_priors(facts: DataFrame, change_log: DataFrame) -> DataFrame:
    """Compute priors for team seasons that contain a changed game or follow a season whose totals changed."""
    totals_changed = " or ".join(
        f"sum(sign * {measure}) != 0" for measure in ("1", "win", "margin")
    )
    season_changes = change_log.groupBy(*TEAM_SEASON_KEYS).agg(
        expr(f"{totals_changed} as moved")
    )
    candidate_keys = season_changes.selectExpr(
        "stack(2, season, false, if(moved, season + 1, null), true) as (season, moved)",
        "team",
    )
    affected_keys = (
        candidate_keys.dropna()
        .groupBy(*TEAM_SEASON_KEYS)
        .agg(expr("bool_or(moved) as priors_moved"))
    )
    shifted_log = apply_bloom_filter(
        build_team_log(facts).withColumn("season", col("season") + 1),
        affected_keys,
        TEAM_SEASON_KEYS,
    )
    prior_season_log = lookup_join(
        shifted_log, affected_keys, TEAM_SEASON_KEYS, "left_semi"
    )
    return affected_keys.join(
        with_rates(season_totals(prior_season_log)), list(TEAM_SEASON_KEYS), "left"
    ).selectExpr(
        *affected_keys.columns,
        "coalesce(win_pct, 0) as prev_win_pct",
        "coalesce(pdpg, 0) as prev_pdpg",
    )


def _compute_affected_form(facts: DataFrame, change_log: DataFrame) -> DataFrame:
    """Compute per-game form for each side that changed, or whose last three games include or included a changed game."""
    event_columns = "team", "game_id", "side", "game_time"
    with ScratchTable(
        _get_games_around_changes(
            build_team_log(facts).select(*event_columns, "win", "margin"), change_log
        )
    ) as team_log:
        change_markers = change_log.selectExpr(
            *event_columns, "true as is_mark"
        ).distinct()
        events = team_log.selectExpr(*event_columns, "false as is_mark").union(
            change_markers
        )
        timeline = Timeline(events, ["team"], [*GAME_ORDER, "is_mark", "game_id"])
        affected = timeline.look_back(
            RECENT_GAMES, {"after_mark": "bool_or(is_mark)"}
        ).filter("is_mark or after_mark")
        form = with_history(team_log).join(affected, ["game_id", "team"], "left_semi")
        pivot_exprs = (
            expr(
                f"max(if(side = '{side}', double({feature_expr}), null)) as {side}_{name}"
            )
            for side in SIDES
            for name, feature_expr in FORM_FEATURES.items()
        )
        return materialize(form.groupBy("game_id").agg(*pivot_exprs))


def _get_games_around_changes(team_log: DataFrame, change_log: DataFrame) -> DataFrame:
    """Return each team's games from its first change to its last, plus three games before and after.

    Spark applies the rank limits before the shuffle, so the remaining history is only scanned, however long it is.
    """
    sort_key = expr(GAME_SORT_KEY)
    change_bounds = change_log.groupBy("team").agg(
        F.min(sort_key).alias("first"), F.max(sort_key).alias("last")
    )
    joined = lookup_join(team_log, change_bounds, ["team"], "inner")
    first = col("first")
    last = col("last")

    def get_nearest_games(condition: Column, order: Column) -> DataFrame:
        ranked = joined.filter(condition).withColumn(
            "distance", row_number().over(Window.partitionBy("team").orderBy(order))
        )
        return ranked.filter(f"distance <= {RECENT_GAMES}").drop("distance")

    adjacent_games = get_nearest_games(sort_key < first, sort_key.desc()).union(
        get_nearest_games(sort_key > last, sort_key.asc())
    )
    return (
        joined.filter(sort_key.between(first, last))
        .union(adjacent_games)
        .select(*team_log.columns)
    )
