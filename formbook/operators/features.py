"""Build the table of 16 pre-game features. Training and prediction share the same code path."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from formbook.operators.form import priors_of_playing_teams, with_recent_form
from formbook.operators.keys import apply_bloom_filter
from formbook.operators.lines import filter_lines_by_season, with_market_features
from formbook.operators.schedule import (
    SCORE_COLUMNS,
    deduplicate_games,
    filter_seasons,
    needs_fallback_calendar,
    regular_season,
    with_fallback_calendar,
    with_label,
)
from formbook.operators.sides import prefilter_games_by_teams, join_sides, explode_teams
from formbook.operators.teams import (
    get_consistent_teams,
    with_geography,
    with_team_details,
)
from formbook.schema import FEATURE_GROUPS, FEATURES, GAME_KEYS, LABEL

CONTEXT_FEATURES = (
    *FEATURE_GROUPS["form"],
    *FEATURE_GROUPS["rest"],
    *FEATURE_GROUPS["geography"],
)


def conform_features(
    df: DataFrame,
    passthrough_cols: Sequence[str] = (*GAME_KEYS, LABEL),
    feature_cols: Sequence[str] = FEATURES,
) -> DataFrame:
    """Select the ``passthrough_cols`` that exist, then each feature as a double, with 0 if null, NaN or absent."""
    feature_exprs = (
        (
            f"nanvl(coalesce(double({name}), 0), 0) as {name}"
            if name in df.columns
            else f"0D as {name}"
        )
        for name in feature_cols
    )
    return df.selectExpr(
        *(name for name in passthrough_cols if name in df.columns), *feature_exprs
    )


def context_features(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute form, rest, rivalry and travel features for each game in a typed schedule; needs no betting data."""
    form = with_recent_form(
        with_fallback_calendar(
            deduplicate_games(games.drop("game_type")), needs_fallback_calendar(games)
        )
    )
    return conform_features(
        with_geography(with_team_details(form, teams)), ["game_id"], CONTEXT_FEATURES
    )


def game_features(
    games: DataFrame,
    lines: DataFrame | None,
    teams: DataFrame,
    seasons: Collection[int] | None,
    across_seasons: bool,
    target_games: DataFrame | None = None,
    join_form_last: bool = False,
    has_copies: bool = True,
) -> DataFrame:
    """Return the keys, scores, label and all 16 features for each regular-season game in ``seasons``.

    The three inputs are typed but may contain duplicates. ``games`` should include one earlier season,
    for the prior-season features. Training carries form and rest ``across_seasons``, while prediction
    resets them every season. ``target_games`` restricts the output to those games, and the computation to
    the team seasons they depend on. Set ``has_copies`` to False to skip deduplication if games are unique.

    ``join_form_last`` gives the same rows for all games that have an ID and a season. It costs an extra shuffle,
    but lets builds in one query that differ only in ``across_seasons`` reuse everything except form.
    """
    regular_games = regular_season(games).drop("game_type")
    multiple_schedules = not across_seasons and (seasons is None or len(seasons) > 1)
    needs_fallback = needs_fallback_calendar(
        filter_seasons(regular_games, seasons), multiple_schedules
    )
    if target_games is not None:
        team_seasons = explode_teams(target_games, "season").selectExpr(
            "explode(array(season, season - 1)) as season", "team"
        )
        regular_games = prefilter_games_by_teams(
            regular_games,
            explode_teams(target_games) if across_seasons else team_seasons,
        )
        lines = (
            None
            if lines is None
            else apply_bloom_filter(lines, target_games, ["game_id"])
        )

    # Exclude the season from the deduplication key so the narrower season filter for form is not pushed
    # below this step. Form and priors then have identical inputs, and share one scan and one shuffle.
    history_seasons = (
        None
        if seasons is None
        else sorted({*seasons, *(season - 1 for season in seasons)})
    )
    history = filter_seasons(regular_games, history_seasons)
    if has_copies:
        history = history.dropDuplicates(regular_games.drop("season").columns)

    form = with_recent_form(
        with_fallback_calendar(filter_seasons(history, seasons), needs_fallback),
        across_seasons,
        bare=join_form_last,
    )
    if target_games is not None:
        form = apply_bloom_filter(form, target_games, ["game_id"]).join(
            target_games.select("game_id").distinct(), "game_id", "left_semi"
        )
    lines = filter_lines_by_season(lines, seasons)
    # Joining priors to team details first halves the number of joins against the much larger game table.
    team_profiles = priors_of_playing_teams(history).join(
        get_consistent_teams(teams), "team", "left"
    )
    if join_form_last:
        # Make game_id depend on the season so a later join's null filter is not pushed below the history shuffle.
        keyed_games = filter_seasons(history, seasons).withColumn(
            "game_id", expr("if(season is null, null, game_id)")
        )
        games_with_geography = with_geography(join_sides(keyed_games, team_profiles))
        join_keys = ["game_id", "season"]
        enriched = with_market_features(
            games_with_geography.join(form, join_keys), lines
        )
    else:
        enriched = with_geography(
            join_sides(with_market_features(form, lines), team_profiles)
        )
    return conform_features(with_label(enriched), (*GAME_KEYS, *SCORE_COLUMNS, LABEL))
