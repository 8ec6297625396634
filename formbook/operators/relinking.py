"""Record linkage for rows with a malformed game id: space-padded, in a different case, or with the teams swapped."""

from collections.abc import Mapping
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, translate, trim

from formbook.operators.keys import lookup_join

EXACT_MATCH = "exact"


def _normalize_game_id(id_column: str) -> Column:
    """Build the match key, ``likeness``, by trimming spaces and uppercasing ASCII letters only."""
    return translate(trim(id_column), ascii_lowercase, ascii_uppercase).alias(
        "likeness"
    )


def build_id_candidates(games: DataFrame) -> DataFrame:
    """Map the match key of each canonical or team-swapped id to a ``status`` and, if unambiguous, a ``game_id``.

    Canonical ids take precedence over swapped ids. There is one row per match key, however many games share it.
    """
    matchup_expr = "away_team || '_' || home_team"
    swapped_id_expr = f"left(game_id, length(game_id) - length({matchup_expr})) || home_team || '_' || away_team"
    variants_expr = f"stack(2, false, game_id, true, if(endswith(game_id, {matchup_expr}), {swapped_id_expr}, null)) as (swapped, spelling)"
    id_variants = (
        games.select("game_id", "home_team", "away_team")
        .distinct()
        .selectExpr("game_id", variants_expr)
    )
    candidates = (
        id_variants.filter("spelling is not null")
        .groupBy(_normalize_game_id("spelling"))
        .agg(
            expr("min(struct(swapped, game_id)) as best"),
            expr("if(bool_and(swapped), count(1), count_if(not swapped)) as games"),
        )
    )
    status_expr = "case when games > 1 then 'ambiguous' when best.swapped then 'swapped' else 'respelled' end as status"
    return candidates.selectExpr(
        "likeness", status_expr, "if(games = 1, best.game_id, null) as game_id"
    )


def resolve_unmatched_ids(
    sources: Mapping[str, DataFrame], games: DataFrame
) -> DataFrame:
    """Return each source's ids that have no exact match, with their row count, ``status`` and resolved ``game_id``."""
    source_ids = (
        df.select(
            lit(name).alias("source_table"), expr("string(game_id) as source_game_id")
        )
        for name, df in sources.items()
    )
    id_counts = (
        reduce(DataFrame.union, source_ids)
        .groupBy("source_table", "source_game_id")
        .count()
    )
    unmatched_ids = id_counts.join(
        games.selectExpr("game_id as source_game_id").distinct(),
        "source_game_id",
        "left_anti",
    )
    return lookup_join(
        unmatched_ids.select("*", _normalize_game_id("source_game_id")),
        build_id_candidates(games),
        ["likeness"],
    ).selectExpr(
        "source_table",
        "source_game_id",
        "count as source_rows",
        "coalesce(status, 'unmatched') as status",
        "game_id",
    )


def relinked(df: DataFrame, id_resolutions: DataFrame) -> DataFrame:
    """Replace each ``game_id`` in one source with the canonical id, or null if there is no unique match.

    ``id_resolutions`` must cover this source only. The original id is kept in ``source_game_id``, and ``link_status``
    records how it was matched. All other values are unchanged, even for a swapped id: only the id was wrong,
    and spreads and probabilities still refer to the actual home team.
    """
    id_mapping = id_resolutions.selectExpr(
        "source_game_id", "status as link_status", "game_id as linked_id"
    )
    source_rows = df.drop(*id_mapping.columns).withColumn(
        "source_game_id", col("game_id").cast("string")
    )
    status_expr = f"coalesce(link_status, if(source_game_id is null, 'unmatched', '{EXACT_MATCH}'))"
    canonical_id_expr = "if(link_status is null, source_game_id, linked_id)"
    joined = lookup_join(source_rows, id_mapping, ["source_game_id"])
    return joined.withColumns(
        {"game_id": expr(canonical_id_expr), "link_status": expr(status_expr)}
    ).drop("linked_id")
