"""Team attributes and the rivalry and travel features derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from formbook.functions.geo import great_circle_km
from formbook.operators.columns import number_column, text_column
from formbook.operators.keys import drop_conflicting_rows
from formbook.operators.sides import join_sides
from formbook.schema import TEAM_COLUMN_ALIASES, find_first_column

COORDINATE_COLUMNS = ("latitude", "longitude")


def normalize_teams(df: DataFrame) -> DataFrame:
    """Map a provider's team table to the five canonical columns, filling missing columns with null."""
    columns = []
    for name, aliases in TEAM_COLUMN_ALIASES.items():
        source = find_first_column(df, aliases)
        columns.append(
            (
                number_column(df, source)
                if name in COORDINATE_COLUMNS
                else text_column(source)
            ).alias(name)
        )
    return df.select(*columns)


def count_team_versions(teams: DataFrame) -> DataFrame:
    """Return each distinct normalized row with its count in ``source_rows``, using null-safe equality."""
    return teams.groupBy(*TEAM_COLUMN_ALIASES).agg(expr("count(1) as source_rows"))


def get_consistent_teams(teams: DataFrame) -> DataFrame:
    """Deduplicate to one row per team. Teams with conflicting rows are dropped rather than resolved arbitrarily."""
    return drop_conflicting_rows(teams, ["team"])


def with_team_details(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Add the conference, division and coordinates of both teams; null for an unknown team."""
    return join_sides(games, get_consistent_teams(teams))


def with_geography(games: DataFrame) -> DataFrame:
    """Add rivalry flags and the away team's travel distance (null if unknown) from the joined team details."""
    coordinates = (
        col(f"{side}_{name}")
        for side in ("away", "home")
        for name in COORDINATE_COLUMNS
    )
    return games.withColumns(
        {
            "divisional_game": expr("if(home_division = away_division, 1, 0)"),
            "conference_game": expr("if(home_conference = away_conference, 1, 0)"),
            "away_travel_km": great_circle_km(*coordinates),
        }
    )
