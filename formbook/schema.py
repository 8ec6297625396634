"""Column names and table schemas shared across the library."""

from collections.abc import Iterable
from itertools import chain

from pyspark.sql import DataFrame

# The 16 model features, in model order, grouped by category. "pdpg" is point difference per game
# and "pct" is a fraction from 0 to 1.
FEATURE_GROUPS = {
    "market": ("spread_line", "home_favorite"),
    "priors": (
        "home_prev_win_pct",
        "home_prev_pdpg",
        "away_prev_win_pct",
        "away_prev_pdpg",
    ),
    "form": (
        "home_recent_win_pct_3",
        "home_recent_pdpg_3",
        "away_recent_win_pct_3",
        "away_recent_pdpg_3",
    ),
    "rest": ("home_days_rest", "away_days_rest", "rest_diff"),
    "geography": ("divisional_game", "conference_game", "away_travel_km"),
}
FEATURES = tuple(chain.from_iterable(FEATURE_GROUPS.values()))
LABEL = "home_win"
GAME_KEYS = ("season", "week", "game_id", "home_team", "away_team")
LINE_KEYS = ("game_id", "season")
TEAM_SEASON_KEYS = ("season", "team")

# Feature values that differ by less than this are treated as equal.
FEATURE_TOLERANCE = 1e-9

# Column name aliases used by providers, in order of preference.
TIME_COLUMN_ALIASES = (
    "game_date",
    "gameday",
    "game_datetime",
    "start_time",
    "start_time_utc",
    "game_time",
)
SPREAD_COLUMN_ALIASES = (
    "spread_line",
    "spread",
    "spread_close",
    "spread_open",
    "spread_line_close",
)
TEAM_COLUMN_ALIASES = {
    "team": ("team", "team_abbr", "abbr", "team_short"),
    "conference": ("team_conf", "conference", "conf"),
    "division": ("team_division", "division", "div"),
    "latitude": ("team_lat", "lat", "latitude"),
    "longitude": ("team_lng", "lon", "lng", "longitude"),
}

FEATURE_TABLE_SCHEMA = (
    f"season int, week int, game_id string, home_team string, away_team string, {LABEL} int, "
    + ", ".join(f"{name} double" for name in FEATURES)
)
GAME_STATE_SCHEMA = (
    "game_id string, season int, week int, game_type string, gameday string, "
    "home_team string, away_team string, home_score double, away_score double"
)
FEED_SCHEMAS = {
    "game_updates": (
        f"update_id bigint, {GAME_STATE_SCHEMA}, removed boolean, "
        "updated_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "line_quotes": (
        "quote_id bigint, game_id string, book string, spread double, "
        "quoted_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "forecasts": (
        "forecast_id bigint, game_id string, forecaster string, p_home double, "
        "issued_at timestamp_ntz, received_at timestamp_ntz"
    ),
}

# Feed name -> (message ID column, event time column).
FEED_ID_AND_TIME_COLUMNS = {
    "game_updates": ("update_id", "updated_at"),
    "line_quotes": ("quote_id", "quoted_at"),
    "forecasts": ("forecast_id", "issued_at"),
}


class SchemaError(ValueError):
    """Raised when an input does not meet a job's schema requirements."""


def find_first_column(df: DataFrame, candidates: Iterable[str]) -> str | None:
    """Return the first of ``candidates`` that is a column of ``df``, even if all its values are null."""
    return next((name for name in candidates if name in df.columns), None)


def require_columns(
    df: DataFrame, required: Iterable[str], description: str
) -> DataFrame:
    """Return ``df``, or raise a ``SchemaError`` listing the required columns that are missing."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise SchemaError(
            f"{description} lacks the required columns {missing}; it has {df.columns}"
        )
    return df
