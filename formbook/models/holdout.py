"""Time-based holdout split, so that models are validated on seasons later than their training data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

TRAIN, VALIDATION = "train", "validation"


class TrainingError(ValueError):
    """Raised when a model cannot be fitted on the given data."""


def check_held_out_count(num_seasons: int) -> None:
    """Require at least one holdout season, since the model cannot be evaluated otherwise."""
    if num_seasons < 1:
        raise ValueError(f"at least one season must be held out, not {num_seasons}")


def last_seasons(df: DataFrame, num_seasons: int) -> DataFrame:
    """Return the latest ``num_seasons`` distinct seasons, which need not be consecutive."""
    check_held_out_count(num_seasons)
    return df.select("season").distinct().orderBy(desc("season")).limit(num_seasons)


@dataclass(frozen=True)
class HoldoutSplit:
    """A DataFrame with a ``split_name`` column, and the list of holdout seasons."""

    rows: DataFrame
    seasons: list[int]

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(f"split_name = '{TRAIN}'")

    @property
    def validation(self) -> DataFrame:
        return self.rows.filter(f"split_name = '{VALIDATION}'")


def split_holdout(
    df: DataFrame, num_seasons: int, seasons_from: DataFrame | None = None
) -> HoldoutSplit:
    """Hold out the last ``num_seasons`` seasons. ``seasons_from`` is a cheaper table to scan for the same seasons."""
    latest_seasons = last_seasons(
        df if seasons_from is None else seasons_from, num_seasons
    )
    seasons = sorted(row.season for row in latest_seasons.collect())
    split_sql = f"if(season >= {min(seasons, default=0)}, '{VALIDATION}', '{TRAIN}')"
    return HoldoutSplit(df.selectExpr("*", f"{split_sql} as split_name"), seasons)
