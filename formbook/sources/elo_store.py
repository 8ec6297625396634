"""Stored Elo ratings, updated incrementally instead of recomputed from the first week.

Each version holds the ``ratings`` for the weeks it computed, and a ``weeks`` manifest that maps every week to a
digest of its outcomes and the version that stores its ratings. The two are published together atomically.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, map_from_arrays

from formbook.folders import Folder, VersionedFolder
from formbook.operators.keys import lookup_join
from formbook.ratings.elo import RATINGS_SCHEMA, weekly_elo
from formbook.workspace import ScratchTable, as_struct_type, create_empty_df

_WEEK_KEYS = ["season", "week"]
_WEEKS_SCHEMA = "season int, week int, digest decimal(38, 0), version long"


class EloStore:
    """A versioned store of the ``weekly_elo`` ratings for the results last passed to ``refresh``."""

    def __init__(self, root: Folder):
        self._spark = root.spark
        self.versions = VersionedFolder(root)

    def read(self) -> DataFrame:
        """Read the current ratings with the ``version`` that computed each week, pruning fully superseded partitions."""
        manifest = self._weeks()
        schema = as_struct_type(f"{RATINGS_SCHEMA}, version long")
        partitions = manifest.select("version", "season").distinct().collect()
        if not partitions:
            return create_empty_df(self._spark, schema)
        paths = (
            (self.versions[version] / "ratings" / f"of_season={season}").path
            for version, season in partitions
        )
        stored = self._spark.read.schema(schema).parquet(*paths)
        return lookup_join(
            stored, manifest.drop("digest"), [*_WEEK_KEYS, "version"], "left_semi"
        ).select(*schema.names)

    def refresh(self, results: DataFrame) -> int | None:
        """Update the ratings from all played games (already deduplicated). Return the new version, or None if unchanged.

        Each season is recomputed from the first week in which an outcome was added, corrected or removed,
        so a new week takes one iteration. A score correction that does not change the winner has no effect.
        """
        valid_results = results.filter("week is not null").select(
            *_WEEK_KEYS, "home_team", "away_team", "home_score", "away_score"
        )
        with ScratchTable(valid_results) as games, ScratchTable(
            _digests(games)
        ) as digests:
            manifest = self._weeks()
            if not (
                first_changed_weeks := _find_first_changed_weeks(manifest, digests)
            ):
                return None
            next_version = self.versions.next_number()
            is_stale = _is_at_or_after_week(first_changed_weeks)
            prior_ratings = self.read().filter(
                col("season").isin(*first_changed_weeks) & ~is_stale
            )
            new_ratings = weekly_elo(games.filter(is_stale), prior_ratings)
            version_col = lit(next_version).cast("long").alias("version")
            with self.versions.publishing(next_version) as staging_dir:
                rebalanced = new_ratings.select(
                    "*", version_col, col("season").alias("of_season")
                ).hint("rebalance", "of_season")
                rebalanced.write.parquet(
                    (staging_dir / "ratings").path, partitionBy="of_season"
                )
                new_manifest = manifest.filter(~is_stale).unionByName(
                    digests.filter(is_stale).select("*", version_col)
                )
                new_manifest.write.parquet((staging_dir / "weeks").path)
        return next_version

    def _weeks(self) -> DataFrame:
        if not (latest := self.versions.latest()):
            return create_empty_df(self._spark, _WEEKS_SCHEMA)
        return self._spark.read.schema(_WEEKS_SCHEMA).parquet((latest / "weeks").path)


def _digests(games: DataFrame) -> DataFrame:
    """Compute a per-week digest of all rating inputs. Hashes are summed, as XOR would cancel identical outcomes."""
    outcome_hash = "cast(xxhash64(home_team, away_team, int(sign(home_score - away_score))) as decimal(28, 0))"
    return games.groupBy(*_WEEK_KEYS).agg(expr(f"sum({outcome_hash}) as digest"))


def _find_first_changed_weeks(known: DataFrame, digests: DataFrame) -> dict[int, int]:
    """Map each changed season to the first week whose digest differs from the one in ``known``."""
    joined = known.withColumnRenamed("digest", "before").join(
        digests, _WEEK_KEYS, "full"
    )
    return dict(
        joined.filter("not digest <=> before").groupBy("season").min("week").collect()
    )


def _is_at_or_after_week(start_weeks: Mapping[int, int]) -> Column:
    """Build a predicate matching rows in the given seasons, at or after each season's start week."""
    start_week = map_from_arrays(
        lit(list(start_weeks)), lit(list(start_weeks.values()))
    )[col("season")]
    return col("season").isin(*start_weeks) & (col("week") >= start_week)
