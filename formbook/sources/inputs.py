"""Readers for the input directory. Each table is read from ``<name>.parquet``, falling back to ``<name>.csv``."""

import logging
from collections.abc import Collection, Mapping, Sequence
from copy import copy
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from formbook import settings
from formbook.folders import Folder
from formbook.operators.features import game_features
from formbook.operators.forecasts import filter_valid_forecasts
from formbook.operators.keys import lookup_join, reconcile
from formbook.operators.lines import (
    get_line_keys,
    filter_lines_by_season,
    normalize_lines,
)
from formbook.operators.quotes import filter_valid_quotes
from formbook.operators.schedule import (
    deduplicate_games,
    filter_seasons,
    played,
    regular_season,
    normalize_games,
)
from formbook.operators.teams import normalize_teams
from formbook.operators.time_formats import AUTO_DETECT, infer_time_format
from formbook.operators.updates import normalize_updates
from formbook.schema import (
    FEED_SCHEMAS,
    LINE_KEYS,
    TEAM_COLUMN_ALIASES,
    TIME_COLUMN_ALIASES,
    find_first_column,
    require_columns,
)
from formbook.sources.tables import SeasonTable
from formbook.workspace import create_empty_df, materialize, run_concurrently

log = logging.getLogger(__name__)

# Spark error classes for unreadable files. Other failures, such as lost executors, do not indicate
# a bad source and must not cause a job to skip it.
_READ_ERROR_CLASSES = ("FAILED_READ_FILE", "UNABLE_TO_INFER_SCHEMA")


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a Parquet table, or CSV with a header if the path ends in ``.csv``.

    Without a schema, CSV columns are read as strings and cast by the ``normalize_*`` operators.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    if path.endswith(".csv"):
        return reader.csv(path, header=True, escape='"', enforceSchema=False)
    return reader.parquet(path)


class Inputs:
    """The input tables of one job. Each is loaded lazily and has its schema validated on first use.

    ``tables`` overrides the tables of the same names in ``data_dir``. The schedule's timestamp format
    and the priority of team sources default to the session configuration.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        tables: Mapping[str, DataFrame] | None = None,
        time_format: str | None = None,
        team_sources: Sequence[str] | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, data_dir)
        self._time_format = time_format or settings.time_format(spark)
        self._team_sources = team_sources or settings.team_sources(spark)
        self._given = tables or {}
        self._form_last = False

    def path(self, name: str) -> str:
        """Resolve a table name to its path. A name containing a slash is treated as a path."""
        if "/" in name:
            return name
        parquet = self.folder / f"{name}.parquet"
        csv = self.folder / f"{name}.csv"
        return (csv if not parquet.exists() and csv.exists() else parquet).path

    def raw(self, name: str) -> DataFrame:
        """Read a raw provider table. Feeds are read with their declared schemas."""
        if name in self._given:
            return self._given[name]
        path = self.path(name)
        df = read_table(self.spark, path)
        if name not in FEED_SCHEMAS:
            return df
        feed = read_table(self.spark, path, FEED_SCHEMAS[name])
        require_columns(df, feed.columns, f"the feed {name}")
        return feed

    def raw_teams(self, sources: Sequence[str]) -> DataFrame:
        """Return the first readable, non-empty team table, or an empty DataFrame. Sources are never combined."""
        for name in sources:
            try:
                exists = (
                    name in self._given or Folder(self.spark, self.path(name)).exists()
                )
                if exists and not (df := self.raw(name)).isEmpty():
                    return df
                log.warning("skipping %s: it is missing or empty", name)
            except (PySparkException, Py4JJavaError) as error:
                if not any(
                    error_class in str(error) for error_class in _READ_ERROR_CLASSES
                ):
                    raise
                log.warning("skipping %s: it cannot be read", name)
        return create_empty_df(self.spark, "team string")

    @cached_property
    def time_format(self) -> str | None:
        """The schedule's timestamp format. ``auto`` resolves to the format that parses the most values."""
        if self._time_format != AUTO_DETECT:
            return self._time_format
        raw = self.raw("games")
        return infer_time_format(raw, find_first_column(raw, TIME_COLUMN_ALIASES))

    @cached_property
    def games(self) -> DataFrame:
        """The normalized schedule, including duplicates."""
        raw = self.raw("games")
        return normalize_games(
            raw,
            ["spread_line"] if "spread_line" in raw.columns else [],
            self.time_format,
        )

    def scheduled_in(self, seasons: Collection[int]) -> DataFrame:
        """Return the regular-season rows for ``seasons``, keeping duplicates to avoid a shuffle."""
        return filter_seasons(regular_season(self.games), seasons)

    @property
    def regular_games(self) -> DataFrame:
        """Deduplicated regular-season games, played or not."""
        return deduplicate_games(regular_season(self.games).drop("game_type"))

    @property
    def results(self) -> DataFrame:
        """Deduplicated regular-season games that have been played."""
        return played(self.regular_games)

    @cached_property
    def lines(self) -> DataFrame:
        """The normalized betting lines, including duplicate and conflicting rows."""
        return normalize_lines(
            require_columns(
                self.raw("betting_lines"), LINE_KEYS, "the table of betting lines"
            )
        )

    @cached_property
    def joinable_lines(self) -> DataFrame:
        """The normalized lines for jobs where they are optional. Empty if the ``game_id`` join key is missing."""
        raw = self.raw("betting_lines")
        lines = (
            normalize_lines(raw)
            if "game_id" in raw.columns
            else create_empty_df(self.spark, "game_id string")
        )
        if set(lines.columns) <= set(LINE_KEYS):
            log.warning(
                "going on without the betting lines, which cannot be joined; they have %s",
                raw.columns,
            )
        return lines

    @cached_property
    def feature_lines(self) -> DataFrame | None:
        """The joinable lines used to build features, or None if they have only key columns."""
        return (
            None
            if set(self.joinable_lines.columns) <= set(LINE_KEYS)
            else self.joinable_lines
        )

    @cached_property
    def teams(self) -> DataFrame:
        """The normalized team metadata, from the primary source by default, including duplicate and conflicting rows."""
        return self._typed_teams(self._team_sources or settings.TEAM_TABLES[:1])

    @cached_property
    def feature_teams(self) -> DataFrame:
        """The team metadata used to build features. Like ``teams``, but falls back to the secondary source by default."""
        return self._typed_teams(self._team_sources or settings.TEAM_TABLES)

    def _typed_teams(self, sources: Sequence[str]) -> DataFrame:
        raw = self.raw_teams(sources)
        if find_first_column(raw, TEAM_COLUMN_ALIASES["team"]) is None:
            log.warning(
                "all teams are unknown: none of the columns %s holds their codes",
                raw.columns,
            )
        return normalize_teams(raw)

    @property
    def updates(self) -> DataFrame:
        """The schedule's change feed, including duplicates."""
        return normalize_updates(self.raw("game_updates"))

    @property
    def quotes(self) -> DataFrame:
        """The quotes with a valid spread, including duplicates."""
        return filter_valid_quotes(self.raw("line_quotes"))

    @property
    def forecasts(self) -> DataFrame:
        """The forecasts with a valid probability, including duplicates."""
        return filter_valid_forecasts(self.raw("forecasts"))

    def with_own_spread(self, games: DataFrame) -> DataFrame:
        """Join ``spread_line`` from the downloaded schedule, if present. The change feed never includes it."""
        if "spread_line" not in self.games.columns:
            return games
        return lookup_join(
            games, self.games.select("game_id", "spread_line").distinct(), ["game_id"]
        )

    def with_schedule(self, raw_games: DataFrame) -> "Inputs":
        """Return a copy of these inputs that uses ``raw_games``, a schedule with updates merged in."""
        new_inputs = copy(self)
        new_inputs.games = self.with_own_spread(
            normalize_games(raw_games, time_format=self.time_format)
        )
        return new_inputs

    def reconciled(self, seasons: Collection[int] | None) -> "Inputs":
        """Return a copy with the teams and the lines for ``seasons`` reconciled and materialized for reuse in a job."""
        new_inputs = copy(self)
        lines = filter_lines_by_season(self.feature_lines, seasons)
        new_inputs.feature_lines, new_inputs.feature_teams = run_concurrently(
            self.spark,
            lambda: (
                None
                if lines is None
                else materialize(reconcile(lines, get_line_keys(lines)))
            ),
            lambda: materialize(reconcile(self.feature_teams, ["team"])),
        )
        return new_inputs

    def for_comparison(self) -> "Inputs":
        """Return a copy that lets training and serving features share computation in a query that joins them."""
        new_inputs = copy(self)
        new_inputs._form_last = True
        # Materialize once: Spark does not treat two reconciliation plans as equal and would reuse no downstream stages.
        new_inputs.feature_teams = materialize(reconcile(self.feature_teams, ["team"]))
        return new_inputs

    def build_features(
        self,
        seasons: Collection[int] | None,
        across_seasons: bool = True,
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Build keys, scores, label and features for regular-season games in ``seasons``, limited to ``only`` if given."""
        tables = self.games, self.feature_lines, self.feature_teams
        return game_features(*tables, seasons, across_seasons, only, self._form_last)

    def training_features(
        self, seasons: Collection[int] = settings.TRAINING_SEASONS
    ) -> DataFrame:
        """Return the features for model training and evaluation, reading stored features if configured.

        Form and rest carry over between seasons, so stored features are valid only for the exact seasons they were built for.
        """
        if not (stored_path := settings.get_stored_features_path(self.spark)):
            return self.build_features(seasons)
        table = SeasonTable(Folder(self.spark, stored_path))
        if (
            stored_seasons := table.partitions_in(table.versions.next_number() - 1)
        ) != sorted(seasons):
            raise ValueError(
                f"{stored_path} holds features for the seasons {stored_seasons}, not {sorted(seasons)}; store them anew"
            )
        return table.read(seasons)

    def serving_features(self, seasons: Collection[int] | None) -> DataFrame:
        """Build the features for inference, with form and rest reset at the start of each season."""
        return self.build_features(seasons, across_seasons=False)
