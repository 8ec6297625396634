"""The stored schedule, maintained by upserts from the change feed."""

from pyspark.sql import DataFrame

from formbook.folders import Folder
from formbook.operators.keys import key_range_predicate, apply_bloom_filter
from formbook.operators.updates import (
    STORED_GAME_SCHEMA,
    build_download_states,
    get_newer_states,
)
from formbook.sources.tables import KeyedTable


class ScheduleStore(KeyedTable):
    """The latest state of every game. Merges are idempotent and independent of batching and order."""

    def __init__(self, root: Folder):
        super().__init__(root, STORED_GAME_SCHEMA, ["game_id"])

    def catch_up(
        self, raw_games: DataFrame, updates: DataFrame, version: int | None = None
    ) -> DataFrame:
        """Ingest a downloaded schedule and updates, and return the resulting games.

        The first download initializes the store. Later downloads backfill changes that the feed missed.
        """
        download_states = build_download_states(raw_games)
        is_initial_load = self.last_version() is None
        self.initialize(download_states)
        game_ids = updates.selectExpr("string(game_id) as game_id")
        if not is_initial_load:
            game_ids = game_ids.union(raw_games.selectExpr("string(game_id)"))
        changes = get_newer_states(
            apply_bloom_filter(self.read(), game_ids, ["game_id"]),
            updates,
            None if is_initial_load else download_states,
        )
        return self.games(self.upsert(changes, version))

    def merge(self, updates: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert the updates that are newer than the stored states, and return the upserted rows."""
        stored = self.read().filter(key_range_predicate(updates, "game_id"))
        return self.upserted_in(self.upsert(get_newer_states(stored, updates), version))

    def games(self, as_of: int | None = None) -> DataFrame:
        """Return the games that have not been soft-deleted."""
        return self.read(as_of).filter("not removed")
