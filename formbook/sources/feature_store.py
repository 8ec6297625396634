"""Stored training features with incremental refresh."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from formbook.folders import Folder
from formbook.operators import updates
from formbook.operators.keys import apply_bloom_filter
from formbook.operators.refresh import (
    FACTS_SCHEMA,
    FeatureInputs,
    diff_facts,
    diff_rows,
    find_affected_games,
    recompute_features,
)
from formbook.operators.schedule import filter_seasons, collect_seasons
from formbook.operators.teams import get_consistent_teams
from formbook.schema import FEATURE_TABLE_SCHEMA
from formbook.sources.inputs import Inputs
from formbook.sources.tables import KeyedTable, SeasonTable, SnapshotTable
from formbook.workspace import ScratchTable, materialize, create_literal_df

_TEAMS_SCHEMA = (
    "team string, conference string, division string, latitude double, longitude double"
)
_DIGESTS_SCHEMA = "season int, digest string"


class FeatureStore(KeyedTable):
    """Features partitioned by season, plus a snapshot of their inputs: game facts, teams and per-season digests.

    Lines and teams have no change feed, so a refresh diffs the inputs against that snapshot. The digests are written
    last, under the feature table's version. If an interrupted run left them out of sync, every game is recomputed.
    """

    def __init__(self, root: Folder):
        super().__init__(
            root,
            FEATURE_TABLE_SCHEMA,
            ["game_id"],
            partition_by="season",
            gather_snapshots=False,
        )
        self._facts = SeasonTable(root / "facts", FACTS_SCHEMA, gather=False)
        self._teams = SnapshotTable(root / "teams", _TEAMS_SCHEMA)
        self._digests = SnapshotTable(root / "digests", _DIGESTS_SCHEMA)

    def fill(self, inputs: Inputs, seasons: Collection[int]) -> None:
        """Run the initial full build, unless the table already exists."""
        if self.last_version() is None:
            self.initialize(inputs.build_features(seasons))
            feature_inputs = FeatureInputs(inputs.games, inputs.feature_lines, seasons)
            self._remember(
                feature_inputs,
                feature_inputs.facts(feature_inputs.digests),
                feature_inputs.digests,
                get_consistent_teams(inputs.feature_teams),
            )

    def refresh(self, inputs: Inputs, seasons: Collection[int]) -> DataFrame:
        """Update the initialized table to match a full build from ``inputs``, and return the changed games."""
        feature_inputs = FeatureInputs(inputs.games, inputs.feature_lines, seasons)
        teams = get_consistent_teams(inputs.feature_teams)
        in_sync = self._digests.versions[self.last_version()].exists()
        stored_digests = dict(self._digests.read().collect()) if in_sync else {}
        unchanged_seasons = {
            season
            for season, _ in stored_digests.items() & feature_inputs.digests.items()
        }
        changed_seasons = feature_inputs.digests.keys() - unchanged_seasons

        with (
            ScratchTable(feature_inputs.facts(changed_seasons)) as facts,
            ScratchTable(
                diff_facts(
                    self._facts.read(stored_digests.keys() - unchanged_seasons), facts
                )
            ) as fact_changes,
        ):
            all_facts = facts.unionByName(self._facts.read(unchanged_seasons))
            with ScratchTable(
                find_affected_games(
                    all_facts,
                    fact_changes,
                    diff_rows(self._teams.read(), teams, "team"),
                )
            ) as affected_games:
                affected_keys = affected_games.select("game_id", "season").union(
                    fact_changes.select("game_id", "old.season").dropna()
                )
                stored = self._rows_of(affected_keys) if in_sync else self.read()
                feature_changes = materialize(
                    updates.diff_features(
                        stored, recompute_features(affected_games, stored, teams)
                    )
                )
            self.upsert(feature_changes, delete_where="change_type = 'dropped'")
            self._remember(feature_inputs, facts, changed_seasons, teams)
        return feature_changes

    def _rows_of(self, games: DataFrame) -> DataFrame:
        """Read the stored rows for ``games``, pruning the snapshot's other season partitions."""
        candidates = apply_bloom_filter(
            filter_seasons(self.read(), collect_seasons(games)), games, ["game_id"]
        )
        return candidates.join(games, "game_id", "left_semi")

    def _remember(
        self,
        feature_inputs: FeatureInputs,
        facts: DataFrame,
        seasons: Collection[int],
        teams: DataFrame,
    ) -> None:
        self._facts.replace(facts, seasons)
        self._teams.replace(teams)
        digests = create_literal_df(
            self.snapshots.spark, feature_inputs.digests.items(), _DIGESTS_SCHEMA
        )
        self._digests.replace(digests.coalesce(1), self.last_version())
