"""Versioned Parquet tables that persist between job runs.

Every write atomically commits a new version directory. The four table types differ only in which
versions a read combines. Writing a version that already exists is a no-op, which makes writes
idempotent when a restarted stream reprocesses a batch. Cleanup of old versions is left to the
operator's retention policy.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from formbook.folders import Folder, VersionedFolder
from formbook.operators.keys import latest, upserted
from formbook.workspace import as_struct_type, create_empty_df

DELETED_COLUMN = "_deleted"


class _VersionedTable:
    """Base class for versioned tables. Without a ``schema``, reads infer it and so require data files.

    With ``gather=False``, writes skip the shuffle on the partition column and each task writes a file per partition.
    """

    def __init__(
        self,
        root: Folder,
        schema: StructType | str | None = None,
        partition_by: str | None = None,
        gather: bool = True,
    ):
        self.spark = root.spark
        self.versions = VersionedFolder(root)
        self.schema = as_struct_type(schema) if schema else None
        self.partition_by = partition_by
        self.gather = gather

    def _save(self, df: DataFrame, folder: Folder) -> None:
        if self.schema:
            df = df.select(*self.schema.names)
        if self.partition_by and self.gather:
            # Rebalancing avoids small files while still splitting a large partition across tasks.
            df = df.hint("rebalance", self.partition_by)
        df.write.parquet(folder.path, partitionBy=self.partition_by)

    def _publish(self, df: DataFrame, version: int | None) -> None:
        if version is None or not self.versions[version].exists():
            with self.versions.publishing(version) as staging_dir:
                self._save(df, staging_dir)

    def _scan(self, folders: Sequence[Folder]) -> DataFrame:
        reader = self.spark.read.option("basePath", self.versions.root.path)
        paths = [folder.path for folder in folders]
        if not self.schema:
            if not paths:
                raise FileNotFoundError(
                    f"{self.versions.root} holds none of the rows that were asked for"
                )
            return reader.parquet(*paths)
        schema = StructType(list(self.schema)).add("version", "long")
        return (
            reader.schema(schema).parquet(*paths).select(*schema.names)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def partitions_in(self, version: int) -> list[int]:
        """Return the partition values written by the given version."""
        return self.versions[version].numbered(self.partition_by)

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions, including a ``version`` column."""
        return self._scan([self.versions[version] for version in versions])


class SnapshotTable(_VersionedTable):
    """A table in which each write overwrites all rows."""

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Commit ``df`` as the given version, by default the next one."""
        self._publish(df, version)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the latest version up to ``as_of``, or return an empty DataFrame if there is none."""
        return self.read_versions(self.versions.numbers(as_of)[-1:]).drop("version")


def store(df: DataFrame, root: Folder) -> DataFrame:
    """Overwrite the snapshot table at ``root`` and read it back."""
    table = SnapshotTable(root, df.schema)
    table.replace(df)
    return table.read()


class AppendTable(_VersionedTable):
    """An append-only table."""

    def append(self, df: DataFrame, version: int | None = None) -> None:
        self._publish(df, version)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read all versions up to ``as_of``."""
        return self.read_versions(self.versions.numbers(as_of)).drop("version")

    def added_in(self, version: int) -> DataFrame:
        """Return the rows appended by the given version."""
        return self.read_versions([version]).drop("version")


class SeasonTable(_VersionedTable):
    """A table partitioned by season in which each write overwrites only the affected partitions."""

    def __init__(
        self, root: Folder, schema: StructType | str | None = None, gather: bool = True
    ):
        super().__init__(root, schema, "season", gather)

    def replace(self, df: DataFrame, seasons: Collection[int]) -> None:
        """Overwrite the given seasons and any others present in ``df``."""
        with self.versions.publishing() as staging_dir:
            self._save(df, staging_dir)
            # An empty partition directory marks a season that now has no rows.
            for season in set(seasons).difference(staging_dir.numbered("season")):
                (staging_dir / f"season={season}").create()

    def read(self, seasons: Collection[int] | None = None) -> DataFrame:
        """Read the latest version of the given seasons, by default all. Other partitions are pruned."""
        latest_partitions = {
            season: self.versions[version] / f"season={season}"
            for version in self.versions.numbers()
            for season in self.versions[version].numbered("season")
            if seasons is None or season in seasons
        }
        return self._scan(list(latest_partitions.values())).drop("version")


class KeyedTable:
    """A merge-on-read table with one row per key. Upserts write only changed rows on top of a snapshot.

    After ``compact_after`` change sets, the table is compacted into a new snapshot to bound read cost.
    """

    def __init__(
        self,
        root: Folder,
        schema: StructType | str,
        keys: Sequence[str],
        partition_by: str | None = None,
        compact_after: int = 16,
        gather_snapshots: bool = True,
    ):
        schema = as_struct_type(schema)
        self.keys = list(keys)
        self.compact_after = compact_after
        self.snapshots = SnapshotTable(
            root / "snapshots", schema, partition_by, gather_snapshots
        )
        self.changes = AppendTable(
            root / "changes",
            StructType(list(schema)).add(DELETED_COLUMN, "boolean"),
            partition_by,
        )

    def last_version(self) -> int | None:
        return max(
            self.snapshots.versions.numbers() + self.changes.versions.numbers(),
            default=None,
        )

    def initialize(self, df: DataFrame) -> None:
        """Write ``df`` as version 0, unless the table already has a version."""
        if self.last_version() is None:
            self.snapshots.replace(df, version=0)

    def upsert(
        self, df: DataFrame, version: int | None = None, delete_where: str = "false"
    ) -> int:
        """Insert or update one row per key, deleting keys whose row matches ``delete_where``.

        Returns the version that contains the changes.
        """
        latest_version = self.last_version()
        if version is None:
            version = 0 if latest_version is None else latest_version + 1
        elif (
            latest_version is not None
            and version <= latest_version
            and not self.changes.versions[version].exists()
        ):
            raise ValueError(
                f"cannot add version {version}: the table is already at version {latest_version}"
            )
        self.changes.append(df.withColumn(DELETED_COLUMN, expr(delete_where)), version)
        if len(self._since_snapshot(version)) >= self.compact_after:
            self.snapshots.replace(self.read(version), version)
        return version

    def upserted_in(self, version: int) -> DataFrame:
        """Return the rows inserted or updated by the given version."""
        return (
            self.changes.added_in(version)
            .filter(f"not {DELETED_COLUMN}")
            .drop(DELETED_COLUMN)
        )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at version ``as_of``, by default the latest."""
        # Pin the version so the snapshot and change listings stay consistent during a concurrent write.
        as_of = self.last_version() if as_of is None else as_of
        snapshot = self.snapshots.read(as_of)
        pending_versions = self._since_snapshot(as_of)
        if not pending_versions:
            return snapshot
        changes = self.changes.read_versions(pending_versions)
        if len(pending_versions) > 1:
            changes = latest(changes, self.keys, ["version"])
        merged = upserted(
            snapshot.withColumn(DELETED_COLUMN, lit(False)),
            changes.drop("version"),
            self.keys,
        )
        return merged.filter(f"not {DELETED_COLUMN}").drop(DELETED_COLUMN)

    def _since_snapshot(self, as_of: int | None) -> list[int]:
        snapshot_version = max(self.snapshots.versions.numbers(as_of), default=-1)
        return [
            version
            for version in self.changes.versions.numbers(as_of)
            if version > snapshot_version
        ]
