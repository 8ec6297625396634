"""Directory utilities for any Hadoop-compatible file system.

Outputs are never modified in place. They are written to a hidden staging directory and renamed on
completion, so an interrupted job leaves existing outputs intact. Like Spark's streaming checkpoints,
this requires a file system with atomic directory renames.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory path that may not exist yet. ``folder / "name"`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def hadoop(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` for this directory."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self.hadoop()
        return fs.exists(path)

    def create(self) -> "Folder":
        fs, path = self.hadoop()
        fs.mkdirs(path)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        fs, path = self.hadoop()
        entries = fs.listStatus(path) if fs.exists(path) else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def numbered(self, column: str) -> list[int]:
        """Return the partition values of entries named ``<column>=<number>``, in ascending order."""
        prefix = f"{column}="
        return sorted(
            int(name.removeprefix(prefix))
            for name in self.names()
            if name.startswith(prefix)
        )

    def move_to(self, target: "Folder") -> None:
        """Rename the directory. The target's parent must exist and the target must not."""
        fs, source = self.hadoop()
        _, destination = target.hadoop()
        if fs.exists(destination):
            raise FileExistsError(
                f"{target} was written by another job in the meantime"
            )
        if not fs.rename(source, destination):
            raise OSError(f"could not rename {self} to {target}")

    def new_draft(self) -> "Folder":
        """Return a unique hidden staging path inside this directory."""
        return self / f"_draft-{uuid4().hex}"

    @contextmanager
    def publishing(self, name: str) -> Iterator["Folder"]:
        """Yield a staging path and rename it to ``name`` if the block succeeds."""
        staging_dir = self.new_draft()
        yield staging_dir
        staging_dir.move_to(self / name)


class VersionedFolder:
    """A directory of atomically published versions: ``version=0``, ``version=1`` and so on."""

    def __init__(self, root: Folder):
        self.root = root

    def __getitem__(self, version: int) -> Folder:
        return self.root / f"version={version}"

    def numbers(self, as_of: int | None = None) -> list[int]:
        """Return the published version numbers in ascending order, up to and including ``as_of``."""
        return [
            version
            for version in self.root.numbered("version")
            if as_of is None or version <= as_of
        ]

    def latest(self) -> Folder | None:
        """Return the latest published version, or None if there is none."""
        versions = self.numbers()
        return self[versions[-1]] if versions else None

    def next_number(self) -> int:
        return max(self.numbers(), default=-1) + 1

    def publishing(self, version: int | None = None) -> AbstractContextManager[Folder]:
        """Return a context manager that stages and publishes ``version``, which defaults to the next one."""
        return self.root.publishing(
            f"version={self.next_number() if version is None else version}"
        )
