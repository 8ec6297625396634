"""Intermediate tables, written to the cluster's shared storage so that they survive executor loss."""

import logging
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formbook import settings
from formbook.folders import Folder

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
LOCAL_DIR_ENV_VAR = "FORMBOOK_LOCAL_DIR"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """Return the session's checkpoint directory.

    Only a local session may leave it unset. It then falls back to the ``FORMBOOK_LOCAL_DIR``
    environment variable, or else to a directory in the Spark warehouse.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        default_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/_formbook"
        sc.setCheckpointDir(
            configured_dir or os.environ.get(LOCAL_DIR_ENV_VAR, default_dir)
        )
    return Folder(spark, configured_dir or sc.getCheckpointDir())


def get_configured_output(spark: SparkSession, path: str | None) -> Folder | None:
    """Return the output directory shared between jobs: ``path``, or else the session's setting, if any."""
    configured_dir = path or spark.conf.get(settings.OUTPUT_DIR_KEY, None)
    return Folder(spark, configured_dir) if configured_dir else None


def resolve_output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return a job's output directory. If none is configured, use a new one that later jobs won't read."""
    if configured_dir := get_configured_output(spark, path):
        return configured_dir
    fallback_dir = get_checkpoint_folder(spark) / f"output-{uuid4().hex}"
    log.warning(
        "neither output_dir nor %s is set, so no later job will see %s",
        settings.OUTPUT_DIR_KEY,
        fallback_dir,
    )
    return fallback_dir


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Override a session config value for the duration of the block."""
    previous_value = spark.conf.get(name, None)
    if previous_value != str(value):
        spark.conf.set(name, value)
    try:
        yield
    finally:
        # With concurrent threads, only the one that changed the value restores it.
        if previous_value is None:
            spark.conf.unset(name)
        elif previous_value != str(value):
            spark.conf.set(name, previous_value)


class ScratchTable:
    """A DataFrame materialized as a temporary Parquet table; ``rows`` reads it back.

    Unlike ``checkpoint()``, Parquet supports column pruning and predicate pushdown, and gives the
    optimizer actual sizes instead of estimates that compound with every join in a loop. Upstream
    shuffle files are cleaned up immediately. Each table gets its own directory, which is deleted
    by ``discard``, at the end of a ``with`` block, or when Spark exits.
    """

    def __init__(
        self,
        frame: DataFrame,
        compression: str = "snappy",
        partition_by: str | None = None,
    ):
        spark = frame.sparkSession
        self.folder = folder = get_checkpoint_folder(spark) / f"scratch-{uuid4().hex}"
        with session_setting(spark, _SHUFFLE_CLEANUP_KEY, "true"):
            frame.write.parquet(
                folder.path, partitionBy=partition_by, compression=compression
            )
        self._files, self._path = folder.hadoop()
        self._files.deleteOnExit(self._path)
        self.rows = spark.read.schema(frame.schema).parquet(folder.path)

    def discard(self) -> None:
        """Delete the table's directory; ``rows`` must not be used afterwards."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *exc_info: object) -> None:
        self.discard()


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` eagerly so it can be reused without recomputation. Files are kept until Spark exits."""
    return ScratchTable(frame).rows


@contextmanager
def in_bounded_tasks(frame: DataFrame, rows: int) -> Iterator[DataFrame]:
    """Yield a copy of ``frame`` that is read with at most ``rows`` rows per task within the block, without a shuffle."""
    spark = frame.sparkSession
    with session_setting(spark, "spark.sql.files.maxRecordsPerFile", rows):
        scratch_table = ScratchTable(frame)
    # A very high open cost stops Spark from packing multiple files into one task.
    with scratch_table as bounded_df, session_setting(
        spark, "spark.sql.files.openCostInBytes", 2**40
    ):
        yield bounded_df


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps in threads so that their small Spark jobs overlap, and return their results."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def read_in_single_scan(tables: Sequence[ScratchTable]) -> DataFrame:
    """Read several tables with the same schema in a single scan rather than a union."""
    first_df = tables[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(table.folder.path for table in tables)
    )


def as_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local values, such as weights or metrics, without using Python workers."""
    schema = as_struct_type(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.createDataFrame([], schema).where("false")
