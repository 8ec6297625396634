"""Readers and writers for pick reports (CSV) and metrics (JSON)."""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from formbook.folders import Folder, VersionedFolder
from formbook.operators.picks import REPORT_SCHEMA, get_report_sort_columns
from formbook.workspace import create_empty_df

log = logging.getLogger(__name__)

# Format of the run timestamp in report names.
RUN_TIME_FORMAT = "%Y%m%d_%H%M%S"

# Standard CSV options that round-trip strings exactly, including whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_REPORT_PARTITION_COLUMN = "report"
_WEEK_REPORT_NAME_EXPR = "concat('week_', season, '_', week)"


def _write_csv(
    report: DataFrame, folder: Folder, partition_expr: str | None = None
) -> None:
    """Write the rows in report order, partitioned by the SQL expression ``partition_expr`` if given.

    A large report is split into several part files. Reading them in filename order preserves the sort order.
    """
    if partition_expr is None:
        writer = report.orderBy(*get_report_sort_columns()).write
    else:
        writer = (
            report.withColumn(_REPORT_PARTITION_COLUMN, expr(partition_expr))
            .orderBy(_REPORT_PARTITION_COLUMN, *get_report_sort_columns())
            .write.partitionBy(_REPORT_PARTITION_COLUMN)
        )
    writer.options(**_CSV_OPTIONS).csv(folder.path)


def _read_csv(
    folder: Folder, schema: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Read all reports under ``folder``, or only those in ``names``."""
    paths = [folder.path] if names is None else [(folder / name).path for name in names]
    reader = folder.spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, recursiveFileLookup=True
    )
    # String columns in a report are never null, so an empty field represents an empty string.
    return (
        reader.csv(paths).fillna("") if paths else create_empty_df(folder.spark, schema)
    )


def _publish(
    report: DataFrame, root: Folder, name: str, partition_expr: str | None = None
) -> Folder:
    """Write a report, unless an earlier attempt of the same run already published it."""
    if not (root / name).exists():
        with root.publishing(name) as staging_dir:
            _write_csv(report, staging_dir, partition_expr)
    log.info("the report is in %s", root / name)
    return root / name


def _format_run_name(season: int, week: int, run_time: datetime) -> str:
    return f"week_{season}_{week}_predictions_{run_time:{RUN_TIME_FORMAT}}"


def publish_week(
    report: DataFrame, root: Folder, season: int, week: int, run_time: datetime
) -> DataFrame:
    """Write one week's picks under a run-specific name, and return the rows as written."""
    return _read_csv(
        _publish(report, root, _format_run_name(season, week, run_time)), REPORT_SCHEMA
    )


def get_unpublished_runs(
    root: Folder, season: int, runs: Mapping[int, datetime]
) -> dict[int, datetime]:
    """Return the entries of ``runs`` (week -> run time) that have no report in ``root`` yet."""
    published_names = set(root.names())
    return {
        week: run_time
        for week, run_time in runs.items()
        if _format_run_name(season, week, run_time) not in published_names
    }


def publish_runs(
    report: DataFrame, root: Folder, season: int, runs: Mapping[int, datetime]
) -> None:
    """Write the picks for several weeks in one pass, using the same report names as ``publish_week``."""
    staging_dir = root.new_draft()
    _write_csv(report, staging_dir, "week")
    for week in staging_dir.numbered(_REPORT_PARTITION_COLUMN):
        (staging_dir / f"{_REPORT_PARTITION_COLUMN}={week}").move_to(
            root / _format_run_name(season, week, runs[week])
        )


def read_runs(root: Folder, season: int, runs: Mapping[int, datetime]) -> DataFrame:
    """Read the picks for ``runs``, skipping runs that have no report."""
    requested_names = {
        _format_run_name(season, week, run_time) for week, run_time in runs.items()
    }
    return _read_csv(
        root, REPORT_SCHEMA, [name for name in root.names() if name in requested_names]
    )


def publish_forecaster_picks(
    report: DataFrame, root: Folder, run_time: datetime
) -> DataFrame:
    """Write one report per forecaster into a directory for this run, and return the rows as written."""
    folder = _publish(
        report,
        root,
        f"forecaster_picks_{run_time:{RUN_TIME_FORMAT}}",
        "url_encode(forecaster)",
    )
    return _read_csv(folder, f"forecaster string, {REPORT_SCHEMA}")


def filter_unreported_weeks(games: DataFrame, root: Folder) -> DataFrame:
    """Filter ``games`` to the weeks that have no report in ``root`` yet."""
    published_names = [
        name.removeprefix(f"{_REPORT_PARTITION_COLUMN}=") for name in root.names()
    ]
    return games.filter("week is not null").filter(
        ~expr(_WEEK_REPORT_NAME_EXPR).isin(published_names)
    )


def publish_missing_weeks(report: DataFrame, root: Folder) -> DataFrame:
    """Backfill the weekly reports missing from ``root``, and return the rows of all reports there."""
    staging_dir = root.new_draft()
    _write_csv(
        filter_unreported_weeks(report, root), staging_dir, _WEEK_REPORT_NAME_EXPR
    )
    staged_names = staging_dir.names()
    for name in staged_names:
        (staging_dir / name).move_to(root / name)
    log.info("added %d weekly reports to %s", len(staged_names), root)
    return _read_csv(root, REPORT_SCHEMA)


def write_metrics(metrics: DataFrame, folder: Folder) -> None:
    """Write a small metrics DataFrame as JSON Lines."""
    metrics.write.json(folder.path)


def read_metrics(
    folder: Folder, schema: StructType | str, one_object: bool = False
) -> DataFrame:
    """Read metrics from JSON Lines, or from a single multiline JSON object if ``one_object`` is set.

    Return an empty DataFrame instead of raising if the metrics are missing or unreadable.
    """
    if not folder.exists():
        return create_empty_df(folder.spark, schema)
    reader = folder.spark.read.schema(schema).options(
        mode="DROPMALFORMED", ignoreCorruptFiles=True
    )
    return reader.json(folder.path, multiLine=one_object)


def publish_metrics(metrics: DataFrame, root: Folder) -> DataFrame:
    """Write metrics as the latest version in ``root``, and return them as written."""
    versions = VersionedFolder(root)
    with versions.publishing() as staging_dir:
        write_metrics(metrics, staging_dir)
    return read_metrics(versions.latest(), metrics.schema)
