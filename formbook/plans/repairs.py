"""Jobs that detect and repair provider data quality issues: missing messages and malformed ids."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from formbook.folders import VersionedFolder
from formbook.operators.feed_audit import AGREE, audit_feed
from formbook.operators.relinking import relinked, resolve_unmatched_ids
from formbook.schema import require_columns
from formbook.sources.inputs import Inputs
from formbook.sources.reports import write_metrics
from formbook.workspace import materialize, resolve_output_folder, create_literal_df

log = logging.getLogger(__name__)

# Tables that reference games by game_id.
_LINKED_TABLES = ("betting_lines", "line_quotes", "forecasts")


def reconcile_schedule_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    downloaded_at: datetime = datetime(2025, 9, 24, 12),
    output_dir: str | None = None,
) -> DataFrame:
    """Reconcile each game in the change feed with the schedule snapshot, as of the download time.

    Errors in the feed propagate to every downstream table. Publishes a new version of ``feed_audit`` with the
    mismatched games, their values from both sources, and the game count per status.
    """
    inputs = Inputs(spark, data_dir)
    audit_df = materialize(
        audit_feed(inputs.raw("games"), inputs.updates, downloaded_at)
    )
    counts = dict(sorted(audit_df.groupBy("status").count().collect()))
    with VersionedFolder(
        resolve_output_folder(spark, output_dir) / "feed_audit"
    ).publishing() as staging:
        audit_df.filter(col("status") != AGREE).write.parquet(
            (staging / "disagreements.parquet").path
        )
        write_metrics(
            create_literal_df(spark, counts.items(), "status string, games long"),
            staging / "statuses.json",
        )
    log.info("games by status: %s", counts)
    return audit_df.drop("download", "feed")


def relink_game_ids(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Resolve malformed game ids in lines, quotes and forecasts, and return the affected ids.

    Joins on ``game_id`` silently drop these rows. Publishes a new version of ``relinked`` with the corrected
    tables, each with a quarantine table for unmatched or ambiguous rows. All tables are published together.
    """
    inputs = Inputs(spark, data_dir)
    sources = {
        name: require_columns(inputs.raw(name), ["game_id"], f"the table {name}")
        for name in _LINKED_TABLES
    }
    unmatched_df = materialize(resolve_unmatched_ids(sources, inputs.games))
    with VersionedFolder(
        resolve_output_folder(spark, output_dir) / "relinked"
    ).publishing() as staging:
        for name, source_df in sources.items():
            df = relinked(source_df, unmatched_df.filter(col("source_table") == name))
            df.filter("game_id is not null").write.parquet(
                (staging / f"{name}.parquet").path
            )
            df.filter("game_id is null").drop("game_id").write.parquet(
                (staging / f"{name}_quarantine.parquet").path
            )
    return unmatched_df
