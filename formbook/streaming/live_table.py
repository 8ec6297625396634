"""The common return type of streaming jobs: a stream writer and its output table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from formbook.folders import Folder
from formbook.sources.tables import KeyedTable


@dataclass(frozen=True)
class LiveTable:
    """A streaming output table. Set a trigger on ``writer`` and start it; ``read`` returns the current contents."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]


def create_live_table(
    stream: DataFrame,
    output: Folder,
    process_batch: Callable[[DataFrame, int], None],
    read: Callable[[], DataFrame],
) -> LiveTable:
    """Create a live table that passes new or updated rows to ``process_batch`` and checkpoints under ``output``."""
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", (output / "checkpoint").path
    )
    return LiveTable(writer.foreachBatch(process_batch), read)


def upsert_aggregates(
    table: KeyedTable, batch: DataFrame, batch_id: int, delete_where: str = "false"
) -> None:
    """Upsert the rows that a streaming aggregation updated in one micro-batch."""
    if table.changes.versions[batch_id].exists():
        # The batch is already written, but Spark commits the aggregation state only if the batch is evaluated.
        batch.write.format("noop").mode("append").save()
    table.upsert(batch, batch_id, delete_where)
