"""Parquet file streams for live feeds and archive replays."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from formbook.folders import Folder
from formbook.operators.keys import lookup_join
from formbook.schema import FEED_ID_AND_TIME_COLUMNS, FEED_SCHEMAS
from formbook.settings import get_shuffle_partitions
from formbook.streaming.live_table import LiveTable
from formbook.workspace import session_setting

# Approximate limit on input file bytes per micro-batch when processing a backlog.
MAX_BATCH_BYTES = 32 * 2**30


def read_feed_stream(input_dir: Folder, feed_name: str) -> DataFrame:
    """Stream files recursively from ``input_dir`` using the feed's schema."""
    reader = input_dir.spark.readStream.schema(FEED_SCHEMAS[feed_name])
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=MAX_BATCH_BYTES
    ).parquet(input_dir.create().path)


def deduplicate_messages(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream by ``id_column``, no matter how late a duplicate arrives.

    Streaming ``dropDuplicates`` does no partial aggregation before its shuffle, so a message resent
    millions of times would skew one task. To avoid this, each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch[id_column].to_numpy(), return_index=True)[1]
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_column]
    )


def replay_archives(
    archives: Mapping[str, DataFrame],
    job: Callable[..., LiveTable],
    output: Folder,
    num_deliveries: int,
    state_partitions: int | None = None,
) -> DataFrame:
    """Replay archived messages through a streaming job in arrival order and return its output table.

    ``job`` is called with one stream per archive, then ``output``. Each archive is split into
    ``num_deliveries`` roughly equal chunks, each processed before the next is delivered. Replaying into
    the same ``output`` delivers only missing messages, after an interruption or once the archives have grown.

    ``state_partitions`` sets the number of state store partitions, by default the session's shuffle
    partitions. Each commits files in every batch, and their number cannot change after the first run.
    """
    if num_deliveries < 1:
        raise ValueError(f"at least one delivery is needed, not {num_deliveries}")
    staging_dir = output.new_draft()
    input_dir = output / "inbox"
    for feed_name, archive in archives.items():
        undelivered = _filter_undelivered(
            _with_delivery_number(archive, num_deliveries),
            input_dir / feed_name,
            feed_name,
        )
        undelivered.write.partitionBy("delivery").parquet(
            (staging_dir / feed_name).path
        )

    table = job(
        *(read_feed_stream(input_dir / feed_name, feed_name) for feed_name in archives),
        output,
    )
    spark = output.spark
    with session_setting(
        spark,
        "spark.sql.shuffle.partitions",
        state_partitions or get_shuffle_partitions(spark),
    ):
        query = table.writer.start()
    try:
        for delivery_number in range(num_deliveries):
            query.processAllAvailable()
            for feed_name in archives:
                if (
                    delivery_dir := staging_dir
                    / feed_name
                    / f"delivery={delivery_number}"
                ).exists():
                    delivery_dir.move_to(
                        input_dir
                        / feed_name
                        / f"delivery-{len((input_dir / feed_name).names())}"
                    )
        query.processAllAvailable()
    finally:
        query.stop()
    return table.read()


def _filter_undelivered(
    messages: DataFrame, input_dir: Folder, feed_name: str
) -> DataFrame:
    if not input_dir.names():
        return messages
    id_column, _ = FEED_ID_AND_TIME_COLUMNS[feed_name]
    delivered = input_dir.spark.read.parquet(input_dir.path, recursiveFileLookup=True)
    return lookup_join(
        messages, delivered.select(id_column).distinct(), [id_column], "left_anti"
    )


def _with_delivery_number(archive: DataFrame, num_deliveries: int) -> DataFrame:
    """Bucket messages by arrival date. Day granularity limits the memory used by the exact percentile."""
    day_expr = "unix_date(date(received_at))"
    quantiles = ", ".join(
        f"{i / num_deliveries}D" for i in range(1, num_deliveries + 1)
    )
    cutoff_days = archive.selectExpr(
        f"percentile({day_expr}, array({quantiles}))"
    ).first()[0] or [0]
    return archive.selectExpr(
        "*",
        f"{' + '.join(f'int({day_expr} > {cutoff})' for cutoff in cutoff_days)} as delivery",
    )
