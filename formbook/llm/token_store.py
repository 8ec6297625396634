"""Storage for a tokenized corpus as Parquet list columns, with support for selective reads."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    input_file_block_start,
    input_file_name,
    monotonically_increasing_id,
    regexp_extract,
    spark_partition_id,
    xxhash64,
)

from formbook.folders import Folder, VersionedFolder
from formbook.llm.text import broadcast_by_value, text_blocks
from formbook.llm.tokenization import TextEncoder
from formbook.workspace import session_setting, create_literal_df

_TOKEN_SCHEMA = "shard int, offset long, doc_id long, n_tokens long, ids array<int>"
_SHARD_SCHEMA = "shard int, shard_start long, shard_tokens long"

# Matches Spark part file names, capturing the task number and the file number within that task.
_PART_FILE_PATTERN = r"/part-(\d+)-[^/]*-c(\d+)[^/]*$"

# Keep Arrow batches small, since workers also hold the tokenizer and its cache in memory.
_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class StorageLayout:
    """Parquet layout options for storing token ids.

    Dictionary encoding suits corpora that use few distinct ids, while delta encoding needs no lookup table to decode.
    Readers skip row groups using their statistics, and pages within a row group using the page index.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_rows: int = 256
    compression: str = "zstd"

    def options(self) -> dict[str, str | int | bool]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"the encoding must be dictionary or delta, not {self.encoding}"
            )
        return {
            "compression": self.compression,
            "parquet.compression.codec.zstd.level": 1,
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


class TokenStore:
    """A single stream of token ids, sharded on document boundaries.

    ``tokens`` has one row per document with its ``offset`` in the shard, and ``shards`` records each shard's
    start position in the stream. This allows the ids to be computed and written in a single pass. Both tables
    are published together as a new version, and readers see the latest version.
    """

    def __init__(self, folder: Folder):
        self._spark = folder.spark
        self._versions = VersionedFolder(folder)

    def write(
        self,
        documents: DataFrame,
        tokenizer_definition: str,
        eos_id: int,
        order_by: Sequence[Column | str] = ("doc_id",),
        layout: StorageLayout = StorageLayout(),
    ) -> "TokenStore":
        """Tokenize each row's full ``text``, append ``eos_id``, and publish the result as a new version.

        Rows are sorted by ``order_by`` ascending with nulls last, and ties are broken by text hash. Null texts
        are treated as empty, rows are not deduplicated, and ``doc_id`` is the only other input column kept.
        Empty input produces an empty stream.
        """
        encoder = broadcast_by_value(self._spark, TextEncoder(tokenizer_definition))

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tokens_written = 0
            for block in text_blocks(batches):
                ids, counts = encoder.value.encode(block["text"])
                offsets = np.cumulative_sum(counts + 1, include_initial=True)
                id_lists = pa.ListArray.from_arrays(
                    offsets, np.insert(ids, np.cumsum(counts), eos_id)
                )
                columns = [
                    block["shard"],
                    tokens_written + offsets[:-1],
                    block["doc_id"],
                    counts + 1,
                    id_lists,
                ]
                yield pa.record_batch(
                    columns, ["shard", "offset", "doc_id", "n_tokens", "ids"]
                )
                tokens_written += offsets[-1]

        with (
            session_setting(
                self._spark, "spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES
            ),
            self._versions.publishing() as staging,
        ):
            tokens = _sort_into_shards(documents, order_by).mapInArrow(
                encode_partition, _TOKEN_SCHEMA
            )
            tokens.write.options(**layout.options()).parquet((staging / "tokens").path)
            # Safe to collect: there is only one shard per write task.
            sizes = sorted(
                self._table(staging, "tokens", _TOKEN_SCHEMA)
                .groupBy("shard")
                .sum("n_tokens")
                .collect()
            )
            starts = accumulate((size for _, size in sizes), initial=0)
            shards = [
                (shard, start, size) for (shard, size), start in zip(sizes, starts)
            ]
            create_literal_df(self._spark, shards, _SHARD_SCHEMA).coalesce(
                1
            ).write.parquet((staging / "shards").path)
        return self

    def read(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (position in the stream), ``n_tokens`` and ``ids`` for each document.

        Column pruning skips the token data unless ``ids`` is selected.
        """
        tokens, shards = self._latest()
        return tokens.join(shards, "shard").selectExpr(
            "doc_id", "shard_start + offset as start", "n_tokens", "ids"
        )

    def read_range(self, start: int, stop: int) -> DataFrame:
        """Return the documents whose start position is in ``[start, stop)``, reading only their Parquet pages."""
        tokens, shards = self._latest()
        overlapping_shards = shards.filter(
            f"shard_start < {stop} and shard_start + shard_tokens > {start}"
        )
        first, last = overlapping_shards.selectExpr(
            "min(struct(*))", "max(struct(*))"
        ).first()
        if first is None:
            return self.read().filter("false")
        in_range = tokens.filter(
            f"(shard > {first.shard} or shard = {first.shard} and offset >= {start - first.shard_start}) and "
            f"(shard < {last.shard} or shard = {last.shard} and offset < {stop - last.shard_start})"
        )
        return in_range.join(shards, "shard").selectExpr(
            "doc_id", "shard_start + offset as start", "n_tokens", "ids"
        )

    def _latest(self) -> tuple[DataFrame, DataFrame]:
        if (version := self._versions.latest()) is None:
            raise FileNotFoundError(
                f"no tokens have been written to {self._versions.root}"
            )
        return self._table(version, "tokens", _TOKEN_SCHEMA), self._table(
            version, "shards", _SHARD_SCHEMA
        )

    def _table(self, version: Folder, name: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet((version / name).path)


def existing_row_order(df: DataFrame) -> list[Column]:
    """Return sort keys that preserve the order of sorted rows, even if Spark has written and reread them.

    Rows read directly from files are ordered by part file numbers, then by position within the file.
    All other rows are ordered by partition, then by position within the partition.
    """
    path = input_file_name()
    row_position = monotonically_increasing_id()
    try:
        df.select(path)
    except AnalysisException as error:
        if error.getCondition() != "MULTI_SOURCES_UNSUPPORTED_FOR_EXPRESSION":
            raise
        return [row_position]
    file_numbers = (
        regexp_extract(path, _PART_FILE_PATTERN, group).try_cast("long")
        for group in (1, 2)
    )
    return [*file_numbers, path, input_file_block_start(), row_position]


def _sort_into_shards(
    documents: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort documents into shards. The last key lets heavily duplicated rows span shards."""
    sort_keys = {
        f"key_{index}": col(key) if isinstance(key, str) else key
        for index, key in enumerate(order_by)
    }
    sort_keys |= {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
    key_cols = (key.alias(name) for name, key in sort_keys.items())
    keyed_df = documents.select(
        col("doc_id").cast("long"), col("text").cast("string"), *key_cols
    )
    sort_order = [asc_nulls_last(name) for name in sort_keys]
    sorted_df = keyed_df.repartitionByRange(*sort_order).sortWithinPartitions(
        *sort_order
    )
    return sorted_df.select(spark_partition_id().alias("shard"), "doc_id", "text")
