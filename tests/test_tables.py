"""Check that table writes are atomic and idempotent."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from formbook.sources.tables import AppendTable, KeyedTable, SeasonTable, SnapshotTable
from formbook.workspace import (
    ScratchTable,
    resolve_output_folder,
    get_checkpoint_folder,
    create_literal_df,
)

SCHEMA = "id int, season int, value string"


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, values, SCHEMA)


def test_failed_write_preserves_previous_version(spark, folder, rows):
    table = SnapshotTable(folder, SCHEMA)
    assert table.read().count() == 0
    table.replace(rows((1, 2020, "old")))
    with pytest.raises(Exception, match="stop"):
        table.replace(
            spark.range(1).selectExpr(
                "1 as id", "2020 as season", "string(raise_error('stop')) as value"
            )
        )
    assert table.read().collect() == [(1, 2020, "old")]
    table.replace(rows((2, 2020, "new")))
    assert table.read().collect() == [(2, 2020, "new")]


def test_second_concurrent_commit_to_same_path_fails(folder):
    with pytest.raises(FileExistsError), folder.publishing("report") as outer_staging:
        outer_staging.create()
        with folder.publishing("report") as inner_staging:
            (inner_staging / "content").create()
    assert (folder / "report").names() == ["content"]


def test_append_is_idempotent_per_version(folder, rows):
    table = AppendTable(folder, SCHEMA, partition_by="season")
    for version, batch in [
        (0, [(1, 2020, "a")]),
        (0, [(1, 2020, "a")]),
        (1, []),
        (2, [(2, 2021, "b")]),
    ]:
        table.append(rows(*batch), version)
    assert sorted(table.read().collect()) == [(1, 2020, "a"), (2, 2021, "b")]
    assert table.read(as_of=1).count() == 1
    assert table.added_in(1).count() == 0


def test_replace_overwrites_or_clears_only_specified_season_partitions(folder, rows):
    table = SeasonTable(folder, SCHEMA)
    table.replace(
        rows((1, 2020, "a"), (2, 2021, "b"), (3, 2022, "c")), [2020, 2021, 2022]
    )
    table.replace(rows((4, 2021, "d")), [2021, 2022])
    assert sorted(table.read().collect()) == [(1, 2020, "a"), (4, 2021, "d")]
    assert {Path(file).parent.name for file in table.read([2021]).inputFiles()} == {
        "season=2021"
    }


@pytest.mark.parametrize("compact_after", [2, 16])
def test_upserts_and_deletes_with_and_without_compaction(folder, rows, compact_after):
    table = KeyedTable(
        folder, SCHEMA, ["id"], partition_by="season", compact_after=compact_after
    )
    table.initialize(rows((1, 2020, "a"), (2, 2020, "b"), (3, 2020, "c")))
    table.initialize(rows((9, 2020, "ignored")))
    table.upsert(
        rows((1, 2021, "moved"), (2, 2020, None)), delete_where="value is null"
    )
    table.upsert(rows((3, 2020, None), (4, 2020, "new")), delete_where="value is null")
    table.upsert(rows((2, 2020, "back")))
    assert sorted(table.read().collect()) == [
        (1, 2021, "moved"),
        (2, 2020, "back"),
        (4, 2020, "new"),
    ]
    assert sorted(table.read(as_of=1).collect()) == [(1, 2021, "moved"), (3, 2020, "c")]
    assert table.snapshots.versions.numbers() == ([0, 2] if compact_after == 2 else [0])


def test_upsert_rejects_older_version(folder, rows):
    table = KeyedTable(folder, SCHEMA, ["id"])
    table.upsert(rows((1, 2020, "a")), version=5)
    with pytest.raises(ValueError, match="already at version 5"):
        table.upsert(rows((1, 2020, "b")), version=3)


def test_intermediate_tables_are_stored_in_checkpoint_dir(spark, rows):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert resolve_output_folder(spark, None).path.startswith(checkpoint_dir)
    scratch = ScratchTable(rows((1, 2020, "a")))
    scratch_dir = Path(scratch.rows.inputFiles()[0].removeprefix("file://")).parent
    assert str(scratch_dir.parent) == checkpoint_dir
    scratch.discard()
    assert not scratch_dir.exists() and scratch_dir.parent.exists()


def test_cluster_requires_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(fake_spark)
