"""Test feed reconciliation and game ID relinking on synthetic data with hand-written expected results."""

from collections import Counter
from datetime import timedelta
from math import nan

import pytest

from formbook.folders import Folder, VersionedFolder
from formbook.plans import repairs
from formbook.sources.inputs import Inputs
from tests.compare import assert_same_rows
from tests.made_up import DOWNLOADED_AT, make_game, update, write_tables


def test_reconciliation_classifies_each_mismatch_type(spark, tmp_path, folder):
    game_ids = (
        "same",
        "scored",
        "lost",
        "dropped",
        "new",
        "gone",
        "too late",
        "old",
        "old but fed",
    )
    games = {
        game_id: make_game(game_id, 2025, 1, None, "A", "B") for game_id in game_ids
    }
    for game_id in ("old", "old but fed"):
        games[game_id]["updated_at"] -= timedelta(hours=3)
    feed = [
        update(1, games["same"], 0, week=9),
        update(
            2,
            games["same"],
            0,
            home_score=nan,
            received_at=DOWNLOADED_AT + timedelta(days=99),
        ),
        update(3, games["scored"], -2, away_score=3, week=None),
        update(4, games["dropped"], 1, removed=True, week=2),
        update(5, games["new"], 5),
        update(6, games["gone"], 1, removed=True),
        update(7, games["too late"], 5.001),
        update(8, games["old but fed"], 1),
    ]
    snapshot = [
        game for game_id, game in games.items() if game_id not in ("new", "gone")
    ]
    data_dir = write_tables(tmp_path, games=snapshot * 2, game_updates=feed * 2)
    snapshot_time = DOWNLOADED_AT + timedelta(hours=5)
    audit_df = repairs.reconcile_schedule_feed(
        spark, data_dir, downloaded_at=snapshot_time, output_dir=folder.path
    )
    assert sorted(
        audit_df.select(
            "game_id", "status", "differing_columns", "feed_behind"
        ).collect()
    ) == [
        ("dropped", "removed_in_feed", None, False),
        ("gone", "agree", None, False),
        ("lost", "only_download", None, True),
        ("new", "only_feed", None, False),
        ("old but fed", "agree", None, False),
        ("same", "agree", None, False),
        ("scored", "differs", "week,away_score", True),
        ("too late", "only_download", None, True),
    ]

    output_dir = VersionedFolder(folder / "feed_audit").latest()
    diff_df = spark.read.parquet(f"{output_dir}/disagreements.parquet").select(
        "game_id", "download.week", "feed.week"
    )
    expected = [
        ("dropped", 1, 2),
        ("lost", 1, None),
        ("new", None, 1),
        ("scored", 1, None),
        ("too late", 1, None),
    ]
    assert sorted(diff_df.collect()) == expected
    counts = dict(
        spark.read.json(f"{output_dir}/statuses.json")
        .select("status", "games")
        .collect()
    )
    assert counts == {
        "agree": 3,
        "differs": 1,
        "only_download": 2,
        "only_feed": 1,
        "removed_in_feed": 1,
    }


def test_relink_prefers_normalized_over_swapped_ids_and_quarantines_unresolved(
    spark, tmp_path, folder
):
    matchups = [
        ("1_A_B", "A", "B"),
        ("2_A_B", "A", "B"),
        ("2_B_A", "B", "A"),
        ("3_A_B", "A", "B"),
    ]
    matchups += [
        ("3_a_b", "a", "b"),
        ("4_É_B", "É", "B"),
        ("5_A_B", "C", "D"),
        ("X_Y_Z", "X_Y", "Z"),
    ]
    games = [
        make_game(game_id, 2020, 1, None, home, away, game_type="PRE")
        for game_id, away, home in matchups
    ]
    expected = {
        " 1_a_B  ": ("respelled", "1_A_B"),
        "1_b_a": ("swapped", "1_A_B"),
        "2_b_a": ("respelled", "2_B_A"),
        "3_A_b": ("ambiguous", None),
        "3_B_A": ("ambiguous", None),
        "4_é_B": ("unmatched", None),
        "4_b_É": ("swapped", "4_É_B"),
        "5_B_A": ("unmatched", None),
        "\t1_A_B": ("unmatched", None),
        "Z_X_Y": ("swapped", "X_Y_Z"),
    }
    lines = [
        (source_id, 1999, 1, -3, 40, "A")
        for source_id in [*expected, *expected, "3_a_b"]
    ]
    quotes = [(1, "1_b_a", "book", 2, DOWNLOADED_AT, DOWNLOADED_AT)]
    data_dir = write_tables(
        tmp_path, games=games * 2, betting_lines=lines, line_quotes=quotes
    )
    assert sorted(
        repairs.relink_game_ids(spark, data_dir, output_dir=folder.path).collect()
    ) == [
        *(
            ("betting_lines", source_id, 2, *expected[source_id])
            for source_id in sorted(expected)
        ),
        ("line_quotes", "1_b_a", 1, "swapped", "1_A_B"),
    ]

    outputs = Inputs(spark, VersionedFolder(folder / "relinked").latest().path)
    link_cols = ["source_game_id", "link_status"]
    linked = Counter(
        outputs.raw("betting_lines")
        .select(*link_cols, "game_id", "spread_close")
        .collect()
    )
    recovered = {
        (source_id, status, game_id, -3): 2
        for source_id, (status, game_id) in expected.items()
        if game_id
    }
    assert linked == recovered | {("3_a_b", "exact", "3_a_b", -3): 1}
    quarantined = Counter(
        outputs.raw("betting_lines_quarantine").select(*link_cols).collect()
    )
    assert quarantined == {
        (source_id, status): 2
        for source_id, (status, game_id) in expected.items()
        if not game_id
    }


def test_relink_writes_each_row_exactly_once_after_failed_run(
    spark, odd_dir, folder, monkeypatch
):
    def fail_move(*_):
        raise RuntimeError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up failure"
    ):
        patch.setattr(Folder, "move_to", fail_move)
        repairs.relink_game_ids(spark, odd_dir, output_dir=folder.path)
    assert VersionedFolder(folder / "relinked").latest() is None

    repairs.relink_game_ids(spark, odd_dir, output_dir=folder.path)
    output_dir = VersionedFolder(folder / "relinked").latest()
    for name in ("betting_lines", "line_quotes", "forecasts"):
        source_df = (
            Inputs(spark, odd_dir)
            .raw(name)
            .withColumnRenamed("game_id", "source_game_id")
        )
        assert_same_rows(
            spark.read.schema(source_df.schema).parquet(
                f"{output_dir}/{name}*.parquet"
            ),
            source_df,
        )
