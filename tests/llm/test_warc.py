import gzip
import random
import zlib
from datetime import UTC, datetime
from hashlib import sha256
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.errors import PythonException

from formbook.folders import Folder, VersionedFolder
from formbook.llm import warc
from formbook.llm.jobs import page_archives
from formbook.llm.warc import (
    REVISIT_PROFILE,
    page_captures,
    read_archives,
    resolve_revisits,
    write_archives,
)
from formbook.workspace import create_literal_df
from tests.llm.made_up import EDGE_CASE_TEXTS, by_id, add_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)

# Synthetic inputs: a page body that mimics a WARC record, and a URL that attempts header injection.
FORGED_PAGE = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n" * 3
)
FORGED_URL = "http://example.org/é\r\nWARC-Type: revisit"


def iter_gzip_members(content):
    while content:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(content)
        content = decompressor.unused_data


def test_page_archives_job_deduplicates_large_payloads(cramped, tmp_path):
    bodies = [*EDGE_CASE_TEXTS, FORGED_PAGE, "a" * 99, "a" * 100, "é" * 50] * 2
    bodies += ["hot " * 30] * 500 + ["large " * 3_000_000]
    urls = None, FORGED_URL, "http://example.org/"
    pages = [(page_id, urls[page_id % 3], html) for page_id, html in enumerate(bodies)]
    pages.append((None, None, "a" * 100))
    pages_df = create_literal_df(cramped, [*pages[::-1], *pages[:20]], PAGES_SCHEMA)
    add_conflicting_columns(pages_df, "payload", "record_id").write.parquet(
        str(tmp_path / "pages.parquet")
    )

    actual = by_id(page_archives(cramped, str(tmp_path)), "page_id")
    first_id_by_payload = {}
    assert len(actual) == len(pages)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_ref = (
            ["response", None] if first_id == page_id else ["revisit", first_id]
        )
        assert list(actual[page_id].values()) == [
            page_id,
            len(payload),
            sha256(payload).hexdigest(),
            *type_and_ref,
        ]


def test_archives_conform_to_warc_spec_and_can_be_merged(spark, folder):
    rng = random.Random(1)
    bodies = [rng.randbytes(40_000).hex() for _ in range(60)]
    crawls = [
        [(start + i, f"http://example.org/{i}", bodies[i % 60]) for i in range(70)]
        for start in (100, 0)
    ]
    output_dirs = [
        write_archives(
            page_captures(create_literal_df(spark, crawl, PAGES_SCHEMA), NOON),
            folder,
            archive_megabytes=1,
        )
        for crawl in crawls
    ]
    archives = Path(output_dirs[0].path).glob("[!.]*.warc.gz")
    records = [
        record for path in archives for record in iter_gzip_members(path.read_bytes())
    ]
    assert len(records) == 70
    assert sum(REVISIT_PROFILE.encode() in record for record in records) == 10
    for record in records:
        header, _, block = record.partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\nWARC-Type: re")
            and b"WARC-Date: 2024-05-01T12:00:00Z" in header
        )
        assert header.endswith(
            b"Content-Length: %d" % (len(block) - 4)
        ) and block.endswith(b"\r\n\r\n")

    merged = write_archives(
        resolve_revisits(
            read_archives(output_dirs[0]).union(read_archives(output_dirs[1]))
        ),
        folder,
    )
    actual = by_id(resolve_revisits(read_archives(merged)), "page_id")
    assert len({row["record_id"] for row in actual.values()}) == 140
    for page_id, url, html in crawls[0] + crawls[1]:
        assert (actual[page_id]["url"], actual[page_id]["payload"]) == (
            url,
            html.encode(),
        )
        original = actual[page_id % 100 % 60] if page_id >= 60 else {}
        assert actual[page_id]["refers_to"] == original.get("page_id")
        assert actual[page_id]["original_record_id"] == original.get("record_id")


def test_reads_third_party_archives_and_raises_on_truncation(spark, tmp_path):
    # Synthetic records that simulate another crawler's output.
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    page = b"WARC/1.0\r\nwarc-type: response\r\ncontent-length: 23\r\n\r\nHTTP/1.1 200 OK\r\n\r\nbody\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(info + page)
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(page + page))
    assert [
        row.payload for row in read_archives(Folder(spark, tmp_path)).collect()
    ] == [b"body"] * 3
    (tmp_path / "cut.warc").write_bytes(page[:-6])
    with pytest.raises(PythonException, match="cut short"):
        read_archives(Folder(spark, tmp_path)).collect()


def test_archives_are_renamed_concurrently(spark, tmp_path, monkeypatch):
    def move_after_barrier(source, target, original_move=Folder.move_to):
        barrier.wait()
        original_move(source, target)

    barrier = Barrier(32, timeout=60)
    names = [f"part-{i:02}" for i in range(96)]
    for name in names:
        (tmp_path / f"{name}.txt").touch()
    monkeypatch.setattr(Folder, "move_to", move_after_barrier)
    warc._rename_to_warc(Folder(spark, tmp_path))
    assert Folder(spark, tmp_path).names() == [f"{name}.warc.gz" for name in names]


def test_failed_rename_does_not_publish_a_version(spark, folder, monkeypatch):
    def fail_on_warc_rename(source, target, original_move=Folder.move_to):
        if target.path.endswith(".warc.gz"):
            raise OSError("no rename")
        original_move(source, target)

    monkeypatch.setattr(Folder, "move_to", fail_on_warc_rename)
    with pytest.raises(OSError, match="no rename"):
        write_archives(
            page_captures(
                create_literal_df(spark, [(1, None, "page")], PAGES_SCHEMA), NOON
            ),
            folder,
        )
    assert VersionedFolder(folder).latest() is None


def test_empty_input_produces_no_records(spark, folder):
    output_dir = write_archives(
        page_captures(create_literal_df(spark, [], PAGES_SCHEMA), NOON), folder
    )
    assert resolve_revisits(read_archives(output_dir)).isEmpty()
