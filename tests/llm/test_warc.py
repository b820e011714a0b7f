import base64
import gzip
import hashlib
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import sha1

from farebox.llm import sparse_lookup, warc
from farebox.operators import skew
from tests.llm.support import PAGE_SCHEMA, table
from tests.support import assert_same_rows

NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)
# Synthetic test pages; some contain text that mimics WARC syntax.
PAGES = [
    *((n, f"http://hot.example/{n}", "<p>hot</p>") for n in range(30, 10, -1)),
    (1, None, None),
    (2, "", ""),
    (
        3,
        "http://a.example/x y\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (4, "http://é.example/", "﻿ü\0\r\r\n\r\n\r\n"),
    (5, "http://a.example/", "ends\r\n"),
    (6, "http://a.example/", "ends\r"),
    (7, "http://big.example/", "large " * 3_000_000),
    (None, "http://no-id.example/", "ends\r"),
]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def reference_revisits(pages, min_bytes=0):
    for page_id, _, html in pages:
        size = len((html or "").encode())
        original_id = min(
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "") and other_id is not None
        )
        is_revisit = page_id != original_id and size >= min_bytes
        yield page_id, size, digest(html), "revisit" if is_revisit else "response", (
            original_id if is_revisit else None
        )


def write_and_read_archives(spark, output_dir, records_df):
    warc.write_archives(records_df, str(output_dir))
    return warc.read_archives(spark, str(output_dir))


def report(records_df):
    resolved_df = warc.resolve_revisits(records_df)
    return resolved_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


@pytest.mark.parametrize(
    ("min_bytes", "broadcast_bytes"), [(0, skew.BROADCAST_BYTES), (6, 0)]
)
def test_round_trip_with_revisits(
    spark, tmp_path, monkeypatch, min_bytes, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    records_df = warc.deduplicate(
        warc.build_response_records(table(spark, PAGES, PAGE_SCHEMA), NOON), min_bytes
    )
    stored_df = write_and_read_archives(spark, tmp_path / "crawl", records_df)
    assert_same_rows(report(stored_df), reference_revisits(PAGES, min_bytes))
    payload_hashes_df = warc.restore_payloads(stored_df).select(
        "page_id", sha1("payload")
    )
    assert_same_rows(
        payload_hashes_df,
        [(n, hashlib.sha1((html or "").encode()).hexdigest()) for n, _, html in PAGES],
    )


def test_shuffles_only_duplicate_payloads_when_broadcast_is_disabled(
    spark, monkeypatch
):
    shuffled_dfs = []
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(
        sparse_lookup,
        "lookup_stored",
        lambda *args: shuffled_dfs.append(args[0]) or skew.lookup_stored(*args),
    )
    pages = [(n, "u", f"page {n if n >= 40 else n // 2}") for n in range(300)]
    assert_same_rows(
        report(
            warc.deduplicate(
                warc.build_response_records(table(spark, pages, PAGE_SCHEMA), NOON)
            )
        ),
        reference_revisits(pages),
    )
    assert 40 <= shuffled_dfs[0].count() <= 42


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    pages = [(1, "http://a.example/", "same"), (2, "http://b.example/a b", "same")]
    warc.write_archives(
        warc.deduplicate(
            warc.build_response_records(table(spark, pages, PAGE_SCHEMA, 1), NOON)
        ),
        str(tmp_path / "crawl"),
    )
    (archive_path,) = (tmp_path / "crawl").glob("[!.]*.warc.gz")
    remaining, records = archive_path.read_bytes(), {}
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        remaining = decompressor.unused_data
        assert (
            version == "WARC/1.1"
            and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        records[fields["WARC-Type"]] = fields, block
    (original, original_block), (revisit, revisit_block) = (
        records["response"],
        records["revisit"],
    )
    assert (
        original_block.endswith(b"\r\n\r\nsame\r\n\r\n")
        and b"same" not in revisit_block
    )
    assert (
        revisit["WARC-Refers-To"]
        == original["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert (
        revisit["WARC-Payload-Digest"]
        == original["WARC-Payload-Digest"]
        == f"sha1:{digest('same')}"
    )
    assert (revisit["WARC-Target-URI"], revisit["WARC-Date"]) == (
        "http://b.example/a%20b",
        "2024-05-01T12:00:00Z",
    )


def test_merging_crawls_regenerates_headers(spark, tmp_path):
    crawls = [
        [(5, "u", "a"), (6, "u", "a"), (7, "u", "b")],
        [(1, "u", "a"), (8, "u", "b"), (9, "u", "c")],
    ]
    old_df, new_df = (
        write_and_read_archives(
            spark,
            tmp_path / str(n),
            warc.deduplicate(
                warc.build_response_records(table(spark, pages, PAGE_SCHEMA), NOON)
            ),
        )
        for n, pages in enumerate(crawls)
    )
    merged_df = write_and_read_archives(
        spark, tmp_path / "merged", warc.deduplicate(old_df.union(new_df))
    )
    assert_same_rows(report(merged_df), reference_revisits(crawls[0] + crawls[1]))
    rows = merged_df.collect()
    assert {row.refers_to_id for row in rows} == {
        None,
        *(row.record_id for row in rows if row.page_id in (1, 7)),
    }
    assert merged_df.join(old_df.union(new_df), "record_id").isEmpty()


def test_handles_third_party_records_orphan_revisits_and_truncated_files(
    spark, tmp_path
):
    def build_record(record_type, block, extra_headers=""):
        return f"WARC/1.0\r\nwarc-type: {record_type}\r\n{extra_headers}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()

    orphan_revisit = build_record("revisit", "", "WARC-Payload-Digest: sha1:X\r\n")
    archive_bytes = (
        build_record("warcinfo", "") + build_record("response", "raw") + orphan_revisit
    )
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(archive_bytes))
    expected = [
        (None, 3, digest("raw"), "response", None),
        (None, None, "X", "revisit", None),
    ]
    assert_same_rows(report(warc.read_archives(spark, str(tmp_path))), expected)
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(build_record("response", "x" * 100)[:-50])
    )
    with pytest.raises(Exception, match="ends in the middle"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark, tmp_path):
    rows = [(1, "u", "a", 0, 0), (1, "u", "a", 0, 0), (2, "u", "a", 0, 0)]
    pages_df = table(spark, rows, f"{PAGE_SCHEMA}, payload int, first int")
    stored_df = write_and_read_archives(
        spark,
        tmp_path / "some",
        warc.deduplicate(warc.build_response_records(pages_df, NOON)),
    )
    assert_same_rows(report(stored_df), reference_revisits([row[:3] for row in rows]))
    assert report(
        write_and_read_archives(
            spark,
            tmp_path / "none",
            warc.deduplicate(warc.build_response_records(pages_df.limit(0), NOON)),
        )
    ).isEmpty()
