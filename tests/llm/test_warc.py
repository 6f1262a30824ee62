"""Round-trip tests for WARC archives. Corrupt inputs are constructed deliberately."""

import base64
import gzip
import hashlib
import random
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epimart.llm import queries, warc
from epimart.llm.statements import ARCHIVED_PAGES
from epimart.llm.warc_records import Gap, Record, encode_record, recover_records
from epimart.runtime import create_small_df
from tests.comparison import assert_matches_sql
from tests.llm.corpus import counted, generate_text, with_clashing_columns

FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x>",
    "WARC-Date": "2021-01-01T00:00:00Z",
}
BLOCKS = [generate_text(seed, 30).encode() for seed in range(6)]
PLAIN_RECORDS = [encode_record(FIELDS, block) for block in BLOCKS]
GZIPPED_RECORDS = [gzip.compress(record) for record in PLAIN_RECORDS]


def make_pages_df(spark, rows):
    return with_clashing_columns(create_small_df(spark, rows, queries.SCHEMAS["pages"]))


def test_archive_round_trip_matches_sql(spark, medium_dir):
    assert_matches_sql(
        queries.archive_round_trip(spark, medium_dir), ARCHIVED_PAGES, medium_dir
    )


@pytest.mark.usefixtures("either_join")
def test_round_trip_handles_revisits_and_edge_case_pages(spark, tmp_path):
    large_html = "é" * 50
    small_html = "x" * 99
    nested_record = PLAIN_RECORDS[0].decode()
    pages = [
        (7, large_html),
        (3, large_html),
        (3, large_html),
        (None, large_html),
        (9, large_html),
        (4, small_html),
        (5, small_html),
    ]
    pages += [(10, None), (11, ""), (12, f"\r\n\r\n{nested_record}\x00")]
    rows = [
        (page_id, None if page_id == 10 else "http://a.example/ \r\nX: y", html)
        for page_id, html in pages
    ]
    warc.write_archives(
        make_pages_df(spark, rows), f"{tmp_path}/out", datetime(2021, 4, 9, tzinfo=UTC)
    )

    expected = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        record_fields = (
            ("revisit", 3, b"") if page_id in (7, 9) else ("response", None, payload)
        )
        url = "http://a.example/%20%0D%0AX:%20y" if url else "about:blank"
        expected.append(
            (
                page_id,
                url,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *record_fields,
            )
        )
    entries_df = warc.scan_archives(spark, f"{tmp_path}/out").select(
        "page_id",
        "url",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "content",
    )
    assert counted(entries_df.collect()) == counted(expected)
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("out/*.warc.gz")
    )
    assert decompressed.count(b"WARC-Date: 2021-04-09T00:00:00Z") == len(rows)


def test_write_limits_file_size_without_splitting_large_page(spark, tmp_path):
    rows = [
        (page_id, None, random.Random(page_id).randbytes(200_000).hex())
        for page_id in range(15)
    ]
    rows.append((15, None, "x" * 2**24))
    warc.write_archives(
        make_pages_df(spark, rows).coalesce(1), f"{tmp_path}/out", file_megabytes=1
    )
    file_sizes = [path.stat().st_size for path in tmp_path.glob("out/*.warc.gz")]
    assert len(file_sizes) >= 3 and max(file_sizes) < 1.5 * 2**20
    entries_df = warc.scan_archives(spark, f"{tmp_path}/out").select(
        "page_id", "payload_bytes"
    )
    assert sorted(entries_df.collect()) == [
        (page_id, len(html)) for page_id, _, html in rows
    ]


def test_write_handles_empty_input_and_rejects_existing_directory(spark, tmp_path):
    warc.write_archives(make_pages_df(spark, []), f"{tmp_path}/out")
    assert warc.scan_archives(spark, f"{tmp_path}/out").collect() == []
    with pytest.raises(Exception, match="already exists"):
        warc.write_archives(make_pages_df(spark, []), f"{tmp_path}/out")


def test_gaps_are_quarantined_with_raw_bytes(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc.gz").write_bytes(
        GZIPPED_RECORDS[0] + GZIPPED_RECORDS[1][:40] + GZIPPED_RECORDS[2]
    )
    (tmp_path / "in/b.warc").write_bytes(b"junk" + PLAIN_RECORDS[3])
    records_df = warc.read_archives(
        spark, f"{tmp_path}/in", quarantine=f"{tmp_path}/gaps"
    )
    assert {row.content for row in records_df.collect()} == {
        BLOCKS[0],
        BLOCKS[2],
        BLOCKS[3],
    }
    gaps_df = spark.read.parquet(f"{tmp_path}/gaps").select(
        "offset", "length", "content"
    )
    assert sorted(gaps_df.collect()) == [
        (0, 4, b"junk"),
        (len(GZIPPED_RECORDS[0]), 40, GZIPPED_RECORDS[1][:40]),
    ]


@settings(deadline=None, max_examples=400, derandomize=True)
@given(
    st.sampled_from([PLAIN_RECORDS, GZIPPED_RECORDS]),
    st.integers(0, 1400),
    st.integers(0, 300),
    st.binary(),
)
def test_recovers_all_records_outside_corrupted_range(
    encoded_records, start, n_deleted, noise
):
    archive = b"".join(encoded_records)
    damaged = archive[:start] + noise + archive[start + n_deleted :]
    entries = list(recover_records(damaged))

    end_offsets = [entry.offset + entry.length for entry in entries]
    assert [entry.offset for entry in entries] + [len(damaged)] == [0, *end_offsets]
    intact_blocks = {
        block
        for block, encoded_record in zip(BLOCKS, encoded_records, strict=True)
        if not start - len(encoded_record)
        < archive.index(encoded_record)
        < start + n_deleted
    }
    assert (
        intact_blocks
        <= {entry.block for entry in entries if isinstance(entry, Record)}
        <= set(BLOCKS)
    )


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (PLAIN_RECORDS[0].replace(BLOCKS[0], BLOCKS[0].upper()), "wrong digest"),
        (PLAIN_RECORDS[0].replace(BLOCKS[0], BLOCKS[0][1:]), "wrong length"),
        (PLAIN_RECORDS[0].replace(b"Length: ", b"Length: -"), "unreadable length"),
        (PLAIN_RECORDS[0].replace(b"WARC-Type", b"Type"), "missing or repeated field"),
        (GZIPPED_RECORDS[0][:-6] + b"\xff" * 6, "corrupt gzip member"),
    ],
)
def test_gap_reports_failure_reason(damaged, problem):
    gap, record = recover_records(damaged + GZIPPED_RECORDS[1])
    assert gap == Gap(0, len(damaged), problem)
    assert record.block == BLOCKS[1]


def test_reads_format_variants_from_other_warc_writers():
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:y>\r\nWARC-Date: 2021\r\n"
        b"Note: two\r\n  lines\r\nWARC-Block-Digest: sha1:%s\r\nContent-Length: 4\r\n\r\n"
        b"body\r\n\r\n" % digest
    )
    first, second = recover_records(gzip.compress(record + PLAIN_RECORDS[0]))
    assert (first.fields["note"], first.block, second.block) == (
        "two lines",
        b"body",
        BLOCKS[0],
    )


def test_recovers_records_around_corruption_inside_valid_gzip_member():
    member = gzip.compress(
        PLAIN_RECORDS[1] + PLAIN_RECORDS[2][:-9] + PLAIN_RECORDS[3] + b"junk"
    )
    first, *member_entries, last = recover_records(
        GZIPPED_RECORDS[0] + member + GZIPPED_RECORDS[4]
    )
    member_span = len(GZIPPED_RECORDS[0]), len(member)
    assert [record.block for record in (first, *member_entries[::2], last)] == BLOCKS[
        :2
    ] + BLOCKS[3:5]
    assert {(entry.offset, entry.length) for entry in member_entries} == {member_span}
    assert member_entries[1::2] == [
        Gap(*member_span, "wrong length", PLAIN_RECORDS[2][:-9]),
        Gap(*member_span, "no record header", b"junk"),
    ]


def test_gzip_member_without_valid_records_merges_into_surrounding_gap():
    damaged = b"junk" + gzip.compress(PLAIN_RECORDS[0][:-9]) + b"junk"
    gap, record = recover_records(damaged + GZIPPED_RECORDS[1])
    assert gap == Gap(0, len(damaged), "no record header")
    assert record.block == BLOCKS[1]


def test_single_member_gzip_archive_quarantines_only_corrupt_bytes(spark, tmp_path):
    archive_path = tmp_path / "whole.warc.gz"
    archive_path.write_bytes(
        gzip.compress(PLAIN_RECORDS[0] + PLAIN_RECORDS[1][:-9] + PLAIN_RECORDS[2])
    )
    records_df = warc.read_archives(
        spark, str(archive_path), quarantine=f"{tmp_path}/gaps"
    )
    assert [row.content for row in records_df.collect()] == [BLOCKS[0], BLOCKS[2]]
    gaps_df = spark.read.parquet(f"{tmp_path}/gaps").select("problem", "content")
    assert gaps_df.collect() == [("wrong length", PLAIN_RECORDS[1][:-9])]
