"""Verify that WARC archives round-trip exactly and that corruption loses only the affected records."""

import gzip
import tracemalloc
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.llm.corpus import (
    to_multiset,
    generate_text,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df
from touchline.llm import definitions, queries, warc, warc_format
from touchline.llm.warc_format import format_record, recover_entries
from touchline.sources.tables import table_path

PAGES_SCHEMA = "page_id bigint, url string, html string"
BLOCKS = [generate_text(seed, 40).encode() for seed in range(6)]


def record(block: bytes) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:test>",
        "WARC-Date": "2020-01-01T00:00:00Z",
    }
    return format_record(headers, block)


def make_page(
    page_id: int | None, html: str | None, url: str | None = "http://example.com/"
) -> dict:
    return {"page_id": page_id, "url": url, "html": html}


def make_edge_case_pages() -> list[dict]:
    """Build synthetic pages, including one with an embedded WARC record and one with a header injection URL."""
    return [
        make_page(5, "<p>é\r\n\r\n\x00</p>"),
        make_page(3, "<p>é\r\n\r\n\x00</p>", None),
        make_page(8, None),
        make_page(9, "", "http://example.com/é x\r\nWARC-Type: metadata"),
        make_page(1, record(b"quoted").decode()),
        make_page(2, generate_text(2, 50_000)),
        *(make_page(page_id, "<p>hot</p>") for page_id in range(100, 160)),
    ]


@settings(deadline=None, max_examples=300)
@given(st.booleans(), st.floats(0, 1), st.integers(0, 500), st.binary(max_size=40))
def test_recovers_all_intact_records(compress, relative_offset, n_deleted, inserted):
    members = [
        gzip.compress(record(block), mtime=0) if compress else record(block)
        for block in BLOCKS
    ]
    archive = b"".join(members)
    ends = list(accumulate(map(len, members)))
    start = int(relative_offset * len(archive))
    # Simulate corruption by replacing a byte range with arbitrary bytes.
    corrupted = archive[:start] + inserted + archive[start + n_deleted :]
    entries = list(recover_entries(corrupted))
    recovered = [entry.block for entry in entries if not entry.problem]
    intact = [
        block
        for block, begin, end in zip(BLOCKS, [0, *ends], ends)
        if end <= start or begin >= start + n_deleted
    ]
    assert set(intact) <= set(recovered) <= set(BLOCKS)
    assert [0, *(entry.offset + entry.length for entry in entries)] == [
        *(e.offset for e in entries),
        len(corrupted),
    ]


def test_each_gap_reports_its_validation_error():
    # Each deliberately corrupted record is followed by a valid one.
    valid_record = record(BLOCKS[0])
    corrupt_records = {
        "no version line": b"junk \x1f\x8b\x08 WARC/1.1\r\n",
        "malformed header": valid_record[:40],
        "wrong length": valid_record[:-30],
        "wrong digest": valid_record.replace(BLOCKS[0][:9], b"corrupted"),
        "corrupt gzip member": gzip.compress(valid_record)[:-8] + bytes(8),
    }
    entries = list(
        recover_entries(
            b"".join(corrupt + valid_record for corrupt in corrupt_records.values())
            + gzip.compress(valid_record)[:50]
        )
    )
    assert [(entry.problem, entry.length) for entry in entries[::2]] == [
        *((problem, len(corrupt)) for problem, corrupt in corrupt_records.items()),
        ("truncated gzip member", 50),
    ]
    assert [entry.block for entry in entries[1::2]] == [BLOCKS[0]] * len(
        corrupt_records
    )


def test_reads_single_member_gzip_archive():
    assert [
        entry.block
        for entry in recover_entries(gzip.compress(b"".join(map(record, BLOCKS))))
    ] == BLOCKS


def test_reads_gzip_member_over_one_gib_with_bounded_memory():
    block = bytes(2**20)
    compressor = zlib.compressobj(1, wbits=31)
    archive = (
        b"".join(map(compressor.compress, [record(block)] * 1025)) + compressor.flush()
    )
    tracemalloc.start()
    try:
        actual = Counter(
            (entry.offset, entry.length, entry.block == block)
            for entry in recover_entries(archive)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert actual == {(0, len(archive), True): 1025}
    assert peak_bytes < 2**27


@pytest.mark.parametrize("step", [1, 7, 300])
def test_corruption_within_gzip_member_does_not_affect_other_records(monkeypatch, step):
    for name, size in {
        "_INFLATE_STEP": step,
        "_MAX_HEADER_BYTES": 250,
        "_MAX_HELD_BYTES": 100,
    }.items():
        monkeypatch.setattr(warc_format, name, size)
    # Synthetic corrupt records and garbage bytes, each followed by a valid record.
    valid_record = record(BLOCKS[0])
    corrupt_records = [
        ("wrong length", valid_record[:-30]),
        (
            "oversized record",
            valid_record.replace(b"Content-Length: ", b"Content-Length: 9999999999"),
        ),
        *(("no version line", b"?" * size) for size in range(235, 255)),
    ]
    entries = list(
        recover_entries(
            gzip.compress(
                b"".join(corrupt + valid_record for _, corrupt in corrupt_records), 0
            )
        )
    )
    assert [entry.problem for entry in entries[::2]] == [
        problem for problem, _ in corrupt_records
    ]
    assert [entry.block for entry in entries[1::2]] == [BLOCKS[0]] * len(
        corrupt_records
    )


@pytest.mark.parametrize("level", [0, 6])
def test_recovers_complete_records_from_truncated_single_member_archive(level):
    archive = gzip.compress(b"".join(map(record, BLOCKS)), level, mtime=0)
    for size in range(1, len(archive)):
        # Truncate the archive to simulate an interrupted download.
        entries, decompressed = list(
            recover_entries(archive[:size])
        ), zlib.decompressobj(wbits=31).decompress(archive[:size])
        assert [e.block for e in entries if not e.problem] == [
            block for block in BLOCKS if record(block) in decompressed
        ]
        byte_ranges = sorted(
            {(entry.offset, entry.offset + entry.length) for entry in entries}
        )
        assert [0, *(end for _, end in byte_ranges)] == [
            *(start for start, _ in byte_ranges),
            size,
        ]
        assert any(entry.problem for entry in entries)


@pytest.mark.parametrize("compress", [True, False])
def test_pages_round_trip(spark, folder, compress):
    rows = [
        *make_edge_case_pages(),
        make_page(None, "<p>hot</p>"),
        make_page(None, "<p>alone</p>"),
        make_page(2, generate_text(2, 50_000)),
    ]
    warc.write_archives(
        with_conflicting_columns(create_df(spark, PAGES_SCHEMA, rows)),
        f"{folder}/out",
        1,
        compress,
        records_per_archive=10,
    )
    entries_df = warc.read_archives(spark, f"{folder}/out")
    actual = warc.resolve_revisits(
        warc.select_records(entries_df), "page_id", "payload"
    ).collect()
    assert warc.select_gaps(entries_df).count() == 0
    assert Counter(
        (row.page_id, bytes((row.original or row).payload)) for row in actual
    ) == Counter((row["page_id"], (row["html"] or "").encode()) for row in rows)
    revisits = {
        row.page_id: row.original.page_id
        for row in actual
        if row.record_type == "revisit"
    }
    assert revisits == {5: 3, None: 100, **dict.fromkeys(range(101, 160), 100)}
    urls = {row.page_id: row.url for row in actual}
    assert (urls[3], urls[9]) == (
        "about:blank",
        "http://example.com/%C3%A9%20x%0D%0AWARC-Type:%20metadata",
    )
    files = [
        path.read_bytes()
        for path in Path(folder, "out").glob("*.warc.gz" if compress else "*.warc")
    ]
    assert len(files) >= 7
    assert all(
        (gzip.decompress(content) if compress else content).startswith(b"WARC/1.1\r\n")
        for content in files
    )


def test_multi_megabyte_record_round_trips(spark, folder):
    pages_df = spark.range(2, numPartitions=1).selectExpr(
        "id AS page_id", "'u' AS url", "repeat(id, 17000000) AS html"
    )
    warc.write_archives(pages_df, f"{folder}/out")
    entries_df = warc.read_archives(spark, f"{folder}/out").selectExpr(
        "page_id", "length(payload) AS size"
    )
    assert to_multiset(entries_df, "page_id", "size") == Counter(
        [(0, 17_000_000), (1, 17_000_000)]
    )


def test_corrupt_file_returns_intact_records_and_reports_gap(spark, folder):
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        (make_page(page_id, generate_text(page_id, 200)) for page_id in range(9)),
    )
    warc.write_archives(pages_df.coalesce(1), f"{folder}/out")
    target = warc.read_archives(spark, f"{folder}/out").filter("page_id = 4").first()
    path = Path(target.archive.removeprefix("file:"))
    content = bytearray(path.read_bytes())
    # Simulate corruption by flipping one byte in the middle of a record.
    content[target.offset + target.length // 2] ^= 0xFF
    path.write_bytes(content)
    entries_df = warc.read_archives(spark, f"{folder}/out")
    assert sorted(row.page_id for row in warc.select_records(entries_df).collect()) == [
        0,
        1,
        2,
        3,
        5,
        6,
        7,
        8,
    ]
    assert warc.select_gaps(entries_df).collect() == [
        (target.archive, target.offset, target.length, "corrupt gzip member")
    ]


def test_write_fails_if_output_directory_exists(spark, folder):
    with pytest.raises(AnalysisException):
        warc.write_archives(create_df(spark, PAGES_SCHEMA, []), folder)


@pytest.mark.parametrize("rows", [make_edge_case_pages(), []], ids=["odd", "empty"])
def test_query_matches_reference_sql(spark, folder, rows):
    create_df(spark, PAGES_SCHEMA, rows).write.parquet(table_path(folder, "pages"))
    expected = run_reference_sql(definitions.WARC_ROUND_TRIP_SQL, folder, "pages")
    assert_same_rows(queries.warc_round_trip(spark, folder), expected)
