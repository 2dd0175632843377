"""Archives: round trips, and salvage. The damage here is made up for the tests."""

import io
import random

import pytest

from rowtide.llm import definitions, jobs, warc, warc_format
from tests.llm.support import make_df
from tests.support import assert_tables_equal, run_sql, collect_sorted_rows

PAGE_SCHEMA = "page_id long, url string, html string"


def record(record_number, gzip_level):
    headers = {"WARC-Type": "resource", "WARC-Record-ID": f"<urn:test:{record_number}>"}
    return warc_format.encode(
        headers,
        random.Random(record_number).randbytes(record_number * 1500),
        gzip_level,
    )


def summarize_segments(data, limit=2**20):
    segments = list(warc_format.scan_archive(io.BytesIO(data), len(data), limit))
    boundaries = [0, *(segment.offset + segment.length for segment in segments)]
    assert [segment.offset for segment in segments] == boundaries[:-1] and boundaries[
        -1
    ] == len(data)
    return [
        segment.problem or len(segment.record.payload) // 1500 for segment in segments
    ]


def test_archived_pages_match_sql_definition(spark, sample_dir):
    expected = run_sql(definitions.ARCHIVED_PAGES_SQL, sample_dir)
    assert_tables_equal(jobs.archive_pages(spark, sample_dir), expected)


@pytest.mark.parametrize("level", [None, 1])
def test_corrupt_record_does_not_affect_other_records(level):
    rng = random.Random(0)
    for _ in range(200):
        records, corrupt_idx = [record(i, level) for i in range(8)], rng.randrange(8)
        split_offset = rng.randrange(12, len(records[corrupt_idx]) - 8)
        records[corrupt_idx] = rng.choice(
            [
                records[corrupt_idx][:split_offset],
                records[corrupt_idx][split_offset:],
                b"\x1f\x8b\x08WARC/1.0\r\n",
            ]
        )
        summary = summarize_segments(b"".join(records))
        assert isinstance(summary.pop(corrupt_idx), str)
        assert summary == [i for i in range(8) if i != corrupt_idx]


def test_scan_reports_error_code_for_each_validation_failure():
    uncompressed = record(2, None)
    compressed = record(2, 1)
    assert summarize_segments(
        uncompressed[:-9] + b"?" + uncompressed[-8:] + compressed
    ) == ["bad_digest", 2]
    assert summarize_segments(
        uncompressed.replace(b"Length: 3000", b"Length: 3010") + uncompressed
    ) == ["bad_length", 2]
    assert summarize_segments(record(0, 1)[:-8] + bytes(8) + uncompressed) == [
        "bad_gzip",
        2,
    ]
    assert summarize_segments(uncompressed + uncompressed[:-1]) == [2, "truncated"]
    assert summarize_segments(compressed + record(0, 1), limit=1000) == ["too_large", 0]
    assert summarize_segments(b"") == []


@pytest.mark.parametrize("level", [None, 1])
def test_edge_case_pages_round_trip(spark, tmp_path, level):
    nested_record = record(0, None).decode()
    long_text = "é" * 3_000_000
    pages = [
        (1, None, None),
        (2, "a\r\nb: c", nested_record),
        (3, "u", long_text),
        (4, "u", long_text),
    ]
    pages += [(5, "u", "x"), (6, "u", "x"), (6, "u", "x"), (None, "u", "y")]
    archive_dir = tmp_path / "web archives"
    assert (
        warc.write_archives(
            make_df(spark, pages, PAGE_SCHEMA), str(archive_dir), gzip_level=level
        )
        == 6
    )
    (archive_dir / "junk.warc").write_bytes(b"junk")
    records_df = warc.read_archives(spark, str(archive_dir))
    assert collect_sorted_rows(
        records_df.where("problem IS NOT NULL"), "offset", "length"
    ) == [(0, 4)]
    id_columns = warc.parse_page_id("record_id"), warc.parse_page_id("refers_to")
    assert collect_sorted_rows(
        records_df.where("problem IS NULL").select(*id_columns, "payload")
    ) == [
        (1, None, b""),
        (2, None, nested_record.encode()),
        (3, None, long_text.encode()),
        (4, 3, b""),
        (5, None, b"x"),
        (6, None, b"x"),
    ]
    with pytest.raises(FileExistsError):
        warc.write_archives(make_df(spark, pages, PAGE_SCHEMA), str(archive_dir))


def test_empty_input_writes_no_records(spark, tmp_path):
    assert warc.write_archives(make_df(spark, [], PAGE_SCHEMA), str(tmp_path)) == 0
    assert warc.read_archives(spark, str(tmp_path)).isEmpty()
