"""Test that WARC archives are lossless, deterministic and published atomically."""

import gzip
import hashlib
import io
from collections import Counter

import pytest

from courtlab.frames import create_small_dataframe
from courtlab.llm import queries, queries_sql
from courtlab.llm.warc import read_archives, write_archives
from courtlab.llm.warc_records import Page, format_record, parse_records
from tests.faults import inject_commit_failure
from tests.helpers import assert_matches_sql
from tests.llm.corpus import generate_text

# Synthetic pages. One embeds WARC syntax in its URL and body to test for record injection.
PAGES = [
    (n, f"https://example.org/{n * 7 % 90}", generate_text(n % 50, 40))
    for n in range(90)
]
PAGES += [
    (100 + n, None, html)
    for n, html in enumerate([None, "", *["x" * 99, "é" * 50] * 2])
]
PAGES += [(200, "http://a b/é\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n")]
PAGES += [(201, "", generate_text(0, 200_000))]
PAGES += [PAGES[3]] * 60 + [(None, "https://example.org/", PAGES[4][2])]


@pytest.fixture(scope="module")
def pages(spark):
    df = create_small_dataframe(spark, PAGES, "page_id long, url string, html string")
    return df.selectExpr("*", "1 AS key", "1 AS payload")


def test_revisit_records_reference_lowest_page_id_with_same_payload(
    spark, pages, tmp_path
):
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    result = queries.warc_round_trip(spark, str(tmp_path))
    assert_matches_sql(result, tmp_path, queries_sql.ARCHIVED_RECORDS)


def test_files_roll_over_and_retry_after_failed_commit_is_byte_identical(
    spark, pages, tmp_path
):
    write_options = {"file_bytes": 4000, "n_ranges": 3}
    with inject_commit_failure(published=False), pytest.raises(
        RuntimeError, match="made-up stop"
    ):
        write_archives(pages.repartition(2), str(tmp_path), **write_options)
    with pytest.raises(FileNotFoundError):
        read_archives(spark, str(tmp_path))
    unpublished = {path.name: path.read_bytes() for path in tmp_path.rglob("*.warc.gz")}

    manifest = sorted(write_archives(pages, str(tmp_path), **write_options).collect())

    contents = {
        (tmp_path / row.file).name: (tmp_path / row.file).read_bytes()
        for row in manifest
    }
    assert contents == unpublished and not list(tmp_path.rglob("*.open"))
    digests = [hashlib.sha256(content).hexdigest() for content in contents.values()]
    assert digests == [row.sha256 for row in manifest]
    assert len(manifest) > 10 and sum(row.n_bytes < 4000 for row in manifest) <= 3
    ordered_records = parse_records(
        io.BytesIO(gzip.decompress(b"".join(contents.values())))
    )
    urls = [record.url for record in ordered_records if record.url.startswith("https")]
    assert urls == sorted(urls)

    records = read_archives(spark, str(tmp_path)).collect()
    payloads = {row.record_id: row.payload for row in records}
    restored = [
        (row.page_id, payloads[row.refers_to_record or row.record_id])
        for row in records
    ]
    assert len(payloads) == len(PAGES)
    assert Counter(restored) == Counter(
        (n, (html or "").encode()) for n, _, html in PAGES
    )


def test_rejects_corrupt_record():
    record = format_record(
        Page(1, "https://example.org/"), 0, b"payload", "2020-01-01", None
    )
    for corrupt_record in (
        record.replace(b"\npayload", b"\npAyload"),
        record[:-6],
        record[1:],
    ):
        with pytest.raises(ValueError, match="record"):
            list(parse_records(io.BytesIO(corrupt_record)))
