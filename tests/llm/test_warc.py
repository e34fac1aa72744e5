"""Test WARC archives with exact round trips and by decoding the files directly with the Zstandard library."""

import hashlib
import random
import struct
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard

from martwright.llm import warc
from martwright.llm.jobs import warc_round_trip
from martwright.llm.warc import ArchiveSettings, read_warc, restore_pages, write_warc
from martwright.llm.warc_format import read_records
from martwright.operators.checks import DataError
from martwright.specs import build_spec_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_random_words, add_extra_columns
from tests.support import assert_matches_sql, read_source, rows


def make_pages_df(spark, records):
    return spark.createDataFrame(records, "page_id long, url string, html string")


def read_zstd_dictionary(archive: bytes) -> zstandard.ZstdCompressionDict:
    magic, size = struct.unpack_from("<II", archive)
    assert magic == 0x184D2A5D
    return zstandard.ZstdCompressionDict(archive[8 : 8 + size])


def test_deduplicates_payloads_and_restores_all_pages(spark, tmp_path, as_if_large):
    # Synthetic inputs: a page that looks like a WARC record, and a URL that attempts header injection.
    nested_warc = "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * 4
    injection_url = "http://a.example/ x\r\nWARC-Type: revisit"
    threshold_html = "é" * 50
    short_html = "é" * 49 + "a"
    long_html = " ".join(generate_random_words(1, 300_000)) + "z" * 400_000
    html_by_id = {
        9: threshold_html,
        4: threshold_html,
        12: threshold_html,
        5: short_html,
        6: short_html,
        7: nested_warc,
        8: nested_warc,
        10: long_html,
    }
    html_by_id |= dict(enumerate(EDGE_CASE_TEXTS, 20))
    records = [
        (page_id, f"http://é.example/{page_id}", html)
        for page_id, html in html_by_id.items()
    ]
    pages_df = add_extra_columns(
        make_pages_df(
            spark,
            [
                *records,
                (4, injection_url, threshold_html),
                (None, None, threshold_html),
            ],
        ),
        "digest",
        "record",
    )
    write_warc(
        pages_df,
        output_dir := str(tmp_path / "crawl"),
        settings=ArchiveSettings(archive_bytes=2000),
    )

    result_df = read_warc(spark, output_dir)
    revisits = {9: 4, 12: 4, 8: 7}
    for row in result_df.collect():
        payload = (html_by_id.get(row.page_id, threshold_html) or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (
            len(payload),
            hashlib.sha256(payload).hexdigest(),
        )
        assert (row.record_type == "revisit", row.refers_to) == (
            row.page_id in revisits,
            revisits.get(row.page_id),
        )
    expected = [(page_id, url, html or "") for page_id, url, html in records]
    expected += [
        (4, "http://a.example/%20x%0D%0AWARC-Type:%20revisit", threshold_html),
        (None, "about:blank", threshold_html),
    ]
    assert Counter(rows(restore_pages(result_df))) == Counter(expected)


@pytest.mark.parametrize("records", [[], [(1, None, None)]])
def test_round_trips_empty_and_single_row_tables(spark, tmp_path, records):
    write_warc(
        make_pages_df(spark, records),
        output_dir := str(tmp_path / "crawl"),
        datetime(2026, 1, 2, tzinfo=UTC),
    )
    actual = rows(
        read_warc(spark, output_dir), "page_id", "payload_bytes", "captured_at"
    )
    assert actual == [(1, 0, "2026-01-02T00:00:00Z")] * len(records)


def test_each_record_is_a_zstd_frame_compressed_with_archive_dictionary(
    spark, tables, tmp_path
):
    assert_matches_sql(
        warc_round_trip(spark, tables, str(tmp_path)),
        tables,
        build_spec_sql("warc_round_trip"),
    )
    payloads = {
        page.page_id: page.html.encode()
        for page in read_source(tables, "pages").itertuples()
    }
    size_with_dict = size_without_dict = 0
    for row in read_warc(spark, str(tmp_path / "archives"), payloads=False).collect():
        archive = Path(row.archive.removeprefix("file:")).read_bytes()
        frame = archive[row.offset : row.offset + row.length]
        dictionary = read_zstd_dictionary(archive)
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            b"\r\n\r\n%b\r\n\r\n" % payloads[row.page_id]
        )
        size_with_dict = size_with_dict + len(frame)
        size_without_dict = size_without_dict + len(zstandard.compress(record, 6))
    assert size_with_dict < 0.75 * size_without_dict


def test_revisit_records_refer_to_first_page_with_same_payload(spark, tmp_path):
    rng = random.Random(1)
    htmls = [
        None,
        "",
        *("é" * size for size in range(46, 54)),
        *(" ".join(generate_random_words(seed, 30)) for seed in range(25)),
    ]
    records = [
        (page_id, f"http://a.example/{page_id}", rng.choice(htmls))
        for page_id in rng.sample(range(999), 150)
    ]
    make_pages_df(spark, records).write.parquet(str(tmp_path / "pages.parquet"))
    first_id_by_payload, expected = {}, []
    for page_id, _, html in sorted(records):
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_reference = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *type_and_reference,
            )
        )
    assert sorted(rows(warc_round_trip(spark, str(tmp_path)))) == expected


def test_read_rejects_incomplete_write_and_missing_archive(
    spark, tmp_path, monkeypatch
):
    pages_df = make_pages_df(
        spark,
        [
            (page_id, None, " ".join(generate_random_words(page_id, 200)))
            for page_id in range(12)
        ],
    )
    incomplete_dir = str(tmp_path / "stopped")
    complete_dir = tmp_path / "whole"
    settings = ArchiveSettings(archive_bytes=2000)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warc, "_archive_files", lambda *_: 1 / 0)
        write_warc(pages_df, incomplete_dir, settings=settings)
    with pytest.raises(DataError, match="not written to the end"):
        read_warc(spark, incomplete_dir)

    write_warc(pages_df, str(complete_dir), settings=settings)
    assert read_warc(spark, str(complete_dir)).count() == 12
    max(complete_dir.glob("records/part-*")).unlink()
    with pytest.raises(DataError, match="differ from their manifest"):
        read_warc(spark, str(complete_dir))


def test_reads_multi_frame_records_and_rejects_corrupt_data():
    record = b"WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    first = compress(record[:20])
    second = compress(record[20:])
    assert list(read_records(first + second)) == [
        (0, len(first + second), {"content-length": "3"}, b"abc")
    ]
    # Deliberately corrupted for the test.
    for corrupted in (
        first,
        first + second[:-2],
        first + second[:-1] + b"?",
        compress(record + b"x"),
        b"not an archive",
    ):
        with pytest.raises((ValueError, zstandard.ZstdError)):
            list(read_records(corrupted))
