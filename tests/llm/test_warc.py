"""Tests for WARC reading and writing. Records and pages are synthetic, and some archives are deliberately corrupted."""

import base64
import hashlib
import random
import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import PySparkException

from hirelake.llm.corpus import read_corpus
from hirelake.llm.warc import (
    archived_pages,
    build_page_index,
    read_archives,
    write_archives,
)
from hirelake.llm.warc_format import (
    DICTIONARY_FRAME_MAGIC,
    encode_archive_frames,
    read_part,
    read_records,
    split_archive,
)
from tests.comparing import rows
from tests.llm.texts import generate_prose, table, with_clashing_columns

CAPTURED = datetime(2026, 8, 30, tzinfo=UTC)


def record(body=b"hello", extra=b""):
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:test:1>\r\nWARC-Date: 2026-08-30T00:00:00Z\r\n"
    return (
        header + extra + b"Content-Length: %d\r\n\r\n" % len(body) + body + b"\r\n\r\n"
    )


def read_payloads_or_errors(archive):
    return [
        parsed.get("payload", parsed.get("error")) for parsed in read_records(archive)
    ]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_frames_are_decoded_with_leading_dictionary(pack):
    bodies = [generate_prose(80, seed).encode() for seed in range(100)] + [
        b"",
        b"\r\n\r\nWARC/1.0\r\n",
        bytes(500_000),
    ]
    dictionary = zstandard.train_dictionary(2000, list(map(record, bodies[:100])))
    frames = [
        zstandard.ZstdCompressor(
            dict_data=dictionary, write_content_size=False
        ).compress(record(body))
        for body in bodies
    ]
    dictionary_payload = pack(dictionary.as_bytes())
    skippable_frame = struct.pack("<II", 0x184D2A50, 3) + b"pad"
    archive = (
        DICTIONARY_FRAME_MAGIC
        + struct.pack("<I", len(dictionary_payload))
        + dictionary_payload
        + skippable_frame.join(frames)
    )
    assert read_payloads_or_errors(archive) == bodies
    assert [
        archive[parsed["offset"] :][: parsed["length"]]
        for parsed in read_records(archive)
    ] == frames
    assert "ictionary" in read_payloads_or_errors(frames[0])[0]


@pytest.mark.parametrize(
    ("bad", "complaint"),
    [
        (record().replace(b"WARC/1.0", b"WARC/9"), "version"),
        (record().replace(b"WARC-Type: resource\r\n", b""), "warc-type"),
        (record().replace(b"2026-08-30T", b"yesterday"), "warc-date"),
        (record().replace(b"Length: 5", b"Length: -5"), "content-length"),
        (record().replace(b"Length: 5", b"Length: 4"), "Content-Length"),
        (record().replace(b"Length: 5", b"Length: 99"), "Content-Length"),
        (record() * 2, "exactly one record"),
        (record(extra=b"no colon\r\n"), "malformed header"),
        (record(extra=b"WARC-Block-Digest: sha1:AAAA\r\n"), "warc-block-digest"),
        (record(extra=b"WARC-Payload-Digest: sha256:00\r\n"), "warc-payload-digest"),
    ],
)
def test_malformed_record_is_reported_without_affecting_adjacent_records(
    bad, complaint
):
    before, error, after = read_payloads_or_errors(
        b"".join(map(zstandard.compress, [record(b"a"), bad, record(b"b")]))
    )
    assert (before, after) == (b"a", b"b")
    assert complaint in error


def test_reader_recovers_after_corrupt_frames():
    first, second, third = encode_archive_frames(
        [record(b"a"), record(generate_prose(200, 1).encode()), record(b"c")]
    )
    corrupted = second[:-2] + bytes([second[-2] ^ 1]) + second[-1:]
    assert read_payloads_or_errors(first + b"junk" + third) == [
        b"a",
        "not a Zstandard frame",
        b"c",
    ]
    assert "checksum" in read_payloads_or_errors(first + corrupted + third)[1]
    for truncate_at in range(1, len(second), 7):
        assert [
            result
            for result in read_payloads_or_errors(first + second[:truncate_at] + third)
            if isinstance(result, bytes)
        ] == [b"a", b"c"]
        assert isinstance(
            read_payloads_or_errors(first + second[:truncate_at])[-1], str
        )


@pytest.mark.parametrize("part_bytes", [1, 700, 5000])
def test_archive_splits_contain_each_record_exactly_once(part_bytes):
    rng = random.Random(1)
    bodies = [generate_prose(80, seed).encode() for seed in range(150)]
    # Random bytes are stored uncompressed, so the Zstandard file embedded between them looks like an archive frame.
    bodies[40] = (
        rng.randbytes(9000)
        + zstandard.compress(rng.randbytes(200))
        + rng.randbytes(9000)
    )
    frames = list(
        encode_archive_frames(list(map(record, bodies)), dictionary_bytes=2000)
    )
    archive = b"".join([*frames[:90], b"junk" * 300, *frames[90:], frames[1][:-5]])

    def read_at(size, offset):
        return archive[offset : offset + size]

    parts = list(split_archive(read_at, len(archive), part_bytes))
    assert archive.startswith(DICTIONARY_FRAME_MAGIC) and len(parts) > 5
    assert [parsed for part in parts for parsed in read_part(read_at, *part)] == list(
        read_records(archive)
    )


def test_large_archive_is_split_across_tasks_when_read_with_small_archive(
    spark, tmp_path
):
    records = [record(generate_prose(80, seed).encode()) for seed in range(300)]
    (tmp_path / "large 100%.warc.zst").write_bytes(
        b"".join(encode_archive_frames(records))
    )
    (tmp_path / "small.warc.zst").write_bytes(zstandard.compress(record()))
    split_df = read_archives(spark, str(tmp_path), part_bytes=4000)
    columns = ["archive", "offset", "length", "payload"]
    actual = rows(split_df.selectExpr(*columns, "spark_partition_id()"))
    assert [row[:-1] for row in actual] == rows(
        read_archives(spark, str(tmp_path)), *columns
    )
    assert len(actual) == 301 and len({row[-1] for row in actual}) > 4


def test_folded_and_repeated_headers_are_joined():
    (parsed,) = read_records(
        zstandard.compress(record(extra=b"Note: a\r\n\tb\r\nNOTE: c\r\n"))
    )
    assert parsed["headers"]["note"] == "a b, c"


def test_pages_round_trip_and_duplicates_become_revisits_of_last_copy(spark, tmp_path):
    long_text = generate_prose(200_000, 1)
    pages = [
        (page_id, f"https://example.org/{page_id}", generate_prose(100, page_id))
        for page_id in range(100)
    ]
    pages += [
        (200, None, None),
        (201, "x\r\nWARC-Type: forged", ""),
        (202, "ø", long_text),
        (203, "", long_text),
        (-1, "", long_text),
    ]
    pages_df = with_clashing_columns(
        table(spark, "pages", [*pages, pages[0], (None, "", long_text)]),
        "payload",
        "refers_to",
    )
    output_dir = tmp_path / "with space"
    assert (
        write_archives(
            pages_df.coalesce(2), str(output_dir), CAPTURED, archive_bytes=40_000
        )
        == len(pages) + 2
    )
    assert (
        sum(
            path.read_bytes().startswith(DICTIONARY_FRAME_MAGIC)
            for path in output_dir.iterdir()
        )
        >= 2
    )

    records_df = read_archives(spark, str(output_dir))
    revisits = {200: 201, 202: 203, -1: 203}
    *rows_with_id, null_id_row = rows(build_page_index(records_df).drop("url"))
    assert null_id_row == (
        None,
        len(long_text.encode()),
        digest(long_text),
        "response",
        None,
    )
    assert rows_with_id == sorted(
        (
            page_id,
            len((html or "").encode()),
            digest(html),
            "revisit" if page_id in revisits else "response",
            revisits.get(page_id),
        )
        for page_id, _, html in [*pages, pages[0]]
    )
    assert {payload.decode() for (payload,) in rows(records_df, "payload")} == {
        html or "" for _, _, html in pages
    }


def test_small_payloads_are_not_deduplicated_as_revisits(spark, tmp_path):
    write_archives(
        table(
            spark,
            "pages",
            [(page_id, "", "x" * (page_id // 2)) for page_id in range(2, 6)],
        ),
        str(tmp_path),
        CAPTURED,
        2,
    )
    index_df = build_page_index(read_archives(spark, str(tmp_path)))
    assert rows(index_df, "page_id", "refers_to") == [
        (2, None),
        (3, None),
        (4, 5),
        (5, None),
    ]


def test_page_index_is_empty_without_pages_and_raises_on_corrupt_archive(
    spark, tmp_path
):
    assert write_archives(table(spark, "pages", []), str(tmp_path), CAPTURED) == 0
    assert build_page_index(read_archives(spark, str(tmp_path))).count() == 0
    (tmp_path / "broken.warc.zst").write_bytes(b"junk")
    with pytest.raises(PySparkException, match="broken.warc.zst at byte 0"):
        build_page_index(read_archives(spark, str(tmp_path)))


def test_sample_pages_round_trip(spark, sample_data):
    pages = rows(read_corpus(spark, sample_data, "pages"))
    expected = [
        (page_id, len(html.encode()), digest(html), "response", None, url)
        for page_id, url, html in pages
    ]
    assert rows(archived_pages(spark, sample_data)) == expected
