"""Exact round-trip tests for WARC archives. All pages and corrupted files are synthetic."""

import base64
import gzip
import hashlib

import pytest
from pyspark.errors import PySparkException

from plumbline.llm import queries
from plumbline.llm.warc import ArchiveConfig, read_archive, write_archive
from tests.compare import assert_same_table, rows
from tests.llm.corpus import generate_text, run_sql, with_conflicting_columns

LAYOUT = ArchiveConfig(min_shards=3, file_bytes=6000, date="2025-01-06T05:00:00Z")
PAGES = [
    *(
        (n, f"https://site{n % 7}.example/{n}", f"<p>{generate_text(n, 60)}</p>")
        for n in range(60)
    ),
    *(
        (n, f"https://mirror.example/{200 - n}", "<p>the same</p>")
        for n in range(100, 130)
    ),
    (200, None, None),
    (201, "", ""),
    (
        202,
        "https://odd.example/é \r\nWARC-Type: revisit",
        "WARC/1.1\r\n\r\n\x00😀\r\n\r\n",
    ),
    (203, "https://long.example/", generate_text("long", 200_000)),
]


def pages(spark, page_rows):
    return spark.createDataFrame(page_rows, "page_id long, url string, html string")


def read_warc_files(archive_dir):
    return {file.name: file.read_bytes() for file in archive_dir.glob("*.warc.gz")}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "my archive"
    return (
        archive_dir,
        write_archive(
            with_conflicting_columns(pages(spark, PAGES)), str(archive_dir), LAYOUT
        ).collect(),
    )


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, archive):
    records = {
        record.page_id: record
        for record in read_archive(spark, str(archive[0])).collect()
    }
    assert {
        page_id: record.refers_to
        for page_id, record in records.items()
        if record.record_type == "revisit"
    } == {
        201: 200,
        **dict.fromkeys(range(101, 130), 100),
    }
    for page_id, _, html in PAGES:
        record, payload = records[page_id], (html or "").encode()
        response = records[page_id if record.refers_to is None else record.refers_to]
        assert response.payload == payload and record.refers_to_record in (
            None,
            response.record_id,
        )
        assert record.payload_bytes == len(payload)
        assert (
            record.payload_digest
            == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )


def test_files_are_sorted_rolled_by_size_and_listed_in_manifest(spark, archive):
    archive_dir, manifest = archive
    assert {entry.file: entry.sha256 for entry in manifest} == {
        name: hashlib.sha256(data).hexdigest()
        for name, data in read_warc_files(archive_dir).items()
    }
    assert len(manifest) > LAYOUT.min_shards and not list(archive_dir.glob("*.open"))
    assert all(
        entry.bytes <= LAYOUT.file_bytes or entry.records == 1 for entry in manifest
    )
    urls = [
        url
        for *_, url in rows(
            read_archive(spark, str(archive_dir), payloads=False),
            "file",
            "position",
            "url",
        )
    ]
    assert urls == sorted(urls)


def test_retry_after_partial_write_is_byte_identical_with_different_partitioning(
    spark, archive, tmp_path
):
    first_file = min(read_warc_files(archive[0]))
    (tmp_path / first_file).write_bytes(read_warc_files(archive[0])[first_file])
    (tmp_path / f"_{first_file}.lost.open").write_bytes(b"half a file")
    with pytest.raises(FileNotFoundError):
        read_archive(spark, str(tmp_path))
    write_archive(pages(spark, PAGES[::-1]).repartition(5), str(tmp_path), LAYOUT)
    assert read_warc_files(tmp_path) == read_warc_files(archive[0])
    with pytest.raises(FileExistsError):
        write_archive(pages(spark, PAGES), str(tmp_path), LAYOUT)


def test_small_payloads_skip_deduplication_and_duplicate_rows_become_revisits(
    spark, tmp_path
):
    page_rows = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        (3, "u", "abc"),
        (3, "u", "abc"),
        (None, "v", "other"),
    ]
    write_archive(
        pages(spark, page_rows), str(tmp_path), ArchiveConfig(revisit_from_bytes=3)
    )
    records = rows(
        read_archive(spark, str(tmp_path)), "page_id", "refers_to", "record_id"
    )
    assert [row[:2] for row in records] == [
        (None, None),
        (1, None),
        (2, None),
        (3, None),
        (3, 3),
    ]
    assert len({row[2] for row in records}) == 5


def test_prefers_non_null_page_id_for_response_record(spark, tmp_path):
    page_rows = [
        (None, "a", "same"),
        (8, "b", "same"),
        (5, "c", "same"),
        (None, "d", "other"),
        (None, "e", "other"),
    ]
    write_archive(pages(spark, page_rows), str(tmp_path), LAYOUT)
    assert rows(
        read_archive(spark, str(tmp_path)), "url", "record_type", "refers_to"
    ) == [
        ("a", "revisit", 5),
        ("b", "revisit", 5),
        ("c", "response", None),
        ("d", "response", None),
        ("e", "revisit", None),
    ]


def test_read_fails_on_tampered_payload(spark, tmp_path):
    write_archive(pages(spark, [(1, "u", "<p>original</p>")]), str(tmp_path))
    ((name, data),) = read_warc_files(tmp_path).items()
    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(data).replace(b"original", b"tampered"))
    )
    with pytest.raises(PySparkException, match="altered"):
        read_archive(spark, str(tmp_path)).collect()


def test_does_not_overwrite_conflicting_file(spark, tmp_path):
    existing_file = tmp_path / "shard-000000-00000.warc.gz"
    existing_file.write_bytes(b"something else")
    with pytest.raises(PySparkException, match="other pages"):
        write_archive(pages(spark, PAGES[:1]), str(tmp_path))
    assert existing_file.read_bytes() == b"something else"


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert (
        write_archive(pages(spark, []), str(tmp_path)).isEmpty()
        and read_archive(spark, str(tmp_path)).isEmpty()
    )


def test_archived_pages_query_matches_reference_sql(spark, sample_dir):
    assert_same_table(
        queries.archived_pages(spark, sample_dir),
        run_sql(queries.ARCHIVED_PAGES_SQL, sample_dir),
    )
