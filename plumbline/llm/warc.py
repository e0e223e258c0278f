"""Write and read deterministic, sharded WARC archives.

    <folder>/shard-<shard>-<number>.warc.gz     records in URL order, one gzip member each
    <folder>/manifest/                          Parquet, one row per file

The same pages and config produce identical file names and contents, regardless of input partitioning. Each file
is written under a temporary name and renamed once complete. Task retries are idempotent: an identical existing file
is accepted, and a different one is never overwritten. The manifest is committed last, and readers open only the
files it lists. Executors access the folder through `pyarrow.fs`: a shared mount, HDFS, S3 or GCS.
"""

import gzip
import hashlib
import io
import itertools
import json
import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from plumbline.llm import warc_format
from plumbline.llm.batches import byte_sizes, slice_by_weight
from plumbline.llm.sharding import assign_shards
from plumbline.llm.tables import skew_join, stored, sanitise_text
from plumbline.llm.warc_format import Capture, CorruptArchiveError
from plumbline.runtime import get_cpu_bound_partition_count
from plumbline.sources.folders import Folder, resolve_executor_filesystem

MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "shard": pa.int32(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
        "first_url": pa.string(),
        "last_url": pa.string(),
    }
)
RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "file": pa.string(),
        "position": pa.int64(),
        "payload": pa.binary(),
    }
)
_SORT_COLUMNS = ["url", "page_id", "sha1"]
_HEADER_BYTES = 500
_BATCH_BYTES = 8 * 2**20


@dataclass(frozen=True)
class ArchiveConfig:
    """Settings for writing an archive.

    At least `min_shards` shards are used, with more added to keep each within roughly `shard_bytes` uncompressed.
    Files roll over before exceeding `file_bytes` compressed; a larger record gets its own file.
    Identical payloads of at least `revisit_from_bytes` are deduplicated. `date` is the WARC-Date of every record.
    """

    min_shards: int = 32
    shard_bytes: int = 4 * 2**30
    file_bytes: int = 10**9
    revisit_from_bytes: int = 0
    compression_level: int = 6
    date: str = "1970-01-01T00:00:00Z"


def write_archive(
    pages: DataFrame, folder: str, config: ArchiveConfig = ArchiveConfig()
) -> DataFrame:
    """Write one record per row of `pages` (page_id, url, html) and return the manifest.

    Among pages with the same payload, the one with the smallest id is written as the response. The rest, including
    duplicate rows, become revisits. Null html becomes an empty payload, and a null or empty URL becomes
    `about:blank`. A null id is omitted from the record, which is the response only if no page with that payload has
    an id. Empty input produces an empty manifest. Raises `FileExistsError` if the folder already has a committed
    manifest. To recover from an interrupted run, call again with the same arguments.
    """
    spark = pages.sparkSession
    uri = Folder(spark, folder).uri
    if Folder(spark, f"{uri}/manifest").has("_SUCCESS"):
        raise FileExistsError(f"{uri} already holds an archive.")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select(
        F.coalesce(
            F.nullif(sanitise_text("url"), F.lit("")), F.lit("about:blank")
        ).alias("url"),
        F.col("page_id").cast("long"),
        F.unhex(F.sha1(payload)).alias("sha1"),
        payload.alias("payload"),
    )
    # SHA-1 is vulnerable to collision attacks, so the deduplication key includes a second hash.
    payload_metadata = F.octet_length("payload").alias("bytes"), F.xxhash64(
        "payload"
    ).alias("second_hash")
    index = stored(captures.select(*_SORT_COLUMNS, *payload_metadata), "warc-index")
    shard_id, num_shards = _plan_shards(index, config)

    # Shuffle payloads only once: each revisit is flagged by a small marker row sent to the same partition.
    combined = captures.unionByName(
        _find_revisits(index, config), allowMissingColumns=True
    ).withColumn("shard", shard_id)
    with_originals = combined.repartitionById(num_shards, "shard").withColumn(
        "original", F.max("original").over(Window.partitionBy("shard", *_SORT_COLUMNS))
    )
    sorted_captures = with_originals.dropna(subset="payload").sortWithinPartitions(
        "shard", *_SORT_COLUMNS
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_weight(byte_sizes(batch["payload"]), _BATCH_BYTES)
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        for shard, shard_rows in itertools.groupby(rows, itemgetter("shard")):
            manifest_rows = _write_shard(
                uri, shard, _serialise_records(shard_rows, config), config
            )
            yield pa.RecordBatch.from_pylist(list(manifest_rows), MANIFEST_SCHEMA)

    sorted_captures.mapInArrow(
        write_partition, from_arrow_schema(MANIFEST_SCHEMA)
    ).write.mode("append").parquet(f"{uri}/manifest")
    return read_manifest(spark, uri)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per committed file, dropping duplicates left by an interrupted commit."""
    manifest = Folder(spark, f"{folder}/manifest")
    if not manifest.has("_SUCCESS"):
        raise FileNotFoundError(f"{folder} holds no committed archive.")
    return (
        spark.read.schema(from_arrow_schema(MANIFEST_SCHEMA))
        .parquet(manifest.uri)
        .distinct()
    )


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Return one `RECORDS_SCHEMA` row per response or revisit. Files are streamed, never fully loaded into memory.

    Payloads are always read and verified; `payloads` only controls whether they are returned. Revisits have a null
    payload. The read fails on a digest mismatch or if a record count differs from the manifest.
    """
    uri = Folder(spark, folder).uri
    schema = (
        RECORDS_SCHEMA
        if payloads
        else RECORDS_SCHEMA.remove(RECORDS_SCHEMA.get_field_index("payload"))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for page in _read_file(uri, entry["file"], entry["records"]):
                rows.append(page)
                buffered_bytes += len(page["payload"] or b"") + _HEADER_BYTES
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = (
        read_manifest(spark, uri)
        .select("file", "records")
        .repartition(get_cpu_bound_partition_count(spark))
    )
    return files.mapInArrow(read_partition, from_arrow_schema(schema))


def _find_revisits(index: DataFrame, config: ArchiveConfig) -> DataFrame:
    """Return pages with a duplicate payload, each with the `original` page that stores it."""
    dedup_key = ["sha1", "second_hash"]
    page = F.struct("page_id", "url")
    eligible = index.filter(F.col("bytes") >= config.revisit_from_bytes)
    first_page = F.min(F.struct(F.isnull("page_id"), page.alias("page")))["page"]
    originals = eligible.groupBy(*dedup_key).agg(
        first_page.alias("original"), F.count("*").alias("copies")
    )
    duplicates = skew_join(eligible, originals.filter(F.col("copies") > 1), dedup_key)
    return duplicates.filter(page != F.col("original")).select(
        *_SORT_COLUMNS, "original"
    )


def _plan_shards(index: DataFrame, config: ArchiveConfig) -> tuple[Column, int]:
    """Return an expression for each record's shard id, and the number of shards.

    Spark's range partitioning resamples on every run, so these ranges are computed from exact prefix sums instead.
    Each record is assigned to a shard by binary search over the shards' first keys.
    """
    record_bytes = F.col("bytes") + _HEADER_BYTES
    sort_key = F.struct("url", "page_id")
    target_shards = max(
        config.min_shards,
        math.ceil(
            (index.agg(F.sum(record_bytes)).first()[0] or 0) / config.shard_bytes
        ),
    )
    assigned = assign_shards(
        index.select("url", "page_id", "bytes"),
        target_shards,
        record_bytes,
        ["url", "page_id"],
    )
    shard_starts = sorted(
        assigned.filter(F.col("slot") == 0)
        .select("shard", sort_key.alias("key"))
        .collect()
    )
    boundaries = [row.key.asDict() for row in shard_starts[1:]]
    boundary_array = F.from_json(
        F.lit(json.dumps(boundaries)), "array<struct<url: string, page_id: long>>"
    )
    steps = F.lit([2**power for power in range(len(boundaries).bit_length(), -1, -1)])

    def advance_search(position: Column, step: Column) -> Column:
        return F.when(
            F.try_element_at(boundary_array, position + step) <= sort_key,
            position + step,
        ).otherwise(position)

    return F.aggregate(steps, F.lit(0), advance_search), len(boundaries) + 1


def _serialise_records(
    rows: Iterator[dict], config: ArchiveConfig
) -> Iterator[tuple[str, bytes]]:
    """Yield the URL and gzip-compressed WARC record for each row."""
    for key, capture_rows in itertools.groupby(rows, itemgetter(*Capture._fields)):
        page = Capture(*key)
        for duplicate_index, row in enumerate(capture_rows):
            original = (
                Capture(**row["original"], sha1=page.sha1) if row["original"] else None
            )
            if (
                duplicate_index
                and not original
                and len(row["payload"]) >= config.revisit_from_bytes
            ):
                original = page
            record = warc_format.build_page_record(
                page, row["payload"], config.date, original, duplicate_index
            )
            yield page.url, gzip.compress(record, config.compression_level, mtime=0)


def _write_shard(
    uri: str, shard: int, records: Iterator[tuple[str, bytes]], config: ArchiveConfig
) -> Iterator[dict]:
    """Write one shard's files and yield their manifest rows."""
    filesystem, folder = resolve_executor_filesystem(uri)
    filesystem.create_dir(folder)
    url, record = next(records)
    for file_index in itertools.count():
        file_name = f"shard-{shard:06d}-{file_index:05d}.warc.gz"
        temp_path = f"{folder}/_{file_name}.{uuid.uuid4().hex}.open"
        warcinfo = gzip.compress(
            warc_format.build_warcinfo_record(file_name, config.date),
            config.compression_level,
            mtime=0,
        )
        entry = {
            "file": file_name,
            "shard": shard,
            "records": 0,
            "bytes": len(warcinfo),
            "first_url": url,
        }
        checksum = hashlib.sha256(warcinfo)
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            stream.write(warcinfo)
            while record and (
                not entry["records"]
                or entry["bytes"] + len(record) <= config.file_bytes
            ):
                stream.write(record)
                checksum.update(record)
                entry.update(
                    records=entry["records"] + 1,
                    bytes=entry["bytes"] + len(record),
                    last_url=url,
                )
                url, record = next(records, (None, None))
        _commit_file(filesystem, temp_path, f"{folder}/{file_name}", checksum.digest())
        yield entry | {"sha256": checksum.hexdigest()}
        if not record:
            return


def _commit_file(
    filesystem: fs.FileSystem, temp_path: str, final_path: str, sha256: bytes
) -> None:
    if filesystem.get_file_info(final_path).type == fs.FileType.NotFound:
        filesystem.move(temp_path, final_path)
        return
    existing_checksum = hashlib.sha256()
    with filesystem.open_input_stream(final_path, compression=None) as stream:
        while block := stream.read(_BATCH_BYTES):
            existing_checksum.update(block)
    filesystem.delete_file(temp_path)
    if existing_checksum.digest() != sha256:
        raise FileExistsError(f"{final_path} is left from other pages or settings.")


def _read_file(uri: str, file_name: str, expected_count: int) -> Iterator[dict]:
    filesystem, folder = resolve_executor_filesystem(uri)
    position = 0
    with io.BufferedReader(
        filesystem.open_input_stream(f"{folder}/{file_name}", compression="gzip"), 2**20
    ) as stream:
        for page in warc_format.read_pages(stream):
            yield page | {"file": file_name, "position": position}
            position += 1
    if position != expected_count:
        raise CorruptArchiveError(
            f"{file_name} holds {position} records, and the manifest says {expected_count}."
        )
