"""Queries that run each corpus operator on its full table with production settings. Each takes `(spark, data_dir)`."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm import (
    decontamination,
    language_id,
    packing,
    pii,
    quality,
    search,
    secret_scan,
    sharding,
    warc,
)
from plumbline.llm.jaccard_join import JaccardJoin
from plumbline.llm.pii_examples import generate_pii_examples
from plumbline.llm.pii_patterns import PATTERNS
from plumbline.llm.secret_examples import generate_secret_examples
from plumbline.llm.tables import is_held_out, read_table, stored
from plumbline.llm.tokens import Vocabulary
from plumbline.runtime import new_scratch_path


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents in id order to 40 contiguous shards of similar byte size, and add a checksum of each text."""
    checksum = F.zeroifnull(F.crc32(F.col("text").cast("binary"))).alias("text_crc32")
    documents = read_table(spark, data_dir, "documents")
    sizes_df = documents.select(
        "doc_id", sharding.stored_size("text").alias("size"), checksum
    )
    return sharding.assign_shards(sizes_df, 40, F.col("size")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


DOCUMENT_PLACES_SQL = """
WITH sized AS (SELECT doc_id, coalesce(strlen(text), 0) + 16 AS size FROM documents),
cut AS (
    SELECT *, CAST((2 * sum(size) OVER (ORDER BY doc_id) - size) * 40 // (2 * sum(size) OVER ()) AS INTEGER) AS shard
    FROM sized
)
SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot FROM cut
"""


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII per document. Return counts and a hash of validated pattern matches, and all pattern and tagger spans."""
    tagger = pii.fit_tagger(generate_pii_examples(spark))
    detections_df = read_table(spark, data_dir, "documents").select(
        "doc_id", tagger.find("text").alias("found")
    )

    def serialise_spans(spans_col: str) -> Column:
        return F.array_join(
            F.transform(
                spans_col,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return F.array_size(
            F.filter("found.patterns", lambda span: span.kind == kind)
        ).cast("long")

    return detections_df.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(serialise_spans("found.patterns"), 256).alias("base_sha256"),
        serialise_spans("found.spans").alias("spans"),
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for credentials and filter out false positives, using the `source` column as the path."""
    forest = secret_scan.fit_secret_filter(generate_secret_examples(spark))
    return secret_scan.scan_secrets(
        read_table(spark, data_dir, "documents"), forest, path="source"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, using a model fitted on the training split."""
    documents = read_table(spark, data_dir, "documents")
    stats_df = stored(
        documents.select("doc_id", quality.text_statistics("text").alias("statistics")),
        "statistics",
    )
    held_out = is_held_out(F.col("doc_id"))
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    model = quality.fit_quality(stats_df.join(labels.distinct(), "doc_id"))
    scored_df = stats_df.select(
        "doc_id", held_out.alias("held_out"), model.score("statistics").alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by quantised inner product for each vector whose id is a multiple of 20."""
    vectors = search.quantise(read_table(spark, data_dir, "embeddings"), scale=64)
    return search.top_k(
        vectors.filter(F.col("id") % 20 == 0), vectors, k=20
    ).withColumnRenamed("id", "vec_id")


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * CAST(x AS DOUBLE))) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, CAST(list_dot_product(q.weights, c.weights) AS BIGINT) AS score
    FROM (SELECT DISTINCT * FROM vectors WHERE vec_id % 20 = 0) q JOIN vectors c ON q.vec_id <> c.vec_id
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20
"""


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the production vocabulary from `tokenizer_dir` (default: $TOKENIZER_DIR). The end-of-document id is 2."""
    return Vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        end_id=2,
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, each stratified by source, and return each chunk's position."""
    chunks = packing.pack_documents(
        read_table(spark, data_dir, "documents"), load_vocabulary(), window=4096
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive with deduplicated payloads, then read back the record metadata."""
    archive_dir = new_scratch_path(spark, "archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_archive(spark, archive_dir, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH hashed AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string(list_transform(range(32), lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
           1 + ((CAST('0x' || substr(hex, 1 + i // 4 * 5, 5) AS BIGINT) >> (15 - i % 4 * 5)) & 31)
       ]), '') AS payload_digest,
       CASE WHEN page_id = first_id THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(first_id, page_id) AS refers_to
FROM hashed
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the matched item and its position."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(documents, benchmark)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count, at a word 5-gram Jaccard threshold of 0.8."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).classes()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a confidence score, using a model fitted on the training split."""
    documents = read_table(spark, data_dir, "documents")
    held_out = is_held_out(F.col("doc_id"))
    prediction = language_id.fit_languages(documents.filter(~held_out)).identify("text")
    return documents.select(
        "doc_id",
        held_out.alias("held_out"),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )
