"""Jaccard similarity self-join on the word shingles of documents, using a MinHash LSH forest.

1. Compute MinHash signatures and deduplicate documents with identical shingle sets into a single text.
2. Partition each tree into subtrees by its shortest prefix, dropping subtrees with only one text. Split oversized
   subtrees into blocks and process each block pair as a separate tile, so that no task holds more than two blocks.
3. Search each tile using only signatures to find the texts that have candidates in it.
4. Fetch only those texts and verify their candidates against the full shingle sets.

For classes (connected components) and link counts, pairs are aggregated within the task: each tile emits one row per
linked text. Counting the links in a near-duplicate cluster takes time proportional to their number, which is quadratic
in the cluster size. Clustering alone avoids that cost: see `JaccardJoin.duplicates`.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.llm.batches import (
    to_binary_array,
    flatten_bytes,
    find_run_offsets,
    slice_by_weight,
    map_text_batches,
    rebatch_by_key,
)
from plumbline.llm.components import connected_components, find_local_roots
from plumbline.llm.lsh_forest import (
    DIGIT_DTYPE,
    LshForestConfig,
    TrieIndex,
    count_shared_shingles,
)
from plumbline.llm.tables import skew_join, stored, sanitise_text
from plumbline.runtime import broadcast_if_small, get_cpu_bound_partition_count

_BATCH_CHARACTERS = 2**19
# Composite key that distinguishes different texts with the same doc_id.
_ROW_KEY = ["doc_id", "text_hash"]


class JaccardJoin:
    """Self-join that links pairs of `documents` (doc_id, text) with a similarity of at least `config.threshold`.

    A text shorter than one shingle is treated as a single shingle. Null and blank texts have no shingles and never
    match. Duplicate rows count as copies of each other, and rows with a null id are ignored. The constructor
    eagerly computes the signatures and subtree assignments.
    """

    def __init__(
        self, documents: DataFrame, config: LshForestConfig = LshForestConfig()
    ):
        self._forest = config
        self._rows = documents.select(
            F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
        ).dropna(subset="doc_id")
        sketches = self._rows.select(*_ROW_KEY, _sketch("text", config).alias("sketch"))
        self._signed = stored(sketches.select(*_ROW_KEY, "sketch.*"), "signatures")
        self._texts = stored(_deduplicate_texts(self._signed), "texts")
        self._members = stored(_assign_subtrees(self._texts, config), "subtrees")

    def classes(self) -> DataFrame:
        """Return (doc_id, class_id, n_links, copy_of) for each document.

        `class_id` is the smallest id in the document's connected component, `n_links` is the number of other documents
        linked to it (including copies), and `copy_of` is the smallest id with the same shingle set.
        """
        linked = self._linked(_assign_all_block_pairs(self._members))
        link_counts = linked.groupBy("digest").agg(F.sum("links").alias("links"))
        texts = self._classed(
            connected_components(linked.select("doc_id", "anchor"))
        ).join(link_counts, "digest", "left")
        n_links = (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links")
        matched_texts = texts.select("digest", "class_id", "copy_of", n_links).filter(
            F.col("n_links") > 0
        )
        return skew_join(self._signed, matched_texts, ["digest"], "left").select(
            "doc_id",
            F.coalesce("class_id", "doc_id").alias("class_id"),
            F.zeroifnull("n_links").alias("n_links"),
            F.coalesce("copy_of", "doc_id").alias("copy_of"),
        )

    def duplicates(self) -> DataFrame:
        """Return (doc_id, class_id) as in `classes`, for documents that have a copy or are not first in their class.

        Extra links within a class do not affect the result. Each block is therefore self-joined first, which is enough
        to connect a large cluster. Only texts outside a subtree's largest class are then compared with other blocks.
        """
        intra_block = self._members.withColumn("block", _block_id("blocks")).withColumn(
            "partners", F.array("block")
        )
        roots = connected_components(
            self._linked(intra_block).select("doc_id", "anchor")
        )
        split_members = self._members.filter(F.col("blocks") > 1)
        if split_members.count():
            cross_block = _assign_unresolved_block_pairs(
                split_members.join(self._classed(roots), "text_id"), self._forest
            )
            roots = connected_components(
                self._linked(cross_block).select("doc_id", "anchor").union(roots)
            )
        texts = self._classed(roots).filter(
            (F.col("copies") > 1) | (F.col("class_id") != F.col("copy_of"))
        )
        return skew_join(self._signed, texts, ["digest"]).select("doc_id", "class_id")

    def pairs(self) -> DataFrame:
        """Return one (doc_id, other_id, jaccard) row per link between distinct texts, using each text's smallest id.

        A cluster of n near-duplicates has up to n^2 / 2 links, so prefer `classes` unless you need the individual pairs.
        """
        config = self._forest

        def emit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in rebatch_by_key(batches, "tile"):
                doc_ids = rows["doc_id"].to_numpy()
                for row_slice, left, right, jaccard in _iter_verified_links(
                    rows, config
                ):
                    min_ids, max_ids = np.sort(
                        [doc_ids[row_slice][left], doc_ids[row_slice][right]], axis=0
                    )
                    yield pa.record_batch(
                        {"doc_id": min_ids, "other_id": max_ids, "jaccard": jaccard}
                    )

        tiles = self._fetched(_assign_all_block_pairs(self._members))
        return tiles.mapInArrow(
            emit_pairs, "doc_id long, other_id long, jaccard double"
        )

    def _linked(self, block_assignments: DataFrame) -> DataFrame:
        """Return each linked text's link count (`links`, including copies) and component root (`anchor`) per tile."""
        config = self._forest

        def summarise_links(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in rebatch_by_key(batches, "tile"):
                copies = rows["copies"].to_numpy()
                link_counts = np.zeros(len(rows), np.int64)
                roots = np.arange(len(rows))
                for row_slice, left, right, _ in _iter_verified_links(rows, config):
                    np.add.at(link_counts[row_slice], left, copies[row_slice][right])
                    np.add.at(link_counts[row_slice], right, copies[row_slice][left])
                    roots[row_slice] = row_slice.start + find_local_roots(
                        row_slice.stop - row_slice.start, left, right
                    )
                with_roots = rows.select(["digest", "doc_id"]).append_column(
                    "anchor", rows["doc_id"].take(roots)
                )
                yield from with_roots.append_column(
                    "links", pa.array(link_counts)
                ).filter(link_counts > 0).to_batches()

        summaries = self._fetched(block_assignments).mapInArrow(
            summarise_links, "digest binary, doc_id long, anchor long, links long"
        )
        return stored(summaries, "links")

    def _fetched(self, block_assignments: DataFrame) -> DataFrame:
        """Return the tile rows that have candidates, joined to their texts."""
        candidates = stored(
            _filter_rows_with_candidates(
                _build_tiles(block_assignments, self._texts), self._forest
            ),
            "candidates",
        )
        text_metadata = stored(
            self._texts.join(candidates, "text_id", "left_semi"), "wanted-texts"
        )
        source_rows = self._rows.join(
            broadcast_if_small(text_metadata.select(*_ROW_KEY)), _ROW_KEY, "left_semi"
        ).dropDuplicates(_ROW_KEY)
        texts = text_metadata.join(
            source_rows.withColumn("text", sanitise_text("text")), _ROW_KEY
        )
        return _partition_by_tile(candidates.join(texts, "text_id"), "doc_id")

    def _classed(self, roots: DataFrame) -> DataFrame:
        texts = self._texts.join(
            roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        id_cols = F.col("doc_id").alias("copy_of"), F.coalesce("root", "doc_id").alias(
            "class_id"
        )
        return texts.select("text_id", "digest", "copies", *id_cols)


def drop_near_duplicates(
    documents: DataFrame, config: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Deduplicate each class of linked documents to one row with the smallest id, keeping all unlinked rows."""
    duplicates_by_id = JaccardJoin(documents, config).duplicates().groupBy("doc_id")
    id_counts = duplicates_by_id.agg(
        F.bool_or(F.col("doc_id") == F.col("class_id")).alias("is_first"),
        F.count("*").alias("rows"),
    )
    duplicate_ids = stored(
        id_counts.filter(~F.col("is_first") | (F.col("rows") > 1)), "surplus"
    )
    unique_rows = documents.join(
        broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    )
    # If a class's smallest id has multiple rows, the anti join above drops them all, so restore one.
    repeated_rows = documents.join(
        broadcast_if_small(duplicate_ids.filter("is_first").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    row = F.struct(*(repeated_rows[f"`{name}`"] for name in repeated_rows.columns))
    restored_rows = (
        repeated_rows.groupBy("doc_id")
        .agg(F.min_by(row, row.cast("string")).alias("row"))
        .select("row.*")
    )
    return unique_rows.unionByName(restored_rows).select(
        *(f"`{name}`" for name in documents.columns)
    )


def _sketch(text_col: str, config: LshForestConfig) -> Column:
    """Return a struct of the text's shingle count, 128-bit shingle set digest and MinHash signature."""

    def sketch_batch(texts: list[str]) -> pa.Array:
        shingle_sets = config.shingle_sets(texts)
        signatures = config.sign(shingle_sets)
        fields = {
            "size": pa.array([len(shingles) for shingles in shingle_sets], pa.int32()),
            "digest": pa.array(
                [hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets],
                pa.binary(),
            ),
            "signature": to_binary_array(
                signatures.reshape(-1),
                np.arange(len(shingle_sets) + 1) * signatures.shape[1],
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    return map_text_batches(
        text_col, sketch_batch, "size int, digest binary, signature binary"
    )


def _deduplicate_texts(sketches: DataFrame) -> DataFrame:
    first_row = F.min(F.struct(*_ROW_KEY, "size", "signature")).alias("first")
    grouped = (
        sketches.filter(F.col("size") > 0)
        .groupBy("digest")
        .agg(first_row, F.count("*").alias("copies"))
    )
    return grouped.select(
        F.monotonically_increasing_id().alias("text_id"), "digest", "copies", "first.*"
    )


def _assign_subtrees(texts: DataFrame, config: LshForestConfig) -> DataFrame:
    """Return one row per text and subtree with the subtree's block count (`blocks`), excluding single-text subtrees."""
    label_bytes = config.depth * DIGIT_DTYPE.itemsize
    prefix_bytes = config.shortest_prefix * DIGIT_DTYPE.itemsize
    prefix = F.substring("signature", F.col("tree") * label_bytes + 1, prefix_bytes)
    members = texts.withColumn(
        "tree", F.explode(F.sequence(F.lit(0), F.lit(config.trees - 1)))
    ).select("text_id", "tree", "size", F.xxhash64("tree", prefix).alias("subtree"))
    n_blocks = _block_count(F.count("*"), F.sum("size"), config).alias("blocks")
    subtrees = members.groupBy("subtree").agg(F.count("*").alias("texts"), n_blocks)
    return skew_join(
        members, subtrees.filter(F.col("texts") > 1).drop("texts"), ["subtree"]
    )


def _block_count(
    n_texts: Column, n_shingles: Column, config: LshForestConfig
) -> Column:
    return F.least(
        n_texts,
        F.ceil(
            F.greatest(n_texts / config.block_texts, n_shingles / config.block_shingles)
        ),
    )


def _block_id(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("text_id", "subtree"), block_count_col)


def _assign_all_block_pairs(members: DataFrame) -> DataFrame:
    """Assign each member a `block` and list every block of its subtree in `partners`."""
    return members.withColumns(
        {
            "block": _block_id("blocks"),
            "partners": F.sequence(F.lit(0), F.col("blocks") - 1),
        }
    )


def _assign_unresolved_block_pairs(
    members: DataFrame, config: LshForestConfig
) -> DataFrame:
    """Assign `block` and `partners` to cover all member pairs except those within the subtree's largest class."""
    members = stored(
        members.select("subtree", "tree", "text_id", "size", "blocks", "class_id"),
        "split-subtrees",
    )
    class_sizes = members.groupBy("subtree", "class_id").agg(
        F.count("*").alias("texts"), F.sum("size").alias("shingles")
    )
    largest_class = F.max(F.struct("texts", "shingles", "class_id"))
    n_unresolved_blocks = _block_count(
        F.sum("texts") - largest_class["texts"],
        F.sum("shingles") - largest_class["shingles"],
        config,
    )
    subtrees = class_sizes.groupBy("subtree").agg(
        largest_class["class_id"].alias("settled"),
        n_unresolved_blocks.alias("loose_blocks"),
    )

    is_resolved = F.col("class_id") == F.col("settled")
    first_resolved_block = F.col("loose_blocks")
    block = F.when(is_resolved, first_resolved_block + _block_id("blocks")).otherwise(
        _block_id("loose_blocks")
    )
    partners = F.sequence(
        F.lit(0),
        first_resolved_block - 1 + F.when(is_resolved, 0).otherwise(F.col("blocks")),
    )
    members_to_compare = skew_join(
        members, subtrees.filter(first_resolved_block > 0), ["subtree"]
    )
    return members_to_compare.withColumns({"block": block, "partners": partners})


def _build_tiles(block_assignments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per text and tile. `side` is -1 or 1 in a two-block tile and 0 in a single-block tile."""
    block_pairs = block_assignments.join(
        texts.select("text_id", "signature"), "text_id"
    ).withColumn("other", F.explode("partners"))
    return block_pairs.select(
        F.xxhash64(
            "subtree", F.least("block", "other"), F.greatest("block", "other")
        ).alias("tile"),
        F.signum(F.col("block") - F.col("other")).cast("int").alias("side"),
        (F.col("blocks") > 1).alias("is_split"),
        "tree",
        "text_id",
        "size",
        "signature",
    )


def _filter_rows_with_candidates(
    tiles: DataFrame, config: LshForestConfig
) -> DataFrame:
    """Return the rows that have a candidate in their tile, with the prefix length used for the search."""

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_key(batches, "tile"):
            tries = _build_tries(rows, config)
            # A split subtree is oversized by definition, even though each tile contains only part of it.
            prefix_lengths = np.where(
                rows["is_split"].to_numpy(),
                config.shortest_prefix,
                tries.prefixes_for_recall(),
            )
            has_candidate = np.zeros(len(rows), bool)
            for left, right in tries.candidates(
                prefix_lengths, rows["side"].to_numpy(), rows["size"].to_numpy()
            ):
                has_candidate[left] = has_candidate[right] = True
            with_prefix = rows.select(
                ["tile", "side", "tree", "text_id"]
            ).append_column("prefix", pa.array(prefix_lengths))
            yield from with_prefix.filter(has_candidate).to_batches()

    return _partition_by_tile(tiles).mapInArrow(
        search_tiles, "tile long, side int, tree int, text_id long, prefix long"
    )


def _partition_by_tile(df: DataFrame, *sort_cols: str) -> DataFrame:
    return df.repartition(
        get_cpu_bound_partition_count(df.sparkSession), "tile"
    ).sortWithinPartitions("tile", *sort_cols)


def _build_tries(rows: pa.Table, config: LshForestConfig) -> TrieIndex:
    signatures = flatten_bytes(rows["signature"].combine_chunks())[0].view(DIGIT_DTYPE)
    return TrieIndex(
        config, rows["tile"].to_numpy(), rows["tree"].to_numpy(), signatures
    )


def _iter_verified_links(
    rows: pa.Table, config: LshForestConfig
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (row slice, left, right, similarity) per batch of complete tiles, with indices relative to the slice."""
    tile_offsets = find_run_offsets(rows["tile"].to_numpy())
    tile_costs = (
        np.add.reduceat(rows["size"].to_numpy(), tile_offsets[:-1], dtype=np.int64)
        + np.diff(tile_offsets) ** 2
    )
    for tile_slice in slice_by_weight(tile_costs, config.block_shingles):
        row_slice = slice(tile_offsets[tile_slice.start], tile_offsets[tile_slice.stop])
        yield row_slice, *_find_links(rows[row_slice], config)


def _find_links(
    rows: pa.Table, config: LshForestConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = rows["size"].to_numpy()
    texts = rows["text"].to_pylist()
    candidates = _build_tries(rows, config).candidates(
        rows["prefix"].to_numpy(), rows["side"].to_numpy(), sizes
    )
    pairs = np.concatenate(list(candidates), axis=1)
    left, right = pairs[:, np.argsort(pairs[0], kind="stable")]
    chunks = slice_by_weight([len(text) for text in texts], _BATCH_CHARACTERS)
    shingle_sets = [
        shingles for chunk in chunks for shingles in config.shingle_sets(texts[chunk])
    ]

    intersection_sizes = np.zeros(len(left), np.int64)
    tile_offsets = find_run_offsets(rows["tile"].to_numpy())
    pair_offsets = np.searchsorted(left, tile_offsets)
    for tile in np.flatnonzero(np.diff(pair_offsets)):
        start = tile_offsets[tile]
        pair_slice = slice(pair_offsets[tile], pair_offsets[tile + 1])
        intersection_sizes[pair_slice] = count_shared_shingles(
            shingle_sets[start : tile_offsets[tile + 1]],
            left[pair_slice] - start,
            right[pair_slice] - start,
        )
    jaccard = intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)
    is_match = jaccard >= config.threshold
    return left[is_match], right[is_match], jaccard[is_match]
