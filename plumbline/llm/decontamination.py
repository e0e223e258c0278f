"""Benchmark contamination detection using SimHash over sliding windows, built on DataFrame functions only.

A window is a run of consecutive document shingles with the same length as a benchmark item, truncated at the end of
the document. Shingles are weighted by inverse item frequency, which down-weights instructions repeated across the
benchmark. Similarity is the weighted Jaccard index of the two multisets; out-of-vocabulary shingles get the maximum
weight.

1. Fingerprints use only the benchmark vocabulary, so the scan keeps only shingles in that vocabulary (hits).
   Hits are grouped into passages, which are deduplicated across documents.
2. The SimHash of every window of every item length is computed from prefix sums of the shingles' bit votes.
3. A multi-index over fingerprint blocks finds all items of that length within the Hamming radius.
4. Candidates are verified by exact similarity.
5. A similar window can be at any Hamming distance, so windows beyond the radius are also verified if the passage
   contains one of the item's anchor shingles (every match has at least one) and no exact match was found in it.

Two kinds of window are skipped because they cannot be the best match: those with too few hits to reach the threshold,
and those that start on an out-of-vocabulary shingle, since shifting them right never lowers their similarity.
"""

import math
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.llm.tables import stored
from plumbline.runtime import (
    materialise_lookup,
    broadcast_if_small,
    get_cpu_bound_partition_count,
)

SIMHASH_BITS = 64
# Weight of a shingle that occurs in at most one item. Weights are integers so that sums are order-independent.
MAX_SHINGLE_WEIGHT = 1000
# Maximum Bloom filter size in 64-bit words, regardless of benchmark size.
_BLOOM_FILTER_WORDS = 2**20


@dataclass(frozen=True)
class DecontaminationConfig:
    """Matching and indexing parameters for contamination detection.

    The multi-index finds every window within `radius` bits of an item, because at least one of the `blocks` must differ
    by at most `radius // blocks` bits. More distant windows are found by shingle overlap, so `radius` and `blocks`
    do not affect the results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int = 11
    blocks: int = 4

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or self.radius < 0
            or self.blocks < 2
            or SIMHASH_BITS % self.blocks
        ):
            raise ValueError(
                f"Expected a threshold in (0, 1], a radius from 0, and several blocks that divide {SIMHASH_BITS}."
            )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return the best window for each matching document (doc_id, text) and benchmark item (item_id, text).

    The output columns are doc_id, item_id, start_word (zero-based), n_words, hamming and similarity. Ties go to the
    earliest window. Words are case-insensitive runs of letters and digits. Null texts and texts shorter than one
    shingle never match. Rows with the same id are searched separately and aggregated together, and null ids are
    treated like any other id. The result is empty if either input is empty.
    """
    item_shingles = stored(
        _weight_item_shingles(benchmark, config), "benchmark-shingles"
    )
    fingerprints = stored(
        _compute_item_simhashes(item_shingles), "benchmark-fingerprints"
    )
    # Safe to collect: distinct lengths sum to at most the benchmark's word count n, so there are fewer than sqrt(2n).
    min_weight_by_length = dict(
        fingerprints.groupBy("length").agg(F.min("item_weight")).collect()
    ) or {1: MAX_SHINGLE_WEIGHT}

    occurrences = stored(
        _build_passages(
            _match_benchmark_shingles(documents, item_shingles, config),
            min_weight_by_length,
            config,
        ),
        "passages",
    )
    passages = occurrences.select("passage", "hits", "starts", "room").dropDuplicates(
        ["passage"]
    )
    sizes = F.arrays_zip(
        F.lit(list(min_weight_by_length)).alias("length"),
        F.lit(list(min_weight_by_length.values())).alias("lightest"),
    )
    windows = _build_windows(passages.withColumn("sizes", sizes), config)
    near_matches = stored(
        _verify_candidates(
            _match_within_radius(windows, fingerprints, config),
            passages,
            item_shingles,
            config,
        ),
        "near-matches",
    )
    exact_matches = near_matches.filter(F.col("similarity") == 1)
    unresolved_pairs = _find_candidate_pairs(passages, item_shingles, config).join(
        exact_matches, ["passage", "item_id"], "left_anti"
    )
    matches = near_matches.unionByName(
        _verify_candidates(
            _match_beyond_radius(unresolved_pairs, passages, fingerprints, config),
            passages,
            item_shingles,
            config,
        )
    )

    start_word = (F.col("origin") + F.col("offset")).alias("start_word")
    n_words = (F.col("span") + config.shingle_words - 1).alias("n_words")
    best_match = F.min(
        F.struct(
            (-F.col("similarity")).alias("rank"),
            start_word,
            n_words,
            "hamming",
            "similarity",
        )
    )
    document_matches = occurrences.select("doc_id", "origin", "passage").join(
        materialise_lookup(matches), "passage"
    )
    return (
        document_matches.groupBy("doc_id", "item_id")
        .agg(best_match.alias("best"))
        .select("doc_id", "item_id", "best.*")
        .drop("rank")
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    contaminated_ids = materialise_lookup(
        find_contamination(documents, benchmark, config)
        .select(F.col("doc_id").alias("leaked"))
        .distinct()
    )
    return documents.join(
        contaminated_ids,
        documents["doc_id"].eqNullSafe(contaminated_ids["leaked"]),
        "left_anti",
    )


def _explode_shingles(texts: DataFrame, id_col: str, shingle_words: int) -> DataFrame:
    """Return (`id_col`, text_hash, n_shingles, position, shingle) for every run of `shingle_words` words."""
    # Upper-casing folds more variants than lower-casing, e.g. the German sharp s and SS.
    words = F.regexp_extract_all(F.upper("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    tokenised = texts.select(
        id_col, F.xxhash64("text").alias("text_hash"), words.alias("words")
    )
    last_position = F.array_size("words") - shingle_words
    exploded = tokenised.withColumn(
        "position",
        F.explode(F.when(last_position >= 0, F.sequence(F.lit(0), last_position))),
    )
    shingle = F.xxhash64(
        *(F.get("words", F.col("position") + offset) for offset in range(shingle_words))
    )
    return exploded.select(
        id_col,
        "text_hash",
        (last_position + 1).alias("n_shingles"),
        "position",
        shingle.alias("shingle"),
    )


def _weight_item_shingles(
    benchmark: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    """Return (item, item_id, shingle, times, weight), where `item` is a surrogate key for a distinct benchmark row."""
    shingles = _explode_shingles(
        benchmark.select("item_id", "text").distinct(), "item_id", config.shingle_words
    )
    shingle_counts = shingles.groupBy("item_id", "text_hash", "shingle").agg(
        F.count("*").alias("times")
    )
    weight = F.ceil(MAX_SHINGLE_WEIGHT / (1 + F.log(F.count_distinct("text_hash"))))
    weighted = shingle_counts.join(
        shingle_counts.groupBy("shingle").agg(weight.alias("weight")), "shingle"
    )
    return weighted.select(
        F.xxhash64("item_id", "text_hash").alias("item"),
        "item_id",
        "shingle",
        "times",
        "weight",
    )


def _zero_votes() -> Column:
    return F.array_repeat(F.lit(0).cast("long"), SIMHASH_BITS)


def _add_vote(votes: Column, hit: Column) -> Column:
    """Add the shingle's weight to `votes` for each set bit of its hash, and subtract it for each unset bit."""
    return F.transform(
        votes,
        lambda total, bit: total + hit.weight * (2 * F.getbit(hit.shingle, bit) - 1),
    )


def _simhash(start_votes: Column, end_votes: Column) -> Column:
    """Compute the SimHash of a shingle range from the vote prefix sums at its start and end."""
    bits = F.zip_with(
        start_votes, end_votes, lambda start, end: (end > start).cast("long")
    )
    return F.aggregate(
        bits, F.lit(0).cast("long"), lambda acc, bit: F.shiftleft(acc, 1).bitwiseOR(bit)
    )


def _compute_item_simhashes(item_shingles: DataFrame) -> DataFrame:
    hits = F.collect_list(
        F.struct("shingle", (F.col("times") * F.col("weight")).alias("weight"))
    )
    return item_shingles.groupBy("item", "item_id").agg(
        F.sum("times").cast("int").alias("length"),
        F.sum(F.col("times") * F.col("weight")).alias("item_weight"),
        _simhash(_zero_votes(), F.aggregate(hits, _zero_votes(), _add_vote)).alias(
            "item_print"
        ),
    )


def _match_benchmark_shingles(
    documents: DataFrame, item_shingles: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    """Return the document shingles that occur in the benchmark, with their weights.

    A size-bounded Bloom filter drops nearly all other shingles during the scan, which avoids shuffling them even
    when the vocabulary is too large to broadcast.
    """
    word_index = F.pmod("shingle", F.lit(_BLOOM_FILTER_WORDS)).alias("word")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
            for shift in (40, 48, 56)
        )
    )
    bloom_filter = item_shingles.groupBy(word_index).agg(F.bit_or(mask).alias("bits"))
    shingles = _explode_shingles(documents, "doc_id", config.shingle_words).select(
        "*", word_index
    )
    candidates = shingles.join(F.broadcast(bloom_filter), "word").filter(
        F.col("bits").bitwiseAND(mask) == mask
    )
    vocabulary = broadcast_if_small(
        item_shingles.select("shingle", "weight").distinct()
    )
    return candidates.drop("word", "bits").join(vocabulary, "shingle")


def _build_passages(
    hits: DataFrame, min_weight_by_length: dict[int, int], config: DecontaminationConfig
) -> DataFrame:
    """Group hits into passages (doc_id, origin, hits, starts, room, passage), where `passage` is a content hash.

    A passage ends at any gap too wide for a matching window to span. Long passages are split into overlapping chunks
    of at most twice the maximum item length. Only the first `starts` hits of a chunk can start a window; the rest are
    overlap. No window extends past offset `room`. `min_weight_by_length` maps item length to minimum item weight.
    """
    max_length = max(min_weight_by_length)
    text_key = ["doc_id", "text_hash"]
    position_window = Window.partitionBy(*text_key).orderBy("position")
    step = F.col("position") - F.lag("position").over(position_window)
    max_gap = math.ceil((1 - config.threshold) * max_length)
    # A step of 0 indicates a duplicate row.
    deduplicated = hits.withColumn("step", step).filter(~F.col("step").eqNullSafe(0))
    passage_start = F.when(
        F.col("step").isNull() | (F.col("step") > max_gap + 1), F.col("position")
    )
    passage_hits = deduplicated.withColumn(
        "depth", F.col("position") - F.max(passage_start).over(position_window)
    )

    chunk_start = F.col("position") - F.col("depth") % max_length
    origins = F.when(
        F.col("depth") >= max_length, F.array(chunk_start, chunk_start - max_length)
    ).otherwise(F.array(chunk_start))
    offset = (F.col("position") - F.col("origin")).alias("offset")
    # Ignore the document end if no matching window can reach it, so that identical passages get the same hash.
    is_near_end = F.max("n_shingles") - F.max("position") <= max_gap + 1
    end_offset = F.least(
        F.when(is_near_end, F.max("n_shingles") - F.col("origin")),
        F.lit(2 * max_length),
    )
    chunks = (
        passage_hits.withColumn("origin", F.explode(origins))
        .groupBy(*text_key, "origin")
        .agg(
            F.sort_array(F.collect_list(F.struct(offset, "shingle", "weight"))).alias(
                "hits"
            ),
            F.count_if(offset < max_length).cast("int").alias("starts"),
            F.sum("weight").alias("known_weight"),
            end_offset.alias("room"),
        )
        .filter(
            (F.col("starts") > 0)
            & (
                F.col("known_weight") / min(min_weight_by_length.values())
                >= config.threshold
            )
        )
    )
    digest = F.md5(F.struct("hits", "room").cast("string"))
    return chunks.select(
        "doc_id", "origin", "hits", "starts", "room", digest.alias("passage")
    )


def _window_length() -> Column:
    """Return the window length in shingles: the item length, truncated at the end of the document."""
    return F.least("length", F.col("room") - F.get("hits", "first").offset)


def _build_windows(passages: DataFrame, config: DecontaminationConfig) -> DataFrame:
    """Return sliding windows (passage, first, stop, length, window_print), each covering the hits in [first, stop).

    The `sizes` column lists the window lengths to try, each with its minimum item weight (`lightest`).
    """
    hits = F.col("hits")
    vote_prefix_sums = F.aggregate(
        hits,
        F.array(_zero_votes()),
        lambda acc, hit: F.array_append(acc, _add_vote(F.element_at(acc, -1), hit)),
    )
    weight_prefix_sums = F.aggregate(
        hits,
        F.expr("array(0L)"),
        lambda acc, hit: F.array_append(acc, F.element_at(acc, -1) + hit.weight),
    )

    def backfill_hit_index(hit: Column, index: Column) -> Column:
        return F.array_repeat(
            index, hit.offset - F.coalesce(F.get(hits, index - 1).offset, F.lit(-1))
        )

    repartitioned = passages.repartition(
        get_cpu_bound_partition_count(passages.sparkSession), "passage"
    )
    hits_before = F.flatten(F.transform(hits, backfill_hit_index))
    with_prefix_sums = repartitioned.withColumns(
        {
            "votes": vote_prefix_sums,
            "weights": weight_prefix_sums,
            "hits_before": hits_before,
        }
    )
    eligible_sizes = F.filter(
        "sizes",
        lambda size: F.element_at("weights", -1) / size.lightest >= config.threshold,
    )
    window_starts = with_prefix_sums.select("*", F.inline(eligible_sizes)).withColumn(
        "first", F.explode(F.sequence(F.lit(0), F.col("starts") - 1))
    )
    end_offset = F.get(hits, "first").offset + F.col("length")
    windows = window_starts.withColumn(
        "stop", F.coalesce(F.get("hits_before", end_offset), F.array_size(hits))
    )
    hit_ratio = (F.col("stop") - F.col("first")) / _window_length()
    weight_ratio = (F.get("weights", "stop") - F.get("weights", "first")) / F.col(
        "lightest"
    )
    eligible_windows = windows.filter(
        (hit_ratio >= config.threshold) & (weight_ratio >= config.threshold)
    )
    window_fingerprint = _simhash(F.get("votes", "first"), F.get("votes", "stop"))
    return eligible_windows.select(
        "passage", "first", "stop", "length", window_fingerprint.alias("window_print")
    )


def _match_within_radius(
    windows: DataFrame, fingerprints: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    """Pair each window with every item of the same length within Hamming distance `config.radius`, without duplicates."""
    block_width = SIMHASH_BITS // config.blocks
    block_radius = config.radius // config.blocks
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(block_radius + 1)
        for bits in combinations(range(block_width), n)
    ]

    def split_into_blocks(fingerprint: Column) -> Column:
        shifted = (
            F.shiftrightunsigned(fingerprint, block * block_width)
            for block in range(config.blocks)
        )
        return F.array(*(bits.bitwiseAND(2**block_width - 1) for bits in shifted))

    index = (
        fingerprints.select(
            "*",
            F.posexplode(split_into_blocks(F.col("item_print"))).alias("block", "own"),
        )
        .withColumn("flip", F.explode(F.lit(flip_masks)))
        .select(
            "item",
            "length",
            "item_print",
            "block",
            F.col("own").bitwiseXOR(F.col("flip")).alias("bits"),
        )
    )
    probes = windows.select(
        "*",
        F.posexplode(split_into_blocks(F.col("window_print"))).alias("block", "bits"),
    )
    differing_bits = F.col("window_print").bitwiseXOR(F.col("item_print"))
    within_block_radius = F.transform(
        split_into_blocks(differing_bits),
        lambda bits: F.bit_count(bits) <= block_radius,
    )
    first_matching_block = F.array_position(within_block_radius, True) - 1
    candidates = probes.join(broadcast_if_small(index), ["length", "block", "bits"])
    within_radius = candidates.withColumn(
        "hamming", F.bit_count(differing_bits)
    ).filter(
        (F.col("hamming") <= config.radius) & (F.col("block") == first_matching_block)
    )
    return within_radius.select("passage", "first", "stop", "item", "hamming").join(
        fingerprints.drop("item_print"), "item"
    )


def _find_candidate_pairs(
    passages: DataFrame, item_shingles: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    """Return (passage, item, item_id) where the passage contains one of the item's anchors (prefix filtering).

    Anchors are an item's rarest shingles, chosen so that its remaining shingles cannot reach the threshold alone.
    This prevents an instruction shared by many items from pairing a passage with all of them.
    """
    weight_sum = F.sum(F.col("times") * F.col("weight"))
    item_window = Window.partitionBy("item")
    cumulative_window = item_window.orderBy("weight", "shingle")
    cumulative_shares = item_shingles.withColumn(
        "share", weight_sum.over(cumulative_window) / weight_sum.over(item_window)
    )
    anchors = cumulative_shares.filter(F.col("share") >= config.threshold).select(
        "item", "item_id", "shingle"
    )
    passage_shingles = passages.select(
        "passage", F.explode(F.array_distinct("hits.shingle")).alias("shingle")
    )
    return (
        passage_shingles.join(broadcast_if_small(anchors), "shingle")
        .drop("shingle")
        .distinct()
    )


def _match_beyond_radius(
    pairs: DataFrame,
    passages: DataFrame,
    fingerprints: DataFrame,
    config: DecontaminationConfig,
) -> DataFrame:
    """Return the windows that `_match_within_radius` excludes for the given (passage, item) pairs."""
    pair_fingerprints = stored(
        pairs.select("passage", "item").join(broadcast_if_small(fingerprints), "item"),
        "unsettled-pairs",
    )
    min_weights = pair_fingerprints.groupBy("passage", "length").agg(
        F.min("item_weight").alias("lightest")
    )
    sizes = min_weights.groupBy("passage").agg(
        F.collect_list(F.struct("length", "lightest")).alias("sizes")
    )
    candidates = _build_windows(passages.join(sizes, "passage"), config).join(
        pair_fingerprints, ["passage", "length"]
    )
    with_distance = candidates.withColumn(
        "hamming", F.bit_count(F.col("window_print").bitwiseXOR(F.col("item_print")))
    )
    return with_distance.filter(F.col("hamming") > config.radius).drop(
        "window_print", "item_print"
    )


def _verify_candidates(
    candidates: DataFrame,
    passages: DataFrame,
    item_shingles: DataFrame,
    config: DecontaminationConfig,
) -> DataFrame:
    """Return the best window per passage and item, if its exact weighted Jaccard similarity meets the threshold."""
    candidate_key = [
        "passage",
        "item",
        "item_id",
        "item_weight",
        "span",
        "hamming",
        "offset",
    ]
    window_hits = F.slice("hits", F.col("first") + 1, F.col("stop") - F.col("first"))
    shingle_counts = (
        candidates.repartition(
            get_cpu_bound_partition_count(item_shingles.sparkSession), "passage"
        )
        .join(passages, "passage")
        .select(
            "*",
            F.get("hits", "first").offset.alias("offset"),
            _window_length().alias("span"),
        )
        .withColumn("hit", F.explode(window_hits))
        .groupBy(*candidate_key, "hit.shingle", "hit.weight")
        .agg(F.count("*").alias("seen"))
        .join(
            broadcast_if_small(item_shingles.select("item", "shingle", "times")),
            ["item", "shingle"],
            "left",
        )
    )
    intersection_weight = F.sum(
        F.col("weight") * F.least("seen", F.zeroifnull("times"))
    )
    window_weight = F.sum(F.col("weight") * F.col("seen")) + MAX_SHINGLE_WEIGHT * (
        F.col("span") - F.sum("seen")
    )
    similarity = intersection_weight / (
        F.col("item_weight") + window_weight - intersection_weight
    )
    scored = shingle_counts.groupBy(*candidate_key).agg(similarity.alias("similarity"))
    best_match = F.min(
        F.struct(
            (-F.col("similarity")).alias("rank"),
            "offset",
            "span",
            "hamming",
            "similarity",
        )
    )
    verified = scored.filter(F.col("similarity") >= config.threshold)
    matches = verified.groupBy("passage", "item_id").agg(best_match.alias("best"))
    return matches.select("passage", "item_id", "best.*").drop("rank")
