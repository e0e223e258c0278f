"""Exact top-k inner-product search by exhaustive term-at-a-time accumulation.

Queries and candidates are sparse rows (id, terms, weights). Both are hash-partitioned into blocks of bounded size,
and each (query block, candidate block) pair forms one tile; nothing is broadcast. Each tile builds an inverted index
of its candidates, accumulates the posting lists term by term into dense score arrays, and selects each query's
top k with a partial sort. The per-tile results are then merged per query.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline.llm.batches import find_run_offsets

_QUERY_BATCH_SIZE = 64
_TASKS_PER_CORE = 64
_INT64_INFO = np.iinfo(np.int64)


def quantise(
    embeddings: DataFrame,
    scale: int = 64,
    id_col: str = "vec_id",
    vec_col: str = "embedding",
) -> DataFrame:
    """Convert dense vectors to sparse rows, where component i becomes term i with weight floor(scale * x).

    Zero weights are omitted. Rows with a null id or vector, or with a null or non-finite component, are dropped.
    Vectors may differ in length.
    """
    values = F.col(vec_col).cast("array<double>")
    is_valid = F.col(id_col).isNotNull() & F.forall(
        values, lambda x: x.isNotNull() & (F.abs(x) < math.inf)
    )
    entries = F.transform(
        values,
        lambda x, i: F.struct(i.alias("term"), F.floor(scale * x).alias("weight")),
    )
    sparse_df = embeddings.filter(is_valid).select(
        F.col(id_col).alias("id"),
        F.filter(entries, lambda entry: entry.weight != 0).alias("entries"),
    )
    return sparse_df.select(
        "id",
        F.col("entries.term").alias("terms"),
        F.col("entries.weight").alias("weights"),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    block_rows: int = 32_768,
    block_postings: int = 2**21,
) -> DataFrame:
    """Return each query's top `k` candidates by integer inner product, as (query_id, rank, id, score).

    Ranks start at 1, and ties go to the smaller id. Candidates with the query's own id are excluded; all others
    are ranked, including those that share no terms with it and score 0. Scores that overflow 64 bits are clipped.

    Null arrays are treated as empty, entries with a null term or weight are skipped, and the weights of a repeated
    term are summed. Duplicate candidates are ranked separately, identical queries are deduplicated, and different
    queries with the same id share one ranking. Rows with a null id are dropped. If either input is empty, so is
    the result.

    Each block is limited to about `block_rows` rows or `block_postings` entries, whichever is reached first,
    regardless of how many rows share an id or a vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries, candidates = _to_sparse_entries(queries), _to_sparse_entries(candidates)
    cores = queries.sparkSession.sparkContext.defaultParallelism
    sizes = (
        _size_in_blocks(df, block_rows, block_postings) for df in (queries, candidates)
    )
    query_blocks, candidate_blocks = _choose_block_counts(*sizes, cores)
    queries, candidates = queries.distinct(), _limit_duplicates(candidates, k)

    tile_keys = ["query_block", "candidate_block"]
    tiled_queries = _assign_and_replicate_blocks(
        queries, "query_block", query_blocks, "candidate_block", candidate_blocks
    )
    tiled_candidates = _assign_and_replicate_blocks(
        candidates, "candidate_block", candidate_blocks, "query_block", query_blocks
    )
    # Each task gets consecutive tiles, mostly from one query block, so it can merge their results before the shuffle.
    tiles_per_task = math.ceil(
        query_blocks * candidate_blocks / (_TASKS_PER_CORE * cores)
    )
    task_id = F.floor(
        (F.col(tile_keys[0]) * candidate_blocks + F.col(tile_keys[1])) / tiles_per_task
    ).cast("int")
    num_tasks = math.ceil(query_blocks * candidate_blocks / tiles_per_task)
    union_df = tiled_queries.withColumn("asks", F.lit(True)).unionByName(
        tiled_candidates.withColumn("asks", F.lit(False))
    )

    def search(rows: pa.Table) -> pa.Table:
        tile_queries = rows.filter(pc.field("asks"))
        tile_candidates = rows.filter(~pc.field("asks"))
        results = np.concatenate(
            [
                np.empty((3, 0), np.int64),
                *_search_tile(tile_queries, tile_candidates, k),
            ],
            axis=1,
        )
        return pa.table(list(results), names=["query_id", "id", "score"])

    tiles = (
        union_df.withColumn("task", task_id)
        .repartitionById(num_tasks, "task")
        .groupBy("task", *tile_keys)
    )
    ranked_df = tiles.applyInArrow(
        search, "query_id long, id long, score long"
    ).withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        ),
    )
    return ranked_df.filter(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score"
    )


def _to_sparse_entries(rows: DataFrame) -> DataFrame:
    zipped = F.arrays_zip("terms", "weights").cast(
        "array<struct<term: long, weight: long>>"
    )
    entries = F.filter(
        zipped, lambda entry: entry.term.isNotNull() & entry.weight.isNotNull()
    )
    return rows.select(F.col("id").cast("long"), entries.alias("entries")).dropna(
        subset="id"
    )


def _limit_duplicates(candidates: DataFrame, k: int) -> DataFrame:
    """Keep at most `k` copies of each row. Duplicates hash to one block and always tie, so only `k` can be ranked."""
    counts_df = candidates.groupBy("id", "entries").agg(
        F.least(F.count("*"), F.lit(k)).cast("int").alias("times")
    )
    return counts_df.select(
        F.explode(F.array_repeat("id", F.col("times"))).alias("id"), "entries"
    )


def _size_in_blocks(rows: DataFrame, block_rows: int, block_postings: int) -> float:
    num_rows, num_postings = rows.agg(
        F.count("*"), F.zeroifnull(F.sum(F.array_size("entries")))
    ).first()
    return max(max(num_rows, 1) / block_rows, num_postings / block_postings)


def _choose_block_counts(
    query_size: float, candidate_size: float, cores: int
) -> tuple[int, int]:
    """Return the query and candidate block counts, scaling both up equally if full blocks would leave cores idle."""
    split_factor = math.sqrt(cores / (query_size * candidate_size))
    query_blocks = math.ceil(max(query_size, min(query_size * split_factor, cores)))
    return query_blocks, math.ceil(max(candidate_size, cores / query_blocks))


def _assign_and_replicate_blocks(
    rows: DataFrame,
    block_col: str,
    num_blocks: int,
    other_col: str,
    num_other_blocks: int,
) -> DataFrame:
    """Hash each row into one block, then replicate it for every block of the other side."""
    blocked_df = rows.withColumn(
        block_col, F.pmod(F.xxhash64("id", "entries"), F.lit(num_blocks))
    )
    return blocked_df.withColumn(
        other_col,
        F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1).cast("long"))),
    )


class _InvertedIndex:
    """An index from each term to its posting list: the rows that contain the term and their weights."""

    def __init__(self, rows: pa.Table):
        entries = rows["entries"].combine_chunks()
        row_indices = np.repeat(
            np.arange(len(rows)), entries.value_lengths().fill_null(0).to_numpy()
        )
        terms, weights = (field.to_numpy() for field in entries.flatten().flatten())
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        row_indices = row_indices[order]
        run_starts = np.flatnonzero(
            (np.diff(terms, prepend=0) != 0) | (np.diff(row_indices, prepend=-1) != 0)
        )
        self.rows = row_indices[run_starts]
        self.weights = np.add.reduceat(weights[order], run_starts)
        self._bounds = find_run_offsets(terms[run_starts])
        self.terms = terms[run_starts[self._bounds[:-1]]]
        self.ids = rows["id"].to_numpy()
        self.longest = math.sqrt(
            np.bincount(self.rows, self.weights.astype(float) ** 2).max(initial=1)
        )

    def of(self, term_index: int, dtype: type) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self._bounds[term_index], self._bounds[term_index + 1])
        return self.rows[span], self.weights[span].astype(dtype)


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[np.ndarray]:
    if not len(candidates):
        return
    index = _InvertedIndex(candidates.sort_by("id"))
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = _InvertedIndex(queries.slice(start, _QUERY_BATCH_SIZE))
        scores = _accumulate_scores(batch, index)
        query_rows, candidate_rows = _select_top_k(
            scores, batch.ids[:, None] == index.ids, k
        )
        yield np.stack(
            [
                batch.ids[query_rows],
                index.ids[candidate_rows],
                scores[query_rows, candidate_rows],
            ]
        )


def _accumulate_scores(queries: _InvertedIndex, index: _InvertedIndex) -> np.ndarray:
    """Compute the query-by-candidate score matrix in the narrowest integer type that no partial sum can overflow."""
    score_bound = queries.longest * index.longest
    dtype = next(
        (
            dt
            for dt in (np.int16, np.int32, np.int64)
            if score_bound < np.iinfo(dt).max / 2
        ),
        object,
    )
    scores = np.zeros((len(index.ids), len(queries.ids)), dtype)
    _, query_terms, index_terms = np.intersect1d(
        queries.terms, index.terms, assume_unique=True, return_indices=True
    )
    for query_term, index_term in zip(query_terms, index_terms):
        query_rows, query_weights = queries.of(query_term, dtype)
        candidate_rows, candidate_weights = index.of(index_term, dtype)
        if 16 * len(query_rows) < len(queries.ids):
            scores[np.ix_(candidate_rows, query_rows)] += np.outer(
                candidate_weights, query_weights
            )
        else:
            # Many queries contain this term, so updating whole rows is much faster than indexing individual cells.
            dense_weights = np.zeros(len(queries.ids), dtype)
            dense_weights[query_rows] = query_weights
            scores[candidate_rows] += np.outer(candidate_weights, dense_weights)
    if dtype is object:
        scores = scores.clip(-_INT64_INFO.max, _INT64_INFO.max).astype(np.int64)
    return np.ascontiguousarray(scores.T)


def _select_top_k(
    scores: np.ndarray, excluded: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's `k` highest scores, breaking ties by lowest column index."""
    scores[excluded] = np.iinfo(scores.dtype).min
    cutoff_index = max(0, scores.shape[1] - k)
    cutoff = np.partition(scores, cutoff_index, axis=1)[:, cutoff_index, None]
    is_above = scores > cutoff
    is_tied = scores == cutoff
    max_ties = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        (is_above | (is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= max_ties)))
        & ~excluded
    )
