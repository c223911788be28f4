"""Exact top-k search by distributed histogram selection.

Each task scores a block of queries against a tile of the corpus and emits only histogram counts. The counts are
merged into one global histogram per query, and the bin containing the k-th score becomes the range of the next
histogram. Once that score is known exactly, a final pass selects the rows that reach it. Scores below the threshold
are never shuffled, and neither queries nor histograms are collected on a single machine.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from coverlake.llm.vectors import all_finite, to_matrix
from coverlake.sources.literals import create_local_df
from coverlake.sources.scratch import materialize

MAX_SCORE = 2**62 - 1

_RESULT_SCHEMA = "query_id BIGINT, rank INT, vec_id BIGINT, score BIGINT"
_BIN_BITS = 10
_MAX_BATCH_SCORES = 1 << 20
_EXACT_DOUBLE_LIMIT = 2.0**52


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    scale: float = 256.0,
    block_values: int = 1 << 22,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the top ``k`` corpus rows per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Each component x is quantized to ``floor(scale * x)``, and the score is the exact inner product, clamped at
    ``MAX_SCORE``. Ties go to the smaller id. Rows with the query's own id are excluded, and a query with fewer than
    ``k`` candidates returns all of them. Each task holds about ``block_values`` vector components per side.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are
    zero-padded. Queries are deduplicated, while duplicate corpus rows count as separate candidates. The result is
    empty if either input is empty. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = corpus.sparkSession
    corpus_df = _select_valid_vectors(corpus, id_column, vector_column, scale)
    query_df = _select_valid_vectors(
        queries, id_column, vector_column, scale
    ).distinct()
    query_df = materialize(
        query_df.withColumn("query", F.monotonically_increasing_id())
    )
    query_stats = _compute_vector_stats(query_df, scale)
    corpus_stats = _compute_vector_stats(corpus_df, scale)
    if not query_stats.rows or not corpus_stats.rows:
        return create_local_df(spark, [], _RESULT_SCHEMA)

    width = max(query_stats.width, corpus_stats.width, 1)
    num_blocks = math.ceil(query_stats.rows * width / block_values)
    num_tiles = max(
        math.ceil(corpus_stats.rows * width / block_values),
        spark.sparkContext.defaultParallelism // num_blocks,
    )
    scorer = partial(_iter_score_offsets, width, scale)

    def scan_corpus(
        ranges: DataFrame, func: Callable[[pa.Table, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        left = _partition_and_replicate(
            ranges, "block", num_blocks, "tile", num_tiles
        ).groupBy("block", "tile")
        right = _partition_and_replicate(
            corpus_df, "tile", num_tiles, "block", num_blocks
        ).groupBy("block", "tile")
        return left.cogroup(right).applyInArrow(
            lambda block, tile: func(block, tile), schema
        )

    # Invariant: each query's k-th score lies in [low, low + 2 ** bits) and is the ``needed``-th highest in that range.
    score_bound = int(min(query_stats.norm * corpus_stats.norm * 1.001 + 1, MAX_SCORE))
    bits = (2 * score_bound).bit_length()
    ranges = query_df.withColumns(
        {"low": F.lit(-score_bound).cast("long"), "needed": F.lit(k).cast("long")}
    )
    while bits:
        bin_bits = max(bits - _BIN_BITS, 0)
        counts = scan_corpus(
            ranges,
            partial(_compute_histograms, scorer, bits, bin_bits),
            "query BIGINT, bin BIGINT, count BIGINT",
        )
        ranges, bits = (
            materialize(_narrow_score_ranges(ranges, counts, bin_bits)),
            bin_bits,
        )

    candidates = scan_corpus(
        ranges,
        partial(_select_candidates, scorer),
        "query BIGINT, query_id BIGINT, vec_id BIGINT, score BIGINT",
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, scale: float
) -> DataFrame:
    vectors = df.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    return vectors.filter(F.col("id").isNotNull() & all_finite("vector", scale))


def _compute_vector_stats(vectors: DataFrame, scale: float) -> Row:
    """Return the row count (``rows``), maximum dimension (``width``) and an upper bound on the quantized ``norm``."""
    squared_norm = F.aggregate(
        "vector",
        F.lit(1.0),
        lambda acc, x: acc + F.pow(F.abs(x.cast("double") * scale) + 1, 2),
    )
    stats = vectors.agg(
        F.count("*"), F.max(F.size("vector")), F.sqrt(F.max(squared_norm))
    )
    return stats.toDF("rows", "width", "norm").first()


def _partition_and_replicate(
    df: DataFrame,
    partition_column: str,
    num_partitions: int,
    replica_column: str,
    num_replicas: int,
) -> DataFrame:
    """Hash-partition the vectors and replicate each one for every partition of the other side.

    Duplicate rows are salted with the input partition id, which, unlike a random salt, is stable across task retries.
    """
    partition_id = F.pmod(
        F.xxhash64("id", "vector", F.spark_partition_id()), F.lit(num_partitions)
    ).cast("int")
    return df.withColumn(partition_column, partition_id).withColumn(
        replica_column, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )


def _narrow_score_ranges(
    ranges: DataFrame, counts: DataFrame, bin_bits: int
) -> DataFrame:
    """Narrow each query's range to the lowest bin with fewer than ``needed`` scores above it."""
    count_above = F.sum("count").over(
        Window.partitionBy("query").orderBy(F.desc("bin"))
    ) - F.col("count")
    threshold_bins = (
        counts.groupBy("query", "bin")
        .agg(F.sum("count").alias("count"))
        .withColumn("above", count_above)
        .join(ranges.select("query", "needed"), "query")
        .filter("above < needed")
        .groupBy("query")
        .agg(F.min("bin").alias("bin"), F.max("above").alias("above"))
    )
    return ranges.join(threshold_bins, "query").selectExpr(
        "query",
        "id",
        "vector",
        f"low + shiftleft(bin, {bin_bits}) AS low",
        "needed - above AS needed",
    )


def _iter_score_offsets(
    width: int, scale: float, block: pa.Table, tile: pa.Table
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield each batch of queries with its matrix of ``score - low`` offsets. Self-matches are set to -1."""
    if not len(tile):
        return
    corpus = np.floor(to_matrix(tile["vector"], width) * scale)
    corpus_ids = tile["id"].to_numpy()
    max_abs = np.abs(corpus).max(axis=1)
    batch_size = max(_MAX_BATCH_SCORES // max(len(tile), 1 << _BIN_BITS), 1)
    for start in range(0, len(block), batch_size):
        batch = block.slice(start, batch_size)
        offsets = _compute_inner_products(
            np.floor(to_matrix(batch["vector"], width) * scale), corpus, max_abs
        )
        offsets -= batch["low"].to_numpy()[:, None]
        offsets[batch["id"].to_numpy()[:, None] == corpus_ids] = -1
        yield batch, offsets


def _compute_inner_products(
    queries: np.ndarray, corpus: np.ndarray, max_abs: np.ndarray
) -> np.ndarray:
    """Compute inner products in float64, falling back to Python integers for pairs that could lose precision."""
    with np.errstate(all="ignore"):
        scores = (queries @ corpus.T).astype(np.int64)
        safe_max_abs = _EXACT_DOUBLE_LIMIT / np.abs(queries).sum(axis=1)
    for query_idx in np.flatnonzero(safe_max_abs < max_abs.max()):
        for row_idx in np.flatnonzero(safe_max_abs[query_idx] < max_abs):
            exact_score = sum(
                int(a) * int(b) for a, b in zip(queries[query_idx], corpus[row_idx])
            )
            scores[query_idx, row_idx] = max(-MAX_SCORE, min(exact_score, MAX_SCORE))
    return scores


def _compute_histograms(
    scorer: Callable, bits: int, bin_bits: int, block: pa.Table, tile: pa.Table
) -> pa.Table:
    """Compute one tile's histograms. Bins with ``needed`` or more scores above them cannot qualify and are pruned."""
    num_bins, chunks = 1 << (bits - bin_bits), []
    for batch, offsets in scorer(block, tile):
        flat_bins = (
            np.clip(offsets >> bin_bits, -1, num_bins)
            + (np.arange(len(batch)) * (num_bins + 2) + 1)[:, None]
        )
        counts = np.bincount(
            flat_bins.ravel(), minlength=len(batch) * (num_bins + 2)
        ).reshape(len(batch), -1)[:, 1:-1]
        count_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        query_idx, bin_idx = np.nonzero(
            (counts > 0) & (count_above < batch["needed"].to_numpy()[:, None])
        )
        chunks.append(
            (batch["query"].to_numpy()[query_idx], bin_idx, counts[query_idx, bin_idx])
        )
    return _build_arrow_table(chunks, "query", "bin", "count")


def _select_candidates(scorer: Callable, block: pa.Table, tile: pa.Table) -> pa.Table:
    """Select a tile's rows above the k-th score, plus up to ``needed`` rows tied with it, lowest ids first."""
    tile, chunks = tile.sort_by("id"), []
    for batch, offsets in scorer(block, tile):
        is_tied = offsets == 0
        query_idx, row_idx = np.nonzero(
            (offsets > 0)
            | is_tied & (is_tied.cumsum(axis=1) <= batch["needed"].to_numpy()[:, None])
        )
        query_key, query_id, low = (
            batch[name].to_numpy()[query_idx] for name in ("query", "id", "low")
        )
        chunks.append(
            (
                query_key,
                query_id,
                tile["id"].to_numpy()[row_idx],
                offsets[query_idx, row_idx] + low,
            )
        )
    return _build_arrow_table(chunks, "query", "query_id", "vec_id", "score")


def _build_arrow_table(chunks: list[tuple[np.ndarray, ...]], *names: str) -> pa.Table:
    columns = np.concatenate([np.empty((len(names), 0), np.int64), *chunks], axis=1)
    return pa.table(dict(zip(names, columns)))
