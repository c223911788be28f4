import math

import numpy as np

from coverlake.llm import queries, sql
from coverlake.llm.top_k import MAX_SCORE, _partition_and_replicate, top_k
from tests.llm.samples import fetch_sql_rows, with_conflicting_columns
from tests.support import make_df

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def brute_force_top_k(query_rows, corpus_rows, k):
    neighbours = []
    for query_id, query in query_rows:
        scores = (
            (
                sum(
                    math.floor(256 * a) * math.floor(256 * b)
                    for a, b in zip(query, vector)
                ),
                vec_id,
            )
            for vec_id, vector in corpus_rows
        )
        ranked = sorted(
            (-max(-MAX_SCORE, min(score, MAX_SCORE)), vec_id)
            for score, vec_id in scores
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(neighbours)


def search(query_rows, corpus_rows, k, **options):
    result = top_k(
        *(
            with_conflicting_columns(make_df(SCHEMA, rows))
            for rows in (query_rows, corpus_rows)
        ),
        k,
        **options
    )
    return sorted(map(tuple, result.collect()))


def test_sample_matches_sql(spark, sample_folder):
    result = queries.find_nearest_neighbours(spark, sample_folder)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted(map(tuple, result.collect())) == fetch_sql_rows(
        sample_folder, sql.NEAREST_NEIGHBOURS
    )


def test_breaks_ties_consistently_across_blocks_and_tiles(many_tasks):
    vectors = np.random.default_rng(1).integers(-2, 3, (240, 3)) / 4
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    assert search(rows[::4], rows, 7, block_values=100) == brute_force_top_k(
        rows[::4], rows, 7
    )


def test_handles_edge_cases_and_fewer_than_k_candidates():
    valid_rows = [
        (1, [0.5, -0.25]),
        (2, [-1.0]),
        (3, []),
        (4, [0.0, 0.0]),
        (5, [3e11, 1 / 256]),
        (6, [1e300, -1e300]),
    ]
    invalid_rows = [
        (7, None),
        (8, [1.0, None]),
        (9, [math.nan, 1.0]),
        (10, [math.inf, 1.0]),
        (None, [1.0, 1.0]),
    ]
    rows = [*valid_rows, valid_rows[0], *invalid_rows]
    assert search(rows, rows, 10) == brute_force_top_k(
        valid_rows, [*valid_rows, valid_rows[0]], 10
    )


def test_returns_empty_without_queries_or_candidates():
    single_row = [(1, [1.0])]
    assert (
        search([], single_row, 3)
        == search(single_row, [], 3)
        == search(single_row, single_row, 3)
        == []
    )


def test_duplicate_rows_do_not_skew_tiles(spark):
    duplicates_df = spark.range(3200, numPartitions=32).selectExpr(
        "7L AS id", "array(1.0D, 0.5D) AS vector"
    )
    tiles = (
        _partition_and_replicate(duplicates_df, "tile", 8, "block", 1)
        .groupBy("tile")
        .count()
        .collect()
    )
    assert max(tile["count"] for tile in tiles) < 3200 / 3
    query_df = spark.range(1).selectExpr("id", "array(1.0D, 0.0D) AS vector")
    result = top_k(query_df, duplicates_df, 3, id_column="id", vector_column="vector")
    assert sorted(result.collect()) == [(0, rank, 7, 256 * 256) for rank in (1, 2, 3)]
