import math
from collections import Counter

import numpy as np
import pytest

from coverlake.llm import embedding_dedup, queries
from coverlake.llm.embedding_dedup import (
    ProjectionSettings,
    find_near_duplicate_vectors,
)
from tests.llm.samples import reference_connected_components, with_conflicting_columns
from tests.support import row_multiset, make_df

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def brute_force_dedup(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    component_ids = reference_connected_components(ids, ids[np.argwhere(adjacency)])
    return Counter(
        (vec_id, degree, component_ids[vec_id], vec_id == component_ids[vec_id])
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    )


def make_similar_vector(vector, cosine, rng):
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return (
        cosine * unit
        + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(orthogonal)
    ) * rng.uniform(0.1, 10)


def test_sample_matches_brute_force(spark, sample_folder):
    rows = queries.read_table(spark, sample_folder, "embeddings").collect()
    assert row_multiset(
        queries.find_near_duplicate_embeddings(spark, sample_folder)
    ) == brute_force_dedup(rows)


@pytest.mark.parametrize(("tile_rows", "divided"), [(100, False), (12, True)])
def test_borderline_chains_and_dense_cluster_match_brute_force(
    tile_rows, divided, many_tasks
):
    rng = np.random.default_rng(2)
    settings = ProjectionSettings(tile_rows=tile_rows)
    vectors = [rng.standard_normal(32)]
    for step in range(480):
        vectors.append(
            make_similar_vector(
                vectors[-1], (0.9301, 0.9301, 0.9299, 0.0)[step % 4], rng
            )
        )
    vectors += [make_similar_vector(vectors[0], 0.97, rng) for _ in range(40)] + [
        vectors[1]
    ] * 200
    vectors += [make_similar_vector(vectors[0], 0.999, rng) for _ in range(60)]
    rows = [
        (vec_id, vector.tolist(), int(vec_id % 9 == 0))
        for vec_id, vector in enumerate(vectors)
    ]
    assert (settings.divisions(515) != (1, 0)) == divided
    assert row_multiset(
        find_near_duplicate_vectors(make_df(SCHEMA, rows), settings)
    ) == brute_force_dedup(rows)


def test_dense_cluster_skips_cross_tile_comparisons(monkeypatch):
    rng = np.random.default_rng(3)
    tile_dfs = []
    original_tiles = embedding_dedup._tiles
    monkeypatch.setattr(
        embedding_dedup,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[0],
    )
    vectors = [
        make_similar_vector(np.ones(32), 0.999 if vec_id > 9 else 0.93, rng)
        for vec_id in range(600)
    ]
    rows = [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)]
    assert row_multiset(
        find_near_duplicate_vectors(
            make_df(SCHEMA, rows), ProjectionSettings(tile_rows=50)
        )
    ) == brute_force_dedup(rows)
    assert tile_dfs[0].count() < 2 * len(rows)


def test_cost_scales_subquadratically():
    divisions, sign_bits = ProjectionSettings().divisions(10**9)
    assert divisions < 200 and 10**9 / 2**sign_bits <= ProjectionSettings().tile_rows


def test_handles_edge_cases_and_conflicting_columns():
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 2),
        (23, [1.0, 1.0, 0.0], 1),
    ]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (30, [1.0, 1.0], 1),
        (30, [1.0, 1.0], 1),
        (31, [1e300, 1e300], 1),
        (None, [1e-300, 1e-300], 1),
    ]
    expected_duplicates = [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
        (None, 3, 30, False),
    ]
    assert row_multiset(
        find_near_duplicate_vectors(with_conflicting_columns(make_df(SCHEMA, rows)))
    ) == Counter(expected_singletons + expected_duplicates)


def test_handles_no_label_column_and_empty_input():
    df = make_df(SCHEMA, [(1, [1.0, 0.0], 1), (2, [1.0, 0.1], None)])
    assert row_multiset(
        find_near_duplicate_vectors(df, label_column=None), "component_id"
    ) == {1: 2}
    assert find_near_duplicate_vectors(make_df(SCHEMA, [])).isEmpty()
