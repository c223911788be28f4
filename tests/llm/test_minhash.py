import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from coverlake.llm import minhash, queries
from coverlake.llm.minhash import (
    MinHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from coverlake.llm.shingles import OnePermutationHasher
from tests.llm.samples import (
    assert_columns_preserved,
    make_documents_df,
    reference_connected_components,
    with_conflicting_columns,
    words,
)
from tests.support import row_multiset


def brute_force_dedup(texts):
    shingles = {}
    for doc_id, text in texts.items():
        tokens = (text or "").encode().lower().split()
        shingles[doc_id] = {
            hash(tuple(tokens[start : start + 5]))
            for start in range(max(len(tokens) - 4, bool(tokens)))
        }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap and 7 * overlap >= 3 * (len(shingles[a]) + len(shingles[b]))
    ]
    return Counter(
        (doc_id, len(shingles[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in reference_connected_components(
            shingles, edges
        ).items()
    )


def apply_random_edits(tokens, n_edits, seed):
    rng, edited = random.Random(seed), list(tokens)
    for index in rng.sample(range(len(edited)), n_edits):
        edited[index] = f"edit{rng.randrange(3)}"
    return edited


def test_sample_matches_brute_force(spark, sample_folder):
    texts = dict(
        queries.read_table(spark, sample_folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert row_multiset(
        queries.find_near_duplicate_documents(spark, sample_folder)
    ) == brute_force_dedup(texts)


def test_chains_dense_clusters_and_borderline_pairs_match_brute_force(many_tasks):
    chain = [words(120, 1)]
    for seed in range(25):
        chain.append(apply_random_edits(chain[-1], 3, seed))
    cluster = [
        apply_random_edits(words(90, 2), 1 + seed % 4, seed) for seed in range(150)
    ]
    templated = [
        words(100, 3) + words(10 + seed % 30, 100 + seed) for seed in range(80)
    ]
    borderline = [
        words(84, 200 + seed)[:length]
        for seed in range(20)
        for length in (84, 64 - seed % 2)
    ]
    texts = dict(enumerate(map(" ".join, chain + cluster + templated + borderline)))
    assert row_multiset(
        find_near_duplicate_groups(
            make_documents_df(texts.items()), MinHash(tile_shingles=8000)
        )
    ) == brute_force_dedup(texts)


def test_pending_centres_decrease_between_rounds_in_sparse_cluster(monkeypatch):
    pending_counts = []
    original_seats = minhash._seats
    monkeypatch.setattr(
        minhash,
        "_seats",
        lambda *args: pending_counts.append(args[0].count()) or original_seats(*args),
    )
    texts = {
        seed: " ".join(apply_random_edits(words(120, 7), 3, seed))
        for seed in range(500)
    }
    assert row_multiset(
        find_near_duplicate_groups(
            make_documents_df(texts.items()), MinHash(tile_shingles=6000)
        )
    ) == brute_force_dedup(texts)
    assert 0 < pending_counts[1] < pending_counts[0]


def test_finds_duplicate_pairs_dissimilar_to_bucket_centre():
    prefix = words(100, 4)
    suffixes = [
        words(45, 300 + seed) + [ending]
        for seed in range(12)
        for ending in ("one", "two")
    ]
    texts = dict(enumerate(" ".join(prefix + suffix) for suffix in [[], *suffixes]))
    # With one band of one row, most pairs collide only in the bucket whose centre is the prefix-only document.
    assert row_multiset(
        find_near_duplicate_groups(
            make_documents_df(texts.items()), MinHash(bands=1, rows=1)
        )
    ) == brute_force_dedup(texts)


def test_shared_prefix_needs_no_extra_comparison_rounds(monkeypatch):
    monkeypatch.delattr(minhash, "_further_stars")
    texts = [" ".join(words(100, 5) + words(60, 400 + seed)) for seed in range(200)]
    assert row_multiset(
        find_near_duplicate_groups(make_documents_df(texts)), "kept"
    ) == {True: 200}


@pytest.mark.parametrize("union", [8, 60, 2000])
def test_densified_signatures_estimate_jaccard_similarity(union):
    rng = np.random.default_rng(union)
    hasher = OnePermutationHasher(32, 4)
    estimates = []
    for _ in range(200):
        shingles = rng.integers(0, 2**64, union, np.uint64)
        a = np.sort(shingles[: union * 3 // 4])
        b = np.sort(shingles[union // 4 :])
        estimates.append(np.mean(hasher.signature(a) == hasher.signature(b)))
    assert (
        np.mean(estimates) == pytest.approx(0.5, abs=0.015) and np.std(estimates) < 0.07
    )


def test_handles_edge_cases_and_conflicting_columns():
    long_doc = words(200_000, 6)
    docs = [
        (0, None),
        (1, ""),
        (2, " \n"),
        (3, "Two\tWords"),
        *[(4, "two words ")] * 2,
        (None, "TWO WORDS"),
    ]
    docs += [
        (5, "Élan"),
        (6, "élan"),
        (6, "élan"),
        (7, " ".join(long_doc)),
        (8, " ".join(["new"] * 9000 + long_doc[9000:])),
    ]
    docs = with_conflicting_columns(make_documents_df(docs))
    groups = find_near_duplicate_groups(docs).collect()
    assert len(groups) == 12
    assert {row.doc_id: row.component_id for row in groups if not row.kept} == {
        4: 3,
        None: 3,
        8: 7,
    }
    assert {row.doc_id: row.n_shingles for row in groups if row.doc_id in range(4)} == {
        0: 0,
        1: 0,
        2: 0,
        3: 1,
    }
    deduplicated_df = drop_near_duplicates(docs)
    assert row_multiset(deduplicated_df, "doc_id") == Counter([0, 1, 2, 3, 5, 6, 7])
    assert_columns_preserved(deduplicated_df)


def test_handles_empty_input():
    assert find_near_duplicate_groups(make_documents_df([])).isEmpty()
