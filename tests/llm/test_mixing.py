from collections import Counter, defaultdict
from itertools import cycle

import pytest

from coverlake.llm import queries
from coverlake.llm.mixing import cycle_weights, mix_sources, plan_mix
from tests.llm.samples import assert_columns_preserved, with_conflicting_columns
from tests.support import row_multiset, make_df

SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def targets_by_bisection(sizes, weights):
    low, high = 0.0, float(sum(sizes.values()))
    for _ in range(100):
        scale = (low + high) / 2
        targets = {
            source: min(3 * size, weights[source] * scale)
            for source, size in sizes.items()
        }
        low, high = (
            (scale, high)
            if sum(targets.values()) < sum(sizes.values())
            else (low, scale)
        )
    return targets


def assert_valid_mixture(rows, weights):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in targets_by_bisection(sizes, weights).items():
        source_rows = by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert max(row.copies for row in source_rows) <= min(
            3, min(row.copies for row in source_rows) + 1
        )


def test_sample_produces_valid_mixture(spark, sample_folder):
    rows = queries.compute_source_mix(spark, sample_folder).collect()
    texts = dict(
        queries.read_table(spark, sample_folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(text.encode().split()) for doc_id, text in texts.items()
    }
    assert all(row.taken == row.size * row.copies for row in rows)
    assert_valid_mixture(
        rows,
        dict(zip(sorted({row.source for row in rows}), cycle(queries.SOURCE_WEIGHTS))),
    )


def test_redistribution_caps_second_source_and_mix_is_reproducible(many_tasks):
    counts = {"tiny": 3, "small": 70, "large": 500, None: 90}
    weights = {"tiny": 5, "small": 2, "large": 1, None: 1}
    sources = [source for source, count in counts.items() for _ in range(count)]
    df = make_df(
        SCHEMA,
        [
            (doc_id, "word " * (1 + doc_id % 17), source)
            for doc_id, source in enumerate(sources)
        ],
    )
    plan = plan_mix(df, weights)
    assert_valid_mixture(plan.collect(), weights)
    assert row_multiset(plan.filter("source IN ('tiny', 'small')"), "copies") == {3: 73}
    copies = Counter(dict(plan.select("doc_id", "copies").collect()))
    assert row_multiset(mix_sources(df.repartition(5), weights), "doc_id") == copies
    assert row_multiset(mix_sources(df, weights, seed=1), "doc_id") != copies


def test_handles_edge_cases_and_conflicting_columns():
    docs = [
        (0, None, "Z"),
        (1, "", "Z"),
        (2, "a\xa0b\vc", "a"),
        (3, "w " * 300_000, "é"),
        (4, "x", ""),
    ]
    docs = with_conflicting_columns(
        make_df(SCHEMA, [*docs, (None, "one two", None), (None, "one two", None)])
    )
    weights = cycle_weights(docs, (5, 2, 1))
    assert dict(weights.collect()) == {"": 5, "Z": 2, "a": 1, "é": 5, None: 2}
    plan = plan_mix(docs, weights)
    expected = [
        (0, 0, 0),
        (1, 0, 0),
        (2, 2, 3),
        (3, 300_000, 1),
        (4, 1, 3),
        (None, 2, 3),
        (None, 2, 3),
    ]
    assert row_multiset(plan, "doc_id", "size", "copies") == Counter(expected)
    assert_columns_preserved(plan, "size", "target", "copies")
    single_source_df = mix_sources(docs, {"a": 1})
    assert single_source_df.columns == docs.columns and row_multiset(
        single_source_df, "doc_id", "size"
    ) == {(2, "mine"): 3}


def test_handles_empty_input():
    empty_df = make_df(SCHEMA, [])
    assert plan_mix(empty_df, cycle_weights(empty_df, (5, 2, 1))).isEmpty()
