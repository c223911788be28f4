import hashlib
import math
import random
from collections import Counter
from datetime import datetime
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from coverlake.operators import (
    constraints,
    joins,
    ordering,
    profiling,
    rows,
    splitting,
    statistics,
)
from coverlake.operators.components import connected_components
from coverlake.schemas import ForeignKey, Table
from tests.support import row_multiset, make_df

pytestmark = pytest.mark.usefixtures("many_tasks")


def test_first_per_key_orders_by_code_point_with_nulls_last():
    df = make_df(
        "k INT, a STRING, b INT",
        [(1, None, 0), (1, "𠮷", 0), (1, "Ｚ", None), (1, "Ｚ", 5), (None, None, 2)],
    )
    assert row_multiset(rows.first_per_key(df, ["k"])) == {
        (1, "Ｚ", 5): 1,
        (None, None, 2): 1,
    }


def test_flag_first_marks_only_first_eligible_row_per_key():
    rng = random.Random(1)
    keys = [None, *range(40), *[7] * 20]
    data = [
        (rng.choice(keys), rng.choice([None, 1, 2]), rng.choice([None, "x"]))
        for _ in range(300)
    ]
    df = make_df("k INT, a INT, b STRING", data).repartition(5)
    is_eligible = F.col("a") > 1
    flagged_df = rows.flag_first(df, ["k"], ["b"], is_eligible, "first")
    assert row_multiset(flagged_df.drop("first")) == Counter(data)
    assert row_multiset(flagged_df.filter("first").drop("first")) == row_multiset(
        rows.first_per_key(df.filter(is_eligible), ["k"], ["b"])
    )


def test_flag_first_spreads_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(0, 2000, numPartitions=40).selectExpr(
        "id DIV 5000 AS k", "'same' AS v"
    )
    flagged_df = rows.flag_first(
        duplicates_df, ["k"], ["v"], F.lit(True), "first"
    ).withColumn("task", F.spark_partition_id())
    assert row_multiset(flagged_df, "first") == {True: 1, False: 1999}
    assert max(row_multiset(flagged_df, "first", "task").values()) < 600


def test_null_unique_keys_never_conflict():
    incoming_df = make_df(
        "k INT, v STRING", [(1, "b"), (1, "a"), (2, "c"), (None, "d"), (None, "d")]
    )
    existing_df = make_df("k INT, v STRING", [(2, "old"), (None, "old")])
    assert row_multiset(rows.drop_key_conflicts(incoming_df, existing_df, ["k"])) == {
        (1, "a"): 1,
        (None, "d"): 2,
    }
    assert row_multiset(rows.filter_new_rows(incoming_df, existing_df, ["k"]), "k") == {
        1: 2
    }


def test_upsert_updates_only_specified_columns():
    schema = "k INT, path STRING, hash STRING"
    existing_df = make_df(
        schema, [(1, "old", "h1"), (2, "kept", "h2"), (4, None, "h4")]
    )
    incoming_df = make_df(schema, [(1, "new", None), (3, "new", "h3"), (4, "new", "x")])
    merged_df = rows.upsert_rows(existing_df, incoming_df, ["k"], ["hash"])
    assert set(row_multiset(merged_df)) == {
        (1, "old", None),
        (2, "kept", "h2"),
        (3, "new", "h3"),
        (4, None, "x"),
    }


def test_lookup_join_never_matches_nulls_and_rejects_mismatched_key_types():
    fact_df = make_df("k INT", [(1,), (2,), (None,)])
    dimension_df = make_df("k INT, v STRING", [(1, "one"), (None, "none")])
    assert set(row_multiset(joins.lookup_join(fact_df, dimension_df, "k", "left"))) == {
        (1, "one"),
        (2, None),
        (None, None),
    }
    with pytest.raises(TypeError):
        joins.lookup_join(fact_df, make_df("k BIGINT", [(1,)]), "k")


def test_min_of_empty_source_yields_null_scalar_and_no_joined_rows():
    fact_df = make_df("k INT", [(1,)])
    plans_df = make_df("plan INT", [(9,), (4,)])
    assert row_multiset(joins.with_min_value(fact_df, plans_df, "plan")) == {(1, 4): 1}
    assert row_multiset(fact_df.select(joins.lowest(plans_df.limit(0), "plan"))) == {
        None: 1
    }
    assert joins.with_min_value(fact_df, plans_df.limit(0), "plan").isEmpty()


@pytest.mark.parametrize("size", [0, 3, 500])
def test_row_numbers_are_consecutive_and_ordered(size):
    values = random.Random(2).sample(range(10_000), size)
    df = make_df("v INT", [(value,) for value in values])
    numbered_df = ordering.number_rows(df, ["v"], "n", after=10)
    assert dict(numbered_df.collect()) == {
        value: n for n, value in enumerate(sorted(values), start=11)
    }
    assert row_multiset(
        ordering.number_rows(df.repartition(20), None, "n"), "n"
    ) == Counter(range(1, size + 1))


def test_running_total():
    counts = [n % 7 for n in range(300)]
    totals_df = ordering.with_running_total(
        make_df("v INT, c BIGINT", list(enumerate(counts))[::-1]), ["v"], "c", "total"
    )
    assert [row.total for row in sorted(totals_df.collect())] == list(
        accumulate(counts)
    )


def test_previous_value_carries_across_partitions_of_hot_key():
    rng = random.Random(4)
    data = [("hot", t, f"v{t}" if t in (40, 41, 700) else None) for t in range(900)]
    data += [
        (f"{rng.choice('az')}{rng.randrange(9)}", t, rng.choice([None, f"w{t}"]))
        for t in range(200)
    ]
    expected, last_non_null = {}, {}
    for key, time, value in sorted(data, key=lambda row: row[:2]):
        expected[key, time] = last_non_null.get(key)
        last_non_null[key] = value or last_non_null.get(key)
    result_df = ordering.with_previous_value(
        make_df("k STRING, t INT, v STRING", data), "k", ["t"], "v", "before"
    )
    assert {(row.k, row.t): row.before for row in result_df.collect()} == expected


def test_connected_components_handles_chain_star_and_small_components():
    nodes = [f"n{n}" for n in random.Random(5).sample(range(10_000), 700)]
    chain = nodes[:400]
    star = nodes[400:690]
    ring = nodes[690:697]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star[1:]),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    edges += [
        (nodes[697], nodes[698]),
        (nodes[698], nodes[697]),
        (nodes[699], nodes[699]),
    ]
    random.Random(6).shuffle(edges)
    labelled_df = connected_components(
        make_df("a STRING, b STRING", edges), edges_per_task=64
    )
    components = (
        labelled_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(row[1] for row in components) == sorted(
        map(sorted, [chain, star, ring, nodes[697:699], nodes[699:]])
    )
    assert connected_components(make_df("a STRING, b STRING", [])).isEmpty()


@pytest.mark.parametrize("size", [0, 1, 5, 90_001])
def test_holdout_selects_first_quarter_of_keys_in_hash_order(spark, size):
    keys_df = spark.range(2 * size).selectExpr(f"STRING(id % {size or 1}) AS k")
    sorted_keys = sorted(
        map(str, range(size)),
        key=lambda key: hashlib.md5(f"42:{key}".encode()).hexdigest(),
    )
    holdout_df = keys_df.filter(splitting.holdout_condition(keys_df, "k", 0.25, 42))
    assert row_multiset(holdout_df) == dict.fromkeys(
        sorted_keys[: math.ceil(size / 4)], 2
    )


def test_duplicate_rows_are_split_across_folds():
    folds_df = splitting.assign_contiguous_folds(
        make_df("v INT", [(1,), *[(2,)] * 9, (3,)]), 3
    )
    assert set(row_multiset(folds_df)) == {
        (1, 1, 1),
        (2, 1, 3),
        (2, 2, 4),
        (2, 3, 2),
        (3, 3, 1),
    }


@pytest.mark.parametrize("size", [1, 2, 1001])
def test_summary_statistics_and_histogram_match_numpy(size):
    values = np.random.default_rng(size).normal(10, 3, size).round(1)
    df = make_df("v DOUBLE", [(None,), *((value,) for value in values.tolist())])
    stddev = values.std(ddof=1) if size > 1 else None
    expected = (
        size,
        values.mean(),
        stddev,
        *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
    )
    assert tuple(statistics.describe(df, "v").first()) == pytest.approx(expected)
    counts, edges = np.histogram(values, 45)
    assert sorted(statistics.compute_histogram(df, "v", 45).collect()) == list(
        zip(range(45), edges, edges[1:], counts)
    )


def test_correlations_use_pairwise_complete_rows():
    data = [
        (1.0, 0.1, 2.0, None),
        (2.0, 0.1, 1.0, None),
        (4.0, 0.1, 7.0, None),
        (None, 0.1, 9.0, None),
    ]
    df = make_df("a DOUBLE, flat DOUBLE, b DOUBLE, none DOUBLE", data)
    correlations_df = statistics.compute_correlations(df, ["a", "flat"], ["b", "none"])
    assert {row[:2]: row[2:] for row in correlations_df.collect()} == {
        ("a", "b"): (3, pytest.approx(np.corrcoef([1, 2, 4], [2, 1, 7])[0, 1])),
        ("flat", "b"): (4, None),
        ("a", "none"): (0, None),
        ("flat", "none"): (0, None),
    }


def test_constraint_checks_detect_injected_violations():
    child_table = Table(
        "child",
        "id BIGINT NOT NULL, a VARCHAR(2), b STRING",
        identity="id",
        key=["a", "b"],
        foreign_keys=[ForeignKey("parent", ["a", "b"], named=["x", "y"])],
        labels={"b": ["z", "y|z"]},
    )
    data = [
        (1, "x|y", "z"),
        (1, "x|y", "z"),
        (2, "x|y", "z"),
        (3, "x", "y|z"),
        (None, None, "?"),
        (None, None, "?"),
    ]
    dfs = {
        "child": make_df(child_table.schema, data),
        "parent": make_df("x STRING, y STRING", [("x", "y|z")] * 2),
    }
    assert row_multiset(constraints.find_duplicate_keys([child_table], dfs)) == {
        ("child", "x|y|z", 3, 2): 1
    }
    assert row_multiset(constraints.count_rows_and_duplicates([child_table], dfs)) == {
        ("child", 6, 2): 1
    }
    assert row_multiset(constraints.find_orphan_keys([child_table], dfs)) == {
        ("child", "a", "x|y|z", 3): 1
    }
    violations = row_multiset(
        constraints.count_domain_violations([child_table], dfs),
        "column_name",
        "rule_name",
        "violations",
    )
    assert set(violations) == {
        ("id", "required", 2),
        ("a", "length", 3),
        ("b", "label", 2),
    }


def test_profile_distinct_counts_include_empty_string_and_nan():
    data = [
        ("", math.nan, None, 10),
        ("", math.nan, None, 9),
        (None, 0.0, None, 9),
        (None, -0.0, None, 9),
    ]
    dfs = {"t": make_df("text STRING, number DOUBLE, nothing INT, whole INT", data)}
    expected_counts = {"text": 1, "number": 2, "nothing": 0, "whole": 2}
    exact_stats = {
        row.column_name: row for row in profiling.exact_profile(dfs).collect()
    }
    assert {
        name: row.distinct_count for name, row in exact_stats.items()
    } == expected_counts
    assert (
        exact_stats["whole"].min_value,
        exact_stats["whole"].max_value,
        exact_stats["nothing"].min_value,
    ) == ("9", "10", None)
    assert (
        dict(
            profiling.approximate_profile(dfs)
            .select("column_name", "approx_distinct")
            .collect()
        )
        == expected_counts
    )


def test_timestamp_ntz_profile_ignores_session_time_zone(configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30, 0, 999_999)
    profile_df = profiling.exact_profile(
        {"t": make_df("at TIMESTAMP_NTZ", [(dst_gap_timestamp,)])}
    )
    assert profile_df.first().max_value == "2025-03-09 02:30:00"
