"""Tests for physical plan properties that affect scalability but are not visible in results on small datasets."""

import re
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from coverlake.operators.joins import lookup_join
from coverlake.plans.indicators import queries as indicators
from coverlake.plans.lake import queries as lake
from coverlake.plans.quality import queries as quality
from coverlake.plans.quoting import queries as quoting
from coverlake.plans.quoting import rating
from coverlake.plans.reports import claims
from coverlake.plans.reports import queries as reports
from coverlake.plans.study import queries as study
from coverlake.plans.warehouse import rules
from coverlake.plans.warehouse.books import StoredBook
from coverlake.schemas.inputs import APPLICATIONS
from coverlake.schemas.warehouse import CLAIM, ISSUED_APPLICATION
from tests.examples import make_application, make_claim
from tests.support import row_multiset, get_final_plan, get_initial_plan, make_table_df


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def corrupt_files(file_uris):
    """Overwrite files with invalid Parquet data so that any job reading them fails."""
    assert file_uris
    for uri in file_uris:
        Path(urlparse(uri).path).write_bytes(b"not parquet")


@pytest.fixture(autouse=True)
def whole_plan_text(configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})


@pytest.mark.parametrize(
    "run",
    [
        indicators.indicator_trends,
        indicators.aqi_indicator,
        lake.asset_json_search,
        lake.catalog_lookup,
        lake.detect_changes,
        quality.check_foreign_keys,
        quality.claim_reconciliation,
        quality.returning_applicants,
        quality.table_stats,
        quoting.quote_funnel,
        reports.active_book,
        reports.condition_claim_burden,
        reports.county_exposure,
        reports.latest_member_claims,
        reports.member_vs_public_prevalence,
        reports.provider_claim_totals,
        study.describe_target,
        study.predictor_correlations,
    ],
)
def test_physical_plan_avoids_non_scalable_operators(
    spark, sample_folder, many_tasks, run
):
    plan = get_initial_plan(run(spark, sample_folder))
    assert not re.search(
        "CartesianProduct|Broadcast|BatchEvalPython|collect_list|collect_set", plan
    )
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_folder):
    plan = get_initial_plan(indicators.svi_indicator(spark, sample_folder))
    assert {"county_fips", "total_pop", "rpl_themes"} in get_scanned_columns(plan)
    assert re.search(r"PushedFilters: \[[^]]*Not\(EqualTo\(rpl_themes", plan)
    for run in (
        lake.asset_json_search,
        lake.catalog_lookup,
        quality.check_foreign_keys,
    ):
        assert "file_bytes" not in set.union(
            *get_scanned_columns(get_initial_plan(run(spark, sample_folder)))
        )


def test_skew_join_optimization_applies_between_aggregations_on_join_key(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    fact_df = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "IF(id % 10 = 0, id, 0) AS k", "id AS v"
    )
    dimension_df = (
        spark.range(80_000).groupBy(F.expr("id DIV 2 AS k")).agg(F.min("id").alias("w"))
    )
    assert "skew=true" in get_final_plan(
        lookup_join(fact_df, dimension_df, "k").groupBy("k").agg(F.sum("v"), F.sum("w"))
    )


def test_claim_deduplication_spreads_hot_key_across_partitions(spark, many_tasks):
    claim_columns = {
        name: F.lit(value)
        for name, value in make_claim(
            "c1", source_provider_id="d1", allowed_amount=80
        ).items()
    }
    duplicates_df = spark.range(0, 4000, numPartitions=40).withColumns(
        {**claim_columns, "claim_number": F.lit("c1")}
    )
    existing_df = duplicates_df.filter("id = 7").withColumnRenamed("id", "claim_id")
    flagged_df = rules.flag_duplicate_claims(
        duplicates_df.drop("id").withColumn("reason", F.lit(None).cast("string"))
    )
    result_rows = (
        rules.flag_duplicates_against_stored(flagged_df, existing_df)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert Counter((row.reason, row.claim_id) for row in result_rows) == {
        (None, 7): 1,
        ("DUPLICATE", None): 3999,
    }
    assert max(Counter(row.task for row in result_rows).values()) < 2000


def test_latest_member_claims_applies_window_group_limit_before_shuffle(
    spark, sample_folder
):
    assert re.search(
        r"WindowGroupLimit .* 5, Partial",
        get_initial_plan(reports.latest_member_claims(spark, sample_folder)),
    )


def test_small_batch_is_broadcast_to_avoid_shuffling_large_table(
    spark, store, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    store.append(ISSUED_APPLICATION, spark.range(50_000).toDF("application_id"))
    new_df = rating.filter_new_applications(
        make_table_df(APPLICATIONS, [make_application(7), make_application(-7)]),
        store.read(ISSUED_APPLICATION),
    )
    assert re.search(
        r"BroadcastHashJoin .*LeftSemi.*\n(.*- (Project|Filter) .*\n)*.*FileScan",
        get_initial_plan(new_df),
    )
    assert row_multiset(new_df, "application_id") == {-7: 1}


def test_single_year_report_uses_partition_pruning(store):
    claim_rows = [
        {"claim_number": "c", "service_year": year, "member_id": 1}
        for year in (2024, 2025, 2026)
    ]
    store.append(CLAIM, make_table_df(CLAIM, claim_rows))
    corrupt_files(
        [
            uri
            for uri in store.read(CLAIM).inputFiles()
            if "service_year=2025" not in uri
        ]
    )
    assert row_multiset(
        claims.aggregate_member_year_totals(StoredBook(store.snapshot()), 2025),
        "claims",
    ) == {1: 1}


def test_claim_files_are_sorted_by_member_id(spark, store):
    unsorted_df = spark.range(0, 100, numPartitions=1).selectExpr(
        "id * 37 % 101 AS member_id", "id % 2 AS service_year"
    )
    assert store.append(CLAIM, unsorted_df) == 100
    for uri in store.read(CLAIM).inputFiles():
        member_ids = pq.ParquetFile(urlparse(uri).path).read()["member_id"].to_pylist()
        assert len(member_ids) == 50 and member_ids == sorted(member_ids)


def test_upsert_writes_only_incoming_rows_until_compaction(spark, store):
    existing_df = spark.range(0, 40, numPartitions=4).selectExpr(
        "id AS claim_id", "2025 AS service_year"
    )
    store.append(CLAIM, existing_df)
    for status in ("DENIED", "PAID"):
        with store.transaction() as transaction:
            transaction.upsert(
                CLAIM,
                make_table_df(
                    CLAIM, [{"claim_id": 7, "service_year": 2025, "status": status}]
                ),
            )
            assert transaction.added(CLAIM).count() == 1
        assert row_multiset(store.read(CLAIM), "status") == {"SUBMITTED": 39, status: 1}

    rows_before_compaction = row_multiset(store.read(CLAIM))
    assert store.compact(CLAIM) == 40
    assert (
        row_multiset(store.read(CLAIM)) == rows_before_compaction
        and len(store.read(CLAIM).inputFiles()) == 1
    )
