"""Incremental streaming aggregation of county prevalence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coverlake.plans.indicators.rollups import (
    join_county_id,
    filter_valid_measurements,
    weighted_mean,
    weighted_sums,
)
from coverlake.schemas import Table
from coverlake.sources.store import TableStore, Transaction
from coverlake.streaming.batches import start_transactional_stream

LIVE_PREVALENCE = Table(
    "live_prevalence",
    """county_id BIGINT, indicator_code STRING, measure_year SMALLINT, tract_rows BIGINT, population BIGINT,
    value_numeric DECIMAL(14,5)""",
    key=["county_id", "indicator_code", "measure_year"],
)


def start_prevalence_stream(
    places: DataFrame, counties: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Update ``live_prevalence`` as tract rows arrive.

    The streaming state holds exact sums per county, measure and year, so it does not grow with the number of tracts.
    The mean is rounded only on output, so the result is independent of batch boundaries.
    """
    running_totals = (
        filter_valid_measurements(places)
        .groupBy(
            "county_fips", F.col("measure_id").alias("indicator_code"), "measure_year"
        )
        .agg(F.count("*").alias("tract_rows"), *weighted_sums("data_value"))
    )

    def write_batch(transaction: Transaction, totals: DataFrame) -> None:
        transaction.replace(
            LIVE_PREVALENCE,
            join_county_id(totals, counties).select("*", weighted_mean(2)),
        )

    return start_transactional_stream(
        running_totals,
        store,
        "live_prevalence",
        write_batch,
        every=every,
        output_mode="complete",
    )
