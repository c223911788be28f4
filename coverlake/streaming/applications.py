"""Streaming jobs that produce quotes, daily totals and policies from the intake queue.

The queue has at-least-once delivery, and a duplicate can arrive at any time. Processed IDs are therefore
persisted in a table rather than in executor state, and each batch is deduplicated against it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coverlake.plans.quoting import rating
from coverlake.plans.quoting.policies import issue_policies
from coverlake.plans.quoting.rating import RateBook
from coverlake.schemas import Table
from coverlake.session import together
from coverlake.sources.scratch import materialize
from coverlake.sources.store import TableStore, Transaction
from coverlake.streaming.batches import start_transactional_stream

QUOTE_OUTCOME = Table(
    "quote_outcome",
    """application_id BIGINT NOT NULL, decision STRING NOT NULL, reject_reason STRING, county_fips STRING, age INT,
    monthly_premium DECIMAL(12,2)""",
    key=["application_id"],
)

DAILY_QUOTES = Table(
    "daily_quotes",
    """quote_date DATE, plan_id BIGINT, submitted BIGINT, rejected BIGINT, referred BIGINT, approved BIGINT,
    monthly_premium DECIMAL(22,2)""",
    key=["quote_date", "plan_id"],
)

COUNTED_APPLICATION = Table(
    "counted_application", "application_id BIGINT NOT NULL", key=["application_id"]
)


def start_quote_stream(
    applications: DataFrame,
    zip_lookup: DataFrame,
    store: TableStore,
    rates: RateBook = RateBook(),
    every: str | None = None,
) -> StreamingQuery:
    """Append one outcome per application to ``quote_outcome``. ``zip_lookup`` maps ``zip5`` to ``county_fips``."""

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        quotes = rating.quote_applications(
            rating.filter_new_applications(batch_df, transaction.read(QUOTE_OUTCOME)),
            rates,
        )
        quotes_with_county = rating.with_primary_county(quotes, zip_lookup)
        transaction.append(
            QUOTE_OUTCOME,
            rating.build_application_outcomes(
                quotes_with_county, "county_fips", "age", "monthly_premium"
            ),
        )

    return start_transactional_stream(
        applications, store, "quotes", write_batch, every=every
    )


def start_daily_quotes_stream(
    applications: DataFrame,
    store: TableStore,
    rates: RateBook = RateBook(),
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``daily_quotes`` with outcome counts and new monthly premium by plan and submission date."""

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        quotes = rating.quote_applications(
            rating.filter_new_applications(
                batch_df, transaction.read(COUNTED_APPLICATION)
            ),
            rates,
        )
        quotes = materialize(
            quotes.select(
                "application_id", *DAILY_QUOTES.key, "decision", "monthly_premium"
            )
        )
        batch_totals = quotes.groupBy(*DAILY_QUOTES.key).agg(
            *rating.decision_totals("monthly_premium")
        )
        sum_exprs = [
            F.sum(name).alias(name)
            for name in DAILY_QUOTES.columns
            if name not in DAILY_QUOTES.key
        ]
        totals = (
            transaction.read(DAILY_QUOTES)
            .unionByName(batch_totals)
            .groupBy(*DAILY_QUOTES.key)
            .agg(*sum_exprs)
        )
        together(
            store.spark,
            lambda: transaction.append(COUNTED_APPLICATION, quotes),
            lambda: transaction.replace(DAILY_QUOTES, totals),
        )

    return start_transactional_stream(
        applications, store, "daily_quotes", write_batch, every=every
    )


def start_policy_issuance_stream(
    applications: DataFrame,
    warehouse: TableStore,
    rates: RateBook = RateBook(),
    every: str | None = None,
) -> StreamingQuery:
    """Issue a policy for each approved application. Key sequences continue across micro-batches."""

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        issue_policies(transaction, batch_df, rates)

    return start_transactional_stream(
        applications, warehouse, "policy_issue", write_batch, every=every
    )
