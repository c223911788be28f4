"""Forecast next year's claim cost per county with a frequency-severity model.

The change in frequency (claims per member) is regressed on prior-year frequency and public-health indicators.
A ridge penalty, inversely proportional to the number of counties, limits overfitting on a small book. The model
extrapolates the latest year's growth, so it overestimates when growth slows.

Severity (payment per claim) has two layers. The *routine* layer, capped at a pooling point, is a credibility-weighted
blend of the county mean and the book mean. Excess above the pooling point is rare and carries no geographic signal,
so it is pooled evenly across all claims in the book. Experience years are counted back from the latest claim.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.functions.numbers import sum_money
from coverlake.operators.credibility import credibility_weighted_mean
from coverlake.operators.joins import lookup_join
from coverlake.operators.linear import fit_linear
from coverlake.operators.rows import last_per_key
from coverlake.plans.warehouse.books import Book
from coverlake.session import together
from coverlake.sources.scratch import materialize

_DAYS_PER_YEAR = 365
# Sentinel county ID for members with no known address.
_UNKNOWN_COUNTY_ID = -(2**63)


@dataclass(frozen=True)
class ForecastSettings:
    """Forecast parameters. ``prior_counties`` sets the ridge penalty as a number of zero-effect pseudo-counties."""

    indicators: tuple[str, ...] = ("DIABETES", "SVI_OVERALL", "AQI_MEDIAN")
    pooling_point: int = 25_000
    years_of_experience: int = 4
    prior_counties: float = 2.0


def forecast_claim_cost(
    book: Book, indicators: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Return ``claims``, ``routine_paid`` and total ``paid`` for each county with members, under four column prefixes.

    ``forecast_`` covers the year after the latest claim. ``backtest_`` applies the same method to the latest year,
    excluding its claims and any indicator whose measure year had not ended before it began. ``last_year_`` holds the
    actuals, and ``year_before_`` is the naive baseline. Members without an address share one row with a null county.
    """
    addresses = book.addresses.select(
        "member_id", "effective_from", "county_id", "county_fips", "county_name"
    )
    latest_addresses = last_per_key(addresses, ["member_id"], ["effective_from"])
    members = book.member_keys.select("member_id").join(
        latest_addresses, "member_id", "left"
    )
    members = materialize(
        members.withColumn(
            "county_id", F.coalesce("county_id", F.lit(_UNKNOWN_COUNTY_ID))
        )
    )
    spark = members.sparkSession
    daily_claims, counties, indicators = together(
        spark,
        lambda: materialize(_aggregate_daily_claims(book.claims, members, settings)),
        lambda: materialize(
            members.groupBy("county_id", "county_fips", "county_name").agg(
                F.expr("count(*) members")
            )
        ),
        partial(
            materialize,
            indicators.filter(F.col("indicator_code").isin(*settings.indicators)),
        ),
    )
    (cutoff_date,) = daily_claims.agg(F.max("known_by")).first()

    def build_forecast(
        years_ago: int, predicted_prefix: str, actual_prefix: str
    ) -> DataFrame:
        as_of = _add_days(cutoff_date, -years_ago * _DAYS_PER_YEAR)
        available_indicators = indicators.filter(
            F.col("measure_year") < F.year(F.date_add(as_of, 1))
        )
        experience = materialize(
            _aggregate_claim_experience(
                _with_indicators(counties, available_indicators, settings),
                daily_claims,
                as_of,
                settings,
            )
        )
        forecast_columns = _forecast_columns(experience, settings)
        return experience.select(
            "county_id",
            *[
                column.alias(f"{predicted_prefix}_{name}")
                for name, column in forecast_columns.items()
            ],
            *[
                F.col(f"latest_{name}").alias(f"{actual_prefix}_{name}")
                for name in forecast_columns
            ],
        )

    forecast, backtest = together(
        spark,
        lambda: build_forecast(0, "forecast", "last_year"),
        lambda: build_forecast(1, "backtest", "year_before"),
    )
    period = {
        "forecast_from": _add_days(cutoff_date, 1),
        "forecast_to": _add_days(cutoff_date, _DAYS_PER_YEAR),
    }
    return (
        counties.withColumns(period)
        .join(forecast, "county_id")
        .join(backtest, "county_id")
        .drop("county_id")
    )


def _aggregate_daily_claims(
    claims: DataFrame, members: DataFrame, settings: ForecastSettings
) -> DataFrame:
    """Aggregate claims by county and date, counting each claim once at the member's latest address."""
    paid = F.coalesce("paid_amount", F.lit(0))
    limit = F.lit(settings.pooling_point)
    capped_claims = claims.withColumn(
        "routine", F.greatest(F.least(paid, limit), -limit)
    )
    claims_with_county = lookup_join(
        capped_claims, members.select("member_id", "county_id"), "member_id"
    )
    return claims_with_county.groupBy("county_id", "claim_date").agg(
        F.count("*").alias("claims"),
        sum_money("paid_amount").alias("paid"),
        sum_money("routine").alias("routine_paid"),
        F.sum(F.pow("routine", 2)).alias("routine_squares"),
        # Cap at the received date so that a future-dated claim cannot advance the cutoff date.
        F.max(F.least("claim_date", F.col("received_at").cast("date"))).alias(
            "known_by"
        ),
    )


def _with_indicators(
    counties: DataFrame, indicators: DataFrame, settings: ForecastSettings
) -> DataFrame:
    """Add each county's latest indicators, imputing missing values with the mean across counties."""
    codes = list(settings.indicators)
    latest_value = F.max(F.struct("measure_year", "value_numeric"))[
        "value_numeric"
    ].cast("double")
    non_null_indicators = indicators.filter("value_numeric IS NOT NULL")
    county_indicators = (
        non_null_indicators.groupBy("county_id")
        .pivot("indicator_code", codes)
        .agg(latest_value)
    )
    joined = materialize(counties.join(county_indicators, "county_id", "left"))
    means = joined.agg(
        *[F.coalesce(F.avg(code), F.lit(0.0)).alias(code) for code in codes]
    ).first()
    return joined.fillna(means.asDict())


def _aggregate_claim_experience(
    counties: DataFrame,
    daily_claims: DataFrame,
    as_of: Column,
    settings: ForecastSettings,
) -> DataFrame:
    """Aggregate each county's claims up to ``as_of``, for the full experience period and for the latest year."""
    age_years = F.floor(F.datediff(as_of, "claim_date") / _DAYS_PER_YEAR)
    period_claims = daily_claims.withColumn("age", age_years).filter(
        F.col("age").between(0, settings.years_of_experience - 1)
    )
    totals = period_claims.groupBy("county_id").agg(
        *[
            F.sum(name).alias(name)
            for name in ("claims", "paid", "routine_paid", "routine_squares")
        ],
        *[
            sum_money(f"IF(age = 0, {name}, 0)").alias(f"latest_{name}")
            for name in ("paid", "routine_paid")
        ],
        F.expr("sum(IF(age = 0, claims, 0)) AS latest_claims"),
        F.expr("sum(IF(age = 1, claims, 0)) AS previous_claims"),
    )
    return counties.join(totals, "county_id", "left").fillna(0)


def _forecast_columns(
    experience: DataFrame, settings: ForecastSettings
) -> dict[str, Column]:
    """Build column expressions that forecast claims and payments for the year after the experience period."""
    claim_count = _forecast_claim_frequency(experience, settings) * F.col("members")
    routine_severity = F.greatest(
        credibility_weighted_mean(
            experience, "claims", "routine_paid", "routine_squares"
        ),
        F.lit(0.0),
    )
    (excess_severity,) = experience.selectExpr(
        "DOUBLE(try_divide(sum(paid - routine_paid), sum(claims)))"
    ).first()
    return {
        "claims": F.round(claim_count, 1),
        "routine_paid": (claim_count * routine_severity).cast("decimal(24,2)"),
        "paid": (
            claim_count * (routine_severity + max(excess_severity or 0.0, 0.0))
        ).cast("decimal(24,2)"),
    }


def _forecast_claim_frequency(
    experience: DataFrame, settings: ForecastSettings
) -> Column:
    """Fit a ridge regression to the latest year-over-year change in claims per member and project one year ahead."""
    latest_rate = "(latest_claims / members)"
    train_df = experience.selectExpr(
        "*", "previous_claims / members AS rate", f"{latest_rate} - rate AS change"
    )
    ridge = settings.prior_counties / max(train_df.count(), 1)
    model = fit_linear(
        train_df,
        ["rate", *settings.indicators],
        "change",
        weight="members",
        ridge=ridge,
    )
    return F.greatest(
        F.expr(latest_rate)
        + (model.prediction({"rate": latest_rate}) if model else 0.0),
        F.lit(0.0),
    )


def _add_days(start_date: date | None, days: int) -> Column:
    return F.date_add(F.lit(start_date).cast("date"), days)
