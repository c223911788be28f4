"""Reports that run against a loaded and refreshed warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.plans.refresh import migration
from coverlake.plans.reports import business, claims, exposure, forecast
from coverlake.plans.study import tiers
from coverlake.plans.warehouse.books import StoredBook
from coverlake.schemas.risk import (
    COUNTY_RISK_PROFILE,
    COUNTY_RISK_TIER,
    GEO_HEALTH_INDICATOR,
)
from coverlake.sources.store import Snapshot


class StoredReports:
    """Expose one method per report. All read the same snapshot, so they stay consistent during concurrent loads."""

    def __init__(self, snapshot: Snapshot, year: int, as_of: date) -> None:
        self._snapshot = snapshot
        self._read = snapshot.read
        self._book = StoredBook(snapshot)
        self._year = year
        self._as_of = as_of

    @classmethod
    def names(cls) -> list[str]:
        return [
            name
            for name, attr in vars(cls).items()
            if callable(attr) and not name.startswith("_")
        ]

    def tier_exposure(self) -> DataFrame:
        return exposure.tier_exposure(
            self._book, self._read(COUNTY_RISK_TIER), self._year
        )

    def tier_summary(self) -> DataFrame:
        return tiers.summarize_tiers(self._read(COUNTY_RISK_TIER))

    def tier_migration(self) -> DataFrame:
        return migration.compute_tier_migration(self._snapshot, self._book.addresses)

    def book_of_business(self) -> DataFrame:
        return business.book_of_business(self._snapshot, self._year)

    def account_loss_ratio(self) -> DataFrame:
        return business.account_loss_ratio(self._book, self._as_of)

    def county_exposure(self) -> DataFrame:
        return exposure.compute_county_exposure(
            self._book, self._read(COUNTY_RISK_PROFILE), self._year
        )

    def member_prevalence(self) -> DataFrame:
        return exposure.compare_member_prevalence(
            self._book, self._read(GEO_HEALTH_INDICATOR), self._as_of
        )

    def active_book(self) -> DataFrame:
        return exposure.summarize_active_contracts(
            self._book.contracts, self._book.accounts, self._as_of
        )

    def member_year_claims(self) -> DataFrame:
        return claims.summarize_member_year_claims(self._book, self._year)

    def latest_claims(self) -> DataFrame:
        return claims.get_latest_claims(self._book)

    def provider_totals(self) -> DataFrame:
        return claims.aggregate_provider_totals(self._book)

    def condition_burden(self) -> DataFrame:
        return claims.compute_condition_burden(self._book)

    def members_per_diagnosis(self) -> DataFrame:
        return claims.estimate_members_per_diagnosis(self._book)

    def claim_cost_forecast(self) -> DataFrame:
        return forecast.forecast_claim_cost(
            self._book, self._read(GEO_HEALTH_INDICATOR)
        )

    def plans(self) -> DataFrame:
        """Return the plans available to applicants, sorted by name."""
        return self._book.listed_plans.orderBy(F.asc_nulls_last("plan_name"))
