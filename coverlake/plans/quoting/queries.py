"""Quote and policy queries over the applications in an input folder."""

from pyspark.sql import DataFrame, SparkSession

from coverlake.plans.quoting import policies, rating
from coverlake.plans.study.queries import publish_tier_table
from coverlake.plans.warehouse.books import StagedBook
from coverlake.plans.warehouse.queries import create_scratch_load
from coverlake.schemas.inputs import APPLICATIONS, PLAN_LIST
from coverlake.sources.inputs import InputTables, parquet_path
from coverlake.sources.store import TableStore


def validate_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Return each application's validation result and its reject reason, if any."""
    return _build_quotes(spark, folder).selectExpr(
        "application_id", "reject_reason IS NULL AS is_valid", "reject_reason"
    )


def resolve_county(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each application's ZIP to its primary county."""
    county_columns = ["county_id", "county_fips", "county_name", "state_code"]
    return _build_quotes_with_county(spark, folder).selectExpr(
        "application_id", "zip5", "isnotnull(county_id) resolved", *county_columns
    )


def rate_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the premiums and underwriting decision (approved or referred) for each valid application."""
    pricing_columns = ["age", "age_factor", "monthly_premium", "annual_premium"]
    valid_quotes = _build_quotes(spark, folder).filter("decision <> 'REJECTED'")
    return valid_quotes.select(
        "application_id", "quote_date", *pricing_columns, "decision"
    )


def rider_advisory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the county risk indicators and wellness rider recommendation for each valid quote."""
    tiers = publish_tier_table(TableStore.scratch(spark, "tiers"), folder)
    return rating.with_rider_advisory(
        _build_quotes_with_county(spark, folder).filter("reject_reason IS NULL"), tiers
    ).select(
        "application_id",
        "county_fips",
        "county_name",
        "risk_tier",
        "diabetes",
        "obesity",
        "offer_riders",
    )


def quote_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate applications, rejections, referrals, approvals and new premium by county and month."""
    return rating.build_quote_funnel(_build_quotes_with_county(spark, folder))


def issue_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Load a scratch warehouse, issue policies for approved applications on listed plans, and return the new rows."""
    load = create_scratch_load(spark, folder)
    load.ready_to_sell()
    with load.store.transaction() as transaction:
        policies.issue_policies(transaction, load.inputs[APPLICATIONS])
    return policies.get_issued_policies(load.store.snapshot())


def quote_to_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Load a scratch warehouse, publish the risk tiers, and run the quote-to-policy pipeline."""
    load = create_scratch_load(spark, folder)
    load.together(load.ready_to_sell, lambda: publish_tier_table(load.store, folder))
    return policies.quote_to_policy(
        spark, parquet_path(folder, APPLICATIONS), load.store.root
    )


def plan_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate applications, issued policies and premium by plan, including unlisted plans with applications."""
    plans = InputTables.in_folder(spark, folder)[PLAN_LIST]
    return policies.summarize_plan_sales(
        _build_quotes(spark, folder), issue_policies(spark, folder), plans
    )


def _build_quotes(spark: SparkSession, folder: str) -> DataFrame:
    # Quote before deduplicating, so the name and address columns are pruned before the shuffle.
    return rating.deduplicate_applications(
        rating.quote_applications(InputTables.in_folder(spark, folder)[APPLICATIONS])
    )


def _build_quotes_with_county(spark: SparkSession, folder: str) -> DataFrame:
    return rating.with_primary_county(
        _build_quotes(spark, folder),
        StagedBook(InputTables.in_folder(spark, folder)).zip_codes,
    )
