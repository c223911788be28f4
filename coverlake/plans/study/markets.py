"""Estimate chronic condition burden by county to help target preventive benefits."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverlake.operators.joins import lookup_join, union_all
from coverlake.operators.rows import all_not_null
from coverlake.plans.study.study import MAX_CONCURRENT_FORESTS, Study
from coverlake.schemas import Table
from coverlake.schemas.inputs import PREDICTORS, TARGETS
from coverlake.session import together

CONDITION_PREDICTION = Table(
    "condition_prediction",
    "tract_fips STRING, county_fips STRING, total_pop INT, measured DOUBLE, predicted DOUBLE, target STRING",
)


def predict_conditions(study: Study) -> DataFrame:
    """Score populated tracts with complete predictors using each condition's random forest, even if unlabeled."""
    tracts = study.features.filter(
        all_not_null(["tract_fips", "county_fips", *PREDICTORS])
        & (F.col("total_pop") > 0)
    )

    def predict(target: str) -> DataFrame:
        scored = study.experiment(target=target).predict_forest(tracts, "predicted")
        return CONDITION_PREDICTION.conform(
            scored.withColumns({"measured": F.col(target), "target": F.lit(target)})
        )

    return union_all(
        together(
            study.spark,
            *[partial(predict, target) for target in TARGETS],
            at_once=MAX_CONCURRENT_FORESTS,
        )
    )


def rank_markets(predictions: DataFrame) -> DataFrame:
    """Rank conditions within each county by predicted excess cases relative to the overall rate."""
    county_rates = predictions.groupBy("county_fips", "target").agg(
        F.count("*").alias("tracts"),
        F.sum("total_pop").alias("population"),
        _population_weighted_mean("measured").alias("measured_pct"),
        _population_weighted_mean("predicted").alias("predicted_pct"),
    )
    overall_rates = predictions.groupBy("target").agg(
        _population_weighted_mean("predicted").alias("overall")
    )
    excess_cases = F.expr(
        "population * (predicted_pct - overall) / 100 AS excess_cases"
    )
    priority = F.row_number().over(
        Window.partitionBy("county_fips").orderBy(F.desc("excess_cases"), "target")
    )
    return (
        lookup_join(county_rates, overall_rates, "target")
        .select(*county_rates.columns, excess_cases)
        .withColumn("priority", priority)
    )


def _population_weighted_mean(rate_col: str) -> Column:
    """Return the population-weighted mean of non-null rates. Summing as decimal makes it independent of row order."""
    weighted_sum = f"DOUBLE(sum(CAST({rate_col} * total_pop AS DECIMAL(38,14))))"
    return F.expr(f"{weighted_sum} / sum(IF({rate_col} IS NULL, NULL, total_pop))")
