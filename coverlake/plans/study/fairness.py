"""Check whether a model trained without protected attributes is still biased against protected groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.functions.scores import mean_absolute_error
from coverlake.operators.scaling import Scaler
from coverlake.plans.study.experiment import Experiment
from coverlake.schemas.inputs import PROTECTED_ATTRIBUTES

# A group's share of a tract is 'typical' within this many standard deviations of the mean, otherwise 'low' or 'high'.
TYPICAL_SPREAD = 0.5


def summarize_residuals_by_group(experiment: Experiment) -> DataFrame:
    """Summarize random forest residuals on test tracts with a low, typical or high share of each protected group.

    A positive ``mean_residual`` means that prevalence is underestimated, so those tracts would be underserved.
    """
    test_df = experiment.features.filter(experiment.is_usable & experiment.is_test)
    scored = experiment.predict_forest(test_df, "predicted").withColumnRenamed(
        experiment.target, "actual"
    )
    z_scores = {
        name: F.when(F.isnotnull(name), z)
        for name, z in Scaler.fit(test_df, PROTECTED_ATTRIBUTES).z_scores().items()
    }
    unpivoted = scored.withColumns(z_scores).unpivot(
        ["actual", "predicted"], list(PROTECTED_ATTRIBUTES), "factor", "z"
    )
    band = (
        F.when(F.abs("z") <= TYPICAL_SPREAD, "typical")
        .when(F.col("z") > 0, "high")
        .otherwise("low")
    )
    return (
        unpivoted.filter("z IS NOT NULL")
        .groupBy("factor", band.alias("share"))
        .agg(
            F.count("*").alias("test_rows"),
            F.avg("actual").alias("mean_actual"),
            F.avg(F.col("actual") - F.col("predicted")).alias("mean_residual"),
            mean_absolute_error("actual", "predicted").alias("mae"),
        )
    )
