"""Credibility weighting: shrink unreliable group means towards the overall mean (Bühlmann and Straub, 1970)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def credibility_weighted_mean(
    groups: DataFrame, count_column: str, sum_column: str, sum_squares_column: str
) -> Column:
    """Estimate each group's credibility-weighted mean from the count, sum and sum of squares of its values.

    A group's own mean gets less weight as within-group variance rises and between-group variance falls.
    Empty groups get the overall mean, or 0 if all groups are empty.
    """
    n = F.col(count_column).cast("double")
    total = F.col(sum_column).cast("double")
    stats = (
        groups.filter(n > 0)
        .agg(
            F.count("*").alias("groups"),
            F.sum(n).alias("values"),
            (F.sum(total) / F.sum(n)).alias("mean"),
            (F.sum(sum_squares_column) - F.sum(total**2 / n)).alias("squares_within"),
            (F.sum(total**2 / n) - F.sum(total) ** 2 / F.sum(n)).alias(
                "squares_between"
            ),
            (F.sum(n) - F.sum(n**2) / F.sum(n)).alias("effective_values"),
        )
        .first()
    )
    overall_mean = F.lit(stats.mean or 0.0)
    if stats.groups < 2 or stats.values == stats.groups:
        return overall_mean
    within_variance = max(stats.squares_within, 0.0) / (stats.values - stats.groups)
    between_variance = (
        stats.squares_between - (stats.groups - 1) * within_variance
    ) / stats.effective_values
    if between_variance <= 0:
        return overall_mean
    # The overall mean counts as this many pseudo-observations in each group.
    prior_weight = within_variance / between_variance
    return F.coalesce(
        F.try_divide(total + prior_weight * overall_mean, n + prior_weight),
        overall_mean,
    )
