"""Exact descriptive statistics of double columns."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.operators.ordering import with_running_total
from coverlake.sources.literals import create_local_df

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def describe(
    df: DataFrame, column: str, quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Return one row with the count, mean, sample standard deviation, min, exact interpolated quantiles and max.

    Spark's ``percentile`` collects every distinct value in one task. This instead finds the two values around each
    quantile from a cumulative count over the sorted distinct values. The input is scanned twice.
    """
    values = df.select(F.col(column).alias("value")).filter("value IS NOT NULL")
    count, mean, stddev, min_value, max_value = values.selectExpr(
        "count(*)", "avg(value)", "stddev_samp(value)", "min(value)", "max(value)"
    ).first()
    ranked = with_running_total(
        values.groupBy("value").count(), ["value"], "count", "through"
    )

    def build_value_sql(index: int) -> str:
        return f"min(IF(through > {index}L, value, NULL))"

    def build_quantile_sql(probability: float) -> str:
        position = probability * (count - 1)
        lower = build_value_sql(math.floor(position))
        upper = build_value_sql(math.ceil(position))
        return f"{lower} + ({upper} - {lower}) * {position % 1!r}D"

    return ranked.agg(
        F.lit(count).cast("bigint").alias("value_count"),
        F.lit(mean).cast("double").alias("mean_value"),
        F.lit(stddev).cast("double").alias("std_value"),
        F.lit(min_value).cast("double").alias("min_value"),
        *[
            F.expr(build_quantile_sql(probability)).alias(name)
            for name, probability in quantiles.items()
        ],
        F.lit(max_value).cast("double").alias("max_value"),
    )


def compute_histogram(df: DataFrame, column: str, num_bins: int) -> DataFrame:
    """Count values in equal-width bins between the min and max, including empty bins.

    A value falls in the last bin whose left edge is at or below it. Values are compared with the edges directly,
    because ``width_bucket`` can put a boundary value in either adjacent bin. The input is scanned twice.
    """
    schema = "bin_no INT, left_edge DOUBLE, right_edge DOUBLE, row_count BIGINT"
    low, high = df.agg(F.min(column), F.max(column)).first()
    if low is None:
        return create_local_df(df.sparkSession, [], schema)
    if low == high:
        low, high = low - 0.5, high + 0.5
    bin_width = (high - low) / num_bins
    edges = [
        f"{edge!r}D" for edge in [*(low + n * bin_width for n in range(num_bins)), high]
    ]
    count_exprs = [*(f"count_if(`{column}` >= {edge})" for edge in edges[:-1]), "0L"]
    counts = df.selectExpr(
        f"array({', '.join(count_exprs)}) AS from_edge",
        f"array({', '.join(edges)}) AS edges",
    )
    return counts.selectExpr(
        "*", f"explode(sequence(0, {num_bins - 1})) AS bin_no"
    ).selectExpr(
        "bin_no",
        "edges[bin_no] AS left_edge",
        "edges[bin_no + 1] AS right_edge",
        "from_edge[bin_no] - from_edge[bin_no + 1] AS row_count",
    )


def compute_correlations(
    df: DataFrame, x_cols: Sequence[str], y_cols: Sequence[str]
) -> DataFrame:
    """Compute the Pearson correlation of each ``x`` and ``y`` column pair, over rows where both are non-null.

    The result is null if either column is constant. This is detected by comparing min and max, since the variance
    of a constant column is not exactly zero once merged across tasks.
    """
    pairs = df.select(
        F.posexplode(F.array(*x_cols)).alias("x_no", "u"), F.array(*y_cols).alias("vs")
    )
    pairs = pairs.select("x_no", "u", F.posexplode("vs").alias("y_no", "v")).filter(
        "u IS NOT NULL AND v IS NOT NULL"
    )
    pearson = "greatest(-1.0D, least(1.0D, try_divide(covar_pop(u, v), stddev_pop(u) * stddev_pop(v))))"
    correlations = pairs.groupBy("x_no", "y_no").agg(
        F.count("*").alias("count"),
        F.expr(
            f"CASE WHEN min(u) < max(u) AND min(v) < max(v) THEN {pearson} END AS correlation"
        ),
    )
    labels = [(i, j, x, y) for i, x in enumerate(x_cols) for j, y in enumerate(y_cols)]
    labels_df = create_local_df(
        df.sparkSession, labels, "x_no INT, y_no INT, x STRING, y STRING"
    )
    return labels_df.join(correlations, ["x_no", "y_no"], "left").selectExpr(
        "x", "y", "coalesce(count, 0) AS row_count", "correlation"
    )
