"""Aggregate expressions for regression metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def r_squared(actual: str, predicted: str) -> Column:
    """Return R-squared, ``1 - MSE / variance(actual)``, or null if the actual values are constant."""
    r2_sql = f"1 - try_divide(avg(pow({actual} - {predicted}, 2)), var_pop({actual}))"
    return F.expr(f"CASE WHEN min({actual}) < max({actual}) THEN {r2_sql} END")


def mean_absolute_error(actual: str, predicted: str) -> Column:
    return F.expr(f"avg(abs({actual} - {predicted}))")
