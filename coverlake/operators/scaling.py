"""Z-score scaling using the population standard deviation. MLlib's scaler uses the sample standard deviation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def double_literal(value: float) -> str:
    """Format a value as a SQL double without losing precision."""
    return f"DOUBLE('{float(value)!r}')"


@dataclass(frozen=True)
class Scaler:
    """Per-column means and standard deviations. A constant column has zero standard deviation and scales to 0."""

    columns: Sequence[str]
    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        means_sql = ", ".join(f"coalesce(avg({name}), 0)" for name in columns)
        stddevs_sql = ", ".join(
            f"IF(min({name}) < max({name}), stddev_pop({name}), 0)" for name in columns
        )
        return cls(
            columns,
            *map(
                np.array,
                df.selectExpr(f"array({means_sql})", f"array({stddevs_sql})").first(),
            ),
        )

    def z_sql(self) -> list[str]:
        """Return a SQL expression for the z-score of each column."""
        return [
            (
                f"(({name} - {double_literal(mean)}) / {double_literal(stddev)})"
                if stddev
                else "0.0D"
            )
            for name, mean, stddev in zip(
                self.columns, self.means, self.deviations, strict=True
            )
        ]

    def z_scores(self) -> dict[str, Column]:
        return {
            name: F.expr(sql)
            for name, sql in zip(self.columns, self.z_sql(), strict=True)
        }
