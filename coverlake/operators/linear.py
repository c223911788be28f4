"""Least-squares regression from sufficient statistics.

A single Spark aggregation reduces the data to a small Gram matrix, from which the exact fit is computed. The
matrices of disjoint sets of rows are additive, so all cross-validation folds take a single pass. Unlike
MLlib's solver, this gives the minimum-norm solution when predictors are collinear.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.operators.scaling import Scaler, double_literal

# Relative tolerance below which a variance or singular value is treated as rounding error.
_EPSILON = 1e-11


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one slope per standardized predictor."""

    scaler: Scaler
    slopes: np.ndarray
    intercept: float

    def prediction(self, overrides: Mapping[str, str] | None = None) -> Column:
        """Return the prediction column. ``overrides`` maps predictors to SQL expressions that replace their columns."""
        scaler = replace(
            self.scaler,
            columns=[(overrides or {}).get(name, name) for name in self.scaler.columns],
        )
        terms = [
            f"{double_literal(slope)} * {z}"
            for slope, z in zip(self.slopes, scaler.z_sql(), strict=True)
        ]
        return F.expr(" + ".join([double_literal(self.intercept), *terms]))

    def coefficients(self) -> dict[str, float]:
        return {
            **dict(zip(self.scaler.columns, self.slopes.tolist(), strict=True)),
            "intercept": self.intercept,
        }


@dataclass(frozen=True)
class Moments:
    """The weighted Gram matrix of a constant 1, the predictors and the target, with values relative to ``origin``."""

    predictors: Sequence[str]
    origin: np.ndarray
    products: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        return replace(self, products=self.products + other.products)

    @property
    def weight(self) -> float:
        return float(self.products[0, 0])

    @property
    def means(self) -> np.ndarray:
        return self.origin + self.products[0, 1:] / self.weight

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance matrix, with entries for constant columns set to exactly zero."""
        first_moment = self.products[0, 1:] / self.weight
        second_moment = self.products[1:, 1:] / self.weight
        covariance = second_moment - np.outer(first_moment, first_moment)
        has_variance = np.diag(covariance) > _EPSILON * np.diag(second_moment)
        return covariance * np.outer(has_variance, has_variance)

    def fit(self, ridge: float = 0.0) -> LinearModel:
        covariance, means = self.covariance, self.means
        stddevs = np.sqrt(np.diag(covariance)[:-1])
        inv_stddevs = _safe_reciprocal(stddevs)
        correlation = covariance[:-1, :-1] * np.outer(
            inv_stddevs, inv_stddevs
        ) + ridge * np.eye(len(inv_stddevs))
        slopes = np.linalg.pinv(correlation, rcond=_EPSILON, hermitian=True) @ (
            covariance[:-1, -1] * inv_stddevs
        )
        scaler = Scaler(self.predictors, means[:-1], stddevs)
        return LinearModel(scaler, np.where(stddevs > 0, slopes, 0.0), float(means[-1]))

    def r2(self, model: LinearModel) -> float | None:
        """Return the model's R² on the rows these moments summarize, or None if the target is constant."""
        covariance = self.covariance
        if not covariance[-1, -1]:
            return None
        residual_coefs = np.append(
            -model.slopes * _safe_reciprocal(model.scaler.deviations), 1.0
        )
        bias = residual_coefs @ (
            self.means - np.append(model.scaler.means, model.intercept)
        )
        return float(
            1
            - (residual_coefs @ covariance @ residual_coefs + bias**2)
            / covariance[-1, -1]
        )


def compute_group_moments(
    df: DataFrame,
    group_by: Column | str,
    predictors: Sequence[str],
    target: str,
    weight: str | None = None,
) -> dict[Any, Moments]:
    """Collect the moments for each value of a low-cardinality key. The predictors and target must not be null."""
    columns = [*predictors, target]
    # Shift by an actual data point to avoid catastrophic cancellation when a mean is large relative to the spread.
    origin = df.select(*columns).first()
    if origin is None:
        return {}
    terms = [
        "1.0D",
        *(f"({name} - {double_literal(origin[name])})" for name in columns),
    ]
    upper_idx = np.triu_indices(len(terms))
    sums_sql = ", ".join(
        f"sum({weight or 1} * {terms[i]} * {terms[j]})"
        for i, j in zip(*upper_idx, strict=True)
    )

    def to_moments(values: Sequence[float]) -> Moments:
        products = np.zeros((len(terms), len(terms)))
        products[upper_idx] = products.T[upper_idx] = values
        return Moments(predictors, np.array(origin, dtype=float), products)

    return {
        key: to_moments(values)
        for key, values in df.groupBy(group_by)
        .agg(F.expr(f"array({sums_sql})"))
        .collect()
    }


def fit_linear(
    df: DataFrame,
    predictors: Sequence[str],
    target: str,
    weight: str | None = None,
    ridge: float = 0.0,
) -> LinearModel | None:
    """Fit least squares with an intercept on standardized predictors, or return None if ``df`` is empty.

    ``ridge`` is the L2 penalty: ``ridge`` times the sum of squared slopes is added to the mean squared error.
    """
    moments = compute_group_moments(df, F.lit("all"), predictors, target, weight)
    return moments["all"].fit(ridge) if moments else None


def _safe_reciprocal(values: np.ndarray) -> np.ndarray:
    return np.divide(1.0, values, out=np.zeros_like(values), where=values > 0)
