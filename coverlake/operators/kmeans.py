"""K-means with restarts, where every start and every k share the same passes over the data.

MLlib has no restarts, and running it once per start and k would read the data hundreds of times. Here all starts are
initialized together by k-means|| (Bahmani et al., "Scalable k-means++", 2012): a few passes sample candidates weighted
by squared distance from the earlier ones, so even a small, distant cluster is represented. Lloyd's algorithm then
runs over all points for all starts at once, and only per-cluster sums are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.operators.scaling import Scaler, double_literal
from coverlake.session import register_module_by_value
from coverlake.sources.scratch import materialize

register_module_by_value(__name__)


@dataclass(frozen=True)
class KMeansSettings:
    """K-means hyperparameters.

    A start has converged when the squared shifts of its centres sum to at most ``tolerance``. Each of the
    ``seeding_rounds`` samples two candidates per centre per start.
    """

    starts: int = 10
    max_passes: int = 300
    tolerance: float = 1e-20
    seed: int = 42
    seeding_rounds: int = 3


@dataclass(frozen=True)
class Clustering:
    """A fitted k-means model: centres in z-score space and the within-cluster sum of squares (``inertia``)."""

    scaler: Scaler
    centres: np.ndarray
    inertia: float
    points: int

    def squared_distances(self, centres: Iterable[Sequence[float]]) -> Column:
        """Return an array column with the row's squared distance to each centre."""
        z_scores = self.scaler.z_sql()
        distances = [
            " + ".join(
                f"pow({z} - {double_literal(coord)}, 2)"
                for z, coord in zip(z_scores, centre, strict=True)
            )
            for centre in centres
        ]
        return F.expr(f"array({', '.join(distances)})")

    def assign(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the zero-based index of the nearest centre."""
        distances_df = df.withColumn("_distances", self.squared_distances(self.centres))
        nearest = F.expr("INT(array_position(_distances, array_min(_distances)) - 1)")
        return distances_df.withColumn(output_column, nearest).drop("_distances")


def fit_kmeans(
    df: DataFrame,
    columns: Sequence[str],
    k_values: Iterable[int],
    settings: KMeansSettings = KMeansSettings(),
) -> dict[int, Clustering]:
    """Fit k-means on the z-scores of ``columns``, which must not contain nulls, and return the best model per k.

    Each k is capped at the number of distinct points, and empty input gives an empty result. The input is read
    twice, and its order and partitioning do not affect the result.
    """
    scaler = Scaler.fit(df, columns)
    points, k_values = _build_weighted_points(df, scaler), set(k_values)
    candidates, weights = _sample_candidates(
        points, len(columns), 2 * max(k_values, default=0) * settings.starts, settings
    )
    initial_centres = [
        _init_centres(
            candidates,
            weights,
            k,
            np.random.default_rng([settings.seed, k, start]),
            settings.max_passes,
        )
        for k in sorted({min(k, len(candidates)) for k in k_values} - {0})
        for start in range(settings.starts)
    ]

    models: dict[int, Clustering] = {}
    active_starts = dict(enumerate(initial_centres))
    for _ in range(settings.max_passes):
        if not active_starts:
            break
        for start, sums in _aggregate_cluster_sums(points, active_starts).items():
            centres = active_starts.pop(start)
            new_centres = _update_centres(sums, centres)
            sq_shifts = ((new_centres - centres) ** 2).sum(axis=1)
            inertia = max(float(sums[:, -1].sum() - sums[:, 0] @ sq_shifts), 0.0)
            models[start] = Clustering(scaler, centres, inertia, int(sums[:, 0].sum()))
            if sq_shifts.sum() > settings.tolerance:
                active_starts[start] = new_centres

    # Starts that differ only by rounding error are ranked by index, so reruns select the same one.
    ranked_starts = sorted(
        models,
        key=lambda start: (float(f"{models[start].inertia:.9e}"), start),
        reverse=True,
    )
    return {len(models[start].centres): models[start] for start in ranked_starts}


def _build_weighted_points(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Deduplicate and standardize the points, adding the row count as ``weight`` and a ``key`` that seeds sampling."""
    distinct_df = df.groupBy(*scaler.columns).agg(F.expr("DOUBLE(count(*)) AS weight"))
    point_sql = f"array({', '.join(scaler.z_sql())}) AS point"
    return materialize(
        distinct_df.selectExpr(
            point_sql, "weight", f"xxhash64({', '.join(scaler.columns)}) AS key"
        )
    )


def _sample_candidates(
    points: DataFrame, num_features: int, sample_size: int, settings: KMeansSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Sample candidate centres and return them with the total weight of the points nearest to each."""
    candidates = np.empty((0, num_features))
    for step in range(settings.seeding_rounds):
        # Weighted sampling without replacement: take the smallest exponential sort keys, with ``odds`` as the rate.
        sort_key = F.expr(
            f"-ln((pmod(xxhash64({settings.seed}, {step}, key), {2**53}) + 1) / {2**53}D) / odds"
        )
        weighted_df = points.mapInArrow(
            partial(_compute_sampling_weights, candidates),
            "point ARRAY<DOUBLE>, key BIGINT, odds DOUBLE",
        )
        candidates = np.vstack(
            [
                candidates,
                *(
                    row.point
                    for row in weighted_df.filter("odds > 0")
                    .orderBy(sort_key)
                    .take(sample_size)
                ),
            ]
        )
    return candidates, (
        _aggregate_cluster_sums(points, {0: candidates})[0][:, 0]
        if len(candidates)
        else np.empty(0)
    )


def _compute_sampling_weights(
    found: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Multiply each point's weight by its squared distance to the nearest candidate in ``found``.

    The first round has no candidates yet and favours points far from the mean.
    """
    for batch in batches:
        points = batch["point"].flatten().to_numpy().reshape(batch.num_rows, -1)
        if len(found):
            sq_distances = (
                (points - found[_find_nearest_centres(points, found)]) ** 2
            ).sum(axis=1)
        else:
            sq_distances = (points**2).sum(axis=1) + points.shape[1]
        yield pa.record_batch(
            {
                "point": batch["point"],
                "key": batch["key"],
                "odds": batch["weight"].to_numpy() * sq_distances,
            }
        )


def _init_centres(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    rng: np.random.Generator,
    max_iter: int,
) -> np.ndarray:
    """Initialize centres with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    The centres are then refined locally on the candidates to save passes over the full data.
    """
    centre_indices = [rng.choice(len(points), p=weights / weights.sum())]
    sq_distances = ((points - points[centre_indices[0]]) ** 2).sum(axis=1)
    while len(centre_indices) < k:
        sampling_weights = weights * sq_distances if sq_distances.any() else weights
        trial_indices = rng.choice(
            len(points),
            size=2 + int(math.log(k)),
            p=sampling_weights / sampling_weights.sum(),
        )
        trial_sq_distances = np.minimum(
            sq_distances, ((points - points[trial_indices, None]) ** 2).sum(axis=2)
        )
        best_trial = (trial_sq_distances @ weights).argmin()
        centre_indices.append(trial_indices[best_trial])
        sq_distances = trial_sq_distances[best_trial]

    centres = points[centre_indices]
    for _ in range(max_iter):
        previous = centres
        centres = _update_centres(_cluster_sums(points, weights, centres), centres)
        if np.array_equal(previous, centres):
            break
    return centres


def _aggregate_cluster_sums(
    points: DataFrame, starts: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Aggregate ``_cluster_sums`` across all partitions for the centres of each start."""
    partial_sums = points.select("point", "weight").mapInArrow(
        partial(_partition_sums, starts), "start BIGINT, cell BIGINT, value DOUBLE"
    )
    sums = {
        start: np.zeros((len(centres), centres.shape[1] + 2))
        for start, centres in starts.items()
    }
    for start, cell, value in (
        partial_sums.groupBy("start", "cell").sum("value").collect()
    ):
        sums[start].flat[cell] = value
    return sums


def _partition_sums(
    starts: dict[int, np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        points = batch["point"].flatten().to_numpy().reshape(batch.num_rows, -1)
        for start, centres in starts.items():
            totals[start] = totals.get(start, 0.0) + _cluster_sums(
                points, batch["weight"].to_numpy(), centres
            )
    for start, sums in totals.items():
        yield pa.record_batch(
            {
                "start": np.full(sums.size, start),
                "cell": np.arange(sums.size),
                "value": sums.ravel(),
            }
        )


def _cluster_sums(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return one row per cluster: total weight, then weighted sums of coordinates and squared distances."""
    nearest = _find_nearest_centres(points, centres)
    offsets = points - centres[nearest]
    membership = (nearest == np.arange(len(centres))[:, None]) * weights
    sq_distances = np.einsum("ij,ij->i", offsets, offsets)
    return np.column_stack(
        [membership.sum(axis=1), membership @ points, membership @ sq_distances]
    )


def _find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def _update_centres(sums: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the mean of each cluster. Empty clusters keep their current centre."""
    return np.divide(
        sums[:, 1:-1], sums[:, :1], out=centres.copy(), where=sums[:, :1] > 0
    )
