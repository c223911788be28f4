"""Near-duplicate detection for embeddings using collision counting over one-dimensional random projections.

Unit vectors are sorted along many random directions. Two vectors collide in a projection if one lies in the window
centred on the other (Huang et al., "Query-aware locality-sensitive hashing", 2015). A pair at the threshold collides
with a known probability, which determines a minimum collision count that nearly every true pair reaches. Only these
candidate pairs are verified.

Collisions are counted within tiles of bounded size, emitting one row per linked vector rather than one per pair. A
label with very many tiles is first bucketed by the signs of additional projections, using several LSH tables
(``division``) of buckets (``cell``), so that the number of tile pairs compared grows far slower than quadratically.
A cell that is still large is tiled in full.

Near duplicates that make up much of a label would skew the buckets. They are handled separately as a dense cluster
(``crowd``): the vectors within half the threshold angle of a pivot. All members of a cluster link to each other, so
its tiles only need to be compared with tiles outside it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.llm.frames import KEY_COLUMNS, content_key, named
from coverlake.llm.groups import with_component_min
from coverlake.llm.tasks import list_sizes, map_slices
from coverlake.llm.vectors import all_finite, to_matrix
from coverlake.operators.components import connected_components, find_component_roots
from coverlake.operators.joins import lookup_join
from coverlake.sources.scratch import materialize

_GROUP_KEYS = ["label", "width"]
_CELL_KEYS = [*_GROUP_KEYS, "division", "cell"]
_ASSIGNMENT_TYPE = pa.struct({"cells": pa.list_(pa.int64()), "crowd": pa.int64()})
_MAX_BATCH_VALUES = 1 << 20

# Vectors sampled per label to detect dense clusters. Which clusters are found affects performance, never the result.
_NUM_PROBES = 128
_MIN_DENSE_CLUSTER_PROBES = 4

# Window half-width, in standard deviations of the projected distance of a pair at the threshold.
_WINDOW_DEVIATIONS = 2.0


@dataclass(frozen=True)
class ProjectionSettings:
    """Similarity threshold and LSH parameters for the near-duplicate search.

    A pair exactly at the ``threshold`` is missed with a probability of at most ``miss_rate``, regardless of label size.
    More similar pairs are missed far less often. Each task holds two tiles of about ``tile_rows`` vectors.
    """

    threshold: float = 0.93
    directions: int = 40
    miss_rate: float = 1e-6
    tile_rows: int = 2048
    seed: int = 42

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold and miss_rate must lie between 0 and 1")

    @property
    def half_window(self) -> float:
        return _WINDOW_DEVIATIONS * math.sqrt(2 - 2 * self.threshold)

    @property
    def crowd_cosine(self) -> float:
        """Dense cluster membership threshold: the cosine of half the threshold angle, plus a rounding margin."""
        return math.sqrt((1 + self.threshold) / 2) + 1e-9

    @property
    def required_collisions(self) -> int:
        """The highest collision count that a pair at the threshold reaches with probability >= ``1 - miss_rate / 2``."""
        p_collision = math.erf(_WINDOW_DEVIATIONS / math.sqrt(2))
        n = self.directions
        cdf = accumulate(
            math.comb(n, k) * p_collision**k * (1 - p_collision) ** (n - k)
            for k in range(n)
        )
        return sum(probability <= self.miss_rate / 2 for probability in cdf)

    def divisions(self, num_vectors: int) -> tuple[int, int]:
        """Return the number of LSH tables and sign bits per table that minimize the tasks each vector is sent to."""
        num_tiles = math.ceil(num_vectors / self.tile_rows)
        p_same_sign = 1 - math.acos(self.threshold) / math.pi
        choices = [(1, 0)]
        for num_bits in range(1, num_tiles.bit_length() + 1):
            choices.append(
                (
                    math.ceil(
                        math.log(self.miss_rate / 2)
                        / math.log1p(-(p_same_sign**num_bits))
                    ),
                    num_bits,
                )
            )
        return min(
            choices,
            key=lambda choice: choice[0] * math.ceil(num_tiles / 2 ** choice[1]),
        )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    method: ProjectionSettings = ProjectionSettings(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (smallest id in the connected component) and ``kept`` per row.

    Two rows are linked if their labels match (when there is a label column), their vectors have the same dimension,
    and their double-precision cosine similarity meets the threshold. A row has no links if its label or vector is null,
    or the vector is empty, all zeros, or has a null or non-finite element. Duplicate rows link to each other and get
    the same ``kept`` value. Null ids sort last. Empty input produces empty output. Other columns are ignored.
    """
    df = vectors.select(
        named(id=id_column, label=label_column or F.lit(0), vector=vector_column)
    )
    is_valid = (
        F.col("label").isNotNull()
        & all_finite("vector")
        & F.exists("vector", lambda x: x != 0)
    )
    df = df.withColumn("usable", is_valid)
    # Invalid rows get separate join keys that match no node.
    df = df.withColumns(
        content_key("usable", "label", "vector", F.when(~F.col("usable"), F.col("id")))
    )
    nodes_df = materialize(
        df.filter("usable")
        .groupBy(*KEY_COLUMNS, "label")
        .agg(
            F.first("vector").alias("vector"),
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
        )
        .withColumns(
            {"node": F.monotonically_increasing_id(), "width": F.size("vector")}
        )
    )
    assigned_df = _assign_cells(nodes_df, method)
    tile_pairs = _tiles(assigned_df, method).groupBy(*_CELL_KEYS, "first", "second")
    matches_df = tile_pairs.applyInArrow(
        lambda pair: _link_tile_pair(method, pair),
        "node BIGINT, root BIGINT, links BIGINT",
    )
    matches_df = materialize(matches_df.union(_link_dense_clusters(assigned_df)))
    components_df = connected_components(
        matches_df.filter("node <> root").selectExpr("node AS a", "root AS b")
    )
    link_counts_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    node_stats_df = (
        with_component_min(nodes_df, components_df, "id")
        .join(link_counts_df, "node", "left")
        .select(*KEY_COLUMNS, "copies", "links", "least")
    )
    return lookup_join(
        df.select(*KEY_COLUMNS, "id"), node_stats_df, KEY_COLUMNS, "left"
    ).selectExpr(
        "id AS vec_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "coalesce(least, id) AS component_id",
        "id <=> coalesce(least, id) AS kept",
    )


def _assign_cells(nodes_df: DataFrame, method: ProjectionSettings) -> DataFrame:
    """Assign each vector one bucket per LSH table (``cells``) and a dense cluster id (``crowd``, 0 if none)."""
    sample_groups = nodes_df.groupBy(
        *_GROUP_KEYS, F.pmod(F.col(KEY_COLUMNS[0]), F.lit(_NUM_PROBES))
    )
    probes_df = sample_groups.agg(
        F.min(F.struct(*KEY_COLUMNS, "vector")).alias("probe"),
        F.count("*").alias("count"),
    )
    sorted_probes = F.flatten(F.sort_array(F.collect_list("probe"))["vector"])
    labels_df = probes_df.groupBy(*_GROUP_KEYS).agg(
        F.sum("count").alias("count"), sorted_probes.alias("probes")
    )
    pivots = map_slices(
        partial(_find_pivots, method),
        ["probes", "width"],
        pa.list_(pa.float64()),
        list_sizes,
    )
    enriched_df = lookup_join(
        nodes_df,
        labels_df.select(*_GROUP_KEYS, "count", pivots.alias("pivots")),
        _GROUP_KEYS,
    )
    assignment = map_slices(
        partial(_place, method),
        ["vector", "count", "pivots"],
        _ASSIGNMENT_TYPE,
        list_sizes,
    )
    assignment_columns = named(cells=assignment["cells"], crowd=assignment["crowd"])
    return materialize(
        enriched_df.select(
            *_GROUP_KEYS, "node", "vector", "copies", *assignment_columns
        )
    )


def _link_dense_clusters(placed: DataFrame) -> DataFrame:
    members_df = placed.filter("crowd > 0")
    clusters_df = members_df.groupBy(*_GROUP_KEYS, "crowd").agg(
        F.min("node").alias("root"), F.sum("copies").alias("size")
    )
    return lookup_join(members_df, clusters_df, [*_GROUP_KEYS, "crowd"]).selectExpr(
        "node", "root", "size - copies AS links"
    )


def _tiles(placed: DataFrame, method: ProjectionSettings) -> DataFrame:
    """Assign each vector a ``tile`` per cell and replicate it for every pair (``first``, ``second``) with that tile."""
    placed = placed.select("*", F.posexplode("cells").alias("division", "cell"))
    tile_counts_df = (
        placed.groupBy(*_CELL_KEYS, "crowd")
        .count()
        .withColumn("parts", F.ceil(F.col("count") / method.tile_rows))
    )
    tiles_per_cluster = F.map_from_entries(
        F.collect_list(F.struct("crowd", "parts"))
    ).alias("parts")
    cells_df = (
        tile_counts_df.groupBy(*_CELL_KEYS)
        .agg(tiles_per_cluster, F.sum("count").alias("count"))
        .filter("count > 1")
    )
    partner_tiles_sql = """flatten(transform(
        filter(map_keys(parts), other -> other <> crowd OR other = 0),
        other -> sequence(shiftleft(other, 32), shiftleft(other, 32) + parts[other] - 1)))"""
    return (
        lookup_join(placed, cells_df, _CELL_KEYS)
        .withColumn(
            "tile",
            F.expr("shiftleft(crowd, 32) + pmod(xxhash64(vector), parts[crowd])"),
        )
        .withColumn("earlier", F.slice("cells", 1, F.col("division")))
        .withColumn("partner", F.explode(F.expr(partner_tiles_sql)))
        .withColumns(
            {
                "first": F.least("tile", "partner"),
                "second": F.greatest("tile", "partner"),
            }
        )
        .drop("cells", "crowd", "parts", "count", "partner")
    )


def _find_pivots(
    method: ProjectionSettings, probes: pa.Array, widths: pa.Array
) -> list[np.ndarray]:
    """Greedily pick dense cluster pivots from each label's probes and return them as concatenated unit vectors."""
    pivots = []
    for label_probes, width in zip(probes, widths.to_pylist()):
        unit_vectors = _normalize_vectors(
            label_probes.values.to_numpy().astype(float).reshape(-1, width)
        )
        pivot_indices = []
        is_close = unit_vectors @ unit_vectors.T >= method.crowd_cosine
        while (
            cluster_sizes := is_close.sum(axis=1)
        ).max() >= _MIN_DENSE_CLUSTER_PROBES:
            pivot_indices.append(cluster_sizes.argmax())
            is_close = is_close & ~is_close[pivot_indices[-1]]
        pivots.append(unit_vectors[pivot_indices].ravel())
    return pivots


def _place(
    method: ProjectionSettings,
    vectors: pa.Array,
    label_sizes: pa.Array,
    pivots: pa.Array,
) -> list[tuple]:
    assignments = [None] * len(vectors)
    shapes = np.column_stack([pc.list_value_length(vectors), label_sizes])
    for width, label_size in np.unique(shapes, axis=0).tolist():
        row_indices = np.flatnonzero((shapes == (width, label_size)).all(axis=1))
        unit_vectors = _normalize_vectors(to_matrix(vectors.take(row_indices), width))
        num_tables, num_bits = method.divisions(label_size)
        hyperplanes = np.random.default_rng([method.seed, 1]).standard_normal(
            (num_tables, width, num_bits)
        )
        hash_codes = np.column_stack(
            [
                (unit_vectors @ planes > 0) @ (1 << np.arange(num_bits))
                for planes in hyperplanes
            ]
        )
        for row_index, unit_vector, cells in zip(row_indices, unit_vectors, hash_codes):
            is_close = (
                pivots[row_index].values.to_numpy().reshape(-1, width) @ unit_vector
                >= method.crowd_cosine
            )
            assignments[row_index] = cells, (
                is_close.argmax() + 1 if is_close.any() else 0
            )
    return assignments


def _link_tile_pair(method: ProjectionSettings, tile_pair: pa.Table) -> pa.Table:
    """Return each linked ``node`` in a tile pair with its local link count (``links``) and component ``root``."""
    vectors = _rescale_vectors(
        to_matrix(tile_pair["vector"], tile_pair["width"][0].as_py())
    )
    norms = np.linalg.norm(vectors, axis=1)
    left, right = (
        np.flatnonzero(pc.equal(tile_pair["tile"], tile_pair[side]))
        for side in ("first", "second")
    )
    src, dst = _find_candidate_pairs(method, vectors / norms[:, None], left, right)
    if tile_pair["first"][0] == tile_pair["second"][0]:
        src, dst = src[src < dst], dst[src < dst]

    # To avoid double counting, count a pair only in the first LSH table where both vectors share a cell.
    earlier_cells = to_matrix(tile_pair["earlier"], tile_pair["division"][0].as_py())
    is_linked = np.empty(len(src), bool)
    batch_size = max(
        _MAX_BATCH_VALUES // (vectors.shape[1] + earlier_cells.shape[1]), 1
    )
    for start in range(0, len(src), batch_size):
        i = src[start : start + batch_size]
        j = dst[start : start + batch_size]
        cosine = np.einsum("ij,ij->i", vectors[i], vectors[j]) / (norms[i] * norms[j])
        is_linked[start : start + batch_size] = (cosine >= method.threshold) & (
            earlier_cells[i] != earlier_cells[j]
        ).all(axis=1)
    src, dst = src[is_linked], dst[is_linked]

    nodes = tile_pair["node"].to_numpy()
    copies = tile_pair["copies"].to_numpy()
    link_counts = (
        np.bincount(src, copies[dst], len(nodes))
        + np.bincount(dst, copies[src], len(nodes))
    ).astype(np.int64)
    roots = nodes[find_component_roots(src, dst, len(nodes))]
    return pa.table({"node": nodes, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _find_candidate_pairs(
    method: ProjectionSettings,
    unit_vectors: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right indices of pairs that collide in at least ``required_collisions`` projections."""
    directions = np.random.default_rng([method.seed, 0]).standard_normal(
        (method.directions, unit_vectors.shape[1])
    )
    collisions = np.zeros(
        (len(left), len(right)), np.min_scalar_type(method.directions)
    )
    rank_dtype = np.min_scalar_type(2 * len(right))
    for projection in directions @ unit_vectors.T:
        order = np.argsort(projection[right])
        ranks = np.argsort(order).astype(rank_dtype)
        start = np.searchsorted(
            projection[right], projection[left] - method.half_window, "left", order
        ).astype(rank_dtype)
        stop = np.searchsorted(
            projection[right], projection[left] + method.half_window, "right", order
        ).astype(rank_dtype)
        # Ranks are unsigned, so a rank below start wraps around past stop and one comparison checks both bounds.
        collisions += (ranks - start[:, None] < (stop - start)[:, None]).view(np.uint8)
    i, j = np.nonzero(collisions >= method.required_collisions)
    return left[i], right[j]


def _rescale_vectors(matrix: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow or underflow when squaring. Cosines are unchanged."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_vectors(matrix: np.ndarray) -> np.ndarray:
    matrix = _rescale_vectors(matrix)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
