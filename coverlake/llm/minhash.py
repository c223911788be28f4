"""Near-duplicate detection using one-permutation MinHash, LSH banding and star-shaped candidate edges.

1. Documents with identical shingle sets are collapsed into one node, so exact duplicates add no comparisons.
2. The smallest member of each bucket is its centre, and is compared with the other members on their full shingle
   sets. A bucket of n members therefore yields n - 1 candidate edges.
3. Two members can match each other without matching the centre. For buckets that still span multiple components, an
   exact bound prunes most members. The remaining members outside the bucket's largest component become the centres
   of additional stars.

This gives the same connected components as an all-pairs comparison in every bucket, without generating those pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.llm.frames import (
    KEY_COLUMNS,
    stash_columns,
    content_key,
    named,
    restore_columns,
)
from coverlake.llm.groups import with_component, with_component_min
from coverlake.llm.shingles import (
    OnePermutationHasher,
    intersection_size,
    compute_shingle_sets,
    sorted_distinct,
)
from coverlake.llm.tasks import (
    byte_sizes,
    map_texts,
    iter_with_memory_release,
    slice_by_size,
)
from coverlake.operators.components import connected_components
from coverlake.operators.joins import lookup_join
from coverlake.sources.scratch import materialize, materialize_as_parquet

_SKETCH_TYPE = pa.struct(
    {"size": pa.int64(), "fingerprint": pa.binary(), "buckets": pa.list_(pa.int64())}
)

# Per-document overhead, in shingles, used when sizing tiles. It also caps the number of short documents in a tile.
_DOCUMENT_WEIGHT = 512
_FIRST_WAVE_PARTS = 16


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two sets with similarity s share no bucket with probability about ``(1 - s ** rows) ** bands``. With the defaults,
    that is 5 in a million at the threshold, and far less above it. Each tile (a block of comparisons for the additional
    stars) holds about ``tile_shingles`` shingles from centres and the same number from their spokes.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 32
    rows: int = 4
    tile_shingles: int = 1 << 16

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    def links[T](self, overlap: T, size: T, other_size: T) -> T:
        """Return whether the Jaccard similarity meets the threshold. Accepts integers, arrays or columns."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return (
            overlap * ratio.denominator
            >= (size + other_size - overlap) * ratio.numerator
        )


def find_near_duplicate_groups(
    documents: DataFrame,
    method: MinHash = MinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept`` for each row.

    Documents are linked if the Jaccard similarity of their full word shingle sets meets the threshold, regardless of
    length. Null, empty and wordless texts have no shingles and no links. ``kept`` is true when the id equals the
    component id, so duplicate rows get the same value, and rows that share only an id are each evaluated on their own
    text. Null ids sort last. Empty input returns no rows. Other columns are ignored.
    """
    rows = _assign_duplicate_groups(documents, method, id_column, text_column)
    return rows.selectExpr(
        "holder.id AS doc_id",
        "size AS n_shingles",
        "least.id AS component_id",
        "holder.id <=> least.id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame,
    method: MinHash = MinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row with the smallest id per ``find_near_duplicate_groups`` group, preserving all columns."""
    canonical = (
        _assign_duplicate_groups(documents, method, id_column, text_column)
        .where("holder = least")
        .select("holder.*")
    )
    rows = stash_columns(
        documents, **content_key(id_column, text_column)
    ).dropDuplicates(KEY_COLUMNS)
    return restore_columns(
        rows.join(canonical.select(KEY_COLUMNS).distinct(), KEY_COLUMNS), documents
    )


def _assign_duplicate_groups(
    documents: DataFrame, method: MinHash, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's id and key (``holder``), shingle count (``size``) and component minimum (``least``)."""
    rows = documents.select(
        named(id=id_column, text=text_column, **content_key(id_column, text_column))
    )
    sketch = map_texts(
        partial(
            _compute_sketches, method, OnePermutationHasher(method.bands, method.rows)
        ),
        "text",
        _SKETCH_TYPE,
    )
    sketches = materialize_as_parquet(
        rows.select(
            F.struct(F.col("id").isNull().alias("nameless"), "id", *KEY_COLUMNS).alias(
                "holder"
            ),
            F.coalesce(
                sketch["fingerprint"], F.concat_ws(" ", *KEY_COLUMNS).cast("binary")
            ).alias("fingerprint"),
            *named(size=sketch["size"], buckets=sketch["buckets"]),
        ),
        "sketches",
    )
    nodes = materialize_as_parquet(
        sketches.groupBy("fingerprint", "size")
        .agg(F.min("holder").alias("holder"), F.first("buckets").alias("buckets"))
        .withColumn("node", _size_ordered_node_id(F.col("size"))),
        "nodes",
    )
    spokes = _build_star_edges(nodes)
    candidate_nodes = spokes.select(
        F.explode(F.array("node", "centre")).alias("node")
    ).distinct()
    node_keys = (
        nodes.join(candidate_nodes, "node").select("node", "holder.*").drop("id")
    )
    texts = materialize_as_parquet(
        rows.drop("id")
        .dropDuplicates(KEY_COLUMNS)
        .join(node_keys, KEY_COLUMNS)
        .select("node", "text"),
        "candidates",
    )

    components = connected_components(_verify_star_edges(spokes, texts, method))
    unresolved = _find_unresolved_bucket_members(
        with_component(spokes, components), texts, method
    )
    if not unresolved.isEmpty():
        components = _further_stars(unresolved, components, texts, method)
    groups = with_component_min(nodes, components, "holder").select(
        "fingerprint", "least"
    )
    return lookup_join(sketches.drop("buckets"), groups, "fingerprint")


def _size_ordered_node_id(size: Column) -> Column:
    """Build a unique node id whose high bits increase with set size, so the lowest id belongs to a smallest set."""
    return (
        F.shiftleft(F.floor(32 * F.log2(size + 1)), 53)
        + F.monotonically_increasing_id()
    )


def _build_star_edges(nodes: DataFrame) -> DataFrame:
    """Pair the ``centre`` of each ``bucket`` with every other member of that bucket."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    centres = members.groupBy("bucket").agg(
        F.min("node").alias("centre"), F.count("*").alias("members")
    )
    spokes = lookup_join(
        members, centres.where("members > 1").drop("members"), "bucket"
    ).where("node <> centre")
    return materialize(lookup_join(spokes, nodes.select("node", "size"), "node"))


def _verify_star_edges(
    spokes: DataFrame, texts: DataFrame, method: MinHash
) -> DataFrame:
    edges = spokes.selectExpr("centre AS a", "node AS b").distinct()
    for endpoint in ("a", "b"):
        edges = lookup_join(edges, texts.toDF(endpoint, f"text_{endpoint}"), endpoint)
    return edges.mapInArrow(partial(_verify_edges, method), "a BIGINT, b BIGINT")


def _find_unresolved_bucket_members(
    members: DataFrame, texts: DataFrame, method: MinHash
) -> DataFrame:
    """Return members that could still link two components in a bucket, with its largest component as ``hub``.

    Only shingles that occur in multiple components can contribute to a link between them. Counting those shingles
    prunes large buckets whose documents share only a common passage.
    """
    buckets = members.groupBy("bucket").agg(
        (F.min("component") != F.max("component")).alias("divided"),
        F.min("size").alias("smallest"),
    )
    members = materialize(
        lookup_join(members, buckets.where("divided"), "bucket").drop(
            "centre", "divided"
        )
    )
    if members.isEmpty():
        return members

    labelled = texts.join(
        members.select("node", "component").distinct(), "node"
    ).select("component", "text")
    shingles = labelled.mapInArrow(
        partial(_collect_shingles, method), "shingle BIGINT, component BIGINT"
    ).distinct()
    frequencies = shingles.groupBy("shingle").agg(
        F.min("component").alias("component"), F.count("*").alias("owners")
    )
    deltas = shingles.selectExpr("component", "1 AS n").union(
        frequencies.where("owners = 1").selectExpr("component", "-1")
    )
    shared_counts = deltas.groupBy("component").agg(F.sum("n").alias("shared"))
    max_overlap = F.least("shared", "size")
    can_link = method.links(
        max_overlap, F.col("size"), F.greatest("smallest", max_overlap)
    )
    members = materialize(
        lookup_join(members, shared_counts, "component").where(can_link)
    )

    by_bucket = members.groupBy("bucket", "component").count().groupBy("bucket")
    hubs = by_bucket.agg(
        F.max(F.struct("count", "component"))["component"].alias("hub"),
        F.count("*").alias("camps"),
    )
    remaining = lookup_join(members, hubs.where("camps > 1"), "bucket")
    return materialize(remaining.select("hub", "node", "component", "size").distinct())


def _further_stars(
    members: DataFrame, components: DataFrame, texts: DataFrame, method: MinHash
) -> DataFrame:
    """Update the components by comparing each member outside its hub component with all members assigned to that hub.

    Spokes are processed in waves of increasing size. A centre that has merged into its hub skips later waves, because
    its remaining matches are still centres and will find it. Most centres are therefore compared with only a few
    spokes of a large group.
    """
    centres = members.where("component <> hub")
    spoke_parts = materialize(_count_hub_partitions(members, method, "spoke_parts"))
    (max_parts,) = spoke_parts.agg(F.max("spoke_parts")).first()
    wave = range(_FIRST_WAVE_PARTS)
    while True:
        grid = _count_hub_partitions(centres, method, "centre_parts").join(
            spoke_parts.where(F.col("spoke_parts") > wave.start), "hub"
        )
        tiles = lookup_join(
            _seats(centres, members, materialize(grid), wave), texts, "node"
        ).groupBy("hub", "i", "j")
        edges = tiles.applyInArrow(
            lambda tile: _verify_tile(method, tile), "a BIGINT, b BIGINT"
        )
        components = connected_components(components.toDF("a", "b").union(edges))
        if wave.stop >= max_parts:
            return components
        centres = with_component(centres.drop("component"), components)
        centres = lookup_join(
            centres, components.toDF("hub", "hub_component"), "hub", "left"
        )
        centres = materialize(
            centres.where("component <> coalesce(hub_component, hub)").select(
                members.columns
            )
        )
        wave = range(wave.stop, 4 * wave.stop)


def _count_hub_partitions(members: DataFrame, method: MinHash, name: str) -> DataFrame:
    """Count the partitions needed for each hub's members, where a partition forms one side of a tile."""
    weight = F.least(
        (F.col("size") + _DOCUMENT_WEIGHT) / method.tile_shingles, F.lit(1.0)
    )
    return members.groupBy("hub").agg(F.ceil(F.sum(weight)).alias(name))


def _seats(
    centres: DataFrame, spokes: DataFrame, grid: DataFrame, wave: range
) -> DataFrame:
    """Assign members to tiles. A hub's tile (``i``, ``j``) holds centre partition i and spoke partition j."""
    spoke_part_ids = F.sequence(
        F.lit(wave.start), F.least("spoke_parts", F.lit(wave.stop)) - 1
    )
    centres = lookup_join(centres, grid, "hub").withColumn(
        "i", F.expr("pmod(hash(node), centre_parts)")
    )
    spokes = lookup_join(spokes, grid, "hub").withColumn(
        "j", F.expr("pmod(hash(node), spoke_parts)")
    )
    spokes = spokes.where(F.col("j").between(wave[0], wave[-1]))
    return centres.withColumns(
        {"j": F.explode(spoke_part_ids), "centre": F.lit(True)}
    ).unionByName(
        spokes.withColumns(
            {
                "i": F.explode(F.expr("sequence(0, centre_parts - 1)")),
                "centre": F.lit(False),
            }
        )
    )


def _compute_sketches(
    method: MinHash, hasher: OnePermutationHasher, texts: pa.Array
) -> list[tuple]:
    return [
        (
            len(shingles),
            xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None,
            hasher.buckets(shingles),
        )
        for shingles in compute_shingle_sets(texts, method.shingle_words)
    ]


def _verify_edges(
    method: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_with_memory_release(batches):
        for row_slice in slice_by_size(
            byte_sizes(batch["text_a"]) + byte_sizes(batch["text_b"])
        ):
            edges = batch[row_slice]
            texts = pa.concat_arrays(
                [edges["text_a"], edges["text_b"]]
            ).dictionary_encode()
            shingle_sets = compute_shingle_sets(texts.dictionary, method.shingle_words)
            pairs = (
                (shingle_sets[a], shingle_sets[b])
                for a, b in texts.indices.to_numpy().reshape(2, -1).T
            )
            yield edges.select(["a", "b"]).filter(
                [
                    method.links(intersection_size(a, b), len(a), len(b))
                    for a, b in pairs
                ]
            )


def _collect_shingles(
    method: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_with_memory_release(batches):
        for row_slice in slice_by_size(byte_sizes(batch["text"])):
            sets_by_component: dict[int, list[np.ndarray]] = {}
            shingle_sets = compute_shingle_sets(
                batch["text"][row_slice], method.shingle_words
            )
            for component, shingles in zip(
                batch["component"][row_slice].to_pylist(), shingle_sets
            ):
                sets_by_component.setdefault(component, []).append(shingles)
            unions = [
                sorted_distinct(np.concatenate(component_sets))
                for component_sets in sets_by_component.values()
            ]
            components = np.repeat(
                list(sets_by_component), [len(union) for union in unions]
            )
            yield pa.record_batch(
                {
                    "shingle": np.concatenate(unions).view(np.int64),
                    "component": components,
                }
            )


def _verify_tile(method: MinHash, tile: pa.Table) -> pa.Table:
    """Compare each centre with the tile's spokes, returning only edges that merge previously separate components."""
    tile = tile.sort_by("centre")
    shingle_sets = compute_shingle_sets(
        tile["text"].combine_chunks(), method.shingle_words
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    offsets = np.append(0, np.cumsum(sizes))
    codes, uniques = pd.factorize(np.concatenate(shingle_sets))
    n_spokes = len(tile) - np.count_nonzero(tile["centre"].to_numpy())
    components = tile["component"].to_numpy().copy()
    edges = []
    for centre in range(n_spokes, len(tile)) if n_spokes else ():
        in_centre = np.zeros(len(uniques), bool)
        in_centre[codes[offsets[centre] : offsets[centre + 1]]] = True
        overlaps = np.add.reduceat(
            in_centre[codes[: offsets[n_spokes]]], offsets[:n_spokes], dtype=np.int64
        )
        matched = components[:n_spokes][
            method.links(overlaps, sizes[centre], sizes[:n_spokes])
        ]
        edges += [
            (components[centre], other) for other in set(matched) - {components[centre]}
        ]
        components[np.isin(components, matched)] = components[centre]
    return pa.table(dict(zip("ab", np.array(edges, np.int64).reshape(-1, 2).T)))
