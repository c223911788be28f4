"""Mix sources to target weights using capped water-filling, then full epochs plus a seeded fractional epoch.

Per-source data stays in Spark, so any number of sources is supported. No source is ever fully sorted or collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverlake.llm.frames import stash_columns, restore_columns
from coverlake.operators.joins import lookup_join
from coverlake.operators.ordering import number_rows
from coverlake.sources.literals import create_local_df
from coverlake.sources.scratch import materialize, materialize_as_parquet

Weights = DataFrame | Mapping[str | None, float]

# Draws are 63-bit hashes. The cutoff for a fractional epoch is located using the top 9 bits, then 18, then all 63.
_SHIFTS = (54, 45, 0)


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 42,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add each row's word count (``size``), its source's ``source_size`` and ``target``, and its number of ``copies``.

    A budget of ``share`` times the corpus word count is split across sources by ``weights``, a mapping or a DataFrame
    of ``source`` and ``weight``. Each target is capped at ``max_epochs`` times the source size, and the excess is
    redistributed by weight. Each document is included once per full epoch of its source. The fractional epoch is filled
    in a seeded order, so a source misses its target by at most half a document, regardless of partitioning.

    Null is treated as a regular source. A source with no positive weight or no words has target 0. Null and empty texts
    have size 0, and long texts are never truncated. Rows with the same id (including null) and text tie in the sampling
    order and get the same number of copies. Empty input returns no rows. Other columns pass through unless their names
    collide with an output column.
    """
    if max_epochs < 1 or share < 0:
        raise ValueError(
            "max_epochs must be at least 1, and share must not be negative"
        )
    rows = stash_columns(
        documents,
        pool=_source_join_key(source_column),
        size=F.coalesce(
            F.regexp_count(text_column, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
        ).cast("long"),
        draw=F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_column, text_column), 1),
    )
    draws = materialize(rows.select("pool", "draw", "size"))
    sizes = draws.groupBy("pool").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        sizes.join(_build_weight_table(documents, weights), "pool", "left").fillna(
            {"weight": 0.0}
        )
    )
    sources = _water_fill(sources, share, max_epochs).selectExpr(
        "pool",
        "source_size",
        "target",
        "coalesce(floor(try_divide(target, source_size)), 0) AS epochs",
    )
    plan = materialize_as_parquet(
        sources.join(_find_cutoff_draws(draws, sources), "pool", "left"), "mix"
    )
    copies = F.expr("CAST(epochs + IF(draw <= last_draw, 1, 0) AS INT)")
    planned = lookup_join(rows, plan, "pool", "left")
    return restore_columns(
        planned,
        documents,
        size="size",
        source_size="source_size",
        target="target",
        copies=copies,
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    **options: float,
) -> DataFrame:
    """Repeat each row, unchanged, by the number of copies that ``plan_mix`` assigns it with the same options."""
    planned = plan_mix(
        stash_columns(
            documents, doc_id=id_column, text=text_column, source=source_column
        ),
        weights,
        **options,
    )
    return restore_columns(
        planned.select("*", F.explode(F.array_repeat(F.lit(0), "copies"))), documents
    )


def cycle_weights(
    documents: DataFrame, pattern: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign weights by cycling ``pattern`` over the sources in code point order, nulls last."""
    sources = number_rows(
        documents.select(F.col(source_column).alias("source")).distinct(),
        ["source"],
        "place",
    )
    cycle = F.array(*(F.lit(float(weight)) for weight in pattern))
    return sources.select(
        "source", cycle[(F.col("place") - 1) % len(pattern)].alias("weight")
    )


def _source_join_key(source_column: str) -> Column:
    """Encode the source column as a non-null join key."""
    return F.coalesce(
        F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit("")
    )


def _build_weight_table(documents: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weights = create_local_df(
            documents.sparkSession, weights.items(), "source STRING, weight DOUBLE"
        )
    by_source = weights.filter("weight > 0").groupBy(
        _source_join_key("source").alias("pool")
    )
    return by_source.agg(F.sum("weight").cast("double").alias("weight"))


def _water_fill(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` by raising the level (words per unit weight) until no more sources hit their cap."""
    cap = F.col("source_size") * max_epochs
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= cap
        remaining_budget, uncapped_weight = sources.agg(
            F.sum("source_size") * share - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if not uncapped_weight or remaining_budget / uncapped_weight <= level:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), F.col("weight") * level)
            )
        level = remaining_budget / uncapped_weight


def _find_cutoff_draws(draws: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the cutoff (``last_draw``) for each source's fractional epoch by narrowing the range that contains it."""
    cutoffs = sources.selectExpr("pool", "target - epochs * source_size AS wanted")
    preceding_size = F.sum("size").over(
        Window.partitionBy("pool").orderBy("range")
    ) - F.col("size")
    for shift in _SHIFTS:
        draws = draws.withColumn("range", F.shiftright("draw", shift))
        cutoffs = materialize(
            draws.groupBy("pool", "range")
            .agg(F.sum("size").alias("size"))
            .join(cutoffs.select("pool", "wanted"), "pool")
            .withColumn("wanted", F.col("wanted") - preceding_size)
            .filter("wanted > 0 AND wanted <= size")
        )
        if shift:
            draws = materialize(
                lookup_join(draws, cutoffs, ["pool", "range"], "left_semi")
            )
    return cutoffs.selectExpr(
        "pool", "IF(2 * wanted >= size, range, range - 1) AS last_draw"
    )
