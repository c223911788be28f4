"""Deterministic train/test splits and cross-validation folds."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.operators.ordering import with_running_total

# Hex digits of the hash resolved per pass, so each pass collects at most 256 bucket counts.
_DIGITS_PER_PASS = 2


def holdout_condition(df: DataFrame, key: str, fraction: float, seed: int) -> Column:
    """Return a predicate that selects exactly ``ceil(fraction * n)`` of the n distinct non-null keys.

    Keys are selected in order of the MD5 of ``<seed>:<key>``. The cutoff is found by counting keys per hash prefix
    rather than by sorting, and the resulting filter needs no join.
    """
    key_hash = F.concat(F.md5(F.concat(F.lit(f"{seed}:"), key)), key)
    key_hashes = (
        df.select(key)
        .distinct()
        .select(key_hash.alias("ticket"))
        .filter("ticket IS NOT NULL")
    )
    prefix, remaining = "", None
    while True:
        prefix_length = len(prefix) + _DIGITS_PER_PASS
        candidates = key_hashes.filter(F.col("ticket").startswith(prefix))
        counts = sorted(
            candidates.groupBy(F.substring("ticket", 1, prefix_length))
            .count()
            .collect()
        )
        if remaining is None:
            remaining = math.ceil(fraction * sum(count for _, count in counts))
        if remaining == 0:
            return F.lit(False)
        for prefix, count in counts:
            if count == remaining:
                return F.substring(key_hash, 1, prefix_length) <= prefix
            if count > remaining:
                break
            remaining -= count


def assign_contiguous_folds(df: DataFrame, num_folds: int) -> DataFrame:
    """Sort by all columns and split into contiguous folds numbered from 1. Remainder rows go to the first folds.

    Duplicate rows are returned once per ``fold`` they span, with their count in that fold as ``weight``.
    """
    fold_size, remainder = divmod(df.count(), num_folds)
    bounds = [n * fold_size + min(n, remainder) for n in range(num_folds + 1)]
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    cumulative = with_running_total(row_counts, df.columns, "_copies", "_through")
    overlaps = [
        f"({fold}, least(_through, {bounds[fold]}L) - greatest(_through - _copies, {bounds[fold - 1]}L))"
        for fold in range(1, num_folds + 1)
    ]
    weighted = cumulative.selectExpr(
        *df.columns, f"inline(array({', '.join(overlaps)})) AS (fold, weight)"
    )
    return weighted.filter("weight > 0")
