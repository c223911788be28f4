"""Language identification using prediction by partial matching (PPM).

Each language has a context tree with contexts of up to ``order`` bytes. A byte is encoded in the longest context in
which it was observed, after an escape from each longer one. Escapes follow method C with exclusions (Moffat,
"Implementing the PPM data compression scheme", 1990). The statistics are frozen after training, so a text's code length
is an exact sum over its bytes. The predicted language is the one with the shortest code length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverlake.llm.frames import stash_columns, restore_columns
from coverlake.llm.tasks import (
    byte_sizes,
    map_texts,
    iter_with_memory_release,
    share,
    slice_by_size,
)
from coverlake.operators.joins import lookup_join
from coverlake.sources.scratch import materialize

UNDETERMINED = "und"

_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "bits_per_byte": pa.float64()}
)
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)

# Limits memory use: each byte of text expands to several 64-bit values during encoding.
_CHUNK_BYTES = 1 << 19


@dataclass(frozen=True)
class ContextLevel:
    """All contexts of one length. An n-gram is a context plus the next byte, packed into a big-endian integer."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(
        cls,
        ngrams: np.ndarray,
        counts: np.ndarray,
        depth: int,
        backoff: ContextLevel | None,
    ) -> ContextLevel:
        contexts, context_indices, num_symbols = np.unique(
            ngrams >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_indices, counts) + num_symbols
        # An escape excludes the bytes seen in this context, leaving more probability mass for the rest after backoff.
        backoff_bits = (
            _lookup_sorted(backoff.grams, backoff.gram_bits, _last_bytes(ngrams, depth))
            if depth
            else np.full(len(ngrams), 8)
        )
        excluded_mass = np.bincount(context_indices, 2.0**-backoff_bits)
        return cls(
            ngrams,
            np.log2(totals[context_indices] / counts),
            contexts,
            np.log2(totals * (1 - excluded_mass) / num_symbols),
        )


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, stored as levels from the empty context to the longest."""

    order: int
    trees: dict[str, list[ContextLevel]]

    def code_lengths(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return code lengths in bits, with shape (texts, languages), and the number of bytes encoded per text."""
        bits = np.zeros((len(texts), len(self.trees)))
        byte_counts = np.zeros(len(texts))
        for text_indices, lengths, ngrams in _iter_ngrams(texts, self.order):
            inverse, unique_ngrams = pd.factorize(ngrams)
            offsets = np.cumsum(lengths) - lengths
            np.add.at(byte_counts, text_indices, lengths)
            for lang_index, tree in enumerate(self.trees.values()):
                np.add.at(
                    bits[:, lang_index],
                    text_indices,
                    np.add.reduceat(
                        _ngram_code_lengths(tree, unique_ngrams)[inverse], offsets
                    ),
                )
        return bits, byte_counts

    def predict(self, texts: pa.Array) -> list[tuple]:
        unknown = (UNDETERMINED, 0.0, None)
        if not self.trees:
            return [unknown] * len(texts)
        bits, byte_counts = self.code_lengths(texts.to_pylist())
        min_bits = bits.min(axis=1)
        posterior = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        labels = np.array(list(self.trees), object)[bits.argmin(axis=1)]
        has_letters = pc.match_substring_regex(texts, r"\pL").to_pylist()
        return [
            row if is_valid else unknown
            for is_valid, row in zip(
                has_letters, zip(labels, posterior, min_bits / byte_counts)
            )
        ]


def train_language_model(
    documents: DataFrame,
    *,
    order: int = 3,
    max_grams: int = 2_000_000,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Train a PPM model from the byte n-gram counts of the full texts.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time. Texts are lowercased,
    and each run of non-letter ASCII characters is collapsed to one space. The model has at most ``max_grams`` nodes of
    32 bytes, split evenly across languages. A tree that exceeds its budget has its rarest branches pruned, and their
    bytes back off to a shorter context.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be between 0 and 6")
    labelled = documents.select(
        F.col(language_column).cast("string"), F.col(text_column).cast("string")
    )
    labelled = labelled.toDF("language", "text").where(
        F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    max_order_counts = labelled.mapInArrow(
        partial(_count_ngrams, order), "language STRING, gram BIGINT, count BIGINT"
    )
    suffixes = F.array(
        *(
            F.col("gram").bitwiseAND((1 << 8 * depth + 8) - 1)
            for depth in range(order + 1)
        )
    )
    counts = materialize(
        max_order_counts.groupBy("language", "gram")
        .agg(F.sum("count").alias("count"))
        .select("language", "count", F.posexplode(suffixes).alias("depth", "gram"))
        .groupBy("language", "depth", "gram")
        .agg(F.sum("count").alias("count"))
    )
    nodes = (
        _keep_top_ngrams(counts, max_grams).toArrow().to_pandas().sort_values("gram")
    )
    return LanguageModel(
        order,
        {
            language: _build_context_tree(group, order)
            for language, group in nodes.groupby("language")
        },
    )


def identify_language(
    documents: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its posterior probability ``score``, and ``bits_per_byte``.

    Only the text column is used, and it is processed in full, in bounded chunks. Null, empty or letterless texts get
    ``und`` with score 0, as do all texts if the model has no languages. Ties go to the first language in code point
    order, and duplicate rows get the same prediction. Empty input returns no rows. Other columns pass through unless
    their names collide with an output column.
    """
    shared_model = share(documents.sparkSession, model)
    prediction = map_texts(
        lambda texts: shared_model.value.predict(texts), text_column, _PREDICTION_TYPE
    )
    return documents.withColumns(
        {name: prediction[name] for name in _PREDICTION_TYPE.names}
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.8,
    max_bits_per_byte: float = 8.0,
    languages: list[str] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, identified as one of ``languages`` (default: any) with at least ``min_score``.

    The score is relative to the trained languages, so text in an unseen language is still assigned to one of them.
    Such text is dropped if its code length exceeds ``max_bits_per_byte``, which defaults to the uncompressed size.
    Edge cases follow ``identify_language``, so null, empty and letterless texts are dropped.
    """
    target_languages = (
        [name for name in model.trees if name != UNDETERMINED]
        if languages is None
        else languages
    )
    predictions = identify_language(stash_columns(documents, text=text_column), model)
    is_confident = (F.col("score") >= min_score) & (
        F.coalesce("bits_per_byte", F.lit(0.0)) <= max_bits_per_byte
    )
    return restore_columns(
        predictions.where(F.col("lang_pred").isin(target_languages) & is_confident),
        documents,
    )


def _iter_ngrams(
    texts: list[str], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Split texts into bounded chunks and yield (text indices, chunk lengths, n-grams) for each batch of chunks."""
    text_indices, chunks = [], []
    for text_index, text in enumerate(texts):
        padded = (
            b" " * order
            + b" ".join(text.lower().encode().translate(_LETTERS_ONLY).split())
            + b" "
        )
        for start in range(0, len(padded) - order, _CHUNK_BYTES):
            text_indices.append(text_index)
            chunks.append(padded[start : start + _CHUNK_BYTES + order])
    sizes = np.array([len(chunk) for chunk in chunks], np.int64)
    for batch_slice in slice_by_size(sizes, _CHUNK_BYTES):
        data = b"".join(chunks[batch_slice])
        windows = np.ndarray(len(data), ">u8", data + bytes(8), strides=(1,))
        valid_mask = np.ones(len(data), bool)
        valid_mask[np.cumsum(sizes[batch_slice])[:, None] - np.arange(1, order + 1)] = (
            False
        )
        yield np.array(text_indices[batch_slice]), sizes[batch_slice] - order, (
            windows >> 8 * (7 - order)
        ).view(np.int64)[valid_mask]


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_with_memory_release(batches):
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for row_slice in slice_by_size(byte_sizes(texts)):
                for _, _, ngrams in _iter_ngrams(texts[row_slice].to_pylist(), order):
                    unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                    yield pa.record_batch(
                        {
                            "language": pa.repeat(language, len(unique_ngrams)),
                            "gram": unique_ngrams,
                            "count": counts,
                        }
                    )


def _keep_top_ngrams(counts: DataFrame, max_grams: int) -> DataFrame:
    """Prune n-grams by a per-language count threshold. Suffixes of a kept n-gram are at least as frequent, so remain."""
    language_budget = max_grams // max(counts.select("language").distinct().count(), 1)
    binned = counts.withColumn("grade", F.floor(4 * F.log2("count")))
    running_total = F.sum("grams").over(
        Window.partitionBy("language").orderBy(F.desc("grade"))
    )
    bins = (
        binned.groupBy("language", "grade")
        .agg(F.count("*").alias("grams"))
        .withColumn("grams", running_total)
    )
    return lookup_join(
        binned, bins.where(F.col("grams") <= language_budget), ["language", "grade"]
    ).select(counts.columns)


def _build_context_tree(nodes: pd.DataFrame, order: int) -> list[ContextLevel]:
    levels = []
    for depth in range(order + 1):
        level_nodes = nodes[nodes["depth"] == depth]
        backoff = levels[-1] if levels else None
        levels.append(
            ContextLevel.from_counts(
                level_nodes["gram"].to_numpy(),
                level_nodes["count"].to_numpy(),
                depth,
                backoff,
            )
        )
    return levels


def _ngram_code_lengths(tree: list[ContextLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return the code length of each n-gram's last byte. The order -1 fallback is uniform over all 256 bytes."""
    bits = np.full(len(ngrams), 8.0)
    for depth, level in enumerate(tree):
        suffixes = _last_bytes(ngrams, depth + 1)
        symbol_bits = _lookup_sorted(level.grams, level.gram_bits, suffixes)
        escape_bits = _lookup_sorted(
            level.contexts, level.escape_bits, suffixes >> 8, missing=0.0
        )
        bits = np.where(np.isnan(symbol_bits), escape_bits + bits, symbol_bits)
    return bits


def _last_bytes(ngrams: np.ndarray, num_bytes: int) -> np.ndarray:
    return ngrams & ((1 << 8 * num_bytes) - 1)


def _lookup_sorted(
    keys: np.ndarray,
    values: np.ndarray,
    query_keys: np.ndarray,
    missing: float = math.nan,
) -> np.ndarray:
    if not len(keys):
        return np.full(len(query_keys), missing)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], missing)
