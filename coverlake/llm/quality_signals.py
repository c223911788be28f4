"""Text quality signals: metrics for the heuristic labellers, and hashed features for the classifier."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from coverlake.llm.words import STOP_WORDS, Words, hash_strings, splitmix64

_WORD_PATTERNS = {
    "lettered": r"\pL",
    "plain": r"""^[("'“«¿¡]?\pL[\p{Ll}\p{Lo}\pM'’-]*[)"”»]?[.,;:!?]?$""",
    "symbolic": r"[#$%&*+<=>@\\^_`{|}~]",
    "shouted": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "emphatic": r"[!?#$%&*]{2}",
    "closing": r"""[\pL\pN][.!?。]["”»)]?$""",
}
WORD_FEATURES = (*_WORD_PATTERNS, "stop_word", "stuttered", "repeated")


@dataclass(frozen=True)
class Labeller:
    """A labelling function that applies thresholds to one text metric.

    Votes +1 inside the ``good`` range and -1 outside the ``tolerable`` range. Abstains (0) otherwise, or if the text
    has fewer than ``min_words`` words. ``fault`` names the quality issue that the labeller detects.
    """

    measure: str
    fault: str
    good: tuple[float, float]
    tolerable: tuple[float, float]
    min_words: int = 5

    def vote(self, metrics: dict[str, np.ndarray]) -> np.ndarray:
        value = metrics[self.measure]
        is_good, is_tolerable = (
            (low <= value) & (value <= high)
            for low, high in (self.good, self.tolerable)
        )
        return np.select(
            [metrics["words"] < self.min_words, is_good, ~is_tolerable], [0, 1, -1]
        ).astype(np.int8)


LABELLERS = (
    Labeller("plain", "symbols", good=(0.7, 1), tolerable=(0.55, 1)),
    Labeller("symbolic", "symbols", good=(0, 0.05), tolerable=(0, 0.25)),
    Labeller("shouted", "shouting", good=(0, 0.15), tolerable=(0, 0.4)),
    Labeller("emphatic", "shouting", good=(0, 0.03), tolerable=(0, 0.2)),
    Labeller(
        "stuttered", "repetition", good=(0, 0.08), tolerable=(0, 0.25), min_words=10
    ),
    Labeller(
        "repeated", "repetition", good=(0, 0.25), tolerable=(0, 0.5), min_words=10
    ),
    Labeller(
        "top_word", "repetition", good=(0, 0.15), tolerable=(0, 0.25), min_words=30
    ),
    Labeller("lettered", "no sentences", good=(0.8, 1), tolerable=(0.6, 1)),
    Labeller(
        "stop_word",
        "no sentences",
        good=(0.1, 0.7),
        tolerable=(0.04, 0.8),
        min_words=30,
    ),
    Labeller(
        "closing",
        "no sentences",
        good=(0.015, 0.3),
        tolerable=(0.004, 0.5),
        min_words=60,
    ),
)


class Signals:
    """Quality signals for a batch of texts, stored as a bitmask of ``WORD_FEATURES`` per word."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = words = Words.of(texts)
        self._bare = pc.utf8_lower(pc.utf8_trim(words.vocabulary, ".,;:()\"'“”«»"))
        vocab_flags = [
            pc.match_substring_regex(words.vocabulary, pattern)
            for pattern in _WORD_PATTERNS.values()
        ]
        vocab_flags.append(pc.is_in(self._bare, pa.array(sorted(STOP_WORDS))))
        dup_word = (np.diff(words.places, prepend=-1) == 0) & (
            np.diff(words.owners, prepend=-1) == 0
        )
        dup_trigram = (
            pd.Series(words.run_hashes(3) + words.owners.astype(np.uint64))
            .duplicated()
            .to_numpy()
        )
        self._shapes = _pack_bits(vocab_flags)[words.places] | _pack_bits(
            [dup_word, dup_trigram]
        ) << len(vocab_flags)

    def measures(self) -> dict[str, np.ndarray]:
        """Return each text's word count, fraction of words with each feature, and most frequent word's fraction."""
        n_words = self.words.counts
        doc_idx, masks, counts = self._tally(self._shapes)
        totals = {
            name: np.bincount(doc_idx, counts * (masks >> bit & 1), len(n_words))
            for bit, name in enumerate(WORD_FEATURES)
        }
        doc_idx, _, counts = self._tally(self.words.places)
        totals["top_word"] = np.zeros_like(n_words)
        np.maximum.at(totals["top_word"], doc_idx, counts)
        return {"words": n_words} | {
            name: count / np.maximum(n_words, 1) for name, count in totals.items()
        }

    def features(self, dimension: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a sparse feature matrix in COO format: (document indices, feature indices, values).

        The values are square roots of the relative frequencies of hashed words and hashed word feature bitmasks.
        """
        word_buckets = (hash_strings(self._bare) % dimension).astype(np.int64)[
            self.words.places
        ]
        mask_buckets = (
            splitmix64(np.arange(1 << len(WORD_FEATURES))) % dimension
        ).astype(np.int64)[self._shapes]
        doc_idx, feature_idx, counts = map(
            np.concatenate, zip(self._tally(word_buckets), self._tally(mask_buckets))
        )
        return doc_idx, feature_idx, np.sqrt(counts / self.words.counts[doc_idx])

    def _tally(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count words grouped by document and value, returning (document indices, values, counts)."""
        packed_keys, counts = np.unique(
            self.words.owners << 32 | values, return_counts=True
        )
        return packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts


def _pack_bits(flags: list) -> np.ndarray:
    return sum(
        np.asarray(flag).astype(np.int64) << bit for bit, flag in enumerate(flags)
    )
