"""Vectorized tokenization and n-gram hashing for batches of texts, plus the stop words used to detect prose."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The most frequent function words of English, German, French and Spanish, one paragraph per language.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he her his i in is it not of on or she that the their they
    this to was we were which will with you

    als an auch auf aus bei das dem den der des die ein eine einer er es für hat im in ist mit nach nicht sich sie
    sind und von war wird zu

    à au avec ce dans de des du elle en est et il la le les ne par pas plus pour que qui se son sont sur un une

    a al como con de del el en es la las lo los más no para pero por que se su sus un una y
    """.split())

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded tokens of a batch of texts, split on ASCII whitespace.

    For each token, ``places`` holds its index in ``vocabulary`` and ``owners`` the index of its text. Text i has
    ``counts[i]`` tokens.
    """

    vocabulary: pa.Array
    places: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        tokens = pc.ascii_split_whitespace(texts)
        non_empty = pc.greater(pc.binary_length(tokens.flatten()), 0)
        encoded = tokens.flatten().filter(non_empty).dictionary_encode()
        text_idx = pc.list_parent_indices(tokens).filter(non_empty).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_idx,
            np.bincount(text_idx, minlength=len(texts)),
        )

    def run_hashes(self, ngram_size: int) -> np.ndarray:
        """Hash the n-gram starting at each token, truncated at the end of its text."""
        padded_idx = np.arange(len(self.places)) + self.owners * ngram_size
        token_hashes = np.zeros(
            len(self.places) + (len(self.counts) + 1) * ngram_size, np.uint64
        )
        token_hashes[padded_idx] = hash_strings(self.vocabulary)[self.places]
        ngram_hashes = token_hashes[:-ngram_size].copy()
        for offset in range(1, ngram_size):
            ngram_hashes *= _GOLDEN_GAMMA
            ngram_hashes += token_hashes[offset : offset - ngram_size]
        return splitmix64(ngram_hashes[padded_idx])


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection on 64-bit integers in which every input bit affects every output bit."""
    values = values.astype(np.uint64) + _GOLDEN_GAMMA
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
