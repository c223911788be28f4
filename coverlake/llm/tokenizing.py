"""BPE encoding of a single text: splitting it into chunks, encoding them, and re-encoding the chunk boundaries."""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from tokenizers import Tokenizer

# The characters with Unicode's White_Space property.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD_END = re.compile(rf"[^{_SPACE}](?=[{_SPACE}])")
_LAST_WORD_END = re.compile(rf"(?s).*{_WORD_END.pattern}")


@dataclass(frozen=True)
class Chunker:
    """Content-defined chunker that splits where a rolling hash of the last 16 characters is below a threshold.

    Identical passages are therefore split the same way regardless of their offset. Chunks average a little over
    ``spacing`` characters, and a boundary can fall in the middle of a word.
    """

    spacing: int = 512

    def split(self, text: str) -> list[tuple[str, bytes | None]]:
        """Return the chunks and their 128-bit fingerprints. A chunk with no word end is not reusable and gets None."""
        hashes = np.frombuffer(text.encode("utf-32-le"), np.uint32) * np.uint32(
            0x9E3779B1
        )
        hashes ^= hashes >> 15
        for lag in (1, 2, 4, 8):
            hashes[lag:] += hashes[:-lag] << 2 * lag
        boundaries = [0]
        for boundary in np.flatnonzero(hashes < 2**32 // self.spacing).tolist():
            if boundary - boundaries[-1] > self.spacing // 4:
                boundaries.append(boundary)
        chunks = (
            text[start:stop] for start, stop in pairwise([*boundaries, len(text)])
        )
        return [
            (
                chunk,
                (
                    xxhash.xxh3_128_digest(chunk.encode())
                    if _WORD_END.search(chunk)
                    else None
                ),
            )
            for chunk in chunks
        ]


class Codec:
    """Wraps a ``tokenizers`` BPE tokenizer, with special token insertion, truncation and padding disabled.

    Tokens must never span from the end of a word into the following whitespace or punctuation, which usually holds for
    byte-level and word-level BPE. This lets each worker cache the tokens of up to ``max_cached_words`` words. Token ids
    are stored as packed bytes.
    """

    def __init__(self, tokenizer: Tokenizer, max_cached_words: int = 600_000) -> None:
        tokenizer = Tokenizer.from_str(tokenizer.to_str())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._tokens = pa.array(
            map(tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1)),
            pa.string(),
        )
        self._id_type = np.dtype(
            np.uint16 if len(self._tokens) <= 1 << 16 else np.uint32
        )
        self._known = _WordCache(tokenizer, self._id_type.char, max_cached_words)

        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        punctuation = re.escape(
            "".join(sorted(set(string.punctuation) - set("".join(added_tokens))))
        )
        self._words = re.compile(
            rf"[{_SPACE}]*+(?:[A-Za-zÀ-ÖØ-öø-ÿ]++(?=[ {punctuation}])|[^{_SPACE}]++)|[{_SPACE}]+"
        )
        probe = " ".join(
            [
                "It's  the\n\n end of\tthe 12 cafés",
                *added_tokens,
                *(f"the{mark}" for mark in string.punctuation),
            ]
        )
        if self.encode(probe) != self._known.encode(probe):
            raise ValueError(
                "this tokenizer joins words with what follows them, so it cannot encode them apart"
            )

    @classmethod
    def from_file(cls, path: str, base_dir: str | None = None) -> Codec:
        """Load a tokenizer JSON file. Relative paths resolve against ``base_dir``, by default ``$TOKENIZER_DIR``."""
        return cls(
            Tokenizer.from_file(
                str(Path(base_dir or os.environ.get("TOKENIZER_DIR", ""), path))
            )
        )

    def encode(self, text: str) -> bytes:
        return b"".join(map(self._known.__getitem__, self._words.findall(text)))

    def join(self, text: str, chunks: Iterable[tuple[int, bytes]]) -> bytes:
        """Merge consecutive, separately encoded chunks, given as (length, ids) pairs, into the text's token ids.

        A window of whole words around each boundary is re-encoded. The window doubles until both sides reproduce the
        chunks' own ids and its outermost tokens are unchanged. Its encoding then replaces the ids that it covers.
        """
        ids = bytearray()
        boundary = 0
        id_size = self._id_type.itemsize
        for length, chunk_ids in chunks:
            chunk_end, radius = boundary + length, 8
            while True:
                left_match = _LAST_WORD_END.match(text, 0, max(boundary - radius, 0))
                right_match = _WORD_END.search(text, boundary + radius, chunk_end)
                start = left_match.end() if left_match else 0
                stop = right_match.end() if right_match else chunk_end
                left, right, window = map(
                    self.encode,
                    (text[start:boundary], text[boundary:stop], text[start:stop]),
                )
                left_stable = (
                    not left_match
                    or ids.endswith(left)
                    and window[:id_size] == left[:id_size]
                )
                right_stable = (
                    not right_match
                    or chunk_ids.startswith(right)
                    and window[-id_size:] == right[-id_size:]
                )
                if left_stable and right_stable:
                    break
                radius *= 2
            ids[len(ids) - len(left) :] = window + chunk_ids[len(right) :]
            boundary = chunk_end
        return bytes(ids)

    def to_lists(self, packed: list[bytes]) -> pa.ListArray:
        offsets = np.cumsum([0, *map(len, packed)]) // self._id_type.itemsize
        ids = np.frombuffer(b"".join(packed), self._id_type)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list, keeping special tokens. Null lists give empty strings; null or unknown ids are skipped."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_valid = (flat_ids >= 0) & (flat_ids < len(self._tokens))
        ends = np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())
        offsets = np.append(
            0, ends - np.flatnonzero(~is_valid).searchsorted(ends)
        ).astype(np.int32)
        if self._tokenizer.decoder is None and not self._tokens.null_count:
            return pc.binary_join(
                pa.ListArray.from_arrays(
                    offsets, self._tokens.take(flat_ids[is_valid])
                ),
                " ",
            )
        rows = np.split(flat_ids[is_valid], offsets[1:])[:-1]
        return pa.array(
            [
                self._tokenizer.decode(row.tolist(), skip_special_tokens=False)
                for row in rows
            ],
            pa.string(),
        )


class _WordCache(dict):
    """Lazily caches packed token ids by word. Long words are not cached, and the cache is cleared when full."""

    def __init__(self, tokenizer: Tokenizer, type_code: str, max_size: int) -> None:
        self._tokenizer = tokenizer
        self._type_code = type_code
        self._limit = max_size

    def encode(self, text: str) -> bytes:
        return array(
            self._type_code, self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(word) <= 40:
            if len(self) >= self._limit:
                self.clear()
            self[word] = ids
        return ids
