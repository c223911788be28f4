"""Content fingerprints for feeds stored as a single file or a directory of files.

Each file is treated as one large integer and reduced modulo a 256-bit prime (Karp and Rabin, 1987). The hash depends on
every byte and its position, and partial hashes combine exactly, so a file of any size can be hashed in parallel
regardless of split boundaries. It detects accidental changes but is not cryptographically secure.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from coverlake.operators.joins import union_all
from coverlake.session import register_module_by_value
from coverlake.sources.files import HadoopFileSystem

register_module_by_value(__name__)

# The brainpoolP256r1 prime (RFC 5639). It has no special structure that could cause collisions on patterned data.
_HASH_MODULUS = 0xA9FB57DBA1EEA9BC3E660A909D838D726E3BF623D52620282013481D1F6E5377
_SPLIT_SUMMARY_SCHEMA = "feed STRING, file STRING, size BIGINT, start BIGINT, lines BIGINT, bytes BIGINT, rest STRING, header STRING"
_BYTE_ORDER_MARK_SIZE = 3


@dataclass(frozen=True)
class FeedSummary:
    """A feed's checksum, row count (newlines minus one per file), and the header line of each file that has one."""

    checksum_sha256: str
    row_count: int
    headers: Mapping[str, str]


def summarize_feeds(
    spark: SparkSession, paths: Mapping[str, str]
) -> dict[str, FeedSummary]:
    """Summarize all existing feeds in a single Spark job that collects one row per file split.

    A directory is hashed as a multiset of files. File names, timestamps and empty files do not affect the checksum.
    """
    splits_by_feed = {
        feed: defaultdict(list)
        for feed, path in paths.items()
        if HadoopFileSystem(spark, path).exists(path)
    }
    if splits_by_feed:
        lines = union_all(
            _read_lines(spark, feed, paths[feed]) for feed in splits_by_feed
        )
        for split in sorted(
            lines.mapInArrow(_reduce_splits, _SPLIT_SUMMARY_SCHEMA).collect(),
            key=lambda split: split.start,
        ):
            splits_by_feed[split.feed][split.file].append(split)
    return {
        feed: _combine_file_summaries(splits_by_file)
        for feed, splits_by_file in splits_by_feed.items()
    }


def _read_lines(spark: SparkSession, feed: str, path: str) -> DataFrame:
    metadata = F.col("_metadata")
    columns = [
        F.lit(feed),
        metadata.file_path,
        metadata.file_size,
        metadata.file_block_start,
        F.col("value").cast("binary"),
    ]
    return (
        spark.read.text(path, lineSep="\n")
        .select(columns)
        .toDF("feed", "file", "size", "start", "line")
    )


def _reduce_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    splits: dict[tuple, dict] = {}
    for batch in batches:
        key_changes = sum(
            np.asarray(pc.not_equal(batch[name][1:], batch[name][:-1]))
            for name in ("feed", "file", "start")
        )
        for start, stop in pairwise(
            [0, *(np.flatnonzero(key_changes) + 1).tolist(), len(batch)]
        ):
            (metadata,) = batch.drop_columns("line").slice(start, 1).to_pylist()
            split = splits.setdefault(
                tuple(metadata.values()),
                metadata | {"lines": 0, "bytes": 0, "rest": 0, "header": ""},
            )
            data = (
                pc.binary_join(
                    pa.ListArray.from_arrays([start, stop], batch["line"]), b"\n"
                )[0].as_py()
                + b"\n"
            )
            split["lines"] += stop - start
            split["bytes"] += len(data)
            split["rest"] = _extend_rolling_hash(
                split["rest"], int.from_bytes(data), len(data)
            )
            split["header"] = split["header"] or _first_line(data)
    for split in splits.values():
        yield pa.RecordBatch.from_pylist([split | {"rest": str(split["rest"])}])


def _first_line(data: bytes) -> str:
    return (
        data.lstrip().partition(b"\n")[0].partition(b"\r")[0].decode(errors="replace")
    )


def _extend_rolling_hash(prefix_hash: int, chunk_value: int, chunk_size: int) -> int:
    return (
        prefix_hash * pow(256, chunk_size, _HASH_MODULUS) + chunk_value
    ) % _HASH_MODULUS


def _combine_file_summaries(splits_by_file: Mapping[str, list[Row]]) -> FeedSummary:
    digests, row_count, headers = [], 0, {}
    for file_path, splits in splits_by_file.items():
        file_hash, file_size = 0, splits[0].size
        for split in splits:
            file_hash = _extend_rolling_hash(file_hash, int(split.rest), split.bytes)
            if split.header:
                headers.setdefault(file_path, split.header)
        # The text reader hides the BOM and whether the file ends with a newline. Infer both from the file size.
        missing_final_newline = file_size - sum(split.bytes for split in splits) in (
            -1,
            _BYTE_ORDER_MARK_SIZE - 1,
        )
        row_count += max(
            sum(split.lines for split in splits) - missing_final_newline - 1, 0
        )
        digests.append(f"{file_size}:{file_hash}")
    return FeedSummary(
        hashlib.sha256(" ".join(sorted(digests)).encode()).hexdigest(),
        row_count,
        headers,
    )
