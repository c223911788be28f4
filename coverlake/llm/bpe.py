"""BPE encoding and decoding. The encoder reuses token ids for chunks shared between documents.

Texts are split with content-defined chunking, and chunk fingerprints are aggregated across the corpus. A chunk found in
several documents is encoded once, in the first of them, and its token ids are joined to the others. The remaining text
of each document is then encoded and the chunk boundaries are repaired. Texts are shuffled once, in compressed form.
Only the tokenizer is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.llm.frames import KEY_COLUMNS, content_key, named
from coverlake.llm.tasks import (
    list_sizes,
    map_slices,
    map_texts,
    iter_with_memory_release,
    share,
    slice_by_size,
)
from coverlake.llm.tokenizing import Chunker, Codec
from coverlake.operators.joins import lookup_join
from coverlake.sources.scratch import materialize_as_parquet


def encode_documents(
    documents_df: DataFrame,
    codec: Codec,
    *,
    chunker: Chunker = Chunker(),
    decode: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids`` and ``reused_chars`` (characters in shared chunks).

    The token ids are identical to those from tokenizing the whole text at once, regardless of length. With ``decode``,
    the same task also decodes them into a ``decoded`` column, which avoids a second round trip to Python.

    Null or empty text has no tokens. Document ids may be null or non-unique, and duplicate rows are preserved.
    Duplicates within an input partition are encoded as one document and share chunks with those in other partitions,
    so no single task has to write them all. Empty input produces empty output. Other columns are ignored.
    """
    shared = share(documents_df.sparkSession, codec)
    key_exprs = content_key(id_column, text_column, F.spark_partition_id())
    keyed_df = documents_df.select(
        named(doc_id=id_column, text=text_column, **key_exprs)
    )
    fingerprints = map_texts(
        partial(_fingerprint_chunks, chunker), "text", pa.list_(pa.binary())
    )
    doc_chunks_df = materialize_as_parquet(
        keyed_df.select(*KEY_COLUMNS, fingerprints.alias("chunks")), "chunks"
    )
    doc_chunks_df = doc_chunks_df.select(
        *KEY_COLUMNS, F.explode("chunks").alias("chunk")
    )
    assignments_df = (
        doc_chunks_df.groupBy("chunk")
        .agg(
            F.min(F.struct(*KEY_COLUMNS)).alias("first"),
            F.max(KEY_COLUMNS[0]).alias("last"),
        )
        .filter(F.col("first")[KEY_COLUMNS[0]] < F.col("last"))
        .select("first.*", "chunk")
        .groupBy(*KEY_COLUMNS)
        .agg(F.collect_list("chunk").alias("chunks"))
    )
    # Both joins below read all of these columns, so that Spark can reuse a single shuffle exchange.
    texts_df = (
        keyed_df.select(
            *KEY_COLUMNS,
            "doc_id",
            *named(
                size=F.octet_length("text"),
                text=map_texts(_compress, "text", pa.binary()),
            ),
        )
        .groupBy(*KEY_COLUMNS)
        .agg(
            *(F.first(name).alias(name) for name in ("doc_id", "size", "text")),
            F.count("*").alias("repeats"),
        )
    )
    encoded_df = texts_df.join(assignments_df, KEY_COLUMNS).mapInArrow(
        partial(_encode_chunks, shared, chunker), "chunk BINARY, ids BINARY"
    )
    reusable_df = (
        lookup_join(doc_chunks_df, encoded_df, "chunk")
        .groupBy(*KEY_COLUMNS)
        .agg(F.collect_set(F.concat("chunk", "ids")).alias("known"))
    )

    result_types = {"token_ids": "ARRAY<INT>", "reused_chars": "BIGINT"} | (
        {"decoded": "STRING"} if decode else {}
    )
    column_types = {
        "doc_id": keyed_df.schema["doc_id"].dataType.simpleString(),
        "repeats": "BIGINT",
    } | result_types
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in column_types.items()
    )
    tokens_df = texts_df.join(reusable_df, KEY_COLUMNS, "left").mapInArrow(
        partial(_encode_texts, shared, chunker, decode), schema
    )
    return tokens_df.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), "repeats"))
    ).select("doc_id", *result_types)


def decode_documents(
    df: DataFrame, codec: Codec, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids into a ``decoded`` column, keeping special tokens.

    A null or empty list decodes to an empty string, and null or unknown ids are skipped. Empty input produces empty
    output. Other columns pass through, except that an existing ``decoded`` column is replaced.
    """
    shared = share(df.sparkSession, codec)
    decoded = map_slices(
        lambda token_ids: shared.value.decode(token_ids),
        [ids_column],
        pa.string(),
        list_sizes,
    )
    return df.withColumn("decoded", decoded)


def _fingerprint_chunks(chunker: Chunker, texts: pa.Array) -> list[list[bytes]]:
    return [
        sorted({fingerprint for _, fingerprint in chunker.split(text) if fingerprint})
        for text in texts.to_pylist()
    ]


def _compress(texts: pa.Array) -> list[bytes]:
    return list(
        map(zstandard.ZstdCompressor().compress, texts.cast(pa.binary()).to_pylist())
    )


def _decompress_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slice each batch by text size and yield every slice with its decompressed texts."""
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in iter_with_memory_release(batches):
        for row_slice in slice_by_size(batch["size"].fill_null(0).to_numpy()):
            yield batch[row_slice], [
                decompress(text).decode()
                for text in batch["text"][row_slice].to_pylist()
            ]


def _encode_chunks(
    shared: Broadcast, chunker: Chunker, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, texts in _decompress_batches(batches):
        fingerprints, packed_ids = [], []
        for text, assigned_fingerprints in zip(texts, batch["chunks"].to_pylist()):
            chunks = {fingerprint: chunk for chunk, fingerprint in chunker.split(text)}
            fingerprints += assigned_fingerprints
            packed_ids += [
                shared.value.encode(chunks[fingerprint])
                for fingerprint in assigned_fingerprints
            ]
        yield pa.record_batch({"chunk": fingerprints, "ids": packed_ids})


def _encode_texts(
    shared: Broadcast, chunker: Chunker, decode: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codec = shared.value
    for batch, texts in _decompress_batches(batches):
        packed_ids, reused_chars = zip(
            *map(
                partial(_assemble_token_ids, codec, chunker),
                texts,
                batch["known"].to_pylist(),
            )
        )
        token_ids = codec.to_lists(packed_ids)
        result = {
            "doc_id": batch["doc_id"],
            "repeats": batch["repeats"],
            "token_ids": token_ids,
            "reused_chars": list(reused_chars),
        }
        yield pa.record_batch(
            result | ({"decoded": codec.decode(token_ids)} if decode else {})
        )


def _assemble_token_ids(
    codec: Codec, chunker: Chunker, text: str, entries: list[bytes] | None
) -> tuple[bytes, int]:
    """Return a text's packed token ids and reused character count. Each entry is a fingerprint followed by packed ids."""
    if not entries:
        return codec.encode(text), 0
    cached_ids = {entry[:16]: entry[16:] for entry in entries}
    segments, reused_chars = [], 0
    for is_cached, group in groupby(
        chunker.split(text), lambda chunk: chunk[1] in cached_ids
    ):
        chunks, fingerprints = zip(*group)
        if is_cached:
            segments += [
                (len(chunk), cached_ids[fingerprint])
                for chunk, fingerprint in zip(chunks, fingerprints)
            ]
            reused_chars += sum(map(len, chunks))
        else:
            uncached_text = "".join(chunks)
            segments.append((len(uncached_text), codec.encode(uncached_text)))
    return codec.join(text, segments), reused_chars
