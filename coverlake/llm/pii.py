"""Pseudonymize PII with keyed surrogates that keep the text usable.

The first pass extracts the distinct entities in the corpus and generates a surrogate for each, retrying if it collides
with a real value or another entity's surrogate. First attempts are reproducible from the key alone, so only the few
entities that needed a retry are joined back to their documents for the second pass, which rewrites the texts.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.llm.frames import stash_columns, restore_columns
from coverlake.llm.pii_detection import find_mentions, replace_mentions
from coverlake.llm.surrogates import SurrogateGenerator, format_surrogate
from coverlake.llm.tasks import map_slices, map_texts
from coverlake.operators.joins import lookup_join, union_all
from coverlake.sources.scratch import materialize, materialize_as_parquet

MAX_ATTEMPTS = 200

_ENTITY_TYPE = pa.struct(
    {"identity": pa.binary(), "kind": pa.string(), "template": pa.string()}
)
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
_REWRITE_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})


def pseudonymize_pii(
    documents: DataFrame, key: str | bytes, *, text_column: str = "text"
) -> DataFrame:
    """Replace PII in each row's text, and add ``n_entities`` and the surrogate ``spans`` (kind, start, end).

    Names, addresses (street, email, IP and MAC), numbers (phone, card, bank account, social security and document),
    credentials and private keys are replaced with synthetic values of the same kind, gender, script and format. Across
    the corpus, each value maps to one surrogate regardless of formatting, distinct values get distinct surrogates, and
    no surrogate equals a detected value. A surrogate deviates from its format's length only when that format is nearly
    exhausted. Output is deterministic for a given secret key and corpus, and without the key, surrogates cannot be
    matched against guessed values.

    Texts are scanned in full. Null, empty and PII-free texts are unchanged and have no spans. If several entities get
    the same surrogate on the same attempt, it is assigned to the one with the lowest keyed hash. Duplicate rows are
    rewritten identically, and empty input returns no rows. Other columns pass through unless their names collide with
    an output column.
    """
    if not key:
        raise ValueError("the key must not be empty")
    maker = SurrogateGenerator(key.encode() if isinstance(key, str) else key)
    rows = stash_columns(
        documents,
        text=F.col(text_column).cast("string"),
        text_hash=F.xxhash64(text_column),
    )
    detected = rows.select(
        "text_hash",
        map_texts(
            partial(_extract_entities, maker), "text", pa.list_(_ENTITY_TYPE)
        ).alias("entities"),
    )
    mentions = materialize_as_parquet(detected, "entities").select(
        "text_hash", F.explode("entities").alias("entity")
    )

    redrawn = _resolve_surrogate_collisions(
        mentions.select("entity").distinct(), maker
    ).filter("attempt > 0")
    by_text = lookup_join(mentions, redrawn, "entity").distinct().groupBy("text_hash")
    overrides = materialize_as_parquet(
        by_text.agg(F.collect_list(F.struct("entity", "attempt")).alias("redrawn")),
        "redrawn",
    )

    result = map_slices(
        partial(_rewrite_texts, maker), ["text", "redrawn"], _REWRITE_RESULT_TYPE
    )
    return restore_columns(
        lookup_join(rows, overrides, "text_hash", "left"),
        documents,
        **{text_column: F.coalesce(result["text"], "text")},
        n_entities=F.size(result["spans"]).cast("long"),
        spans=result["spans"],
    )


def _resolve_surrogate_collisions(
    entities: DataFrame, maker: SurrogateGenerator
) -> DataFrame:
    """Return each ``entity`` with the ``attempt`` that produced a collision-free surrogate."""
    pending = materialize(entities)
    reserved = [pending.selectExpr("entity.identity AS claim")]
    resolved = []
    for attempt in range(MAX_ATTEMPTS):
        surrogate_id = map_slices(
            partial(_compute_surrogate_identities, maker, attempt),
            [f"entity.{name}" for name in _ENTITY_TYPE.names],
            pa.binary(),
        )
        candidates = materialize(
            pending.withColumn("claim", surrogate_id)
            .groupBy("claim")
            .agg(F.min("entity").alias("entity"))
        )
        accepted = materialize(
            candidates.join(union_all(reserved), "claim", "left_anti")
        )
        reserved.append(accepted.select("claim"))
        resolved.append(accepted.select("entity", F.lit(attempt).alias("attempt")))
        pending = materialize(pending.join(accepted, "entity", "left_anti"))
        if pending.isEmpty():
            return union_all(resolved)
    raise RuntimeError(
        f"some entities found no free surrogate in {MAX_ATTEMPTS} attempts"
    )


def _compute_surrogate_identities(
    maker: SurrogateGenerator, attempt: int, *columns: pa.Array
) -> list[bytes]:
    """Compute the identity hash of each entity's surrogate as if it were a real value."""
    entities = zip(*(column.to_pylist() for column in columns))
    return [
        maker.identity(kind, maker.draw(identity, kind, template, attempt))
        for identity, kind, template in entities
    ]


def _extract_entities(maker: SurrogateGenerator, texts: pa.Array) -> list[list[tuple]]:
    entities = [[]] * len(texts)
    for index, _, mentions in find_mentions(texts):
        entities[index] = sorted(set(map(maker.describe, mentions)))
    return entities


def _rewrite_texts(
    maker: SurrogateGenerator, texts: pa.Array, redrawn: pa.Array
) -> list[tuple]:
    """Return the rewritten texts and their spans, using None for unchanged texts to avoid sending them back."""
    results = [(None, [])] * len(texts)
    for index, text, mentions in find_mentions(texts.fill_null("")):
        attempts = {
            tuple(entry["entity"].values()): entry["attempt"]
            for entry in redrawn[index].as_py() or []
        }
        replacements, spans, offset = [], [], 0
        for mention in mentions:
            entity = maker.describe(mention)
            replacements.append(
                format_surrogate(mention, maker.draw(*entity, attempts.get(entity, 0)))
            )
            spans.append(
                (
                    mention.kind,
                    mention.start + offset,
                    mention.start + offset + len(replacements[-1]),
                )
            )
            offset += len(replacements[-1]) - len(mention.value)
        results[index] = replace_mentions(text, mentions, replacements), spans
    return results
