"""Cross-document line deduplication using only Spark SQL functions.

Aggregations and joins use 128-bit line hashes. The texts are shuffled once, to join them with the line positions to
drop. Skewed keys (lines shared by many documents) are partially aggregated before the shuffle, and their join
partitions can be split.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.llm.frames import (
    KEY_COLUMNS,
    stash_columns,
    content_key,
    named,
    restore_columns,
)
from coverlake.operators.joins import lookup_join

WHITE_SPACE = " \t\n\v\f\r"
_LINE_KEYS = ["line_high", "line_low"]


def drop_duplicate_lines(
    documents: DataFrame,
    *,
    min_documents: int = 2,
    min_length: int = 10,
    keep_first: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines duplicated across documents, adding ``n_lines`` (the original line count) and ``n_dropped``.

    Texts are split on line feeds, and lines are compared after trimming whitespace and lowercasing A-Z. A line of at
    least ``min_length`` code points that occurs in at least ``min_documents`` documents is dropped from all of them.
    With ``keep_first``, it is kept in the document with the smallest id.

    A null or empty text counts as one empty line and is left unchanged. A text with every line dropped becomes empty.
    Rows with the same id count as one document, as do all rows with a null id, which sort last. Runtime is linear in
    text length. Empty input returns no rows. Other columns pass through unless their names collide with an output
    column.
    """
    keyed_documents = stash_columns(
        documents, id=id_column, text=text_column, **content_key(id_column, text_column)
    )
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    line_hashes = (
        keyed_documents.select(
            *KEY_COLUMNS, "id", F.posexplode(lines).alias("position", "line")
        )
        .withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
        .filter(F.length("line") >= min_length)
        .withColumn("line", _ascii_lower(F.col("line")))
        .select(
            *KEY_COLUMNS,
            "id",
            "position",
            *named(**dict(zip(_LINE_KEYS, content_key("line").values()))),
        )
    )
    duplicate_hashes = (
        line_hashes.select(*_LINE_KEYS, "id")
        .distinct()
        .groupBy(*_LINE_KEYS)
        .agg(F.count("*").alias("documents"), F.min("id").alias("first"))
        .filter(F.col("documents") >= min_documents)
    )
    lines_to_drop = lookup_join(line_hashes, duplicate_hashes, _LINE_KEYS)
    if keep_first:
        lines_to_drop = lines_to_drop.filter("NOT id <=> first")
    positions_by_document = lines_to_drop.groupBy(*KEY_COLUMNS).agg(
        F.sort_array(F.collect_set("position")).alias("dropped")
    )

    dropped = F.col("dropped")
    return restore_columns(
        lookup_join(keyed_documents, positions_by_document, KEY_COLUMNS, "left"),
        documents,
        **{
            text_column: F.when(dropped.isNull(), F.col("text")).otherwise(
                _join_lines_excluding(lines, dropped)
            )
        },
        n_lines=F.size(lines).cast("long"),
        n_dropped=F.coalesce(F.array_size(dropped), F.lit(0)).cast("long"),
    )


def _ascii_lower(line: Column) -> Column:
    is_ascii = F.octet_length(line) == F.length(line)
    return F.when(is_ascii, F.lower(line)).otherwise(
        F.translate(line, ascii_uppercase, ascii_lowercase)
    )


def _join_lines_excluding(lines: Column, positions: Column) -> Column:
    """Concatenate the lines, skipping the sorted ``positions``. A mask avoids searching the positions for each line."""
    prev_positions = F.slice(F.array_prepend(positions, -1), 1, F.size(positions))
    mask_segments = F.zip_with(
        positions,
        prev_positions,
        lambda pos, prev: F.array_append(
            F.array_repeat(F.lit(False), pos - prev - 1), True
        ),
    )
    masked_lines = F.zip_with(
        lines,
        F.flatten(mask_segments),
        lambda line, is_dropped: F.when(is_dropped, None).otherwise(line),
    )
    return F.array_join(masked_lines, "\n")
