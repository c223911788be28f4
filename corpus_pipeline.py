"""Pipeline that turns raw documents into a tokenized training mix. This module is part of ``coverlake.llm``.

Each stage consumes the full output of the previous one. Stage outputs are checkpointed to Parquet, so losing an
executor only reruns tasks of the current stage. Stages can be scheduled as separate jobs, so each stage that sends
text to Python workers configures its session with ``limit_arrow_batch_size``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.llm.frames import stash_columns, restore_columns
from coverlake.llm.language_id import filter_by_language, train_language_model
from coverlake.llm.line_dedup import WHITE_SPACE, drop_duplicate_lines
from coverlake.llm.minhash import drop_near_duplicates
from coverlake.llm.mixing import cycle_weights, mix_sources
from coverlake.llm.queries import SOURCE_WEIGHTS, read_table, tokenize_documents
from coverlake.llm.tasks import limit_arrow_batch_size
from coverlake.sources.scratch import materialize_as_parquet


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and keep the texts it identifies with confidence.

    Null texts and texts without letters are dropped. Unlabelled documents are classified like any other. If no
    document has a label, no language can be identified and all rows are dropped.
    """
    limit_arrow_batch_size(spark)
    return filter_by_language(docs, train_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each duplicate line only in the first document that contains it, and recompute ``n_chars``.

    Documents left blank by deduplication are dropped. Null and empty texts have no lines to remove and are kept.
    """
    deduped_df = drop_duplicate_lines(stash_columns(docs, doc_id="doc_id", text="text"))
    remaining_df = deduped_df.filter(
        (F.col("n_dropped") == 0) | (F.btrim("text", F.lit(WHITE_SPACE)) != "")
    )
    return restore_columns(
        remaining_df, docs, text="text", n_chars=F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of near duplicates or duplicate rows. Texts without words do not match each other."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mix_by_source_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample by source weight, returning each document zero to three times. Null counts as its own source."""
    return mix_sources(docs, cycle_weights(docs, SOURCE_WEIGHTS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids and digests for every row of the mix, including duplicates. Null or empty text has no tokens."""
    limit_arrow_batch_size(spark)
    return tokenize_documents(docs)


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_by_source_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Texts are never truncated, extra columns pass through every stage except the last, and empty input produces empty
    output. Stage outputs are stored under ``spark.checkpoint.dir``.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
