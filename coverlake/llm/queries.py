"""Queries that run each operator with production settings on the ``documents``, ``embeddings`` and ``pages`` tables."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.llm.bpe import encode_documents
from coverlake.llm.embedding_dedup import find_near_duplicate_vectors
from coverlake.llm.html_extraction import extract_main_text
from coverlake.llm.language_id import identify_language, train_language_model
from coverlake.llm.line_dedup import drop_duplicate_lines
from coverlake.llm.minhash import find_near_duplicate_groups
from coverlake.llm.mixing import cycle_weights, plan_mix
from coverlake.llm.pii import pseudonymize_pii
from coverlake.llm.quality import score_quality, train_quality_model
from coverlake.llm.tokenizing import Codec
from coverlake.llm.top_k import top_k

TOKENIZER_FILE = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)
SURROGATE_KEY_SETTING = "spark.coverlake.surrogate.secret"

_DEMO_KEY = "a public key for trial runs"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def find_nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return top_k(embeddings.filter("vec_id % 50 = 0"), embeddings, k=5)


def deduplicate_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop lines seen in an earlier document. Return total and dropped line counts and a hash of the remaining text."""
    deduped_df = drop_duplicate_lines(read_table(spark, sf_dir, "documents"))
    return deduped_df.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a quality model on the corpus, and return each document's score and ``keep`` flag."""
    documents = read_table(spark, sf_dir, "documents")
    return score_quality(documents, train_quality_model(documents)).select(
        "doc_id", "quality_score", "keep"
    )


def predict_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding 20% out of training so that accuracy can be measured."""
    held_out = F.expr("coalesce(crc32(CAST(doc_id AS STRING)) % 5 = 0, true)")
    documents = read_table(spark, sf_dir, "documents").withColumn("held_out", held_out)
    model = train_language_model(documents.filter("NOT held_out"))
    return identify_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def find_near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a similarity of at least 0.75."""
    return find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def compute_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return tokenize_documents(read_table(spark, sf_dir, "documents")).drop("token_ids")


def tokenize_documents(documents: DataFrame) -> DataFrame:
    """Return each document's token ids, with counts and checksums for downstream validation."""
    return encode_documents(
        documents, Codec.from_file(TOKENIZER_FILE), decode=True
    ).selectExpr(
        "doc_id",
        "CAST(size(token_ids) AS BIGINT) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "reused_chars",
        "token_ids",
    )


def compute_source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a corpus-sized mix, capped at three epochs per source."""
    documents = read_table(spark, sf_dir, "documents")
    plan = plan_mix(documents, cycle_weights(documents, SOURCE_WEIGHTS))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def extract_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted_df = extract_main_text(read_table(spark, sf_dir, "pages"))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "CAST(length(text) AS BIGINT) AS n_chars"
    )


def find_near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and group within its label, at cosine similarity >= 0.93."""
    return find_near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))


def pseudonymize_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates, using the key in the session's ``SURROGATE_KEY_SETTING``."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        warnings.warn(
            f"{SURROGATE_KEY_SETTING} is not set, so the surrogates are made with a public key",
            stacklevel=2,
        )
    pseudonymized_df = pseudonymize_pii(
        read_table(spark, sf_dir, "documents"), key or _DEMO_KEY
    )
    return pseudonymized_df.select("doc_id", "text", "n_entities", "spans")
