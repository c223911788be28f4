import hashlib
import os
from collections import Counter
from functools import cache
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from coverlake.llm import queries
from coverlake.llm.bpe import decode_documents, encode_documents
from coverlake.llm.tokenizing import Chunker, Codec
from tests.llm.samples import (
    assert_columns_preserved,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import row_multiset, get_final_plan, make_df

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_STRINGS = [
    *"ab sé'.!|<=1²\n\t\r\x1c\x85\xa0İΣß日😀\0\u0301\u0338\u2000\u200b\u3000\u0958\u1100\u1161",
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "'s",
        "'LL",
        "  ",
        "the ",
        " international",
        " " * 12,
    ],
]


@cache
def load_reference_tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@cache
def load_codec(name):
    return Codec.from_file(name)


def expected_ids(name, text):
    return (
        load_reference_tokenizer(name).encode(text or "", add_special_tokens=False).ids
    )


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_digests_match_reference_tokenizer(spark, sample_folder):
    expected = Counter()
    for row in queries.read_table(spark, sample_folder, "documents").collect():
        token_ids = expected_ids(TOKENIZER_FILES[0], row.text)
        decoded = load_reference_tokenizer(TOKENIZER_FILES[0]).decode(
            token_ids, skip_special_tokens=False
        )
        expected[
            row.doc_id,
            len(token_ids),
            sha256_hex(" ".join(map(str, token_ids))),
            sha256_hex(decoded),
        ] += 1
    rows = queries.compute_token_digests(spark, sample_folder).collect()
    assert Counter(row[:4] for row in rows) == expected
    assert sum(row.reused_chars for row in rows) > 100_000


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_STRINGS), min_size=15, max_size=70),
    st.lists(st.integers(1, 150), max_size=6),
)
def test_join_repairs_tokens_at_arbitrary_chunk_boundaries(name, parts, split_offsets):
    text = "".join(parts)
    chunks = [
        text[start:stop]
        for start, stop in pairwise([0, *sorted(split_offsets), None])
        if text[start:stop]
    ]
    joined = load_codec(name).join(
        text, [(len(chunk), load_codec(name).encode(chunk)) for chunk in chunks]
    )
    assert load_codec(name).to_lists([joined]).to_pylist() == [expected_ids(name, text)]


def test_chunk_boundaries_are_stable_across_prefixes():
    passage = generate_prose(2000, 1)
    chunks_a, chunks_b = (
        Chunker().split(generate_prose(length, length) + passage) for length in (37, 90)
    )
    assert "".join(chunk for chunk, _ in chunks_a).endswith(passage)
    assert sum(len(chunk) for chunk, _ in set(chunks_a) & set(chunks_b)) > 0.85 * len(
        passage
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encodes_edge_case_rows_and_reuses_shared_chunks(name, many_tasks):
    shared = generate_prose(300, 2) + "".join(EDGE_CASE_STRINGS) * 3
    no_spaces = generate_prose(20_000, 3).replace(" ", "")
    rows = [
        (0, None),
        (1, ""),
        (2, " \n"),
        (3, shared),
        (3, shared),
        (None, "x" + shared),
        (None, shared + shared),
    ]
    rows += [
        (4, no_spaces),
        (5, no_spaces + " " + shared),
        (6, generate_prose(60_000, 4)),
    ]
    result = encode_documents(
        with_conflicting_columns(make_documents_df(rows)),
        load_codec(name),
        chunker=Chunker(24),
    ).collect()
    actual = Counter((row.doc_id, *row.token_ids) for row in result)
    assert actual == Counter(
        (doc_id, *expected_ids(name, text)) for doc_id, text in rows
    )
    assert all(
        row.reused_chars > 0.8 * len(shared)
        for row in result
        if row.doc_id in (3, None, 5)
    )


def test_byte_level_round_trip():
    texts = ["", "".join(EDGE_CASE_STRINGS), generate_prose(50, 5, "ru")]
    decoded = decode_documents(
        encode_documents(make_documents_df(texts), load_codec(TOKENIZER_FILES[1])),
        load_codec(TOKENIZER_FILES[1]),
    )
    assert row_multiset(decoded, "doc_id", "decoded") == Counter(enumerate(texts))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_decoding_skips_invalid_token_ids(name):
    token_ids_df = with_conflicting_columns(
        make_df("ids ARRAY<INT>", [(None,), ([],), ([None, 500, -1, 10**6, 501],)])
    )
    decoded = decode_documents(token_ids_df, load_codec(name), ids_column="ids")
    assert row_multiset(decoded, "decoded") == {
        "": 2,
        load_reference_tokenizer(name).decode([500, 501]): 1,
    }
    assert_columns_preserved(decoded)


def test_texts_are_shuffled_once(spark, sample_folder, many_tasks):
    assert (
        get_final_plan(queries.compute_token_digests(spark, sample_folder)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_duplicate_rows_do_not_cause_partition_skew(spark, many_tasks):
    text = generate_prose(40, 6)
    duplicates_df = spark.range(3200, numPartitions=16).select(
        F.lit(7).alias("doc_id"), F.lit(text).alias("text")
    )
    rows = (
        encode_documents(duplicates_df, load_codec(TOKENIZER_FILES[0]))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert Counter(tuple(row.token_ids) for row in rows) == {
        tuple(expected_ids(TOKENIZER_FILES[0], text)): 3200
    }
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 2


def test_rejects_tokenizer_that_merges_across_words():
    with pytest.raises(ValueError, match="joins words"):
        Codec(Tokenizer(BPE({"e": 0, " ": 1, "e ": 2}, [("e", " ")])))


def test_empty_input_returns_no_rows():
    assert encode_documents(
        make_documents_df([]), load_codec(TOKENIZER_FILES[0]), decode=True
    ).isEmpty()
