import math
import re
import zlib
from collections import Counter, defaultdict

import pytest

from coverlake.llm import queries
from coverlake.llm.language_id import (
    identify_language,
    filter_by_language,
    train_language_model,
)
from tests.llm.samples import (
    SYLLABLES,
    assert_columns_preserved,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import row_multiset, make_df

SCHEMA = "lang STRING, text STRING"
TRAINING = [
    (language, generate_prose(60, seed, language))
    for language in SYLLABLES
    for seed in range(10)
]


def contexts(text, order):
    data = (
        b" " * order
        + re.sub(rb"[^a-z\x80-\xff]+", b" ", text.lower().encode()).strip()
        + b" "
    )
    return [(data[end - order : end], data[end]) for end in range(order, len(data))]


def reference_ppm_bits(training_texts, text, order):
    """Compute the code length in bits with PPM method C, byte by byte, using an explicit exclusion set."""
    context_counts = defaultdict(Counter)
    for context, byte in (
        pair
        for training_text in training_texts
        for pair in contexts(training_text, order)
    ):
        for start in range(order + 1):
            context_counts[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in contexts(text, order):
        excluded = set()
        for byte_counts in filter(
            None, (context_counts[context[start:]] for start in range(order + 1))
        ):
            total = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            bits += math.log2(total / (byte_counts[byte] or len(byte_counts)))
            if byte in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model():
    invalid_rows = [
        (None, generate_prose(50, 1)),
        ("xx", None),
        ("yy", ""),
        ("zz", "12 34"),
    ]
    return train_language_model(
        with_conflicting_columns(make_df(SCHEMA, TRAINING + invalid_rows))
    )


def test_held_out_accuracy_on_sample(spark, sample_folder):
    labels_df = queries.read_table(spark, sample_folder, "documents").select(
        "doc_id", "lang"
    )
    rows = (
        queries.predict_languages(spark, sample_folder)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [row.lang == row.lang_pred for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_code_lengths_match_reference_ppm(model):
    texts = [generate_prose(30, 99, "de"), "Quixotic jazz, 日本語!", "t"]
    assert list(model.trees) == sorted(SYLLABLES)
    for language, bits in zip(model.trees, model.code_lengths(texts)[0].T):
        training_texts = [text for label, text in TRAINING if label == language]
        assert bits == pytest.approx(
            [reference_ppm_bits(training_texts, text, model.order) for text in texts]
        )


def test_pruned_model_respects_max_grams_and_stays_accurate():
    pruned_model = train_language_model(
        make_df(SCHEMA, TRAINING), order=5, max_grams=900
    )
    assert (
        450
        < sum(
            len(level.grams) for tree in pruned_model.trees.values() for level in tree
        )
        <= 900
    )
    held_out_df = make_df(
        SCHEMA, [(language, generate_prose(20, 77, language)) for language in SYLLABLES]
    )
    assert (
        identify_language(held_out_df, pruned_model)
        .filter("lang <> lang_pred")
        .isEmpty()
    )


def test_handles_edge_cases_and_conflicting_columns(model):
    german_after_english = generate_prose(3000, 1) + generate_prose(1000, 2, "de") * 400
    docs = [
        (0, None),
        (1, ""),
        (2, "12 + 34 €"),
        (3, german_after_english),
        *[(None, generate_prose(9, 3, "ru"))] * 2,
    ]
    docs = with_conflicting_columns(make_documents_df(docs))
    predictions_df = identify_language(docs, model)
    expected = {
        (0, "und", 0.0): 1,
        (1, "und", 0.0): 1,
        (2, "und", 0.0): 1,
        (3, "de", 1.0): 1,
        (None, "ru", 1.0): 2,
    }
    assert row_multiset(predictions_df, "doc_id", "lang_pred", "score") == expected
    assert_columns_preserved(predictions_df, "lang_pred", "score")
    assert row_multiset(
        filter_by_language(docs, model, languages=["ru"]), "doc_id", "score"
    ) == {(None, "mine"): 2}


def test_tie_resolves_to_first_language_and_is_filtered_out():
    tied_model = train_language_model(
        make_df(SCHEMA, [("b", "the same"), ("a", "the same")])
    )
    assert row_multiset(
        identify_language(make_documents_df(["same"]), tied_model), "lang_pred", "score"
    ) == {("a", 0.5): 1}
    assert filter_by_language(make_documents_df(["same"]), tied_model).isEmpty()


def test_unknown_language_is_filtered_out_despite_high_score(model):
    df = make_documents_df(
        [
            generate_prose(40, 5, "de"),
            generate_prose(2, 6, "ru"),
            "Αυτό το κείμενο είναι γραμμένο στα ελληνικά.",
        ]
    )
    assert identify_language(df, model).filter("score < 0.8").isEmpty()
    assert row_multiset(filter_by_language(df, model), "doc_id") == {0: 1, 1: 1}


def test_handles_empty_input_and_empty_training_set(model):
    assert identify_language(make_documents_df([]), model).isEmpty()
    untrained = train_language_model(make_df(SCHEMA, []))
    assert row_multiset(
        identify_language(make_documents_df(["words"]), untrained), "lang_pred"
    ) == {"und": 1}
