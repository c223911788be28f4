import numpy as np
import pytest

from coverlake.llm import queries
from coverlake.llm.quality import LabelModel, score_quality, train_quality_model
from tests.llm.samples import (
    assert_columns_preserved,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tests.support import row_multiset

# Generators of synthetic corrupted text, used only for testing.
JUNK_GENERATORS = (
    lambda tokens: " ".join(f"{word}###" for word in tokens),
    lambda tokens: " ".join(f"{word.upper()}!!" for word in tokens[:20] * 5),
    lambda tokens: " | ".join(word for word in tokens if len(word) > 4),
    lambda tokens: " ".join(word for word in tokens[:3] for _ in range(30)),
)


def make_corpus(seeds):
    return [
        (
            seed,
            (
                JUNK_GENERATORS[seed // 5 % 4](words(100, seed))
                if seed % 5 == 0
                else generate_prose(100, seed)
            ),
        )
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model():
    return train_quality_model(
        make_documents_df([*make_corpus(range(400)), (None, None), (1, ""), (2, " ")]),
        training_rows=250,
    )


def test_sample_predictions_match_held_out_labels(spark, sample_folder):
    labels_df = queries.read_table(spark, sample_folder, "labels")
    confusion_matrix = row_multiset(
        queries.score_documents(spark, sample_folder).join(labels_df, "doc_id"),
        "quality",
        "keep",
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(3)
    accuracy_on_good = np.array([0.95, 0.9, 0.7, 0.85, 0.6])
    accuracy_on_bad = np.array([0.6, 0.9, 0.8, 0.7, 0.55])
    is_good = rng.random((50_000, 1)) < 0.8
    is_correct = rng.random((50_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((50_000, 5)) < 0.7)
    label_model = LabelModel.fit(
        *np.unique(votes, axis=0, return_counts=True), faults=["any"] * 5
    )
    assert label_model.shares[0] == pytest.approx(0.8, abs=0.02)
    assert label_model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.03)
    assert label_model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)


def test_rejects_only_junk_in_held_out_documents(model):
    scored_df = score_quality(make_documents_df(make_corpus(range(1000, 1100))), model)
    assert {row.doc_id for row in scored_df.collect() if not row.keep} == set(
        range(1000, 1100, 5)
    )


def test_handles_edge_cases_and_conflicting_columns(model):
    junk_after_prose = (
        generate_prose(300, 1) + " " + JUNK_GENERATORS[0](words(300_000, 2))
    )
    rows = [
        (0, None),
        (1, ""),
        (2, " \n"),
        (3, "Onan the ther."),
        (4, junk_after_prose),
        *[(None, generate_prose(50, 3))] * 2,
    ]
    scored_df = score_quality(with_conflicting_columns(make_documents_df(rows)), model)
    assert row_multiset(scored_df.filter("keep"), "doc_id") == {3: 1, None: 2}
    assert row_multiset(scored_df.filter("doc_id < 3"), "quality_score") == {0.0: 3}
    assert_columns_preserved(scored_df, "keep")


def test_empty_training_set_yields_neutral_scores():
    untrained = train_quality_model(make_documents_df([]))
    assert score_quality(make_documents_df([]), untrained).isEmpty()
    assert row_multiset(
        score_quality(make_documents_df(["Some words."]), untrained),
        "quality_score",
        "keep",
    ) == {(0.5, True): 1}


def test_keeps_all_documents_in_clean_corpus():
    clean_df = make_documents_df(generate_prose(5 + seed, seed) for seed in range(150))
    assert row_multiset(
        score_quality(clean_df, train_quality_model(clean_df)), "keep"
    ) == {True: 150}
