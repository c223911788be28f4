from collections import Counter
from itertools import cycle

import pytest

import corpus_pipeline
from coverlake.llm.queries import SOURCE_WEIGHTS, read_table
from tests.llm.samples import (
    assert_columns_preserved,
    generate_prose,
    with_conflicting_columns,
)
from tests.llm.test_bpe import TOKENIZER_FILES, expected_ids
from tests.support import row_multiset, make_df

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def test_each_stage_handles_edge_cases(spark, tmp_path):
    shared_line = "The onan of the reing and the ther."
    rows = [
        (doc_id, generate_prose(200, doc_id), "en", "large", None)
        for doc_id in range(12)
    ]
    rows += [
        (20, None, "en", "large", None),
        (21, "", None, None, 0),
        (22, "12 34", "de", "large", 5),
        (23, f"{shared_line}\n{generate_prose(30, 23, 'de')}", "de", "small", 0),
        (24, f"{generate_prose(30, 24, 'de')}\n{shared_line}", None, "small", 0),
        (25, generate_prose(200, 1), "en", "large", 0),
        (26, generate_prose(200, 2) + " Onan.", "en", "large", 0),
        (27, generate_prose(100_000, 27), "en", "large", 0),
        *[(None, generate_prose(20, 28), "en", None, 0)] * 2,
    ]
    docs = input_df = with_conflicting_columns(make_df(SCHEMA, rows))
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        outputs.append(docs := spark.read.parquet(str(tmp_path / name)))
    id_counts = [row_multiset(output, "doc_id") for output in (input_df, *outputs)]

    assert [before - after for before, after in zip(id_counts, id_counts[1:4])] == [
        {20: 1, 21: 1, 22: 1},
        {25: 1},
        {26: 1, None: 1},
    ]
    assert row_multiset(outputs[1].filter("doc_id = 24"), "text") == {
        generate_prose(30, 24, "de"): 1
    }
    assert outputs[1].filter("NOT n_chars <=> length(text)").isEmpty()
    assert [id_counts[4][doc_id] for doc_id in (23, 24, None)] == [3, 3, 3]
    assert all(output.dtypes == input_df.dtypes for output in outputs[:-1])
    assert_columns_preserved(outputs[3])
    expected = Counter(
        (row.doc_id, *expected_ids(TOKENIZER_FILES[0], row.text))
        for row in outputs[3].collect()
    )
    assert (
        Counter((row.doc_id, *row.token_ids) for row in outputs[4].collect())
        == expected
    )


def test_run_deduplicates_sample_and_matches_source_weights(spark, sample_folder):
    sources = dict(
        read_table(spark, sample_folder, "documents")
        .select("doc_id", "source")
        .collect()
    )
    rows = corpus_pipeline.run(spark, sample_folder).drop("token_ids").collect()
    copies = Counter(row.doc_id for row in rows)
    assert (
        len({row.ids_sha256 for row in rows}) == len(copies) > 400
        and 1 < max(copies.values()) <= 3
    )

    weights = dict(zip(sorted(set(sources.values())), cycle(SOURCE_WEIGHTS)))
    token_counts = Counter()
    for row in rows:
        token_counts[weights[sources[row.doc_id]]] += row.n_tokens
    for weight, count in Counter(weights.values()).items():
        assert token_counts[weight] / token_counts.total() == pytest.approx(
            weight * count / sum(weights.values()), abs=0.03
        )


def test_run_handles_empty_input(spark, tmp_path):
    make_df(SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
