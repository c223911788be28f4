import re
from collections import Counter

from coverlake.llm import queries, sql
from coverlake.llm.line_dedup import drop_duplicate_lines
from tests.llm.samples import (
    assert_columns_preserved,
    make_documents_df,
    fetch_sql_rows,
    with_conflicting_columns,
)
from tests.support import row_multiset, get_initial_plan


def test_sample_matches_sql_without_python_udfs(spark, sample_folder):
    result = queries.deduplicate_lines(spark, sample_folder)
    assert not re.search("Python|Arrow|Pandas|RDD", get_initial_plan(result))
    assert sorted(map(tuple, result.collect())) == fetch_sql_rows(
        sample_folder, sql.DEDUPLICATED_LINES
    )


def test_handles_edge_cases(many_tasks):
    first_row = (
        1,
        "A shared line\nshort\nA shared line\nÉtiquette partagée\n" + "😀" * 9,
    )
    rows = [
        first_row,
        first_row,
        (
            2,
            " \ta SHARED line\v\r\nshort\nétiquette partagée\n\n"
            + "😀" * 9
            + "\na shared line\n",
        ),
        (3, "a shared line"),
        (4, None),
        (5, ""),
        (6, "\xa0a shared line"),
        (None, "a shared line\nwithout an id of its own"),
    ]
    assert row_multiset(drop_duplicate_lines(make_documents_df(rows))) == Counter(
        [
            (*first_row, 5, 0),
            (*first_row, 5, 0),
            (2, "short\nétiquette partagée\n\n" + "😀" * 9 + "\n", 7, 2),
            (3, "", 1, 1),
            (4, None, 1, 0),
            (5, "", 1, 0),
            (6, "\xa0a shared line", 1, 0),
            (None, "without an id of its own", 2, 1),
        ]
    )


def test_higher_min_documents_with_keep_first_disabled():
    texts = [
        "in all three\nin only two of them",
        "in only two of them\nin all three",
        "in all three",
    ]
    result = drop_duplicate_lines(
        make_documents_df(texts), min_documents=3, keep_first=False
    )
    assert row_multiset(result, "text") == {"in only two of them": 2, "": 1}


def test_deduplicates_very_long_document():
    lines = [f"this is line {number}" for number in range(100_000)]
    result = drop_duplicate_lines(
        make_documents_df(["\n".join(lines[::2]), "\n".join(lines)])
    )
    assert result.where("doc_id = 1 AND text <> ''").first().text == "\n".join(
        lines[1::2]
    )


def test_handles_conflicting_columns_and_empty_input():
    assert_columns_preserved(
        drop_duplicate_lines(
            with_conflicting_columns(make_documents_df(["one and the same"] * 2))
        ),
        "n_lines",
    )
    assert drop_duplicate_lines(make_documents_df([])).isEmpty()
