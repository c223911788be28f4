"""Small synthetic corpora and helpers for the LLM tests."""

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_df

SYLLABLES = {
    "en": "th er on an re he in ed ing ly tion wh sh ea".split(),
    "de": "sch ung ein keit pf tz ü ä ge be ver ach lich".split(),
    "ru": "ст но то на ен ов ни ра во ко жи щу".split(),
}
FUNCTION_WORDS = {
    "en": "the of and to a in".split(),
    "de": "der die und den von zu".split(),
    "ru": "и в не".split(),
}

# Column names that the operators use internally, plus some that are problematic in any query.
CONFLICTING_COLUMNS = """id key_high key_low line position dropped n_lines size pool draw copies weight target node component
    holder bucket fingerprint chunk repeats score keep kept rank vector count usable entity spans redrawn text_hash col
    low query lang_pred token_ids _0 _1 a.b""".split()


def words(count: int, seed: int, language: str = "en") -> list[str]:
    rng = random.Random(seed)
    return [
        (
            rng.choice(FUNCTION_WORDS[language])
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def generate_prose(count: int, seed: int, language: str = "en") -> str:
    word_list = words(count, seed, language)
    return " ".join(
        " ".join(word_list[start : start + 11]).capitalize() + "."
        for start in range(0, count, 11)
    )


def make_documents_df(rows: Iterable) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs, or from plain texts with IDs assigned from 0."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return make_df("doc_id BIGINT, text STRING", rows_with_ids)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_columns_preserved(result: DataFrame, *overwritten_columns: str) -> None:
    row = result.first().asDict()
    assert len(row) == len(result.columns)
    assert {name for name in CONFLICTING_COLUMNS if row[name] != "mine"} == set(
        overwritten_columns
    )


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return sorted(connection.sql(sql).fetchall())


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}
