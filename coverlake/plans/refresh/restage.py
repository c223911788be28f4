"""Overwrite a feed's staging table from its CSV files."""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from coverlake.operators.joins import union_all
from coverlake.plans.lake.feed_files import cast_feed_columns
from coverlake.schemas import Table
from coverlake.schemas.inputs import FEED_HEADERS, FEEDS, PREDICTORS
from coverlake.schemas.risk import QUARANTINED_LINES, STAGED_FEEDS
from coverlake.sources.csv_files import read_csv_fields
from coverlake.sources.literals import create_empty_df
from coverlake.sources.store import Transaction


def restage_feed(
    transaction: Transaction,
    feed: str,
    path: str,
    headers: Mapping[str, str],
    multiline: bool,
) -> int:
    """Stage each file under ``path`` using its own entry in ``headers``, and return the quarantined line count.

    Lines whose field count differs from the header are quarantined. Missing columns are filled with nulls, except
    for predictors missing from every file, which are omitted so the models can train without them.
    """
    spark = transaction.spark
    table = FEEDS[feed]
    quarantine_table = QUARANTINED_LINES[feed]
    malformed_lines = create_empty_df(spark, quarantine_table.schema)
    if headers:
        lines = _read_csv_lines(spark, table, path, headers, multiline)
        observation = Observation()
        observed_lines = lines.observe(observation, F.count("line").alias("malformed"))
        transaction.replace(
            STAGED_FEEDS[feed],
            cast_feed_columns(_parse_valid_records(observed_lines, table), table),
        )
        if observation.get["malformed"]:
            malformed_lines = (
                lines.filter("line IS NOT NULL")
                .withColumn("reason", F.lit("FIELD_COUNT"))
                .hint("rebalance")
            )
        elif not transaction.folders(quarantine_table):
            return 0
    else:
        transaction.replace(STAGED_FEEDS[feed], create_empty_df(spark, table.schema))
    return transaction.replace(quarantine_table, malformed_lines)


def _read_csv_lines(
    spark: SparkSession,
    table: Table,
    path: str,
    headers: Mapping[str, str],
    multiline: bool,
) -> DataFrame:
    """Read the table's columns as strings, along with ``storage_uri`` and the raw ``line`` for malformed records."""
    files_by_header = defaultdict(list)
    for file, header in headers.items():
        files_by_header[tuple(next(csv.reader([header])))].append(file)
    dfs = []
    for header_names, files in files_by_header.items():
        fields = read_csv_fields(spark, path, len(header_names), multiline=multiline)
        if len(files_by_header) > 1:
            fields = fields.filter(F.col("_metadata.file_path").isin(files))
        column_to_header = {
            name: name if name in header_names else FEED_HEADERS.get(name)
            for name in table.columns
        }
        column_exprs = [
            f"_{header_names.index(header)} AS {name}"
            for name, header in column_to_header.items()
            if header in header_names
        ]
        # Spark disallows queries that reference only the corrupt record column, so add a no-op reference to a field.
        line_expr = "concat(_malformed, left(coalesce(_0, ''), 0)) AS line"
        dfs.append(
            fields.selectExpr(
                *column_exprs, line_expr, "_metadata.file_path AS storage_uri"
            )
        )
    return union_all(dfs, fill_missing=True)


def _parse_valid_records(lines: DataFrame, table: Table) -> DataFrame:
    source_columns = set(lines.columns)
    output_columns = [
        name
        for name in table.columns
        if name in source_columns or name not in PREDICTORS
    ]
    column_exprs = [
        name if name in source_columns else f"STRING(NULL) AS {name}"
        for name in output_columns
    ]
    return lines.filter("line IS NULL").selectExpr(*column_exprs)
