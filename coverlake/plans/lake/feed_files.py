"""Stage the public-health feeds from CSV files whose column layout may vary between files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from coverlake.functions.content import parse_csv_line, split_lines
from coverlake.functions.numbers import parse_number
from coverlake.operators.rows import last_per_key
from coverlake.plans.lake.catalog import SOURCE_PATTERNS
from coverlake.plans.lake.fingerprints import DELIVERY_ORDER, filter_usable_deliveries
from coverlake.schemas import Table
from coverlake.schemas.inputs import FEED_HEADERS, FEEDS
from coverlake.schemas.risk import QUARANTINED_LINES, STAGED_FEEDS
from coverlake.session import together
from coverlake.sources.scratch import materialize
from coverlake.sources.store import TableStore


def stage_feed(
    assets: DataFrame,
    feed: str,
    store: TableStore,
    patterns: Mapping[str, str] = SOURCE_PATTERNS,
) -> int:
    """Overwrite a feed's staging table with the rows of its latest lake files and return the staged row count.

    Lines whose field count differs from the header's are quarantined in the same commit.
    """
    table = FEEDS[feed]
    lines = materialize(
        parse_data_lines(get_latest_files(assets, patterns[feed]), table)
    )
    records = cast_feed_columns(
        lines.filter("record IS NOT NULL").select("storage_uri", "record.*"), table
    )
    malformed = lines.filter("record IS NULL").withColumn(
        "reason", F.lit("FIELD_COUNT")
    )
    with store.transaction() as transaction:
        staged_count, _ = together(
            store.spark,
            lambda: transaction.replace(STAGED_FEEDS[feed], records),
            lambda: transaction.replace(QUARANTINED_LINES[feed], malformed),
        )
    return staged_count


def get_latest_files(assets: DataFrame, source_pattern: str) -> DataFrame:
    """Return the latest usable delivery per path for sources whose name matches ``source_pattern``."""
    deliveries = filter_usable_deliveries(assets).filter(
        F.col("source_name").like(source_pattern)
    )
    latest = last_per_key(
        deliveries.select("storage_uri", *DELIVERY_ORDER),
        ["storage_uri"],
        DELIVERY_ORDER,
    )
    return latest.join(deliveries.select("asset_id", "file_bytes"), "asset_id")


def parse_data_lines(files: DataFrame, table: Table) -> DataFrame:
    """Parse each data line into a ``record`` struct of strings, mapping columns by header name.

    Lines with the wrong field count get a null ``record`` and keep their raw text in ``line``.
    """
    positions = [
        f"INT(nullif(array_position(header, '{FEED_HEADERS.get(name, name)}'), 0))"
        for name in table.columns
    ]
    lines = (
        files.select("storage_uri", split_lines("file_bytes").alias("lines"))
        .withColumn("header", F.get("lines", 0))
        .withColumn("header", parse_csv_line("header"))
        .selectExpr(
            "storage_uri",
            "lines",
            "size(header) AS width",
            f"array({', '.join(positions)}) AS places",
        )
        .selectExpr(
            "storage_uri",
            "width",
            "places",
            "explode(slice(lines, 2, size(lines))) AS line",
        )
        # One file may hold most of the lines, so rebalance to avoid skew in the expensive parsing step.
        .hint("rebalance")
        .withColumn("fields", parse_csv_line("line"))
    )
    field_exprs = [
        f"nullif(get(fields, places[{i}] - 1), '') AS {name}"
        for i, name in enumerate(table.columns)
    ]
    return lines.selectExpr(
        "storage_uri",
        f"IF(size(fields) = width, struct({', '.join(field_exprs)}), NULL) AS record",
        "IF(size(fields) = width, NULL, line) AS line",
    )


def cast_feed_columns(df: DataFrame, table: Table) -> DataFrame:
    """Cast string columns to their numeric types in the feed schema. Suppressed and unparseable values become null."""
    numeric_fields = [
        field
        for field in table.schema
        if field.dataType != StringType() and field.name in df.columns
    ]
    return df.withColumns(
        {
            field.name: parse_number(field.name, field.dataType)
            for field in numeric_fields
        }
    )
