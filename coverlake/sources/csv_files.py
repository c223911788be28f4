"""Lossless reading and writing of RFC 4180 CSV files with a header row.

An unquoted empty field is null and a quoted one is the empty string. Quotes are escaped by doubling, and
backslashes are literal. Schema inference is disabled, so codes keep their leading zeros.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Limit file size, because multiline CSV files are not splittable.
_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write a DataFrame to a new directory of CSV files. An existing directory is never overwritten."""
    # Cast to string to preserve precision that the writer's default formats would drop, such as microseconds.
    string_df = df.selectExpr(
        *[f"CAST(`{name}` AS STRING) AS `{name}`" for name in df.columns]
    )
    string_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(
        output_dir
    )


def read_csv_as_strings(
    spark: SparkSession, path: str, *, multiline: bool = False
) -> DataFrame:
    """Read a CSV file or directory as string columns, taking column names from the header.

    The read fails if headers differ between files or a record has the wrong number of fields. Large files are split
    across tasks unless ``multiline`` is set to allow line breaks within fields; each file is then read by one task.
    """
    return _build_reader(spark, multiline).csv(
        path, enforceSchema=False, mode="FAILFAST"
    )


def read_csv_fields(
    spark: SparkSession, path: str, num_fields: int, *, multiline: bool = False
) -> DataFrame:
    """Read CSV as string columns ``_0``, ``_1``, ..., capturing records with a wrong field count in ``_malformed``."""
    schema = ", ".join(f"_{name} STRING" for name in [*range(num_fields), "malformed"])
    return _build_reader(spark, multiline).csv(
        path, schema, columnNameOfCorruptRecord="_malformed"
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType, *, multiline: bool = False
) -> DataFrame:
    """Read CSV and cast it to ``schema`` by column name. Extra columns are ignored; missing columns raise an error."""
    raw_df = read_csv_as_strings(spark, path, multiline=multiline)
    missing_columns = [name for name in schema.names if name not in raw_df.columns]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    return raw_df.selectExpr(
        *[
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        ]
    )


def _build_reader(spark: SparkSession, multiline: bool) -> DataFrameReader:
    # Spark reads a quoted empty field as null unless nullValue is a sentinel that never occurs in the data.
    # Column pruning is disabled because Spark validates the field count only when it parses every field.
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=multiline, nullValue=uuid4().hex, columnPruning=False
    )
