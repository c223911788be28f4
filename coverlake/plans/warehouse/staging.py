"""Load the six CSV extracts into staging tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from coverlake.operators.joins import union_all
from coverlake.schemas import Table
from coverlake.schemas.inputs import EXTRACTS
from coverlake.session import together
from coverlake.sources.csv_files import read_csv
from coverlake.sources.store import Snapshot, TableStore


def load_staging_tables(
    csv_dir: str, store: TableStore, *, multiline: bool = False
) -> dict[str, int]:
    """Atomically overwrite the six staging tables from ``<csv_dir>/<table>.csv`` and return their row counts.

    Each path is a CSV file with a header, or a directory of such files. Values are cast to their declared types;
    validation is left to the warehouse load. A malformed record or a failed cast fails the job and leaves the
    existing tables unchanged. Set ``multiline`` if fields may contain line breaks; each file is then read by one task.
    """
    with store.transaction() as transaction:

        def stage_table(table: Table) -> int:
            df = read_csv(
                store.spark,
                f"{csv_dir}/{table.name}.csv",
                table.schema,
                multiline=multiline,
            )
            return transaction.replace(table, df)

        row_counts = together(
            store.spark, *[partial(stage_table, table) for table in EXTRACTS]
        )
    return {
        table.name: count for table, count in zip(EXTRACTS, row_counts, strict=True)
    }


def compute_control_totals(snapshot: Snapshot) -> DataFrame:
    """Return row, distinct row, null and character counts per staged extract, for reconciliation with the source."""

    def compute_table_totals(table: Table) -> DataFrame:
        nulls_sql = " + ".join(f"INT({name} IS NULL)" for name in table.columns)
        chars_sql = " + ".join(
            f"coalesce(length({f.name}), 0L)"
            for f in table.schema
            if f.dataType == StringType()
        )
        distinct_df = (
            snapshot.read(table)
            .groupBy(*table.columns)
            .agg(F.count("*").alias("copies"))
        )
        return distinct_df.selectExpr(
            f"'{table.name}' AS table_name",
            "coalesce(sum(copies), 0) AS row_count",
            "count(*) AS distinct_rows",
            f"coalesce(sum(copies * ({nulls_sql})), 0) AS null_cells",
            f"coalesce(sum(copies * ({chars_sql})), 0) AS text_chars",
        )

    return union_all(map(compute_table_totals, EXTRACTS))
