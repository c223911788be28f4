"""Write a copy of the input tables with synthetic data quality issues injected for testing."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TABLES = (
    "county",
    "stg_patient",
    "stg_provider",
    "stg_claim",
    "stg_claimdx",
    "stg_dxcode",
    "stg_chronic",
    "svi_tract",
    "svi_tract_next",
    "places_tract",
    "aqi_county",
    "applications",
    "plan_list",
    "lake_asset",
)

NON_NULL_COLUMNS = {
    "stg_claim": {"received_at"},
    "applications": {"application_id", "submitted_at", "plan_id"},
    "lake_asset": {
        "asset_id",
        "asset_class",
        "source_name",
        "storage_uri",
        "ingested_at",
    },
}


def write_dirty_copy(source: str, target: Path) -> str:
    rng = random.Random(7)
    for name in TABLES:
        table = pq.read_table(f"{source}/{name}.parquet")
        rows = (
            table.to_pylist()
            if name == "county"
            else _inject_dirty_data(name, table.to_pylist(), rng)
        )
        rng.shuffle(rows)
        folder = target / f"{name}.parquet"
        folder.mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], table.schema),
                folder / f"part-{part}.parquet",
            )
    return str(target)


def _inject_dirty_data(
    table_name: str, rows: list[dict], rng: random.Random
) -> list[dict]:
    if table_name == "plan_list":
        # Drop a popular plan so that many applications reference a missing plan_id.
        return [row for row in rows if row["plan_id"] != 3]
    nullable_columns = [
        column
        for column in rows[0]
        if column not in NON_NULL_COLUMNS.get(table_name, ())
    ]

    def corrupt_row(row: dict) -> dict:
        column = rng.choice(nullable_columns)
        values = [None, rng.choice(rows)[column]]
        if isinstance(row[column], str):
            values += ["", f"{row[column]} ", row[column].swapcase()]
        if isinstance(row[column], float):
            values += [float("nan"), float("inf"), -999.0]
        if column in ("measure_year", "total_pop", "data_value", "median_aqi"):
            values.append(-999)
        return {**row, column: rng.choice(values)}

    rows = [corrupt_row(row) if rng.random() < 0.08 else row for row in rows]
    if table_name == "applications":
        # Keep duplicate deliveries of the same application identical.
        by_id = {row["application_id"]: row for row in rows}
        rows = [by_id[row["application_id"]] for row in rows]
    duplicates = (
        [] if table_name == "lake_asset" else rng.choices(rows, k=len(rows) // 20)
    )
    conflicting_duplicates = (
        [] if table_name == "applications" else [corrupt_row(row) for row in duplicates]
    )
    return rows + duplicates + conflicting_duplicates
