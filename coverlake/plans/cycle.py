"""End-to-end pipeline run on a shared warehouse: load, risk refresh and policy issuance."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from coverlake.plans.lake.catalog import register_sources
from coverlake.plans.quoting.policies import quote_to_policy
from coverlake.plans.refresh.refresh import refresh
from coverlake.plans.warehouse.load import WarehouseLoad, load_name
from coverlake.schemas.inputs import COUNTY
from coverlake.sources.inputs import InputTables
from coverlake.sources.store import TableStore


def run_cycle(
    spark: SparkSession,
    input_folder: str,
    feed_paths: Mapping[str, str],
    applications_path: str,
    warehouse_folder: str,
    *,
    multiline: bool = False,
) -> DataFrame:
    """Load a folder's plans and extracts, publish the feeds' risk tiers, then quote applications and issue policies.

    Returns the outcome of each application. Every step writes only new data, so an interrupted cycle can be resumed
    by rerunning it.
    """
    store = TableStore(spark, warehouse_folder)
    inputs = InputTables.in_folder(spark, input_folder)
    load = WarehouseLoad(inputs, store, name=load_name(input_folder))
    load.together(load.listed_plans, lambda: register_sources(store, feed_paths))
    load.together(
        load.run,
        lambda: refresh(store, feed_paths, inputs[COUNTY], multiline=multiline),
    )
    return quote_to_policy(spark, applications_path, warehouse_folder)
