"""Shared fixtures for the Spark session and test input directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from coverlake.plans.study.queries import publish_tier_table
from coverlake.session import build_session
from coverlake.sources.store import TableStore
from tests.roughen import write_dirty_copy


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    if active_session := SparkSession.getActiveSession():
        return active_session
    scratch_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={scratch_dir / 'derby.log'}",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def rough_folder(sample_folder, tmp_path_factory):
    """Create a dirty copy of the sample tables with many more nulls, duplicate rows and duplicate keys."""
    return write_dirty_copy(sample_folder, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def rough_tiers(spark, rough_folder):
    """Build the tier table from the dirty inputs, for the SQL queries that depend on it."""
    return publish_tier_table(TableStore.scratch(spark, "tiers"), rough_folder)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_tasks(configure):
    """Exercise large-scale code paths on small inputs: multiple partitions, small Arrow batches, no auto-broadcast."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
        }
    )
