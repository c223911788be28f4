import pyarrow as pa
import pytest

from coverlake.llm.tasks import BATCH_SETTING, SLICE_BYTES, limit_arrow_batch_size


@pytest.fixture
def unset_batch_size(spark):
    spark.conf.unset(BATCH_SETTING)
    yield
    spark.conf.unset(BATCH_SETTING)


def measure_batch_bytes(spark, rows, length):
    """Return the text bytes per Arrow batch for a single partition of ``rows`` strings of ``length`` bytes each."""

    def measure(batches):
        for batch in batches:
            yield pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})

    df = spark.range(0, rows, 1, 1).selectExpr(
        f"rpad(CAST(id AS STRING), {length}, 'x') AS text"
    )
    return [row["size"] for row in df.mapInArrow(measure, "size BIGINT").collect()]


def test_limits_batch_size_without_data_loss(spark, unset_batch_size):
    limit_arrow_batch_size(spark)
    sizes = measure_batch_bytes(spark, rows=2000, length=10_000)
    assert max(sizes) <= 2 * SLICE_BYTES + 10_000
    assert sum(sizes) == 2000 * 10_000


def test_oversized_text_is_not_split(spark, unset_batch_size):
    limit_arrow_batch_size(spark)
    assert (
        measure_batch_bytes(spark, rows=2, length=3 * SLICE_BYTES)
        == [3 * SLICE_BYTES] * 2
    )


def test_preserves_explicitly_configured_batch_size(spark, unset_batch_size):
    spark.conf.set(BATCH_SETTING, "16m")
    limit_arrow_batch_size(spark)
    assert spark.conf.get(BATCH_SETTING) == "16m"
