"""A streaming file source and an exactly-once micro-batch sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coverlake.schemas import Table
from coverlake.sources.store import TableStore, Transaction


def read_file_stream(
    spark: SparkSession, table: Table, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories, using the table's declared schema.

    Files are read regardless of modification time. By default Spark skips files over a week older than the newest.
    """
    options = {
        "maxFilesPerTrigger": files_per_batch,
        "recursiveFileLookup": True,
        "maxFileAge": "36500d",
    }
    return spark.readStream.schema(table.schema).options(**options).parquet(path)


def start_transactional_stream(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    write_batch: Callable[[Transaction, DataFrame], object],
    *,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream that calls ``write_batch`` for each micro-batch in its own transaction.

    The batch ID is committed atomically with the data, so a batch replayed after a restart is skipped if it was
    already committed. The checkpoint is kept inside the store so that the two stay in sync.

    Args:
        every: The trigger interval, such as '1 minute'. If omitted, process all available data and stop.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.transaction() as transaction:
            if batch_id > transaction.last_batch(name):
                write_batch(transaction, batch_df)
                transaction.record_batch(name, batch_id)
            else:
                # Spark's state store only advances if the batch is evaluated.
                batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{store.root}/_streams/{name}"
    )
    return writer.trigger(**trigger).foreachBatch(commit_batch).start()
