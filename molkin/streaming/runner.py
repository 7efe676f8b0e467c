"""Shared streaming helpers for exactly-once micro-batch writes to a warehouse.

Each ``build_*_writer`` function returns an unstarted writer. Set a trigger and start it to update
its tables continuously, or pass it to `run_available_now` to process the available data and stop.
A stream's checkpoint is stored in the warehouse and tied to its tables; never delete one without the other.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from molkin.frames import create_local_df
from molkin.operators.staging import staging_scope
from molkin.sources.warehouse import KeyedTable, Warehouse

# Takes a micro-batch, its batch id, and the warehouse tagged with that id.
BatchHandler = Callable[[DataFrame, int, Warehouse], None]

BATCH_ID = "batch_id"


def foreach_batch(
    stream: DataFrame, warehouse: Warehouse, name: str, handler: BatchHandler
) -> DataStreamWriter:
    """Build a writer that runs ``handler`` on every micro-batch.

    After a restart, Spark replays the unfinished batch with the same batch id. Writes are idempotent:
    tables that the batch already wrote to are tagged with that id and skip the repeated write.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with staging_scope(warehouse.spark):
            handler(batch, batch_id, warehouse.tagged(f"{name}_{batch_id}"))

    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{warehouse.root}/checkpoints/{name}"
    )


def get_aggregate_table(
    warehouse: Warehouse, name: str, keys: Sequence[str]
) -> KeyedTable:
    """Return a keyed table that keeps the row with the highest batch id for each key."""
    return warehouse.keyed_table(name, keys, BATCH_ID)


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))


def build_aggregate_writer(
    aggregate: DataFrame, warehouse: Warehouse, name: str, keys: Sequence[str]
) -> DataStreamWriter:
    """Build a writer that upserts the rows of a streaming aggregate updated by each micro-batch.

    There is no watermark, so late data is never dropped.
    """

    def upsert_batch(updates: DataFrame, batch_id: int, _: Warehouse) -> None:
        # Spark commits a batch's state only when its rows are consumed, so a replay must write them again.
        # This is safe because the upsert is idempotent.
        get_aggregate_table(warehouse, name, keys).upsert(
            with_batch_id(updates, batch_id)
        )

    return foreach_batch(aggregate, warehouse, name, upsert_batch).outputMode("update")


def refresh_aggregate(
    aggregate: DataFrame, warehouse: Warehouse, name: str, keys: Sequence[str]
) -> DataFrame:
    """Update a streaming aggregate's table with all available data and return it."""
    run_available_now(build_aggregate_writer(aggregate, warehouse, name, keys))
    empty_df = create_local_df(warehouse.spark, [], aggregate.schema)
    return get_aggregate_table(warehouse, name, keys).read_or(empty_df).drop(BATCH_ID)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
