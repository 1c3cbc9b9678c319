"""Run streaming queries that commit each micro-batch to the target tables exactly once.

Every streaming job takes ``files_per_increment``, which limits the micro-batch size, and a trigger ``interval``.
Without an interval it processes all available files and returns; with one, such as ``"5 minutes"``, it keeps running.
When restarted with the same ``output``, it resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from dealmill.operators.rows import empty_df
from dealmill.sources.scratch import new_scratch_path, short_lived_scratch
from dealmill.sources.tables import Tables, Write, open_tables

# Takes a micro-batch and the current tables, and returns the writes to publish.
BatchHandler = Callable[[DataFrame, Tables], Mapping[str, DataFrame | Write]]

# Late and duplicate rows are handled after any delay, so no watermark evicts state and it must be kept off the heap.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    name: str,
    stream: DataFrame,
    handler: BatchHandler,
    target: Tables,
    interval: str | None = None,
) -> Tables:
    """Commit each micro-batch of ``stream`` to ``target`` as a new version, and return the latest version.

    Streaming aggregations emit only the groups updated by a micro-batch. The batch id is committed with the tables,
    so a batch that Spark replays after a failure is detected and leaves them unchanged.
    """
    spark = target.spark
    progress_key = f"{name}_stream"

    def get_latest_tables() -> Tables:
        tables = open_tables(spark, target.location)
        return tables if tables.version > target.version else target

    def process_batch(batch_df: DataFrame, batch_id: int, query_id: str) -> None:
        tables = get_latest_tables()
        last_commit = open_tables(spark, target.location).marks.get(progress_key)
        if last_commit and last_commit["query_id"] != query_id:
            raise RuntimeError(
                f"The tables at {tables.location} were written from another checkpoint than this one."
            )
        with short_lived_scratch(spark):
            # Write replayed batches too, because Spark commits its own state only after all rows are consumed.
            path = new_scratch_path(spark)
            batch_df.write.parquet(path)
            if not last_commit or last_commit["increment"] < batch_id:
                changes = handler(
                    spark.read.schema(batch_df.schema).parquet(path), tables
                )
                tables.publish(
                    changes,
                    **{progress_key: {"query_id": query_id, "increment": batch_id}},
                )

    writer = stream.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: process_batch(
            df, batch_id, spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        )
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _apply_state_settings(spark):
        query = writer.start(
            checkpointLocation=f"{target.location}/_checkpoints/{name}"
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if progress_key not in get_latest_tables().marks:
        # No files have landed yet. Process an empty batch to create the tables.
        process_batch(empty_df(spark, stream.schema), -1, query.id)
    return get_latest_tables()


def make_upsert_handler(table: str, keys: list[str]) -> BatchHandler:
    """Return a handler that upserts each micro-batch into ``table`` on ``keys``."""
    return lambda batch_df, _: {table: Write(batch_df, "upsert", keys)}


@contextmanager
def _apply_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults for unset session configs. A query copies them when it starts."""
    defaults = CLUSTER_SETTINGS
    if spark.sparkContext.master.startswith("local"):
        # In local mode a native crash would kill the whole session, so state stays on the heap. Each shuffle partition
        # has its own state store, and adaptive query execution cannot coalesce them.
        defaults = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
