"""Helpers for running streaming queries with an available-now or processing-time trigger."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from widescore.runtime import WorkingTable


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    By default a job processes all available files and returns. With an ``interval`` such as '1 minute' it polls for
    new files indefinitely. ``max_files`` limits the number of files per micro-batch.
    """

    max_files: int | None = None
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()

# Keep state on disk in RocksDB with changelog checkpointing, unless the session overrides these settings.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Default to RocksDB for queries started in this block, to support state that grows with the number of keys."""
    missing_settings = {
        name: value
        for name, value in STATE_STORE_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in missing_settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in missing_settings:
            spark.conf.unset(name)


def foreach_batch_writer(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` with each micro-batch and its batch number.

    Each batch is first staged in the shared scratch directory, so the callback may read it repeatedly or not at all.
    Spark commits query state only when the rows are consumed, and the callback skips a batch that it already
    committed before a restart.
    """

    def stage_and_process(batch_df: DataFrame, batch_no: int) -> None:
        with WorkingTable(stream_df.sparkSession, "batch") as staging:
            process_batch(staging.advance(batch_df), batch_no)

    return stream_df.writeStream.outputMode(output_mode).foreachBatch(stage_and_process)


def run_stream(
    writer: DataStreamWriter, output_dir: str, name: str, trigger_config: TriggerConfig
) -> None:
    """Run a query until it terminates, checkpointing under ``output_dir`` so that it can resume after a restart."""
    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", f"{output_dir}/progress/{name}")
        .trigger(**trigger_options)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
