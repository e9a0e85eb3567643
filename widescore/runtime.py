"""Session setup, checkpointing and size-checked broadcasts.

All materialised data is written to the shared directory set by ``spark.checkpoint.dir``, so losing an executor
only requires a task retry.
"""

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from widescore.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Lookup tables here have a few numeric columns, so this many rows stay well under 200 MB.
MAX_BROADCAST_ROWS = 2_000_000
MAX_MODEL_VALUES = 50_000_000

# Bounds on the on-disk bytes per partition when repartitioning a single-file input.
MIN_REPARTITION_BYTES = 400 * 1024
MAX_REPARTITION_BYTES = 32 * 1024 * 1024

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Column stripes and wide projections generate many classes; a larger codegen cache lets later passes reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_BULK_SETTINGS = {
    # Keep Arrow batches small, since Spark and Python each hold several copies of a batch off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Without eager cleanup, shuffle files from successive steps accumulate until garbage collection runs.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# Maps each session to its number of active bulk steps and the original settings to restore.
_bulk_steps: dict[SparkSession, tuple[int, dict[str, str]]] = {}
_bulk_lock = threading.Lock()


def build_session(
    app_name: str = "widescore", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default settings. Master and resources come from the environment."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="widescore-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(table: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so it can be reused without recomputation."""
    get_shared_dir(table.sparkSession)
    return table.checkpoint()


@contextmanager
def bulk_step(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply settings that limit memory and disk use for jobs on text, vectors or packed blocks.

    Steps may overlap across threads; the original session settings are restored when the last one exits.
    """
    with _bulk_lock:
        n_active, original_settings = _bulk_steps.get(spark) or (
            0,
            {name: spark.conf.get(name) for name in _BULK_SETTINGS},
        )
        for name, value in _BULK_SETTINGS.items():
            spark.conf.set(name, value)
        _bulk_steps[spark] = n_active + 1, original_settings
    try:
        yield
    finally:
        with _bulk_lock:
            n_active, _ = _bulk_steps.pop(spark)
            if n_active > 1:
                _bulk_steps[spark] = n_active - 1, original_settings
            else:
                for name, value in original_settings.items():
                    spark.conf.set(name, value)


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the block, preserving its partitioning. Lost partitions are recomputed."""
    try:
        yield table.persist()
    finally:
        table.unpersist()


def broadcast_if_small(
    table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Checkpoint a DataFrame and add a broadcast hint if it has at most ``max_rows`` rows; otherwise joins shuffle."""
    checkpointed_df = checkpoint(table)
    return (
        broadcast(checkpointed_df)
        if checkpointed_df.count() <= max_rows
        else checkpointed_df
    )


def repartition_if_single_file(table: DataFrame) -> DataFrame:
    """Repartition a DataFrame read from a single file. Call this before expensive per-row operations.

    A Parquet file may contain a single row group, which only one task can read. Multi-file inputs are returned
    unchanged to avoid shuffling large datasets.
    """
    file_size = 0 if table.isStreaming else files.single_file_size(table)
    n_cores = table.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        min(n_cores, file_size // MIN_REPARTITION_BYTES),
        math.ceil(file_size / MAX_REPARTITION_BYTES),
    )
    return table.repartition(n_partitions) if n_partitions > 1 else table


def collect_model(table: DataFrame, values_per_row: Column) -> pa.Table:
    """Collect a stored model to the driver after checking that it is small enough to send to every task."""
    n_values = table.agg(F.sum(values_per_row)).first()[0] or 0
    if n_values > MAX_MODEL_VALUES:
        raise ValueError(
            f"A model of {n_values:,} numbers exceeds the {MAX_MODEL_VALUES:,} that a task can hold"
        )
    return table.toArrow()


class _CloudpickleWrapper:
    """Wrapper that unpickles as the wrapped value and, unlike a plain broadcast, includes its class definitions."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)


@contextmanager
def scoped_broadcast(spark: SparkSession, model: object) -> Iterator[Broadcast]:
    """Broadcast a model's current state for one step of an iterative job, and destroy the broadcast on exit."""
    model_broadcast = spark.sparkContext.broadcast(_CloudpickleWrapper(model))
    try:
        yield model_broadcast
    finally:
        model_broadcast.destroy()


class WorkingTable:
    """Intermediate state of an iterative job, stored as Parquet in the shared directory.

    Each ``advance`` writes a new snapshot and deletes this instance's previous one, so neither lineage nor
    disk use grows with the number of iterations. Exiting the ``with`` block deletes the last snapshot.
    """

    # Small row groups let the next pass split the table evenly across any number of tasks.
    ROW_GROUP_BYTES = 2 * 1024 * 1024

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._purpose = purpose
        self._path: str | None = None

    def advance(self, table: DataFrame) -> DataFrame:
        """Write ``table`` as the next snapshot and read it back. It may be derived from the current snapshot."""
        path = scratch_path(self._spark, self._purpose)
        table.write.option("parquet.block.size", self.ROW_GROUP_BYTES).parquet(path)
        self._discard()
        self._path = path
        return self._spark.read.schema(table.schema).parquet(path)

    def _discard(self) -> None:
        if self._path is not None:
            file_system, snapshot_path = files.resolve_hadoop_path(
                self._spark, self._path
            )
            file_system.delete(snapshot_path, True)
            self._path = None

    def __enter__(self) -> "WorkingTable":
        return self

    def __exit__(self, *exc_info) -> None:
        self._discard()


def run_concurrently(
    spark: SparkSession, action: Callable, items: Iterable, parallelism: int = 8
) -> list:
    """Run an independent Spark action for each item concurrently and return the results in input order."""
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def max_concurrent_jobs(spark: SparkSession, tasks_per_job: int, most: int) -> int:
    """Return how many equal-sized jobs saturate all cores, capped at ``most``. More would only add scratch files."""
    return min(
        most,
        math.ceil(2 * spark.sparkContext.defaultParallelism / max(tasks_per_job, 1)),
    )


def run_steps_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent steps of one job concurrently and return the results in input order."""
    return run_concurrently(spark, lambda action: action(), actions)


def map_tables(
    action: Callable[[str, DataFrame], DataFrame], tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Apply ``action`` to each table concurrently and return the results keyed by table name."""
    spark = next(iter(tables.values())).sparkSession
    return dict(
        zip(
            tables,
            run_concurrently(spark, lambda name: action(name, tables[name]), tables),
            strict=True,
        )
    )
