"""DataFrame utilities shared by the corpus operators."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length

from widescore.llm.arrays import find_runs
from widescore.runtime import (
    MAX_BROADCAST_ROWS,
    bulk_step,
    checkpoint,
    repartition_if_single_file,
)


def select_texts_with_id(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``(id, text)`` for documents with a non-null id."""
    texts = documents.select(
        col(id_col).cast("long").alias("id"), col(text_col).cast("string").alias("text")
    )
    return texts.filter(col("id").isNotNull())


def sort_partitions_deterministically(table: DataFrame) -> DataFrame:
    """Sort rows within each partition so that a retried task produces the same batches as the failed attempt."""
    return repartition_if_single_file(table).sortWithinPartitions(*table.columns)


def count_text_bytes(texts: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_bucket_count(spark: SparkSession, amount: float, per_bucket: int) -> int:
    """Return the hash bucket count for ``amount`` at ``per_bucket`` each, with at least one per shuffle partition."""
    return max(get_shuffle_partitions(spark), math.ceil(amount / per_bucket))


def checkpoint_bulk(table: DataFrame) -> DataFrame:
    """Checkpoint ``table`` inside a ``bulk_step`` context."""
    with bulk_step(table.sparkSession):
        # A DataFrame captures the clean-up setting at creation, so create a new one inside the context.
        return checkpoint(table.select("*"))


def get_unused_column_name(table: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with the table's columns."""
    existing_names = {name.lower() for name in table.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def broadcast_if_light(table: DataFrame, elements_per_row: Column) -> DataFrame:
    """Checkpoint a table with array columns and add a broadcast hint only if its total element count is small."""
    checkpointed = checkpoint(table)
    return (
        broadcast(checkpointed)
        if (checkpointed.agg(F.sum(elements_per_row)).first()[0] or 0)
        <= MAX_BROADCAST_ROWS
        else checkpointed
    )


def map_groups(
    table: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group of rows. The caller must ensure that group sizes are bounded.

    Groups are sent to Python in shared Arrow batches, so millions of tiny groups cost no more than a few large ones.
    """

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            key_columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
            for start, length in zip(*find_runs(*key_columns), strict=True):
                yield tuple(column[start] for column in key_columns), batch.slice(
                    start, length
                )

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(
            split_by_key(batches), key=lambda keyed_batch: keyed_batch[0]
        ):
            yield from func(pa.Table.from_batches([batch for _, batch in group]))
        # Release memory because the worker is reused and may sit idle while other workers are busy.
        pa.default_memory_pool().release_unused()

    return (
        table.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(apply_to_groups, schema)
    )
