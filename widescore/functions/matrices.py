"""Conversions between vector columns and NumPy matrices inside Arrow UDFs.

A vector column is either a numeric array, with nulls mapped to and from NaN, or a binary column holding one byte
per feature. All vectors in a column have the same length.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column to a matrix with one row per vector, or to a 1-D array if it holds scalars."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        start, end = np.frombuffer(offsets, np.int64)[
            [column.offset, column.offset + len(column)]
        ]
        return np.frombuffer(data, np.uint8)[start:end].reshape(len(column), -1)
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)


def to_arrow(values: np.ndarray) -> pa.Array:
    """Convert a NumPy array to an Arrow column; the inverse of ``to_numpy``."""
    if values.ndim == 1:
        return pa.array(values, from_pandas=True)
    n_rows, width = values.shape
    if values.dtype == np.uint8:
        return pa.Array.from_buffers(
            pa.binary(width), n_rows, [None, pa.py_buffer(values.ravel())]
        ).cast(pa.binary())
    return pa.ListArray.from_arrays(
        pa.array(np.arange(n_rows + 1) * width, pa.int32()), to_arrow(values.ravel())
    )


def apply_numpy_udf(
    func: Callable[..., np.ndarray], return_type: str, *columns: Column | str
) -> Column:
    """Apply a row-wise NumPy function to whole Arrow batches of the given columns."""

    def apply(*batches: pa.Array) -> pa.Array:
        return to_arrow(func(*map(to_numpy, batches)))

    return arrow_udf(apply, return_type)(*columns)


def rebatch(batches: Iterable[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup a task's record batches into tables of exactly ``batch_size`` rows; only the last may be smaller."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        while table.num_rows >= batch_size:
            yield table.slice(0, batch_size)
            table = table.slice(batch_size)
        pending = table.to_batches() if table.num_rows else []
    if pending:
        yield pa.Table.from_batches(pending)
