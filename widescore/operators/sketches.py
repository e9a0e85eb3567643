"""Approximate aggregations with error bounds. Tasks shuffle bounded-size sketches instead of distinct values."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    xxhash64,
)

from widescore.columns import FEATURE, LABEL, VALUE
from widescore.functions.matrices import rebatch, to_numpy
from widescore.operators.distributions import QUARTILES
from widescore.operators.profile import top_values
from widescore.operators.reshape import to_stripes
from widescore.runtime import broadcast_if_small, checkpoint

# 2^14 registers give a relative standard error of 0.8%, so the chance of a 5% error is about one in a billion.
DISTINCT_SKETCH_BITS = 14

CHUNK_ROWS = 100_000


def approx_column_profile(
    cells: DataFrame, by: Sequence[str] = (FEATURE,)
) -> DataFrame:
    """Return ``(*by, num_missing, num_zero, approx_unique)``, estimating the distinct count with HyperLogLog.

    The missing and zero counts are exact. Null counts as one distinct value, as in the exact profile.
    """
    value = col(VALUE)
    # Adding 0.0 normalizes -0.0 to 0.0. Null hashes to its own value.
    value_hash = xxhash64(value + 0.0)
    return cells.groupBy(*by).agg(
        count_if(value.isNull()).alias("num_missing"),
        count_if(value == 0).alias("num_zero"),
        hll_sketch_estimate(hll_sketch_agg(value_hash, DISTINCT_SKETCH_BITS)).alias(
            "approx_unique"
        ),
    )


def approx_box_stats(
    cells: DataFrame, by: Sequence[str] = (FEATURE, LABEL), rank_error: float = 0.001
) -> DataFrame:
    """Return approximate box plot statistics as ``(*by, n, min_value, q1, median, q3, max_value)``.

    The rank error of each quartile is at most ``rank_error * n``.
    """
    quartiles = percentile_approx(
        VALUE, list(QUARTILES.values()), round(2 / rank_error)
    )
    return (
        cells.filter(col(VALUE).isNotNull())
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            F.min(VALUE).alias("min_value"),
            *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
            F.max(VALUE).alias("max_value"),
        )
    )


def approx_top_values(
    df: DataFrame, features: Sequence[str], k: int = 10, error: float = 0.002
) -> DataFrame:
    """Estimate the ``k`` most frequent values per feature, returning ``(feature, rank_no, n, value, approx_count)``.

    Uses lossy counting: each chunk of rows emits its top ``k`` values and all values with a relative frequency above
    ``error``. Counts are never overestimated and are underestimated by at most ``error * n``. ``n`` is exact.
    """

    def build_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch(batches, CHUNK_ROWS):
            starts = to_numpy(chunk["start"])
            stripes = to_numpy(chunk["stripe"])
            for start in np.unique(starts):
                for feature_idx, column in enumerate(stripes[starts == start].T, start):
                    yield _frequent_values(
                        feature_idx, column[~np.isnan(column)] + 0.0, k, error
                    )

    sketch = to_stripes(df, features).mapInArrow(
        build_sketches, f"{FEATURE} int, {VALUE} double, n long, _cells long"
    )
    counts_df = checkpoint(
        sketch.groupBy(FEATURE, VALUE).agg(
            F.sum("n").alias("n"), F.sum("_cells").alias("_cells")
        )
    )
    totals_df = broadcast_if_small(
        counts_df.groupBy(FEATURE).agg(F.sum("_cells").alias("n"))
    )
    top_k_df = top_values(counts_df, k).withColumnRenamed("n", "approx_count")
    return top_k_df.join(totals_df, FEATURE).select(
        FEATURE, "rank_no", "n", VALUE, "approx_count"
    )


def _frequent_values(
    feature_idx: int, column: np.ndarray, k: int, error: float
) -> pa.RecordBatch:
    """Count a feature's frequent values in one chunk. The first row stores the total cell count in ``_cells``."""
    values, counts = np.unique(column, return_counts=True)
    top_idx = np.argsort(-counts, kind="stable")[
        : max(k, np.count_nonzero(counts > error * len(column)))
    ]
    n_cells = np.where(np.arange(len(top_idx)) == 0, len(column), 0)
    feature_indices = np.full(len(top_idx), feature_idx, np.int32)
    return pa.record_batch(
        {
            FEATURE: feature_indices,
            VALUE: values[top_idx],
            "n": counts[top_idx],
            "_cells": n_cells,
        }
    )
