"""The Pearson correlation matrix of a vector column."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, try_divide

from widescore.columns import FEATURE
from widescore.functions.matrices import to_numpy
from widescore.functions.wide import name_at
from widescore.operators.reshape import collect_vector, unpack
from widescore.runtime import bulk_step, checkpoint

PAIR_COLUMNS = ["feature_a", "feature_b"]
SUM_COLUMNS = ["n", "a", "b", "aa", "bb", "ab"]


def correlations(df: DataFrame, vector_col: str) -> DataFrame:
    """Return ``(feature_a, feature_b, corr)`` by feature index; ``corr`` is null if either feature is constant.

    Vectors must not contain missing values. Each partition is reduced to one Gram matrix, and only those partial
    aggregates are shuffled. Values are shifted by the first row, which avoids catastrophic cancellation and gives a
    constant feature a variance of exactly 0. The result is computed eagerly in small batches, so that Python memory
    usage depends on neither the row count nor the downstream consumer.
    """
    with bulk_step(df.sparkSession):
        first_row = df.select(vector_col).first()
    origin = np.array(first_row[0] if first_row else [])

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = 0.0
        totals = np.zeros(len(origin))
        products = np.zeros((len(origin), len(origin)))
        for batch in batches:
            shifted = to_numpy(batch[vector_col]) - origin
            n += len(shifted)
            totals += shifted.sum(axis=0)
            products += shifted.T @ shifted
        if n:
            a, b = np.indices(products.shape, np.int32).reshape(2, -1)
            sums = [
                np.full(len(a), n),
                totals[a],
                totals[b],
                products[a, a],
                products[b, b],
                products[a, b],
            ]
            yield pa.record_batch([a, b, *sums], names=PAIR_COLUMNS + SUM_COLUMNS)

    schema = ", ".join(
        [f"{name} int" for name in PAIR_COLUMNS]
        + [f"{name} double" for name in SUM_COLUMNS]
    )
    n, a, b, aa, bb, ab = map(F.sum, SUM_COLUMNS)
    corr = try_divide(ab - a * b / n, sqrt((aa - a * a / n) * (bb - b * b / n)))
    with bulk_step(df.sparkSession):
        return checkpoint(
            df.select(vector_col)
            .mapInArrow(sum_products, schema)
            .groupBy(*PAIR_COLUMNS)
            .agg(corr.alias("corr"))
        )


def to_correlation_matrix(pairs: DataFrame, features: Sequence[str]) -> DataFrame:
    """Pivot the output of ``correlations`` to one named row and one column per feature, in feature order."""
    rows = pairs.groupBy("feature_a").agg(
        collect_vector("feature_b", "corr").alias("corr")
    )
    # The limit drops no rows. It tells Spark the result is small, so the output is a single sorted file.
    sorted_rows = rows.orderBy("feature_a").limit(len(features))
    return unpack(
        sorted_rows.select(name_at(col("feature_a"), features).alias(FEATURE), "corr"),
        features,
        "corr",
    )
