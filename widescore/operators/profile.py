"""Data profiling: counts and summary statistics.

Functions that take ``cells`` group by ``by`` and accept any DataFrame with a ``value`` column that uses null for
missing values. ``counts_df`` is the output of ``value_counts``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    rint,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

from widescore.columns import FEATURE, LABEL, VALUE
from widescore.operators.ordering import top_k_per_group
from widescore.operators.reshape import stack


def table_shape(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(split, n_rows, n_columns)`` for each named DataFrame."""
    return stack(
        {
            name: df.agg(
                count("*").alias("n_rows"), lit(len(df.columns)).alias("n_columns")
            )
            for name, df in dfs.items()
        }
    )


def class_balance(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count and proportion of each class within its group as ``(*by, target, n, share)``."""
    counts_df = df.groupBy(*by, LABEL).agg(count("*").alias("n"))
    return counts_df.withColumn(
        "share", col("n") / F.sum("n").over(Window.partitionBy(*by))
    )


def moments(cells: DataFrame, by: Sequence[str] = (FEATURE,)) -> DataFrame:
    """Compute ``(*by, n, num_missing, num_zero, min_value, max_value, mean, std_pop, std_samp)`` in one pass.

    For a constant group, the mean is exactly that constant and the standard deviations are exactly 0. Supports
    streaming DataFrames.
    """
    value = col(VALUE)
    # A feature may vary by only 0.001 around 20, where the floating-point error of a naive sum would affect its
    # z-scores. The quantized values sum exactly, and the residuals are too small to accumulate significant error.
    quantized = rint(value * 1024.0) / 1024.0
    is_constant = F.min(value) == F.max(value)
    return cells.groupBy(*by).agg(
        count(value).alias("n"),
        (count("*") - count(value)).alias("num_missing"),
        count_if(value == 0).alias("num_zero"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        when(is_constant, F.min(value))
        .otherwise(
            try_divide(F.sum(quantized) + F.sum(value - quantized), count(value))
        )
        .alias("mean"),
        when(is_constant, 0.0).otherwise(stddev_pop(value)).alias("std_pop"),
        when(is_constant & (count(value) > 1), 0.0)
        .otherwise(stddev_samp(value))
        .alias("std_samp"),
    )


def value_counts(
    cells: DataFrame, by: Sequence[str] = (FEATURE,), keep_missing: bool = False
) -> DataFrame:
    """Return the count of each distinct value as ``(*by, value, n)``, treating 0.0 and -0.0 as equal.

    If ``keep_missing`` is set, missing values are counted in a row with a null ``value``.
    """
    filtered_df = cells if keep_missing else cells.filter(col(VALUE).isNotNull())
    return filtered_df.groupBy(*by, VALUE).agg(count("*").alias("n"))


def column_profile(counts_df: DataFrame, by: Sequence[str] = (FEATURE,)) -> DataFrame:
    """Return ``(*by, num_missing, num_zero, num_unique)``, counting null as one distinct value.

    ``counts_df`` must be computed with ``keep_missing=True``.
    """
    value = col(VALUE)
    return counts_df.groupBy(*by).agg(
        F.sum(when(value.isNull(), col("n")).otherwise(0)).alias("num_missing"),
        F.sum(when(value == 0, col("n")).otherwise(0)).alias("num_zero"),
        count("*").alias("num_unique"),
    )


def lowest_cardinality(profile_df: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` lowest-cardinality profile rows with ``rank_no`` prepended, breaking ties by ``feature``."""
    return top_k_per_group(profile_df, [], ["num_unique", FEATURE], k).select(
        "rank_no", *profile_df.columns
    )


def top_values(
    counts_df: DataFrame, k: int = 10, by: Sequence[str] = (FEATURE,)
) -> DataFrame:
    """Return the ``k`` most frequent values per group as ``(*by, rank_no, value, n)``.

    Ties are broken by ascending value.
    """
    return top_k_per_group(counts_df, by, [desc("n"), VALUE], k).select(
        *by, "rank_no", VALUE, "n"
    )


def compare_counts(
    left: DataFrame, right: DataFrame, names: tuple[str, str] = ("n_left", "n_right")
) -> DataFrame:
    """Return ``(feature, value, *names, diff)`` for the values present in both count tables."""
    n_left, n_right = names
    joined_df = left.withColumnRenamed("n", n_left).join(
        right.withColumnRenamed("n", n_right), [FEATURE, VALUE]
    )
    return joined_df.withColumn("diff", col(n_left) - col(n_right))


def add_counts(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Sum two count tables with a full outer join, returning ``(feature, value, n_before, n_added, n)``."""
    join_keys = [FEATURE, VALUE]
    return (
        existing_df.select(*join_keys, col("n").alias("n_before"))
        .join(new_df.select(*join_keys, col("n").alias("n_added")), join_keys, "full")
        .fillna(0, ["n_before", "n_added"])
        .withColumn("n", col("n_before") + col("n_added"))
    )
