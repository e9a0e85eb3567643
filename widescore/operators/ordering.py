"""Row numbering, cumulative sums, top-k and deduplication without sorting a large group in a single task.

A window over an entire class, feature or table would run in a single task. Instead, rows are range-partitioned by the
sort key: one window runs within each range, and a second window over the per-range totals computes each range's offset.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from widescore.columns import ID, SPLIT
from widescore.runtime import broadcast_if_small, checkpoint

RANGE = "_range"


def assign_range_ids(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Partition rows into balanced ranges of ``order_by`` and add an ascending range id. Tied rows share a range.

    The boundaries are resampled for every query plan, so checkpoint the result before reading it more than once.
    """
    return df.repartitionByRange(*order_by).withColumn(RANGE, spark_partition_id())


def exclusive_cumsum(
    value: Column, by: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Sum ``value`` over the preceding rows of each group. Use only for groups of bounded size."""
    window = (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value).over(window) - value


def with_positions(
    partitioned_df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Add each row's 0-based ``row_pos`` within its group and the group's ``n_rows``, for groups of any size.

    ``partitioned_df`` must have stable range ids that increase with ``order_by``. If ``weight`` names a frequency
    column, each row represents that many rows and ``row_pos`` is the position of the first.
    """
    row_weight = col(weight) if weight else lit(1)
    keys = [*by, RANGE]
    offsets_df = (
        partitioned_df.groupBy(*keys)
        .agg(F.sum(row_weight).alias("_size"))
        .select(
            *keys,
            exclusive_cumsum(col("_size"), by, [RANGE]).alias("_start"),
            F.sum("_size").over(Window.partitionBy(*by)).alias("n_rows"),
        )
    )
    return (
        partitioned_df.withColumn(
            "_within", exclusive_cumsum(row_weight, keys, order_by)
        )
        .join(broadcast_if_small(offsets_df), keys)
        .withColumn("row_pos", col("_start") + col("_within"))
        .drop(RANGE, "_start", "_within")
    )


def number_rows(df: DataFrame, key: str = ID) -> DataFrame:
    """Add ``row_pos`` and ``n_rows``, ordering by a unique key. Strings are compared by their UTF-8 bytes."""
    return with_positions(checkpoint(assign_range_ids(df, [key])), [key])


def range_holdout(df: DataFrame, train_share: float = 0.8, key: str = ID) -> DataFrame:
    """Add ``row_pos`` and ``split``: the first ``floor(train_share * N)`` rows are 'train', the rest 'valid'."""
    if not 0 <= train_share <= 1:
        raise ValueError("train_share must lie between 0 and 1")
    fraction = Fraction(train_share).limit_denominator()
    is_train = (col("row_pos") + 1) * fraction.denominator <= col(
        "n_rows"
    ) * fraction.numerator
    return (
        number_rows(df, key)
        .withColumn(SPLIT, when(is_train, "train").otherwise("valid"))
        .drop("n_rows")
    )


def every_nth(df: DataFrame, n: int, key: str = ID) -> DataFrame:
    """Return a systematic sample for spot checks: the rows at positions 0, n, 2n, ... with their ``row_pos``."""
    return number_rows(df, key).filter(col("row_pos") % n == 0).drop("n_rows")


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based ``rank_no``.

    Each task keeps only ``k`` rows per group before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= k)


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the maximum ``order_by`` value.

    Implemented as an aggregation, so hot keys are reduced map-side before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    max_row = max_by(struct(*value_cols), struct(*order_by)).alias("_winner")
    return df.groupBy(*keys).agg(max_row).select(*keys, "_winner.*")
