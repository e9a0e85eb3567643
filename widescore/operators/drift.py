"""Feature distribution drift between two tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide

from widescore.columns import FEATURE, SPLIT, VALUE
from widescore.operators.ordering import RANGE, assign_range_ids, exclusive_cumsum
from widescore.operators.reshape import feature_indices, stack, to_cells
from widescore.runtime import broadcast_if_small, checkpoint

SIDES = ("train", "test")


def feature_drift(
    train: DataFrame, test: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return ``(feature, n_train, n_test, missing_shift, distance)`` for every feature.

    The counts exclude missing values, and ``missing_shift`` is the missing rate in ``test`` minus that in ``train``.
    ``distance`` is the exact Kolmogorov-Smirnov statistic, or null if either table has no values. Counts are
    aggregated by value and then range-partitioned, to avoid sorting a whole feature in a single task.
    """
    cells = stack(
        {"train": to_cells(train, features), "test": to_cells(test, features)}
    ).dropna()
    counts = cells.groupBy(FEATURE, VALUE).agg(
        *(count_if(col(SPLIT) == split).alias(split) for split in SIDES)
    )
    bucketed = checkpoint(assign_range_ids(counts, [FEATURE, VALUE]))
    range_totals = bucketed.groupBy(FEATURE, RANGE).agg(
        *(F.sum(split).alias(split) for split in SIDES)
    )
    offsets = range_totals.select(
        FEATURE,
        RANGE,
        *(
            exclusive_cumsum(col(split), [FEATURE], [RANGE]).alias(f"{split}_before")
            for split in SIDES
        ),
        *(
            F.sum(split).over(Window.partitionBy(FEATURE)).alias(f"n_{split}")
            for split in SIDES
        ),
    )
    running_window = (
        Window.partitionBy(FEATURE, RANGE)
        .orderBy(VALUE)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_counts = {
        split: col(f"{split}_before") + F.sum(split).over(running_window)
        for split in SIDES
    }
    train_cdf, test_cdf = (
        try_divide(cumulative_counts[split], f"n_{split}") for split in SIDES
    )
    cdf_gaps = bucketed.join(broadcast_if_small(offsets), [FEATURE, RANGE]).withColumn(
        "gap", F.abs(train_cdf - test_cdf)
    )
    distances = cdf_gaps.groupBy(FEATURE, "n_train", "n_test").agg(
        F.max("gap").alias("distance")
    )
    missing_shift = try_divide("n_train", lit(train.count())) - try_divide(
        "n_test", lit(test.count())
    )
    feature_stats = feature_indices(train.sparkSession, features).join(
        distances, FEATURE, "left"
    )
    return feature_stats.fillna(0, ["n_train", "n_test"]).select(
        FEATURE, "n_train", "n_test", missing_shift.alias("missing_shift"), "distance"
    )
