"""Exploratory data analysis: class balance, column profiles and distributions of the lowest-cardinality features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, inline, lit, struct

from widescore.columns import FEATURE, FEATURES, LABEL, VALUE
from widescore.operators.distributions import box_stats, histogram
from widescore.operators.profile import (
    class_balance,
    column_profile,
    lowest_cardinality,
    top_values,
    value_counts,
)
from widescore.operators.reshape import (
    name_features,
    select_model_columns,
    to_cells,
    union_all,
)
from widescore.plans.support import log_rows
from widescore.runtime import checkpoint, run_steps_concurrently
from widescore.sources.csv_files import write_csv
from widescore.sources.files import write_table
from widescore.sources.tables import read_table

# Maps each box plot item to its (value, count) columns in the box_stats output.
BOX_ITEMS = {
    "q1": ("q1", "n"),
    "median": ("median", "n"),
    "q3": ("q3", "n"),
    "low": ("lo", "n_low"),
    "high": ("hi", "n_high"),
}


def feature_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    features: Sequence[str] = FEATURES,
    n_features: int = 20,
    bins: int = 200,
    n_top: int = 10,
) -> DataFrame:
    """Profile the training and test tables and report on the training features with the fewest distinct values.

    Logs the class balance and writes ``profile_train``, ``profile_test`` and ``report``. Returns the report,
    ``(feature, section, item, value, n)``, with the sections 'histogram', 'top', 'box_0' and 'box_1'.
    """
    train = select_model_columns(
        read_table(spark, input_dir, "train_rows", features), features=features
    )
    test = select_model_columns(
        read_table(spark, input_dir, "test_rows", features),
        label_column=None,
        features=features,
    )

    def write_profile(split: str, df: DataFrame) -> DataFrame:
        counts = value_counts(to_cells(df, features), keep_missing=True)
        profile = checkpoint(name_features(column_profile(counts), features))
        write_csv(
            profile.orderBy("num_unique", FEATURE), f"{output_dir}/profile_{split}"
        )
        return profile

    def write_report() -> DataFrame:
        selected = [
            row[FEATURE]
            for row in lowest_cardinality(
                write_profile("train", train), n_features
            ).collect()
        ]
        return write_table(
            describe_features(train, selected, bins, n_top), f"{output_dir}/report"
        )

    report, *_ = run_steps_concurrently(
        spark,
        write_report,
        lambda: write_profile("test", test),
        lambda: log_rows("Class", class_balance(train)),
    )
    return report


def describe_features(
    train: DataFrame, features: Sequence[str], bins: int = 200, n_top: int = 10
) -> DataFrame:
    """Compute histograms, top values and box plot statistics in a single scan of only the required columns."""
    class_counts = checkpoint(
        value_counts(to_cells(train, features, [LABEL]), [FEATURE, LABEL])
    )
    total_counts = class_counts.groupBy(FEATURE, VALUE).agg(F.sum("n").alias("n"))
    histogram_df, box_stats_df = run_steps_concurrently(
        train.sparkSession,
        lambda: histogram(class_counts, bins, weight="n"),
        lambda: box_stats(class_counts),
    )
    box_section = concat(lit("box_"), col(LABEL).cast("string"))
    box_items = [
        _report_item(box_section, lit(item), value, n)
        for item, (value, n) in BOX_ITEMS.items()
    ]
    sections = [
        (histogram_df, [_report_item(lit("histogram"), col("bin_no"), "lo", "n")]),
        (
            top_values(total_counts, n_top),
            [_report_item(lit("top"), col("rank_no"), VALUE, "n")],
        ),
        (box_stats_df, box_items),
    ]
    report = union_all(
        df.select(FEATURE, inline(array(*items))) for df, items in sections
    )
    return name_features(report, features)


def _report_item(
    section: Column, item: Column, value_col: str, count_col: str
) -> Column:
    return struct(
        section.alias("section"),
        item.cast("string").alias("item"),
        col(value_col).alias(VALUE),
        col(count_col).alias("n"),
    )
