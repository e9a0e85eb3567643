"""Exact and approximate data profiling queries: class balance, counts, moments and distributions."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from widescore.columns import FEATURE, FEATURES, ID, LABEL, SPLIT, VALUE
from widescore.operators import distributions, drift, metrics, profile, sketches
from widescore.operators.reshape import feature_indices, name_features, stack, to_cells
from widescore.plans import feature_report as report_plan
from widescore.plans.incremental_jobs import value_counts_merge_job
from widescore.runtime import scratch_path
from widescore.sources.tables import available_splits, read_splits, read_table


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each customer table."""
    return profile.table_shape(
        read_splits(spark, data_dir, available_splits(spark, data_dir))
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and proportion of each class in the training and validation sets."""
    return profile.class_balance(
        stack(read_splits(spark, data_dir, ["train", "valid"], features=())), [SPLIT]
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, zero and distinct values per feature in the training and test sets."""
    return _profile_train_and_test(spark, data_dir, _exact_profile)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the column profile with approximate distinct counts, shuffling sketches instead of values."""
    return _profile_train_and_test(spark, data_dir, sketches.approx_column_profile)


def lowest_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 training features with the fewest distinct values."""
    return profile.lowest_cardinality(
        _profile_per_feature(read_table(spark, data_dir, "train_rows"), _exact_profile)
    )


def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and the population and sample standard deviations of each training feature."""
    moments_df = _profile_per_feature(
        read_table(spark, data_dir, "train_rows"), profile.moments
    )
    return moments_df.select(FEATURE, "n", "mean", "std_pop", "std_samp")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each feature's distribution and missing rate from the training set to the test set."""
    return _with_feature_names(
        drift.feature_drift(
            *read_splits(spark, data_dir, ["train", "test"]).values(), FEATURES
        )
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training rows per feature and distinct value."""
    return _with_feature_names(profile.value_counts(_cells(spark, data_dir)))


def value_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new validation rows into the stored training value counts and return the result."""
    return value_counts_merge_job(spark, data_dir, scratch_path(spark, "value-counts"))


def compare_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training and test counts for each value present in both sets."""
    train_df, test_df = (
        profile.value_counts(_cells(spark, data_dir, table=name))
        for name in ("train_rows", "test_rows")
    )
    return _with_feature_names(
        profile.compare_counts(train_df, test_df, ("n_train", "n_test"))
    )


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each training feature."""
    return _with_feature_names(
        profile.top_values(profile.value_counts(_cells(spark, data_dir)))
    )


def approx_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's ten most frequent values, accurately enough to detect dominant zeros and defaults."""
    return _with_feature_names(
        sketches.approx_top_values(read_table(spark, data_dir, "train_rows"), FEATURES)
    )


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 200-bin histogram of each training feature."""
    return _with_feature_names(
        distributions.histogram(_cells(spark, data_dir)).drop("width")
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts per training feature and class."""
    counts_df = profile.value_counts(_cells(spark, data_dir, [LABEL]), [FEATURE, LABEL])
    return _with_feature_names(
        distributions.box_stats(counts_df).drop("n_low", "n_high")
    )


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles per training feature and class within a rank error of 0.1%."""
    return _with_feature_names(
        sketches.approx_box_stats(_cells(spark, data_dir, [LABEL]))
    )


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training values outside the box plot whiskers of their feature and class."""
    outliers_df = distributions.box_outliers(_cells(spark, data_dir, [ID, LABEL]))
    return _with_feature_names(outliers_df.select(ID, FEATURE, LABEL, VALUE, "side"))


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Gaussian kernel density estimates for each training feature, overall and per class."""
    return _with_feature_names(
        distributions.class_densities(_cells(spark, data_dir, [LABEL]))
    )


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate ROC AUC of each raw training feature."""
    train_df = read_table(spark, data_dir, "train_rows")
    return _profile_per_feature(
        train_df, lambda cells: metrics.roc_auc(cells, [FEATURE], VALUE), [LABEL]
    )


def feature_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report histograms, box plot statistics and most frequent values for the 20 lowest-cardinality features."""
    return report_plan.feature_report(
        spark, data_dir, scratch_path(spark, "feature-report")
    )


def _cells(
    spark: SparkSession,
    data_dir: str,
    keep_cols: Sequence[str] = (),
    table: str = "train_rows",
) -> DataFrame:
    return to_cells(read_table(spark, data_dir, table), FEATURES, keep_cols)


def _with_feature_names(table: DataFrame) -> DataFrame:
    return name_features(table, FEATURES)


def _exact_profile(cells: DataFrame) -> DataFrame:
    return profile.column_profile(profile.value_counts(cells, keep_missing=True))


def _profile_train_and_test(
    spark: SparkSession, data_dir: str, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    tables = read_splits(spark, data_dir, ["train", "test"])
    return stack(
        {
            split: _profile_per_feature(table, profile_fn)
            for split, table in tables.items()
        }
    )


def _profile_per_feature(
    table: DataFrame,
    profile_fn: Callable[[DataFrame], DataFrame],
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one profile row per feature name. For an empty table, counts are 0 and other statistics are null."""
    profile_df = profile_fn(to_cells(table, FEATURES, keep_cols))
    if table.isEmpty():
        count_cols = [name for name, dtype in profile_df.dtypes if dtype == "bigint"]
        profile_df = (
            feature_indices(table.sparkSession, FEATURES)
            .join(profile_df, FEATURE, "left")
            .fillna(0, count_cols)
        )
    return _with_feature_names(profile_df)
