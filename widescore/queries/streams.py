"""Queries that run the streaming jobs until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from widescore.columns import ID, LABEL, SPLIT
from widescore.runtime import scratch_path
from widescore.sources.csv_lines import LINE_KEY
from widescore.streaming import customers, scores


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV lines and return each customer's source file, line number, target and missing feature count."""
    ingested_df = customers.ingest_csv_lines(
        spark, data_dir, scratch_path(spark, "csv-ingest")
    )
    return ingested_df.select(SPLIT, ID, *LINE_KEY, LABEL, "n_missing")


def stream_bayes_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each test row on arrival with the posterior-curve model."""
    return customers.score_customers(
        spark, data_dir, scratch_path(spark, "bayes-stream")
    )


def stream_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running counts, ranges and moments per feature and class."""
    return customers.profile_features(
        spark, data_dir, scratch_path(spark, "profile-stream")
    ).drop("std_samp")


def stream_posterior_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the posterior curves with newly labelled validation rows and return the result."""
    return customers.refresh_posteriors(
        spark, data_dir, scratch_path(spark, "curve-stream")
    ).drop("x", "odds")


def stream_fold_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each run's test scores across folds, applying late-arriving records and corrections."""
    return scores.average_folds(spark, data_dir, scratch_path(spark, "average-stream"))


def stream_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the scores of three models for each customer scored by all three."""
    return scores.blend_scores(spark, data_dir, scratch_path(spark, "blend-stream"))


def stream_loss_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily training and validation loss of each run."""
    return scores.monitor_loss(spark, data_dir, scratch_path(spark, "loss-stream"))
