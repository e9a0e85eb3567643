"""Evaluation metrics computed from the score log of previous training runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from widescore.columns import ID, SPLIT
from widescore.functions.scalars import sigmoid
from widescore.operators import metrics, score_log
from widescore.operators.score_log import LABELLED_SPLITS, MODEL
from widescore.plans.support import log_rows, round_report
from widescore.runtime import checkpoint
from widescore.sources.tables import read_table


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC per run and step, pooled across validation folds."""
    return metrics.roc_auc(
        _read_labelled_reports(spark, data_dir, ["valid"]), ["run_id", "step"], "logit"
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``roc_auc`` to within 0.005 from the raw log, without deduplicating or ranking rows."""
    log_df = read_table(spark, data_dir, "fold_scores")
    keys = ["run_id", "step"]
    return metrics.approx_roc_auc(
        score_log.labelled_rows(log_df, _read_labels(spark, data_dir), "valid", keys),
        keys,
        "logit",
    )


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean cross-entropy per run and step for the training and validation splits."""
    return metrics.log_loss(
        _read_labelled_reports(spark, data_dir), ["run_id", "step", SPLIT]
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and validation loss and AUC per fold model and logged step."""
    return score_log.learning_curve(_read_labelled_reports(spark, data_dir))


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fold model's best step and its early stopping step with a patience of 3,000 steps."""
    step_aucs = metrics.roc_auc(
        _read_labelled_reports(spark, data_dir, ["valid"]), [*MODEL, "step"], "logit"
    )
    return score_log.early_stopping(step_aucs)


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's mean final losses and pooled out-of-fold AUC, and log them to four decimal places."""
    summary = checkpoint(score_log.cv_summary(_read_labelled_reports(spark, data_dir)))
    log_rows("Run", round_report(summary))
    return summary


def sigmoid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the final test logit for each fold model and customer to a probability."""
    return _read_final_test_reports(spark, data_dir).select(
        *MODEL, ID, "logit", sigmoid(col("logit")).alias("score")
    )


def fold_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the fold models' final test probabilities per run and customer."""
    return score_log.fold_average(_read_final_test_reports(spark, data_dir))


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_rows", features=())


def _read_labelled_reports(
    spark: SparkSession, data_dir: str, splits: Sequence[str] = LABELLED_SPLITS
) -> DataFrame:
    return score_log.labelled_reports(
        read_table(spark, data_dir, "fold_scores"),
        _read_labels(spark, data_dir),
        splits,
    )


def _read_final_test_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_log.final_reports(
        score_log.usable_reports(read_table(spark, data_dir, "fold_scores"), ["test"])
    )
