"""Queries for the posterior-curve model: curves, scoring, diagnostics and hyperparameter tuning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from widescore.columns import FEATURES, ID, LABEL, SPLIT, VALUE
from widescore.models import posterior
from widescore.models.posterior import PosteriorModel
from widescore.operators import ordering
from widescore.operators.correlation import PAIR_COLUMNS, correlations
from widescore.operators.metrics import roc_auc
from widescore.operators.reshape import name_features, stack, to_cells
from widescore.plans import posterior_jobs
from widescore.runtime import checkpoint, scratch_path
from widescore.sources.tables import read_splits, read_table


def band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training values per class within one third of a standard deviation of each grid point."""
    return posterior_curves(spark, data_dir).drop("p", "odds")


def posterior_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's positive rate and odds at 501 grid points."""
    return name_features(_curves(spark, data_dir).drop("mean", "std_pop"), FEATURES)


def smooth_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posterior curves before and after 50 smoothing passes."""
    return name_features(posterior.smooth_curves(_curves(spark, data_dir)), FEATURES)


def grid_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the grid point and posterior for each feature value in the test set."""
    cells = to_cells(read_table(spark, data_dir, "test_rows"), FEATURES, [ID])
    return name_features(
        posterior.grid_lookup(cells, _curves(spark, data_dir)).drop(VALUE), FEATURES
    )


def posterior_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the feature posteriors. Multiplying posteriors assumes these are near 0."""
    train_df = read_table(spark, data_dir, "train_rows")
    posteriors_df = PosteriorModel.fit(train_df, FEATURES).posteriors(train_df)
    return name_features(
        correlations(posteriors_df, "posteriors"), FEATURES, PAIR_COLUMNS
    )


def posterior_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the training rows' posterior vectors and their correlation matrix, and return the vectors."""
    return posterior_jobs.posterior_export_job(
        spark, data_dir, scratch_path(spark, "posteriors")
    )


def bayes_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every training and validation row."""
    tables = read_splits(spark, data_dir, ["train", "valid"])
    return PosteriorModel.fit(tables["train"], FEATURES).score(stack(tables))


def every_nth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every 100th training row in ID order with its score, for spot checks."""
    train_df = read_table(spark, data_dir, "train_rows")
    scores_df = checkpoint(PosteriorModel.fit(train_df, FEATURES).score(train_df))
    return ordering.every_nth(scores_df, 100).select("row_pos", ID, LABEL, "score")


def bayes_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's exact AUC on the training and validation sets."""
    splits_df = spark.range(1).select(explode(lit(["train", "valid"])).alias(SPLIT))
    return splits_df.join(
        roc_auc(bayes_score(spark, data_dir), [SPLIT]), SPLIT, "left"
    ).fillna(0, ["n_pos", "n_neg"])


def bayes_smoothing_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search nine combinations of bandwidth and minimum support, and return the validation AUC of each."""
    train_df, valid_df = read_splits(spark, data_dir, ["train", "valid"]).values()
    return posterior.smoothing_search(train_df, valid_df, FEATURES)


def out_of_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 4-fold cross-validation and return out-of-fold training scores and fold-averaged test scores."""
    return posterior_jobs.bayes_cv_job(spark, data_dir, scratch_path(spark, "bayes-cv"))


def bayes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job and return its output: the score template populated with the model's scores."""
    return posterior_jobs.bayes_job(spark, data_dir, scratch_path(spark, "bayes"))


def _curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return posterior.fit_curves(read_table(spark, data_dir, "train_rows"), FEATURES)
