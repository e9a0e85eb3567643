"""Training, scoring and explaining boosted trees and the neural network, using the default job settings."""

from pyspark.sql import DataFrame, SparkSession

from widescore.columns import FEATURES, LABEL
from widescore.functions.scalars import sigmoid
from widescore.models import importance, storage
from widescore.models.network import Network
from widescore.models.posterior import PosteriorModel
from widescore.models.trees import Booster
from widescore.operators import scores
from widescore.operators.features import Standardizer
from widescore.operators.reshape import name_features, pack, stack
from widescore.plans import (
    blend_jobs,
    boosting_jobs,
    model_jobs,
    network_jobs,
    posterior_jobs,
)
from widescore.runtime import run_concurrently, scratch_path, repartition_if_single_file
from widescore.sources.tables import find_table, read_table


def boosted_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a booster and return its training and validation scores at the best validation round."""
    return boosting_jobs.boosted_fit_job(
        spark, data_dir, scratch_path(spark, "booster")
    )


def boosted_cv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the scores of 14 boosters trained on augmented folds with frequency features."""
    return boosting_jobs.boosted_cv_job(
        spark, data_dir, scratch_path(spark, "boosted-cv")
    )


def boosted_holdout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the scores of three boosters validated on the fixed holdout set."""
    return boosting_jobs.boosted_holdout_job(
        spark, data_dir, scratch_path(spark, "holdout")
    )


def boosted_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict class labels with a booster trained on the augmented table with frequency features."""
    return boosting_jobs.boosted_label_job(
        spark, data_dir, scratch_path(spark, "labels")
    )


def boosted_raw_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict class labels with a booster trained on the raw features."""
    return boosting_jobs.boosted_raw_label_job(
        spark, data_dir, scratch_path(spark, "raw-labels")
    )


def boosted_feature_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one booster per feature transform and return the validation scores and AUC of each."""
    return boosting_jobs.feature_trials_job(
        spark, data_dir, scratch_path(spark, "trials")
    )


def ensemble_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute posterior-curve scores, booster scores and their blend from the raw tables."""
    return blend_jobs.ensemble_job(spark, data_dir, scratch_path(spark, "ensemble"))


def network_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a network and return its training and validation scores after the last epoch."""
    return network_jobs.network_fit_job(spark, data_dir, scratch_path(spark, "network"))


def network_cv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-fold and fold-averaged scores of four networks."""
    return network_jobs.network_cv_job(
        spark, data_dir, scratch_path(spark, "network-cv")
    )


def booster_batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved booster's logit, probability and predicted label for each test row."""
    return _load_booster(spark, data_dir).score(
        _read_packed_rows(spark, data_dir, "test_rows")
    )


def booster_staged_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved booster's validation loss and AUC after each round, and flag the best round."""
    return _load_booster(spark, data_dir).staged_metrics(
        _read_packed_rows(spark, data_dir, "valid_rows")
    )


def network_batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved network's logit and probability for each standardised test row."""
    scaler = Standardizer.fit(read_table(spark, data_dir, "train_rows"), FEATURES)
    scaled_df = pack(
        scaler.transform(read_table(spark, data_dir, "test_rows")), FEATURES
    )
    return Network.from_table(read_table(spark, data_dir, "net_weights")).score(
        scaled_df
    )


def blend_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation AUC for blends of the posterior-curve model and the saved booster, in 2% weight steps."""
    posterior_model = PosteriorModel.fit(
        read_table(spark, data_dir, "train_rows"), FEATURES
    )
    boosted_score = sigmoid(_load_booster(spark, data_dir).logit_column())
    scored_df = repartition_if_single_file(
        _read_packed_rows(spark, data_dir, "valid_rows")
    ).select(
        LABEL,
        posterior_model.score_column().alias("bayes_score"),
        boosted_score.alias("boosted_score"),
    )
    return scores.blend_weight_search(scored_df, "bayes_score", "boosted_score")


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved booster's validation AUC with each feature permuted, and the drop from the baseline AUC."""
    booster = _load_booster(spark, data_dir)
    valid = _read_packed_rows(spark, data_dir, "valid_rows")
    return name_features(
        importance.permutation_importance(booster, valid, len(FEATURES)), FEATURES
    )


def training_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-customer logits at each logged step of a booster and a network, with that step's loss and AUC."""
    return model_jobs.training_log_job(
        spark, data_dir, scratch_path(spark, "training-log")
    )


def stored_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save three models to self-contained directories, then reload each and fill the template with its scores."""
    models_dir = scratch_path(spark, "models")
    train = read_table(spark, data_dir, "train_rows")
    trees, weights = (
        read_table(spark, data_dir, name) for name in ("booster_trees", "net_weights")
    )
    test_path, template_path = (
        find_table(spark, data_dir, name) for name in ("test_rows", "score_template")
    )
    model_writers = {
        "bayes": lambda path: posterior_jobs.bayes_fit_job(spark, data_dir, path),
        "booster": lambda path: storage.store_booster(trees, FEATURES, path),
        "network": lambda path: storage.store_network(
            weights, Standardizer.fit(train, FEATURES), path
        ),
    }

    def store_and_score(name: str) -> tuple[str, DataFrame]:
        model_writers[name](f"{models_dir}/{name}")
        return name, model_jobs.model_score_job(
            spark,
            f"{models_dir}/{name}",
            models_dir,
            test_path,
            template_path,
            f"_{name}",
        )

    return stack(
        dict(run_concurrently(spark, store_and_score, model_writers)), "model_name"
    )


def _load_booster(spark: SparkSession, data_dir: str) -> Booster:
    return Booster.from_table(read_table(spark, data_dir, "booster_trees"))


def _read_packed_rows(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return pack(read_table(spark, data_dir, table_name), FEATURES)
