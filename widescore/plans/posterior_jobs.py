"""Training, scoring, cross-validation and export jobs for the posterior-curve model."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from widescore.columns import FEATURES
from widescore.models.cross_validation import CrossValidation, out_of_fold_scores
from widescore.models.posterior import (
    DEFAULT_CURVES,
    CurveParams,
    PosteriorModel,
    fit_curves,
)
from widescore.models.storage import store_curves
from widescore.operators.correlation import to_correlation_matrix, correlations
from widescore.operators.folds import FOUR_FOLDS, FoldScheme
from widescore.operators.metrics import roc_auc
from widescore.operators.ordering import every_nth
from widescore.operators.reshape import stack, unpack
from widescore.operators.scores import (
    fill_template,
    score_histogram,
    find_unmatched_ids,
)
from widescore.plans.support import log_rows, filter_by_split, get_work_dir
from widescore.runtime import (
    checkpoint,
    run_steps_concurrently,
    repartition_if_single_file,
)
from widescore.sources.csv_files import write_csv
from widescore.sources.files import write_table
from widescore.sources.score_files import stamped_name, write_score_file
from widescore.sources.tables import read_splits, read_table, read_template


def bayes_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    features: Sequence[str] = FEATURES,
    curves: CurveParams = DEFAULT_CURVES,
    log_every: int = 25_000,
    now: datetime | None = None,
    single_file: bool = False,
    template_path: str | None = None,
) -> DataFrame:
    """Fit posterior curves on the training table, score the test table and write a timestamped score file.

    Logs the training AUC and every ``log_every``-th score. Also writes ``unshared_ids`` (ids found in only the
    template or only the test table) and ``score_histogram`` (with scores capped at 1). Returns the filled template,
    ``(id_code, target)``, with uncapped scores.
    """
    tables = read_splits(spark, input_dir, ["train", "test"], features)
    template = read_template(spark, input_dir, template_path)
    scores = checkpoint(
        PosteriorModel.fit(tables["train"], features, curves).score(stack(tables))
    )
    train_scores = filter_by_split(scores, "train")
    test_scores = filter_by_split(scores, "test")
    output_df = checkpoint(fill_template(template, test_scores))

    def report_unmatched_ids() -> None:
        unmatched_ids = write_table(
            find_unmatched_ids(template, test_scores), f"{output_dir}/unshared_ids"
        )
        log_rows("Unshared ids", unmatched_ids.groupBy("only_in").count())

    def write_histogram() -> None:
        write_csv(
            score_histogram(output_df.withColumn("model_name", lit("bayes"))),
            f"{output_dir}/score_histogram",
        )

    run_steps_concurrently(
        spark,
        lambda: log_rows("Training AUC", roc_auc(train_scores)),
        lambda: log_rows(
            "Sample score", every_nth(train_scores, log_every).orderBy("row_pos")
        ),
        lambda: log_rows(
            "Sample score", every_nth(test_scores, log_every).orderBy("row_pos")
        ),
        lambda: write_score_file(
            output_df, output_dir, stamped_name("_sub", now), single_file
        ),
        report_unmatched_ids,
        write_histogram,
    )
    return output_df


def bayes_fit_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    features: Sequence[str] = FEATURES,
    curves: CurveParams = DEFAULT_CURVES,
) -> DataFrame:
    """Fit posterior curves on the training table, save the model to ``output_dir`` and return ``model_curves``."""
    train = read_table(spark, input_dir, "train_rows", features)
    store_curves(fit_curves(train, features, curves), curves, features, output_dir)
    return read_table(spark, output_dir, "model_curves")


def bayes_cv_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    features: Sequence[str] = FEATURES,
    curves: CurveParams = DEFAULT_CURVES,
    folds: FoldScheme = FOUR_FOLDS,
) -> DataFrame:
    """Cross-validate the posterior-curve model. Folds share table scans, but each has its own grid and curves.

    Writes and returns ``scores``, ``(split, id_code, fold_no, score)``: the out-of-fold score of each training row
    and the mean score of each test row.
    """
    tables = read_splits(spark, input_dir, ["train", "test"], features)
    work_dir = get_work_dir(
        spark, input_dir, output_dir, tables, "bayes_cv", features, curves, folds
    )
    cv = CrossValidation(tables["train"], tables["test"], folds, work_dir)
    cv.fit_together(
        lambda train, n_folds: PosteriorModel.fit(train, features, curves, n_folds)
    )
    return write_table(out_of_fold_scores(cv.scores()), f"{output_dir}/scores")


def posterior_export_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    features: Sequence[str] = FEATURES,
    curves: CurveParams = DEFAULT_CURVES,
    decimals: int = 6,
) -> DataFrame:
    """Export the training table with features replaced by their posteriors, and the posteriors' correlation matrix.

    Writes the CSV directories ``posteriors`` and ``posterior_correlation``. Returns
    ``(id_code, target, posteriors)``, unrounded.
    """
    train = read_table(spark, input_dir, "train_rows", features)
    posteriors = checkpoint(
        PosteriorModel.fit(train, features, curves).posteriors(
            repartition_if_single_file(train)
        )
    )

    def write_correlation_matrix() -> None:
        matrix = to_correlation_matrix(correlations(posteriors, "posteriors"), features)
        write_csv(matrix, f"{output_dir}/posterior_correlation", decimals)

    def write_posteriors() -> None:
        write_csv(
            unpack(posteriors, features, "posteriors"),
            f"{output_dir}/posteriors",
            decimals,
        )

    run_steps_concurrently(spark, write_correlation_matrix, write_posteriors)
    return posteriors
