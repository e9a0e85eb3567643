"""Auditing, blending and exporting the delivered score files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from widescore.columns import ID, LABEL
from widescore.functions.scalars import clip, snap
from widescore.operators import scores
from widescore.plans import blend_jobs
from widescore.plans.incremental_jobs import score_upsert_job
from widescore.runtime import scratch_path
from widescore.sources.score_files import (
    read_score_file,
    stamped_name,
    write_score_file,
)
from widescore.sources.tables import read_table

# Maps each model used in the standard blends to its column name in the align_scores output.
SCORE_COLUMNS = {f"model_{letter}": f"score_{letter}" for letter in "abcde"}


def score_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file against the template and report data quality issues."""
    return scores.audit_scores(
        _read_deliveries(spark, data_dir), _read_template(spark, data_dir)
    )


def score_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each delivery in order and return the resulting table of current scores."""
    return score_upsert_job(spark, data_dir, scratch_path(spark, "score-upsert"))


def align_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five models' scores as columns for each template id, with a count of non-null scores."""
    n_present = sum(col(model).isNotNull().cast("int") for model in SCORE_COLUMNS)
    return (
        _read_aligned_scores(spark, data_dir)
        .withColumn("n_present", n_present)
        .withColumnsRenamed(SCORE_COLUMNS)
    )


def blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five standard blends for each template id."""
    return scores.blend(_read_aligned_scores(spark, data_dir))


def blend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the blend job and return the first-stage blend, with extremes snapped to 0 or 1, and the final blend."""
    return blend_jobs.blend_job(spark, data_dir, scratch_path(spark, "blend"))


def snap_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's current scores, with very low values snapped to 0 and very high values to 1."""
    return _read_current_scores(spark, data_dir).withColumn(
        "snapped", snap(col("score"))
    )


def clip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's current scores, capped at 1."""
    return _read_current_scores(spark, data_dir).withColumn(
        "clipped", clip(col("score"))
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 200-bin histogram of each model's capped scores."""
    return scores.score_histogram(
        scores.current_scores(_read_deliveries(spark, data_dir))
    )


def export_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the template with model_c scores, write it to a timestamped file and read it back."""
    output_df = scores.align_scores(
        _read_template(spark, data_dir), _read_deliveries(spark, data_dir), ["model_c"]
    ).toDF(ID, LABEL)
    return read_score_file(
        spark,
        write_score_file(output_df, scratch_path(spark, "export"), stamped_name()),
    )


def _read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_files")


def _read_template(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_template")


def _read_aligned_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.align_scores(
        _read_template(spark, data_dir),
        _read_deliveries(spark, data_dir),
        list(SCORE_COLUMNS),
    )


def _read_current_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.current_scores(_read_deliveries(spark, data_dir)).select(
        "model_name", ID, col(LABEL).alias("score")
    )
