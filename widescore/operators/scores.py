"""Validation, alignment and blending of model score files.

``deliveries`` contains the rows of all files: ``(model_name, id_code, target, written_at, delivery_no)``. A model's
current score for an id is the most recently written one, with ties broken by the higher score. Ids and model names
are matched exactly.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    transform,
    when,
)

from widescore.columns import ID, LABEL
from widescore.functions.scalars import clip, is_number, weighted_sum
from widescore.operators.distributions import histogram
from widescore.operators.metrics import mark_best, metrics_by_position
from widescore.operators.ordering import deduplicate_by_max
from widescore.runtime import checkpoint

# Standard blend weights, keyed by recipe number. They are not normalized by default; recipe 1 sums to 0.9.
RECIPES = {
    1: {"model_a": 0.15, "model_b": 0.05, "model_c": 0.70},
    2: {"model_a": 0.07, "model_b": 0.01, "model_c": 0.92},
    3: {"model_a": 0.08, "model_c": 0.92},
    4: {"model_d": 0.90, "model_c": 0.05, "model_e": 0.05},
    5: {"model_a": 0.08, "model_b": 0.02, "model_d": 0.08, "model_c": 0.82},
}


def filter_valid_scores(deliveries: DataFrame) -> DataFrame:
    """Return the rows that have both an id and a score."""
    return deliveries.filter(col(ID).isNotNull() & is_number(col(LABEL)))


def current_scores(deliveries: DataFrame) -> DataFrame:
    """Return the latest valid record per model and id, keeping the earliest delivery of a duplicated record."""
    order_by = ["written_at", LABEL, -col("delivery_no").cast("long")]
    return deduplicate_by_max(
        filter_valid_scores(deliveries), ["model_name", ID], order_by
    )


def scores_by_model(deliveries: DataFrame, models: Sequence[str]) -> DataFrame:
    """Pivot the current scores to one column per model, returning ``(id_code, *models, as_of)``.

    ``as_of`` is the latest ``written_at`` across the models. Uses a single aggregation, so it also supports streaming
    DataFrames.
    """
    score_record = struct("written_at", LABEL)
    latest_by_model = {
        model: F.max(when(col("model_name") == model, score_record)) for model in models
    }
    as_of = array_max(
        array(*(latest["written_at"] for latest in latest_by_model.values()))
    )
    return (
        filter_valid_scores(deliveries)
        .filter(col("model_name").isin(*models))
        .groupBy(ID)
        .agg(
            *(latest[LABEL].alias(model) for model, latest in latest_by_model.items()),
            as_of.alias("as_of")
        )
    )


def align_scores(
    template_df: DataFrame, deliveries: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Return ``(id_code, *models)`` for each template id, with null where a model has no score."""
    return template_df.select(ID).join(
        scores_by_model(deliveries, models).drop("as_of"), ID, "left"
    )


def blend(
    aligned_df: DataFrame,
    recipes: Mapping[int, Mapping[str, float]] = RECIPES,
    normalize: bool = False,
) -> DataFrame:
    """Blend the aligned scores with each recipe's weights, returning ``(recipe_no, id_code, score)``.

    The score is the weighted sum, or the weighted mean if ``normalize`` is set.
    """

    def apply_weights(weights: Mapping[str, float]) -> Column:
        return (
            weighted_sum(weights) / sum(weights.values())
            if normalize
            else weighted_sum(weights)
        )

    blends = [
        struct(lit(key).alias("recipe_no"), apply_weights(recipes[key]).alias("score"))
        for key in recipes
    ]
    return aligned_df.select(ID, inline(array(*blends))).select(
        "recipe_no", ID, "score"
    )


def blend_weight_search(
    df: DataFrame, first_col: str, second_col: str, step_pct: int = 2
) -> DataFrame:
    """Grid-search the blend weight of two score columns, returning ``(weight_pct, auc, is_best)``.

    ``weight_pct`` is the percentage weight of ``first_col``.
    """
    weights = [pct / 100 for pct in range(0, 101, step_pct)]
    blends = transform(
        lit(weights),
        lambda weight: weight * col(first_col) + (1 - weight) * col(second_col),
    )
    df = checkpoint(df.select(LABEL, first_col, second_col))
    auc_df = metrics_by_position(
        df.select(LABEL, blends.alias("scores")), df.count(), n_positions=len(weights)
    )
    return mark_best(
        auc_df.select((col("position") * step_pct).alias("weight_pct"), "auc"),
        "weight_pct",
    )


def average_scores(scores_df: DataFrame, by: Sequence[str] = (ID,)) -> DataFrame:
    """Return the mean score across models as ``(*by, n_models, score)``."""
    return scores_df.groupBy(*by).agg(
        count("*").cast("int").alias("n_models"), avg("score").alias("score")
    )


def fill_template(
    template_df: DataFrame, scores_df: DataFrame, score_col: str = "score"
) -> DataFrame:
    """Left-join scores to the template ids, returning ``(id_code, target)`` with null for unscored ids."""
    return template_df.select(ID).join(
        scores_df.select(ID, col(score_col).alias(LABEL)), ID, "left"
    )


def find_unmatched_ids(template_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Return ``(id_code, only_in)`` for ids present in only one input; ``only_in`` is 'template' or 'scores'."""
    template_ids = template_df.select(ID, lit("template").alias("_wanted"))
    score_ids = scores_df.select(ID, lit("scores").alias("_scored"))
    unmatched_df = template_ids.join(score_ids, ID, "full").filter(
        col("_wanted").isNull() | col("_scored").isNull()
    )
    return unmatched_df.select(ID, coalesce("_wanted", "_scored").alias("only_in"))


def score_histogram(scores_df: DataFrame, bins: int = 200) -> DataFrame:
    """Return a histogram of each model's ``target``, capped at 1, as ``(model_name, bin_no, lo, hi, n)``."""
    clipped_df = scores_df.select("model_name", clip(col(LABEL)).alias("value"))
    return histogram(clipped_df, bins, ["model_name"]).drop("width", "density")


def audit_scores(
    deliveries: DataFrame,
    template_df: DataFrame,
    by: Sequence[str] = ("delivery_no", "model_name"),
) -> DataFrame:
    """Compute data quality metrics for each group of delivered rows.

    Row counts: ``n_rows``, ``n_null_ids``, ``n_missing_scores`` and ``n_out_of_range`` (outside [0, 1]). Distinct id
    counts: ``n_unknown_ids`` (not in the template), ``n_repeated_ids`` (duplicated) and ``n_absent_ids`` (only in the
    template).
    """
    score = col(LABEL)
    has_id = col(ID).isNotNull()
    row_count = col("_rows")
    id_counts_df = deliveries.groupBy(*by, ID).agg(
        count("*").alias("_rows"),
        count_if(~is_number(score)).alias("_missing"),
        count_if(is_number(score) & ~score.between(0, 1)).alias("_out_of_range"),
    )
    audit_df = (
        id_counts_df.join(template_df.select(ID, lit(True).alias("_known")), ID, "left")
        .groupBy(*by)
        .agg(
            F.sum(row_count).alias("n_rows"),
            F.sum(when(has_id, 0).otherwise(row_count)).alias("n_null_ids"),
            F.sum("_missing").alias("n_missing_scores"),
            F.sum("_out_of_range").alias("n_out_of_range"),
            count_if(has_id & col("_known").isNull()).alias("n_unknown_ids"),
            count_if(has_id & (row_count > 1)).alias("n_repeated_ids"),
            count("_known").alias("_covered"),
        )
    )
    template_size = template_df.agg(count("*")).scalar()
    return audit_df.withColumn("n_absent_ids", template_size - col("_covered")).drop(
        "_covered"
    )
