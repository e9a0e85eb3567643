"""AUC and cross-entropy metrics for labelled scores.

AUC is the fraction of positive-negative pairs that are concordant (the positive scores higher), with ties counted as
0.5. It is null unless both classes are present. Pairs are counted without being materialized. Equal scores are
aggregated first, so a very frequent score takes only one row. Scores are then range-partitioned: pairs within a range
are counted locally, and pairs across ranges are derived from the per-range class counts.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    explode,
    expr,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    try_divide,
    when,
)

from widescore.columns import LABEL
from widescore.functions.matrices import to_arrow, to_numpy
from widescore.functions.scalars import cross_entropy, is_number, softplus
from widescore.operators.ordering import RANGE, assign_range_ids, exclusive_cumsum

# Approximate number of rows whose sorted scores a task merges at once (8 MB).
MAX_MERGED_ROWS = 500_000
MAX_POSITIONS_PER_GROUP = 32
SAMPLED_ROWS_PER_RANGE = 200
RUNS_PER_BATCH = 64

# Maps a batch to one ``(group, labels, scores)`` tuple per group, where ``scores`` yields one array per position.
Stages = Callable[
    [pa.RecordBatch], Iterable[tuple[int, np.ndarray, Iterable[np.ndarray]]]
]


def log_loss(df: DataFrame, by: Sequence[str] = (), logit: str = "logit") -> DataFrame:
    """Return the mean binary cross-entropy per group as ``(*by, n, loss)``."""
    loss = avg(cross_entropy(col(logit), col(LABEL)))
    return df.groupBy(*by).agg(count("*").alias("n"), loss.alias("loss"))


def roc_auc(df: DataFrame, by: Sequence[str] = (), score: str = "score") -> DataFrame:
    """Return the exact AUC per group as ``(*by, n_pos, n_neg, auc)``, ignoring rows with a missing score."""
    return auc_and_loss(df, by, score).drop("loss")


def auc_and_loss(
    df: DataFrame, by: Sequence[str] = (), logit: str = "logit"
) -> DataFrame:
    """Compute AUC and log loss per group from logits in one pass, returning ``(*by, n_pos, n_neg, auc, loss)``."""
    value = col(logit)
    n_pos = col("n_pos")
    n_neg = col("n_neg")
    range_totals_df = (
        assign_range_ids(_class_counts(df, by, logit), [*by, logit])
        .withColumn("_wins", _concordant_pairs([*by, RANGE], logit))
        .groupBy(*by, RANGE)
        .agg(
            *(F.sum(name).alias(name) for name in ("n_pos", "n_neg", "_wins")),
            F.sum(
                when(
                    is_number(value), n_pos * softplus(-value) + n_neg * softplus(value)
                )
            ).alias("_loss"),
        )
    )
    return _aggregate_range_metrics(range_totals_df, by)


def metrics_by_position(
    df: DataFrame,
    n_rows: int,
    by: str | None = None,
    with_loss: bool = False,
    n_positions: int = 0,
) -> DataFrame:
    """Return ``(position, auc)`` for each position of the ``scores`` vector.

    Evaluates hundreds of boosting rounds or blend weights in one pass. ``with_loss`` adds a ``loss`` column and
    requires the scores to be logits. ``by`` optionally names a low-cardinality integer grouping column, and
    ``n_rows`` is the row count of the largest group. For empty input, the first ``n_positions`` positions are
    returned with null metrics.

    Tasks shuffle sorted runs instead of one record per score. Runs are split into enough score ranges to keep each
    merge within ``MAX_MERGED_ROWS``.
    """

    def split_by_group(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        groups, labels, matrix = map(to_numpy, batch.columns)
        for group in np.unique(groups).tolist():
            yield group, labels[groups == group], matrix[groups == group].T.copy()

    df = df.select((col(by) if by else lit(0)).alias("_group"), LABEL, "scores")
    return metrics_by_stage(df, split_by_group, n_rows, by, with_loss, n_positions)


def metrics_by_stage(
    df: DataFrame,
    score_fn: Stages,
    n_rows: int,
    by: str | None = None,
    with_loss: bool = False,
    n_positions: int = 0,
) -> DataFrame:
    """Compute the same metrics as ``metrics_by_position`` for scores that ``score_fn`` generates from ``df``.

    ``by`` names the group column in the output. Each position's scores are sorted and emitted as soon as they are
    computed, so memory usage does not grow with the number of positions.
    """
    keys = ["_group", "position"]
    metric_cols = ["auc", "loss"] if with_loss else ["auc"]
    metrics = _aggregate_range_metrics(
        _ranges_from_runs(df, score_fn, n_rows, with_loss), keys
    )
    if n_rows == 0:
        metrics = metrics.unionByName(
            df.sparkSession.range(n_positions).toDF("position"),
            allowMissingColumns=True,
        )
    key_cols = (
        col(key).cast("int").alias(name)
        for key, name in zip(keys, [by, "position"], strict=True)
        if name
    )
    return metrics.select(*key_cols, *metric_cols)


def approx_roc_auc(
    df: DataFrame, by: Sequence[str] = (), score: str = "score", error: float = 0.005
) -> DataFrame:
    """Estimate the AUC per group to within ``error``, returning ``(*by, n_pos, n_neg, approx_auc)``.

    Instead of ranking rows, a single aggregation summarises each class as evenly spaced quantiles, and the AUC is
    computed from those. The quantile spacing and the sketch each add at most ``error / 4`` of error to a class's CDF,
    regardless of the score distribution.
    """
    n_quantiles = math.ceil(2 / error)
    probabilities = expr(
        f"array({', '.join(f'{(i + 0.5) / n_quantiles}D' for i in range(n_quantiles))})"
    )
    quantiles_df = (
        df.filter(is_number(col(score)))
        .groupBy(*by, LABEL)
        .agg(
            count("*").alias("_rows"),
            percentile_approx(score, probabilities, math.ceil(8 / error)).alias(score),
        )
        .withColumn(score, explode(score))
    )
    class_sizes = [
        F.max(when(col(LABEL) == label, col("_rows")).otherwise(0)) for label in (1, 0)
    ]
    return (
        _class_counts(
            quantiles_df,
            by,
            score,
            class_sizes[0].alias("_positives"),
            class_sizes[1].alias("_negatives"),
        )
        .withColumn("_wins", _concordant_pairs(by, score))
        .groupBy(*by)
        .agg(
            F.max("_positives").alias("n_pos"),
            F.max("_negatives").alias("n_neg"),
            _auc().alias("approx_auc"),
        )
    )


def mark_best(candidates_df: DataFrame, tiebreaker: str) -> DataFrame:
    """Add ``is_best`` to flag the highest AUC, breaking ties by ``tiebreaker``. Expects one row per candidate."""
    rank = row_number().over(Window.orderBy(desc_nulls_last("auc"), tiebreaker))
    return candidates_df.withColumn("is_best", (rank == 1) & col("auc").isNotNull())


def _class_counts(
    df: DataFrame, by: Sequence[str], score: str, *extra_aggs: Column
) -> DataFrame:
    has_score = is_number(col(score))
    return df.groupBy(*by, score).agg(
        count_if(has_score & (col(LABEL) == 1)).alias("n_pos"),
        count_if(has_score & (col(LABEL) == 0)).alias("n_neg"),
        *extra_aggs,
    )


def _concordant_pairs(by: Sequence[str], score: str) -> Column:
    """Count the concordant pairs for the positives at each distinct score.

    Ties count as 0.5, which sums exactly in floating point, so equal AUCs compare equal.
    """
    return col("n_pos") * (
        exclusive_cumsum(col("n_neg"), by, [score]) + 0.5 * col("n_neg")
    )


def _auc() -> Column:
    return try_divide(F.sum("_wins"), F.sum("n_pos").cast("double") * F.sum("n_neg"))


def _aggregate_range_metrics(
    range_totals_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Aggregate per-range class counts, concordant pairs and total loss into ``(*by, n_pos, n_neg, auc, loss)``."""
    n_pos, n_neg = col("n_pos"), col("n_neg")
    n_neg_below = exclusive_cumsum(n_neg, by, [RANGE]).cast("double")
    return (
        range_totals_df.withColumn("_wins", col("_wins") + n_pos * n_neg_below)
        .groupBy(*by)
        .agg(
            coalesce(F.sum(n_pos), lit(0)).alias("n_pos"),
            coalesce(F.sum(n_neg), lit(0)).alias("n_neg"),
            _auc().alias("auc"),
            try_divide(F.sum("_loss"), F.sum(n_pos + n_neg)).alias("loss"),
        )
    )


def _range_bounds(
    df: DataFrame, score_fn: Stages, n_rows: int
) -> dict[tuple[int, int], np.ndarray]:
    """Estimate the score range boundaries for each group and position.

    The boundaries only affect load balancing, so a sample is sufficient.
    """
    n_ranges = math.ceil(n_rows / MAX_MERGED_ROWS)
    if n_ranges < 2:
        return {}

    def sample_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for group, labels, scores_by_position in (
            result for batch in batches for result in score_fn(batch)
        ):
            sample_idx = np.flatnonzero(
                rng.random(len(labels)) < SAMPLED_ROWS_PER_RANGE * n_ranges / n_rows
            )
            if len(sample_idx):
                matrix = np.column_stack(
                    [scores[sample_idx] for scores in scores_by_position]
                ).astype(float)
                yield pa.record_batch(
                    {
                        "_group": np.full(len(sample_idx), group),
                        "scores": to_arrow(matrix),
                    }
                )

    sample = df.mapInArrow(sample_scores, "_group long, scores array<double>")
    grouped = sample.select(
        "_group", posexplode("scores").alias("position", "score")
    ).groupBy("_group", "position")
    bounds_df = grouped.agg(
        percentile_approx("score", [i / n_ranges for i in range(1, n_ranges)])
    )
    return {
        (group, position): np.array(bounds)
        for group, position, bounds in bounds_df.collect()
    }


def _ranges_from_runs(
    df: DataFrame, score_fn: Stages, n_rows: int, with_loss: bool
) -> DataFrame:
    bounds = _range_bounds(df, score_fn, n_rows)
    # For small tables, merge several positions per call to amortize the UDF call overhead.
    positions_per_group = max(
        1, min(MAX_POSITIONS_PER_GROUP, MAX_MERGED_ROWS // max(n_rows, 1))
    )
    get_key = itemgetter("_group", "position", RANGE)

    def build_sorted_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for group, labels, scores_by_position in (
            result for batch in batches for result in score_fn(batch)
        ):
            indices_by_label = {
                label: np.flatnonzero(labels == label)
                for label in np.unique(labels).tolist()
            }
            runs = (
                {
                    "_group": group,
                    "position": position,
                    RANGE: range_id,
                    LABEL: int(label),
                    "run": run.tobytes(),
                }
                for position, scores in enumerate(scores_by_position)
                for label, indices in indices_by_label.items()
                for range_id, run in enumerate(
                    _sorted_runs(scores[indices], bounds.get((group, position), ()))
                )
                if len(run)
            )
            while run_batch := list(islice(runs, RUNS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(run_batch)

    def count_pairs(runs: pa.Table) -> pa.Table:
        grouped_runs = groupby(sorted(runs.to_pylist(), key=get_key), get_key)
        totals = [
            (*key, *_range_totals(list(range_runs), with_loss))
            for key, range_runs in grouped_runs
        ]
        return pa.table(
            list(zip(*totals)),
            ["_group", "position", RANGE, "n_pos", "n_neg", "_wins", "_loss"],
        )

    key_schema = f"_group long, position long, {RANGE} long"
    return (
        df.mapInArrow(build_sorted_runs, f"{key_schema}, {LABEL} long, run binary")
        .groupBy("_group", expr(f"position div {positions_per_group}"), RANGE)
        .applyInArrow(
            count_pairs,
            f"{key_schema}, n_pos long, n_neg long, _wins double, _loss double",
        )
    )


def _range_totals(runs: list[dict], with_loss: bool) -> tuple[int, int, float, float]:
    """Return the positive count, negative count, concordant pair count and total loss for one range."""
    (neg_scores, n_neg), (pos_scores, n_pos) = (
        _merge_runs(runs, label) for label in (0, 1)
    )
    neg_cumsum = np.concatenate([[0], np.cumsum(n_neg)])
    n_below, n_at_or_below = (
        neg_cumsum[np.searchsorted(neg_scores, pos_scores, side)]
        for side in ("left", "right")
    )
    loss = (
        n_pos @ np.logaddexp(0, -pos_scores) + n_neg @ np.logaddexp(0, neg_scores)
        if with_loss
        else 0.0
    )
    return (
        int(n_pos.sum()),
        int(n_neg.sum()),
        n_pos @ (n_below + n_at_or_below) / 2,
        loss,
    )


def _sorted_runs(scores: np.ndarray, bounds: Sequence[float]) -> list[np.ndarray]:
    """Return one array of ``(distinct score, count)`` pairs per range, sorted by ascending score."""
    score_counts = np.column_stack(np.unique(scores.astype(float), return_counts=True))
    return np.split(score_counts, np.searchsorted(score_counts[:, 0], bounds))


def _merge_runs(runs: list[dict], label: int) -> np.ndarray:
    """Merge the runs of one class into a two-row array: the scores in ascending order, then their counts."""
    score_counts = np.frombuffer(
        b"".join(run["run"] for run in runs if run[LABEL] == label)
    ).reshape(-1, 2)
    return score_counts.T.take(np.argsort(score_counts[:, 0], kind="stable"), axis=1)
