"""Permutation feature importance for boosted trees."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, first, pmod

from widescore.columns import FEATURE, LABEL, VECTOR
from widescore.functions.matrices import rebatch, to_arrow, to_numpy
from widescore.models.trees import Booster
from widescore.operators.metrics import metrics_by_position
from widescore.operators.ordering import number_rows

# Logits are computed in chunks of at most this many values.
MAX_CHUNK_CELLS = 4_000_000


def permutation_importance(
    booster: Booster, df: DataFrame, n_features: int
) -> DataFrame:
    """Return ``(feature, auc, auc_drop)`` for labelled packed rows: the AUC and its drop when a feature is permuted.

    The permutation is a cyclic shift by half the row count in id order, so one self-join covers all features. All
    permutations are then scored in a single pass, re-evaluating only the trees that split on the permuted feature.
    """
    numbered = number_rows(df)
    shifted_pos = pmod(col("row_pos") - expr("n_rows div 2"), "n_rows").alias("row_pos")
    shifted = numbered.select(shifted_pos, col(VECTOR).alias("lent"))
    paired = numbered.select("row_pos", LABEL, VECTOR).join(shifted, "row_pos")

    def score_permutations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch(
            batches, max(1, MAX_CHUNK_CELLS // max(len(booster.trees), n_features))
        ):
            logits = _logits_by_permutation(
                booster, to_numpy(chunk[VECTOR]), to_numpy(chunk["lent"])
            )
            yield pa.record_batch(
                {
                    LABEL: to_numpy(chunk[LABEL]),
                    "scores": to_arrow(np.column_stack(list(logits))),
                }
            )

    scored = paired.mapInArrow(score_permutations, f"{LABEL} int, scores array<double>")
    aucs = metrics_by_position(scored, df.count(), n_positions=n_features + 1)
    baseline_auc = first("auc").over(Window.orderBy("position"))
    auc_drops = aucs.select(
        (col("position") - 1).alias(FEATURE),
        "auc",
        (baseline_auc - col("auc")).alias("auc_drop"),
    )
    return auc_drops.filter(col(FEATURE) >= 0)


def _logits_by_permutation(
    booster: Booster, original: np.ndarray, permuted: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield baseline logits, then logits with each feature permuted. A fixed leaf summation order preserves ties."""
    columns = original.T.copy()
    zeros = np.zeros(len(original))
    leaves = [(tree, tree.apply(columns)) for tree in booster.trees]
    yield sum((baseline for _, baseline in leaves), zeros)
    for feature in range(len(columns)):
        columns[feature] = permuted[:, feature]
        yield sum(
            (
                tree.apply(columns) if feature in tree.split_feature else baseline
                for tree, baseline in leaves
            ),
            zeros,
        )
        columns[feature] = original[:, feature]
