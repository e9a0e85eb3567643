import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.samples import (
    NAN,
    make_feature_cells,
    collect_column,
    compute_pairwise_auc,
    collect_sorted_tuples,
)
from widescore.functions.scalars import clip, sigmoid, snap
from widescore.operators.metrics import (
    approx_roc_auc,
    log_loss,
    mark_best,
    metrics_by_position,
    roc_auc,
)
from widescore.operators.scores import RECIPES, blend


@pytest.mark.parametrize(
    ("labels", "scores", "expected"),
    [
        ([0, 0, 1, 1], [0.1, 0.4, 0.4, 0.8], (2, 2, 0.875)),
        ([0, 1, 1, 0], [0.0, -0.0, NAN, None], (1, 1, 0.5)),
        ([1, 1], [0.1, 0.2], (2, 0, None)),
        ([], [], (0, 0, None)),
    ],
)
def test_auc_matches_known_values(spark, many_pieces, labels, scores, expected):
    assert collect_sorted_tuples(
        roc_auc(make_feature_cells(spark, scores, labels), score="value")
    ) == [expected]


def test_auc_is_exact_with_heavily_tied_scores(spark, many_pieces):
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=3000)
    scores = np.where(
        rng.random(3000) < 1 / 3, 0.5, (rng.normal(size=3000) + labels).round(2)
    )
    scored_df = spark.createDataFrame(pd.DataFrame({"target": labels, "score": scores}))
    assert roc_auc(scored_df).first().auc == pytest.approx(
        compute_pairwise_auc(labels, scores), abs=1e-15
    )


@pytest.mark.parametrize("merged_rows", [10**6, 70], ids=["one range", "nine ranges"])
def test_metrics_by_position_match_brute_force_for_single_and_multiple_ranges(
    spark, many_pieces, monkeypatch, merged_rows
):
    monkeypatch.setattr("widescore.operators.metrics.MAX_MERGED_ROWS", merged_rows)
    rng = np.random.default_rng(1)
    labels = rng.integers(2, size=600)
    continuous_scores = rng.normal(size=600) + labels
    logits = np.column_stack(
        [
            continuous_scores,
            continuous_scores.round(),
            np.zeros(600),
            800 * np.sign(continuous_scores),
        ]
    )
    rows = [(7, *row) for row in zip(labels.tolist(), logits.tolist(), strict=True)] + [
        (8, 1, [0.0] * 4)
    ]
    scored_df = spark.createDataFrame(
        rows, "model int, target int, scores array<double>"
    )
    metrics_df = metrics_by_position(scored_df, 600, by="model", with_loss=True)
    assert collect_sorted_tuples(metrics_df.where("model = 8")) == [
        (8, position, None, math.log(2)) for position in range(4)
    ]
    actual = metrics_df.where("model = 7").toPandas().sort_values("position")
    assert list(actual.auc) == pytest.approx(
        [compute_pairwise_auc(labels, scores) for scores in logits.T], abs=1e-15
    )
    assert list(actual.loss) == pytest.approx(
        np.mean(np.logaddexp(0, logits.T) - labels * logits.T, axis=1)
    )


def test_approx_auc_is_within_tolerance(spark):
    rng = np.random.default_rng(2)
    labels = (rng.random(12_000) < 0.1).astype(int)
    continuous_scores = rng.normal(size=len(labels)) + labels
    groups = {
        "smooth": (labels, continuous_scores),
        "tied": (labels, continuous_scores.round()),
        "huge and tiny": (
            labels,
            np.where(rng.random(len(labels)) < 0.01, 800, 1e-9 * continuous_scores),
        ),
        "few": ([0, 0, 0, 1, 1, 1, 1], [0.1, 0.4, 0.9, 0.4, 0.8, 0.0, 2.0]),
        "one class": ([1, 1], [0.1, 0.2]),
    }
    pdf = pd.concat(
        pd.DataFrame({"name": name, "target": y, "score": s})
        for name, (y, s) in groups.items()
    )
    actual = {
        row.name: row
        for row in approx_roc_auc(
            spark.createDataFrame(pdf).repartition(6), ["name"]
        ).collect()
    }
    assert tuple(actual.pop("one class")) == ("one class", 2, 0, None)
    assert len(actual) == 4
    for name, row in actual.items():
        y, scores = groups[name]
        assert (row.n_pos, row.n_neg) == (sum(y), len(y) - sum(y))
        assert row.approx_auc == pytest.approx(
            compute_pairwise_auc(y, scores), abs=0.005
        )


def test_log_loss_does_not_overflow(spark):
    losses_df = log_loss(
        make_feature_cells(spark, [0.0, 800.0, -800.0, 800.0], [1, 0, 1, 1]),
        ["id_code"],
        "value",
    )
    assert collect_column(losses_df, "loss") == [math.log(2), 800, 800, 0]


@pytest.mark.parametrize(
    ("formula", "scores", "expected"),
    [
        (snap, [0.0009, 0.001, 0.98, 0.981, None], [0, 0.001, 0.98, 1, None]),
        (clip, [-2.0, 1.0, 7.0, None], [-2, 1, 1, None]),
        (sigmoid, [-800.0, 0.0, 800.0, None], [0, 0.5, 1, None]),
    ],
)
def test_score_transforms_handle_boundary_values(spark, formula, scores, expected):
    assert (
        collect_column(
            make_feature_cells(spark, scores).withColumn(
                "result", formula(col("value"))
            ),
            "result",
        )
        == expected
    )


@pytest.mark.parametrize(("normalize", "expected"), [(False, 0.47), (True, 0.47 / 0.9)])
def test_blend_normalizes_weights_only_when_enabled(spark, normalize, expected):
    aligned_df = spark.createDataFrame(
        [("c1", 0.2, 0.4, 0.6)], ["id_code", "model_a", "model_b", "model_c"]
    )
    assert collect_sorted_tuples(blend(aligned_df, {1: RECIPES[1]}, normalize)) == [
        (1, "c1", pytest.approx(expected))
    ]


@pytest.mark.parametrize(
    ("aucs", "best"),
    [([0.5, 0.9, 0.9], [False, True, False]), ([None, None], [False, False])],
)
def test_mark_best_flags_only_first_max_auc(spark, aucs, best):
    candidates_df = spark.createDataFrame(
        list(enumerate(aucs)), "setting int, auc double"
    )
    assert (
        collect_column(mark_best(candidates_df, "setting"), "is_best", "setting")
        == best
    )
