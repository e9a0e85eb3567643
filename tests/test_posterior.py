import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.samples import (
    SYNTHETIC_FEATURES,
    compute_split_auc,
    make_feature_cells,
    collect_column,
    count_reads,
    read_csv_output_lines,
    compute_pairwise_auc,
    collect_sorted_tuples,
)
from widescore.functions.matrices import apply_numpy_udf
from widescore.models.posterior import (
    CurveParams,
    PosteriorModel,
    band_counts,
    grid_lookup,
    smooth_curves,
    with_posteriors,
)
from widescore.operators.correlation import correlations
from widescore.plans.posterior_jobs import bayes_cv_job, bayes_job, posterior_export_job

LOW_SUPPORT = CurveParams(min_support=40)


def brute_force_posteriors(
    train_pdf: pd.DataFrame, scoring_pdf: pd.DataFrame
) -> np.ndarray:
    posteriors = np.full((len(scoring_pdf), len(SYNTHETIC_FEATURES)), 0.1)
    for i, name in enumerate(SYNTHETIC_FEATURES):
        if train_pdf[name].nunique() > 1:
            mean = train_pdf[name].mean()
            std = train_pdf[name].std(ddof=0)
            k = np.floor(50 * (scoring_pdf[name].to_numpy() - mean) / std + 250.5).clip(
                0, 500
            )
            in_band = (
                np.abs(
                    train_pdf[name].to_numpy()
                    - (mean + std * (k - 250) / 50)[:, np.newaxis]
                )
                < std / 3
            )
            support = in_band.sum(axis=1)
            np.divide(
                in_band @ train_pdf.target.to_numpy(),
                support,
                out=posteriors[:, i],
                where=support >= 40,
            )
    return posteriors


def brute_force_scores(
    train_pdf: pd.DataFrame, scoring_pdf: pd.DataFrame
) -> np.ndarray:
    return 0.1 * np.prod(10 * brute_force_posteriors(train_pdf, scoring_pdf), axis=1)


def read_split_as_pandas(data_dir: str, split: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{split}_rows.parquet").set_index("id_code")


@pytest.fixture
def unit_scale(spark):
    return spark.createDataFrame(
        [(0, 0.0, 1.0)], "feature int, mean double, std_pop double"
    )


def test_band_excludes_endpoints_and_requires_min_support(spark, unit_scale):
    cells_df = make_feature_cells(
        spark, [-1.0, -0.5, 0.0, 0.5, 1.0, 1e300], [1, 0, 1, 0, 1, 1]
    )
    centre_counts_df = (
        band_counts(cells_df, unit_scale, CurveParams(c=1))
        .where("k = 250")
        .select("n_pos", "n_neg")
    )
    assert collect_sorted_tuples(
        with_posteriors(centre_counts_df, CurveParams(min_support=3))
    ) == [(1, 2, 1 / 3, 0.5)]
    assert collect_sorted_tuples(
        with_posteriors(centre_counts_df, CurveParams(min_support=4))
    ) == [(1, 2, 0.1, 0.1)]


@pytest.mark.parametrize(
    ("points", "values", "nearest"),
    [
        (
            501,
            [-7.0, -0.011, 0.0, 0.009, 0.011, 1e300, None],
            [0, 249, 250, 250, 251, 500, None],
        ),
        (6, [-4.1, -3.9, -0.1, 0.0, 4.5], [0, 1, 2, 3, 5]),
    ],
)
def test_grid_lookup_and_model_select_same_nearest_point(
    spark, points, values, nearest
):
    params = CurveParams(points=points)
    cells_df = make_feature_cells(spark, values)
    curves_df = spark.range(points).selectExpr(
        "0 AS feature", "int(id) AS k", "0D AS mean", "1D AS std_pop", "id / 1e3 p"
    )
    assert collect_column(grid_lookup(cells_df, curves_df, params), "k") == nearest
    posteriors_df = PosteriorModel.from_curves(curves_df, ["value"], params).posteriors(
        cells_df
    )
    assert collect_column(posteriors_df, "posteriors") == [
        [0.1 if k is None else k / 1000] for k in nearest
    ]


@pytest.mark.parametrize(
    ("passes", "expected"),
    [
        (0, [0, 0, 1, 0, 0]),
        (1, [0.1, 0.25, 0.5, 0.25, 0.1]),
        (2, [0.1, 0.275, 0.375, 0.275, 0.1]),
    ],
)
def test_smoothing_uses_previous_pass_and_fixed_endpoints(spark, passes, expected):
    curve_df = spark.range(5).selectExpr(
        "0 AS feature", "id AS k", "double(id = 2) AS p"
    )
    assert collect_column(
        smooth_curves(curve_df, passes), "p_smooth", "k"
    ) == pytest.approx(expected)


def test_scores_are_unclipped_and_zero_if_any_posterior_is_zero(spark):
    p = [0.2, 0.5, 0.0, 0.05, 0.4, 0.9]
    curves = pa.table(
        {
            "feature": [0] * 3 + [1] * 3,
            "k": [0, 1, 2] * 2,
            "mean": [0] * 6,
            "std_pop": [1] * 6,
            "p": p,
        }
    )
    df = make_feature_cells(spark, [-5.0, 0.0, 5.0, None]).selectExpr(
        "id_code", "value AS a", "value AS b"
    )
    scored_df = PosteriorModel(curves, ["a", "b"], CurveParams(points=3)).score(df)
    assert collect_column(scored_df, "score") == pytest.approx([0.1, 2.0, 0.0, 0.1])


def test_bayes_cv_produces_out_of_fold_scores(spark, planted_dir, tmp_path):
    result = bayes_cv_job(
        spark, planted_dir, str(tmp_path), SYNTHETIC_FEATURES, LOW_SUPPORT
    ).toPandas()
    scores = result.set_index("id_code")
    train_pdf, test_pdf = (
        read_split_as_pandas(planted_dir, split).join(scores)
        for split in ("train", "test")
    )
    assert (
        sorted(train_pdf.fold_no.value_counts()) == [500] * 4
        and test_pdf.fold_no.isna().all()
    )
    test_scores_by_fold = []
    for fold_no, held_out_pdf in train_pdf.groupby("fold_no"):
        fold_train_pdf = train_pdf[train_pdf.fold_no != fold_no]
        train_pdf.loc[held_out_pdf.index, "expected"] = brute_force_scores(
            fold_train_pdf, held_out_pdf
        )
        test_scores_by_fold.append(brute_force_scores(fold_train_pdf, test_pdf))
    np.testing.assert_allclose(train_pdf.score, train_pdf.expected)
    np.testing.assert_allclose(test_pdf.score, np.mean(test_scores_by_fold, axis=0))
    assert compute_split_auc(result, planted_dir, "train") == pytest.approx(
        compute_pairwise_auc(train_pdf.target, train_pdf.expected)
    )


def test_bayes_cv_shares_scans_across_folds_and_skips_refit_on_restart(
    spark, planted_dir, tmp_path, monkeypatch
):
    rows_read = count_reads(spark, monkeypatch, "widescore.plans.posterior_jobs")
    scores = collect_sorted_tuples(
        bayes_cv_job(spark, planted_dir, str(tmp_path), SYNTHETIC_FEATURES, LOW_SUPPORT)
    )
    # Five scans of the training data: two to assign folds, two to fit all fold models and one to score.
    assert (rows_read["train"].value, rows_read["test"].value) == (5 * 2000, 300)
    assert (
        collect_sorted_tuples(
            bayes_cv_job(
                spark, planted_dir, str(tmp_path), SYNTHETIC_FEATURES, LOW_SUPPORT
            )
        )
        == scores
    )
    assert (rows_read["train"].value, rows_read["test"].value) == (7 * 2000, 300)


def test_posterior_export_writes_posteriors_and_correlation_matrix(
    spark, planted_dir, tmp_path
):
    posterior_export_job(
        spark, planted_dir, str(tmp_path), SYNTHETIC_FEATURES, LOW_SUPPORT
    )
    train_pdf = read_split_as_pandas(planted_dir, "train")
    expected = pd.DataFrame(
        brute_force_posteriors(train_pdf, train_pdf),
        train_pdf.index,
        SYNTHETIC_FEATURES,
    )
    actual = pd.concat(
        pd.read_csv(path, index_col="id_code")
        for path in tmp_path.glob("posteriors/*.csv")
    )
    np.testing.assert_allclose(
        actual.loc[train_pdf.index, list(SYNTHETIC_FEATURES)], expected, atol=5.1e-7
    )

    ((header, *lines),) = read_csv_output_lines(tmp_path / "posterior_correlation")
    assert header.split(",") == ["feature", *SYNTHETIC_FEATURES] and lines[
        0
    ].startswith("shifted,1.000000,")
    matrix = pd.read_csv(
        next(tmp_path.glob("posterior_correlation/*.csv")), index_col="feature"
    )
    assert tuple(matrix.index) == SYNTHETIC_FEATURES
    np.testing.assert_allclose(matrix, expected.corr(), atol=5.1e-7)


def test_correlations_read_wide_rows_in_small_batches(spark):
    def check_batch_size(batch):
        if batch.nbytes > 5_000_000:
            raise MemoryError(f"A batch of {batch.nbytes} bytes")
        return batch

    df = spark.range(0, 12_000, 1, 1).selectExpr(
        "array_repeat(double(id), 100) AS features"
    )
    correlations_df = correlations(
        df.select(
            apply_numpy_udf(check_batch_size, "array<double>", "features").alias("copy")
        ),
        "copy",
    )
    np.testing.assert_allclose(correlations_df.toPandas()["corr"], np.ones(100 * 100))
