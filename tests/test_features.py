import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from tests.samples import (
    NAN,
    SYNTHETIC_FEATURES,
    make_feature_cells,
    collect_column,
    make_synthetic_rows,
    collect_sorted_tuples,
)
from widescore.operators.features import (
    DensityEncoding,
    FrequencyExcess,
    Standardizer,
    excess_column_names,
    fill_missing,
    normal_sample,
    xlog,
)
from widescore.operators.profile import compare_counts, value_counts
from widescore.operators.reshape import to_cells


def make_single_feature_df(spark, values):
    return make_feature_cells(spark, values).selectExpr("id_code", "value AS x")


@pytest.fixture(scope="module")
def planted(spark):
    table = make_synthetic_rows(3000, seed=4)
    return (
        spark.createDataFrame(table),
        table.to_pandas().set_index("id_code").sort_index(),
    )


def pivot_by_feature(cells_df, value_col):
    wide_pdf = (
        cells_df.toPandas()
        .pivot(index="id_code", columns="feature", values=value_col)
        .astype(float)
    )
    return wide_pdf.set_axis(SYNTHETIC_FEATURES, axis="columns")


def test_xlog(spark):
    transformed_df = xlog(
        make_single_feature_df(spark, [-1.0, 0.0, -0.0, 0.5, 1.0, NAN, None]), ["x"]
    )
    assert collect_column(transformed_df, "x") == [
        -math.log(2),
        None,
        None,
        0.0,
        math.log(2),
        None,
        None,
    ]


def test_fill_missing_with_custom_value_and_indicators(spark):
    filled_df = fill_missing(
        make_single_feature_df(spark, [2.0, NAN, None]),
        ["x"],
        value=-1.0,
        indicator=True,
    )
    assert filled_df.columns == ["id_code", "x", "n_filled", "x_missing"]
    assert collect_sorted_tuples(filled_df) == [
        ("r000", 2.0, 0, 0),
        ("r001", -1.0, 1, 1),
        ("r002", -1.0, 1, 1),
    ]


def test_standardizer_scales_new_data_with_training_statistics(spark):
    scaler = Standardizer.fit(
        make_single_feature_df(spark, [1.0, 2.0, 3.0, NAN]), ["x"]
    )
    scaled_df = scaler.transform(make_single_feature_df(spark, [1.0, 2.0, 5.0]))
    assert collect_column(scaled_df, "x") == pytest.approx(
        [-(1.5**0.5), 0, 3 * 1.5**0.5]
    )


def test_density_encoding_uses_same_bins_for_counting_and_lookup(spark):
    encoding = DensityEncoding(
        make_single_feature_df(spark, [0.0, 1.0, 2.0, 3.0, 4.0, 4.0, NAN]),
        ["x"],
        bins=2,
    )
    assert collect_column(encoding.wide(), "x_density") == [
        1 / 6,
        1 / 6,
        1 / 3,
        1 / 3,
        1 / 3,
        1 / 3,
        None,
    ]
    assert collect_column(encoding.packed(), "features")[-2:] == [
        [4.0, 1 / 3],
        [None, None],
    ]


def test_normal_samples_match_fitted_distributions_and_are_uncorrelated(planted):
    df, pdf = planted
    samples = pivot_by_feature(
        normal_sample(to_cells(df, SYNTHETIC_FEATURES, ["id_code"])), "draw"
    )
    assert samples["empty"].isna().all() and (samples.constant == 0.1).all()
    non_constant_features = list(SYNTHETIC_FEATURES[:6])
    for name in non_constant_features:
        values, counts = np.unique(samples[name], return_counts=True)
        normal = NormalDist(pdf[name].mean(), pdf[name].std())
        expected = [normal.cdf(value + 0.00005) for value in values]
        assert np.abs(counts.cumsum() / len(samples) - expected).max() < 2 / math.sqrt(
            len(samples)
        )
        assert (values == values.round(4)).all()
        assert abs(samples[name].corr(pdf[name])) < 4 / math.sqrt(len(samples))
    assert np.abs(
        samples[non_constant_features].corr() - np.eye(len(non_constant_features))
    ).max(axis=None) < 4 / math.sqrt(len(samples))


def test_normal_samples_depend_on_seed_but_not_partitioning(planted):
    df, _ = planted

    def collect_samples(input_df, seed):
        return collect_sorted_tuples(
            normal_sample(
                to_cells(input_df, SYNTHETIC_FEATURES, ["id_code"]), seed=seed
            )
        )

    assert (
        collect_samples(df, 1)
        == collect_samples(df.repartition(7), 1)
        != collect_samples(df, 2)
    )


def test_frequency_excess_matches_brute_force_in_all_output_formats(planted):
    df, pdf = planted
    samples = pivot_by_feature(
        normal_sample(to_cells(df, SYNTHETIC_FEATURES, ["id_code"]), seed=3), "draw"
    )
    observed_counts = pd.DataFrame(
        {name: pdf[name].map(pdf[name].value_counts()) for name in SYNTHETIC_FEATURES}
    )
    sampled_counts = pd.DataFrame(
        {
            name: pdf[name].map(samples[name].value_counts())
            for name in SYNTHETIC_FEATURES
        }
    )
    assert (
        sampled_counts.shifted.isna().any()
        and (observed_counts - sampled_counts).narrow.abs().max() > 0
    )

    excess = FrequencyExcess(df, SYNTHETIC_FEATURES, seed=3)
    for name, expected in (
        ("n_observed", observed_counts),
        ("n_drawn", sampled_counts),
        ("excess", observed_counts - sampled_counts),
    ):
        np.testing.assert_array_equal(pivot_by_feature(excess.cells(), name), expected)
    wide_pdf = excess.wide().toPandas().set_index("id_code").sort_index()
    assert list(wide_pdf.columns) == [
        "target",
        *SYNTHETIC_FEATURES,
        *excess_column_names(SYNTHETIC_FEATURES),
    ]
    expected_features = np.hstack(
        [pdf[list(SYNTHETIC_FEATURES)], observed_counts - sampled_counts]
    )
    np.testing.assert_array_equal(wide_pdf.iloc[:, 1:].astype(float), expected_features)
    np.testing.assert_array_equal(
        np.array(collect_column(excess.packed(), "features"), float), expected_features
    )
