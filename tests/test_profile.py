import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.samples import (
    NAN,
    SYNTHETIC_FEATURES,
    make_feature_cells,
    collect_column,
    make_synthetic_rows,
    collect_sorted_tuples,
)
from widescore.operators import sketches
from widescore.operators.profile import column_profile, moments, value_counts
from widescore.operators.reshape import (
    name_features,
    pack,
    select_model_columns,
    to_cells,
    unpack,
)


def test_profile_treats_nan_as_null_and_signed_zeros_as_equal(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,), (1.5,), (None,), (NAN,)], "x double")
    profile_df = column_profile(value_counts(to_cells(df, ["x"]), keep_missing=True))
    assert collect_sorted_tuples(profile_df) == [(0, 2, 2, 3)]


def test_reshape_supports_arbitrary_input_schemas(spark):
    feature_names = ["it's", "a.b", "tick`", "back\\slash"]
    df = spark.createDataFrame(
        [(1, 2, 3, 4, True, 77)], [*feature_names, "bought", "customer"]
    )
    wide_df = select_model_columns(df, "customer", "bought")
    assert wide_df.columns == ["id_code", "target", *feature_names]
    assert collect_sorted_tuples(
        unpack(pack(wide_df, feature_names), feature_names)
    ) == [("77", 1, 1.0, 2.0, 3.0, 4.0)]
    assert (
        collect_column(
            name_features(to_cells(wide_df, feature_names), feature_names),
            "feature",
            "value",
        )
        == feature_names
    )
    with pytest.raises(ValueError, match="cannot be features"):
        select_model_columns(df, "customer", "bought", ["bought"])


def test_moments_of_a_constant_are_exact_across_partitions(spark):
    row = moments(make_feature_cells(spark, [0.1] * 999).repartition(7)).first()
    assert (row.mean, row.std_pop, row.std_samp) == (0.1, 0.0, 0.0)


def test_mean_is_numerically_stable_for_many_close_values(spark):
    cells_df = spark.range(3_000_000, numPartitions=1).select(
        (22.3571 + col("id") % 3 / 1e4).alias("value")
    )
    assert moments(cells_df, []).first().mean == pytest.approx(22.3572, abs=1e-13)


@pytest.fixture(scope="module")
def large(spark):
    table = make_synthetic_rows(60_000, seed=5)
    return spark.createDataFrame(table).repartition(5), table.to_pandas()


def test_approx_profile_is_within_five_percent(large):
    df, pdf = large
    estimates = sketches.approx_column_profile(
        to_cells(df, SYNTHETIC_FEATURES)
    ).collect()
    assert len(estimates) == len(SYNTHETIC_FEATURES)
    for row in estimates:
        values = pdf[SYNTHETIC_FEATURES[row.feature]]
        assert (row.num_missing, row.num_zero) == (
            values.isna().sum(),
            (values == 0).sum(),
        )
        assert row.approx_unique == pytest.approx(
            values.nunique(dropna=False), rel=0.05
        )


def test_approx_quartiles_are_within_rank_error_bound(large):
    df, pdf = large
    estimates = sketches.approx_box_stats(
        to_cells(df, SYNTHETIC_FEATURES, ["target"])
    ).collect()
    assert len(estimates) == 2 * (len(SYNTHETIC_FEATURES) - 1)
    for row in estimates:
        values = np.sort(
            pdf.loc[pdf.target == row.target, SYNTHETIC_FEATURES[row.feature]].dropna()
        )
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for quantile, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert (
                values[int((quantile - 0.001) * row.n) - 1]
                <= estimate
                <= values[int((quantile + 0.001) * row.n)]
            )


def test_approx_top_values_are_within_count_error_bound(large):
    df, pdf = large
    estimates = (
        sketches.approx_top_values(df, SYNTHETIC_FEATURES)
        .toPandas()
        .sort_values("rank_no")
    )
    assert set(estimates.feature) == set(range(len(SYNTHETIC_FEATURES) - 1))
    for feature, top_values in estimates.groupby("feature"):
        counts = pdf[SYNTHETIC_FEATURES[feature]].value_counts()
        error_bound = 0.002 * counts.sum()
        undercount = counts[top_values.value].to_numpy() - top_values.approx_count
        assert list(top_values.rank_no) == list(range(1, min(10, len(counts)) + 1))
        assert (
            top_values.n == counts.sum()
        ).all() and top_values.approx_count.is_monotonic_decreasing
        assert undercount.between(0, error_bound).all()
        assert (
            counts.drop(top_values.value)
            <= counts[top_values.value].min() + error_bound
        ).all()
