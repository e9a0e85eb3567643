"""Feature transformations for wide tables: imputation, scaling and derived features."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    isnull,
    posexplode,
    posexplode_outer,
    rint,
    size,
    when,
    zip_with,
)

from widescore.columns import FEATURE, ID, VALUE, VECTOR
from widescore.functions.hashing import standard_normal
from widescore.functions.matrices import apply_numpy_udf, to_numpy
from widescore.functions.wide import (
    double_literal,
    nan_as_null,
    quote_identifier,
    replace_columns,
    assemble_vector,
)
from widescore.operators.distributions import EDGE_MARGIN, bin_spans, histogram
from widescore.operators.lookup import ValueLookup
from widescore.operators.profile import moments
from widescore.operators.reshape import append_vector, pack, to_cells, unpack
from widescore.runtime import broadcast_if_small, checkpoint, repartition_if_single_file


def fill_missing(
    table: DataFrame,
    features: Sequence[str],
    value: float = 0.0,
    indicator: bool = False,
) -> DataFrame:
    """Impute null and NaN features with ``value`` and record the number of imputed values per row in ``n_filled``.

    If ``indicator`` is set, also add a binary ``<feature>_missing`` column per feature, for models that do not
    support missing values.
    """
    df = table.withColumn("n_filled", size(F.filter(assemble_vector(features), isnull)))
    if indicator:
        flags = (
            f"int({nan_as_null(name)} IS NULL) AS {quote_identifier(name + '_missing')}"
            for name in features
        )
        df = df.selectExpr("*", *flags)
    fill_literal = double_literal(value)
    return replace_columns(
        df,
        {name: f"coalesce({nan_as_null(name)}, {fill_literal})" for name in features},
    )


def assemble_features(table: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the feature columns with one single-precision vector, imputing missing values with 0."""
    elements = ", ".join(
        f"float(coalesce({nan_as_null(name)}, 0D))" for name in features
    )
    return table.selectExpr("*", f"array({elements}) AS {VECTOR}").drop(*features)


def xlog(table: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace each feature ``x`` with ``x * ln|2x|``; zero and missing values become null."""
    return replace_columns(
        table,
        {
            name: "{0} * ln(abs(2D * {0}))".format(nan_as_null(name))
            for name in features
        },
    )


@dataclass(frozen=True)
class Standardizer:
    """Standardize features using the mean and population standard deviation of a training set."""

    scales: dict[str, tuple[float | None, float]]

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> "Standardizer":
        """Compute the mean and standard deviation of each feature.

        Constant features get a scale of 1. Features with no training values are transformed to null.
        """
        stats = (
            moments(to_cells(train_df, features))
            .select(FEATURE, "mean", "std_pop")
            .collect()
        )
        scales = {
            features[feature_idx]: (mean, stddev or 1.0)
            for feature_idx, mean, stddev in stats
        }
        return cls({name: scales.get(name, (None, 1.0)) for name in features})

    def transform(self, table: DataFrame) -> DataFrame:
        """Replace each feature with its z-score; missing values become null."""
        zscore_exprs = {
            name: f"({nan_as_null(name)} - {double_literal(mean)}) / {double_literal(stddev)}"
            for name, (mean, stddev) in self.scales.items()
        }
        return replace_columns(table, zscore_exprs)


def normal_sample(cells: DataFrame, decimals: int = 4, seed: int = 0) -> DataFrame:
    """Add a ``draw`` column sampled from a normal distribution with each feature's mean and sample standard deviation.

    Sampling is deterministic for a given seed, row id and feature. The result is null for features with fewer than
    two values.
    """
    stats_df = broadcast_if_small(moments(cells).select(FEATURE, "mean", "std_samp"))
    mean = col("mean")
    stddev = col("std_samp")
    scale = 10.0**decimals
    rounded = rint((mean + stddev * standard_normal(seed, ID, FEATURE)) * scale) / scale
    sampled_value = when(stddev == 0, mean).otherwise(rounded)
    return cells.join(stats_df, FEATURE).select(
        *cells.columns, sampled_value.alias("draw")
    )


def excess_column_names(features: Sequence[str]) -> list[str]:
    """Return the names of the columns added by ``FrequencyExcess``."""
    return [f"{name}_diff_normal_dist" for name in features]


class FrequencyExcess:
    """Encode each value as its observed count minus its count in an equally sized normal sample of the feature.

    This highlights values, such as defaults, that occur more often than a smooth distribution predicts. The excess is
    null for values absent from the sample. Both counts are joined to the rows once, subject to the ``limits`` passed
    to ``ValueLookup``, and all output formats reuse that result.
    """

    def __init__(
        self,
        table: DataFrame,
        features: Sequence[str],
        decimals: int = 4,
        seed: int = 0,
        **limits: int,
    ):
        self._features = features
        values_df = normal_sample(
            to_cells(table, features, [ID]), decimals, seed
        ).select(FEATURE, posexplode(array(VALUE, "draw")).alias("_is_draw", VALUE))
        n_drawn = F.sum("_is_draw")
        counts_df = values_df.groupBy(FEATURE, VALUE).agg(
            (count("*") - n_drawn).alias("n_observed"),
            when(n_drawn > 0, n_drawn).alias("n_drawn"),
        )
        lookup = ValueLookup(counts_df.filter(col("n_observed") > 0), **limits)
        self._counted = checkpoint(
            lookup.attach_to_rows(table, features, "n_observed", "n_drawn")
        )

    def cells(self) -> DataFrame:
        """Return ``(id_code, feature, n_observed, n_drawn, excess)`` for each cell of the table."""
        cells = self._counted.select(
            ID,
            posexplode_outer(arrays_zip("n_observed", "n_drawn")).alias(FEATURE, "_n"),
        )
        df = cells.selectExpr(
            ID,
            FEATURE,
            "bigint(_n.n_observed) AS n_observed",
            "bigint(_n.n_drawn) AS n_drawn",
        )
        return df.withColumn("excess", col("n_observed") - col("n_drawn"))

    def wide(self) -> DataFrame:
        """Return the table with an additional excess column per feature."""
        packed_df = self._attached().withColumn(
            "excess", col("excess").cast("array<bigint>")
        )
        return unpack(
            unpack(packed_df, self._features),
            excess_column_names(self._features),
            "excess",
        )

    def packed(self) -> DataFrame:
        """Return the table in packed format, with the excess counts appended to the feature vector."""
        return append_vector(self._attached(), "excess")

    def _attached(self) -> DataFrame:
        excess = zip_with(
            "n_observed", "n_drawn", lambda n_observed, n_drawn: n_observed - n_drawn
        )
        return self._counted.withColumn("excess", excess).drop("n_observed", "n_drawn")


def density_column_names(features: Sequence[str]) -> list[str]:
    """Return the names of the columns added by ``DensityEncoding``."""
    return [f"{name}_density" for name in features]


class DensityEncoding:
    """Encode each value as the density of its bin in the feature's histogram; missing values become null.

    The histograms are computed from the input table and have ``len(features) * bins`` entries regardless of its size,
    so densities are looked up map-side without shuffling the rows.
    """

    def __init__(self, table: DataFrame, features: Sequence[str], bins: int = 1000):
        # Min/max aggregation needs one hash table entry per feature, so a single scan is enough. Counting needs one
        # entry per bin, so it requires striped scans to keep the hash table small and fast.
        spans = bin_spans(to_cells(table, features, striped=False), bins)
        histogram_df = histogram(to_cells(table, features), bins, spans=spans)
        bins_df = histogram_df.select(FEATURE, "bin_no", "lo", "width", "density")
        feature_idx, bin_no, *stat_arrays = map(to_numpy, bins_df.toArrow().columns)
        bin_stats = np.full((len(stat_arrays), len(features), bins), np.nan)
        bin_stats[:, feature_idx, bin_no] = stat_arrays
        lower_bound = bin_stats[0, :, 0].copy()
        bin_width = bin_stats[1, :, 0].copy()
        density = bin_stats[2]

        def lookup_densities(matrix: np.ndarray) -> np.ndarray:
            bin_idx = np.floor((matrix - lower_bound) / bin_width + EDGE_MARGIN)
            bin_densities = density[
                np.arange(len(density)), np.fmin(bin_idx, bins - 1).astype(np.intp)
            ]
            return np.where(np.isnan(matrix), np.nan, bin_densities)

        densities = apply_numpy_udf(lookup_densities, "array<double>", VECTOR)
        self._features = features
        self._attached = repartition_if_single_file(pack(table, features)).withColumn(
            "_density", densities
        )

    def wide(self) -> DataFrame:
        """Return the table with an additional density column per feature."""
        return unpack(
            unpack(self._attached, self._features),
            density_column_names(self._features),
            "_density",
        )

    def packed(self) -> DataFrame:
        """Return the table in packed format, with the densities appended to the feature vector."""
        return append_vector(self._attached, "_density")
