"""The posterior-curve classifier: a nonparametric naive Bayes model.

Each feature gets a curve of the positive rate over a uniform grid of z-scores, estimated from the training values in
a band around each grid point. A row's score is the prior times the product of its features' posterior-to-prior
ratios. Fitting takes two scans and shuffles about a thousand counts per feature and task, regardless of table size.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrays_zip,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode_outer,
    sequence,
    struct,
    transform,
    try_divide,
    when,
)

from widescore.columns import FEATURE, LABEL, MODEL_NO, VALUE, VECTOR
from widescore.functions.matrices import apply_numpy_udf, to_numpy
from widescore.operators.metrics import metrics_by_position
from widescore.operators.profile import moments
from widescore.operators.reshape import collect_vector, pack, to_cells
from widescore.runtime import broadcast_if_small


@dataclass(frozen=True)
class CurveParams:
    """Grid and smoothing parameters for the curves.

    The grid has ``points`` points from ``-z_max`` to ``z_max`` standard deviations. A band covers values strictly
    within ``1 / c`` standard deviations of its point. Bands with fewer than ``min_support`` values use ``prior``.
    """

    prior: float = 0.1
    c: float = 3
    min_support: int = 500
    z_max: float = 5.0
    points: int = 501

    def __post_init__(self):
        if not (
            0 < self.prior < 1
            and self.c > 0
            and self.min_support > 0
            and self.z_max > 0
            and self.points > 1
        ):
            raise ValueError(f"Invalid curve parameters: {self}")

    @property
    def points_per_deviation(self) -> float:
        return (self.points - 1) / (2 * self.z_max)

    @property
    def centre(self) -> float:
        return (self.points - 1) / 2


DEFAULT_CURVES = CurveParams()


def grid_scales(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, feature, mean, std_pop)``: the centre and scale of each feature's grid."""
    return moments(cells, [*by, FEATURE]).select(*by, FEATURE, "mean", "std_pop")


def band_counts(
    cells: DataFrame,
    scales: DataFrame,
    params: CurveParams = DEFAULT_CURVES,
    divisors: Sequence[float] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``(c, *by, feature, k, x, mean, std_pop, n_pos, n_neg)``: the class counts in each grid point's band.

    Each value covers a contiguous interval of points, so no range join is needed. Cells are counted by interval start
    (inclusive) and end (exclusive); a cumulative sum of those deltas gives the count at every point.
    Pass ``divisors`` to count several bandwidths in the same scan instead of only ``params.c``.
    """
    divisors, keys = divisors or [params.c], [*by, FEATURE]
    scales = broadcast_if_small(scales)
    position = _grid_position(params, params.centre)
    radii = [params.points_per_deviation / c for c in divisors]
    starts = [
        (floor(position - radius) + 1).alias(f"_entry{band}")
        for band, radius in enumerate(radii)
    ]
    ends = [
        ceil(position + radius).alias(f"_exit{band}")
        for band, radius in enumerate(radii)
    ]
    intervals = (
        cells.join(scales, keys)
        .filter(position.between(-max(radii), params.points + max(radii)))
        .groupBy(*keys, *starts, *ends)
        .agg(
            count_if(col(LABEL) == 1).alias("n_pos"),
            count_if(col(LABEL) == 0).alias("n_neg"),
        )
    )
    endpoints = [
        struct(
            lit(c).alias("c"),
            col(f"{edge}{band}").cast("int").alias("k"),
            lit(sign).alias("_sign"),
        )
        for band, c in enumerate(divisors)
        for edge, sign in (("_entry", 1), ("_exit", -1))
    ]
    deltas = intervals.select(*keys, "n_pos", "n_neg", inline(array(*endpoints)))
    points = (
        scales.withColumn("c", explode(lit(list(divisors))))
        .withColumn("k", explode(sequence(lit(0), lit(params.points - 1))))
        .withColumns({name: lit(0) for name in ("n_pos", "n_neg", "_sign")})
    )
    running_window = Window.partitionBy("c", *keys).orderBy("k")
    x = (
        col("mean")
        + col("std_pop") * (col("k") - params.centre) / params.points_per_deviation
    )
    return (
        points.unionByName(deltas, allowMissingColumns=True)
        .withColumns(
            {
                name: F.sum(col("_sign") * col(name)).over(running_window)
                for name in ("n_pos", "n_neg")
            }
        )
        .filter(col("_sign") == 0)
        .select("c", *keys, "k", x.alias("x"), "mean", "std_pop", "n_pos", "n_neg")
    )


def with_posteriors(
    bands: DataFrame, params: CurveParams = DEFAULT_CURVES
) -> DataFrame:
    """Add the positive rate ``p`` and ``odds`` to band counts; both fall back to the prior below ``min_support``."""
    return bands.withColumns(
        {"p": _posterior(params), "odds": _posterior(params, as_odds=True)}
    )


def fit_curves(
    train: DataFrame,
    features: Sequence[str],
    params: CurveParams = DEFAULT_CURVES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Fit curves on a labelled wide table, returning band counts with their posteriors.

    ``by`` groups rows into separate training sets, such as folds. Each gets its own grid and curves in the same scans.
    """
    cells = to_cells(train, features, [*by, LABEL])
    return with_posteriors(
        band_counts(cells, grid_scales(cells, by), params, by=by), params
    ).drop("c")


def smooth_curves(
    curves: DataFrame, passes: int = 50, params: CurveParams = DEFAULT_CURVES
) -> DataFrame:
    """Return ``(feature, k, p, p_smooth)`` after repeated 1/4, 1/2, 1/4 averaging with endpoints fixed at the prior.

    Smoothing is for display; scores use the raw curves.
    """

    def smooth_once(curve: Column, _: Column) -> Column:
        def average(p: Column, k: Column) -> Column:
            return coalesce(
                0.25 * get(curve, k - 1) + 0.5 * p + 0.25 * get(curve, k + 1),
                lit(params.prior),
            )

        return transform(curve, average)

    return (
        curves.repartition(curves.sparkSession.sparkContext.defaultParallelism, FEATURE)
        .groupBy(FEATURE)
        .agg(collect_vector("k", "p").alias("p"))
        .withColumn(
            "p_smooth", aggregate(array_repeat(lit(0), passes), "p", smooth_once)
        )
        .select(
            FEATURE, posexplode_outer(arrays_zip("p", "p_smooth")).alias("k", "_point")
        )
        .select(FEATURE, "k", "_point.*")
    )


def grid_lookup(
    cells: DataFrame, curves: DataFrame, params: CurveParams = DEFAULT_CURVES
) -> DataFrame:
    """Add each cell's nearest grid point ``k`` and posterior ``p``, giving a per-feature breakdown of the score.

    Missing values and zero-variance features get a null ``k`` and the prior.
    """
    curves = broadcast_if_small(curves.select(FEATURE, "k", "mean", "std_pop", "p"))
    position = _grid_position(params, params.centre + 0.5)
    nearest = when(
        position.isNotNull(),
        least(greatest(floor(position), lit(0)), lit(params.points - 1)),
    )
    return (
        cells.join(
            curves.filter(col("k") == 0).select(FEATURE, "mean", "std_pop"),
            FEATURE,
            "left",
        )
        .select(*cells.columns, nearest.cast("int").alias("k"))
        .join(curves.select(FEATURE, "k", "p"), [FEATURE, "k"], "left")
        .select(*cells.columns, "k", coalesce("p", lit(params.prior)).alias("p"))
    )


class PosteriorModel:
    """Fitted posterior curves for scoring wide tables.

    The model is a lookup table of ``len(features) * points`` values. Tasks index into it row by row, so scoring is
    stateless, needs no shuffle, and gives identical rows exactly equal scores.

    If ``n_models`` is set, it holds that many independent models. Their training rows and curves have a zero-based
    ``model_no``, and a row's score is an array with one element per model.
    """

    def __init__(
        self,
        curves: pa.Table,
        features: Sequence[str],
        params: CurveParams,
        value_col: str = "p",
        n_models: int | None = None,
    ):
        self.features = features
        self.params = params
        self.n_models = n_models
        feature = to_numpy(curves[FEATURE])
        k = to_numpy(curves["k"])
        model_no = to_numpy(curves[MODEL_NO]) if n_models else 0
        self._mean, self._deviation = np.full((2, n_models or 1, len(features)), np.nan)
        self._mean[model_no, feature] = to_numpy(curves["mean"])
        self._deviation[model_no, feature] = to_numpy(curves["std_pop"])
        self._deviation[self._deviation == 0] = np.nan
        # One extra point per feature holds the prior, as a fallback for cells with an undefined grid position.
        self._curves = np.full((*self._mean.shape, params.points + 1), params.prior)
        self._curves[model_no, feature, k] = to_numpy(curves[value_col])

    @classmethod
    def from_curves(
        cls,
        curves: DataFrame,
        features: Sequence[str],
        params: CurveParams = DEFAULT_CURVES,
        value_col: str = "p",
        n_models: int | None = None,
    ) -> "PosteriorModel":
        """Build a model from a curve table; ``value_col`` may be 'p' or 'odds'."""
        projected = curves.select(
            *_model_keys(n_models), FEATURE, "k", "mean", "std_pop", value_col
        )
        return cls(projected.toArrow(), features, params, value_col, n_models)

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        features: Sequence[str],
        params: CurveParams = DEFAULT_CURVES,
        n_models: int | None = None,
    ) -> "PosteriorModel":
        """Fit the model on a labelled wide table."""
        curves = fit_curves(train, features, params, _model_keys(n_models))
        return cls.from_curves(curves, features, params, n_models=n_models)

    def posteriors(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns of a wide table with a ``posteriors`` vector."""
        posteriors = apply_numpy_udf(self.posterior_matrix, "array<double>", VECTOR)
        return pack(df, self.features).withColumn("posteriors", posteriors).drop(VECTOR)

    def score(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns of a wide table with a ``score``, which is not capped and can exceed 1."""
        return (
            pack(df, self.features)
            .withColumn("score", self.score_column())
            .drop(VECTOR)
        )

    def score_column(self) -> Column:
        """Return a column expression that scores packed rows."""
        if self.n_models:
            return apply_numpy_udf(self._scores_by_model, "array<double>", VECTOR)
        return apply_numpy_udf(self.score_matrix, "double", VECTOR)

    def posterior_matrix(self, batch: np.ndarray, model_no: int = 0) -> np.ndarray:
        """Look up the posterior of every cell in a batch."""
        params = self.params
        mean = self._mean[model_no]
        std = self._deviation[model_no]
        position = params.points_per_deviation * (batch - mean) / std + (
            params.centre + 0.5
        )
        k = np.fmin(position.clip(0, params.points - 1), params.points).astype(np.intp)
        return self._curves[model_no][np.arange(len(self.features)), k]

    def score_matrix(self, batch: np.ndarray, model_no: int = 0) -> np.ndarray:
        """Score every row in a batch."""
        return self.params.prior * np.prod(
            self.posterior_matrix(batch, model_no) * (1 / self.params.prior), axis=1
        )

    def _scores_by_model(self, batch: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [self.score_matrix(batch, model_no) for model_no in range(self.n_models)]
        )


def smoothing_search(
    train: DataFrame,
    validation: DataFrame,
    features: Sequence[str],
    divisors: Sequence[float] = (2, 3, 5),
    supports: Sequence[int] = (100, 500, 1000),
    params: CurveParams = DEFAULT_CURVES,
) -> DataFrame:
    """Grid-search the smoothing parameters in a single fit, returning ``(c, min_support, auc)`` on held-out data."""
    cells = to_cells(train, features, [LABEL])
    posterior_cols = [
        _posterior(replace(params, min_support=support)).alias(f"p{support}")
        for support in supports
    ]
    bands = band_counts(cells, grid_scales(cells), params, divisors)
    curves = bands.select(
        "c", FEATURE, "k", "mean", "std_pop", *posterior_cols
    ).toArrow()
    param_grid = list(product(divisors, supports))
    models = [
        PosteriorModel(curves.filter(pc.field("c") == c), features, params, f"p{n}")
        for c, n in param_grid
    ]

    def score_all(batch: np.ndarray) -> np.ndarray:
        return np.column_stack([model.score_matrix(batch) for model in models])

    scored = pack(validation, features).select(
        LABEL, apply_numpy_udf(score_all, "array<double>", VECTOR).alias("scores")
    )
    param_structs = array(
        *(struct(lit(c).alias("c"), lit(n).alias("min_support")) for c, n in param_grid)
    )
    aucs = metrics_by_position(scored, validation.count(), n_positions=len(param_grid))
    return aucs.withColumn("_setting", param_structs[col("position")]).select(
        "_setting.*", "auc"
    )


def _model_keys(n_models: int | None) -> list[str]:
    return [MODEL_NO] if n_models else []


def _grid_position(params: CurveParams, offset: float) -> Column:
    return (
        try_divide(
            params.points_per_deviation * (col(VALUE) - col("mean")), col("std_pop")
        )
        + offset
    )


def _posterior(params: CurveParams, as_odds: bool = False) -> Column:
    support = col("n_pos") + col("n_neg")
    rate = try_divide(col("n_pos"), col("n_neg") if as_odds else support)
    return when(support < params.min_support, params.prior).otherwise(rate)
