"""Gradient-boosted trees trained and scored in plain SQL.

Each tree level takes one aggregation of gradients by node, feature and bin. A model is a sum of ``CASE`` expressions.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, percentile_approx

from widescore.functions.wide import quote_identifier
from widescore.runtime import checkpoint


@dataclass(frozen=True)
class ForestParams:
    """Hyperparameters: ``depth`` levels per tree, ``bins`` quantiles per feature, L2 ``penalty`` on leaf values."""

    trees: int = 16
    depth: int = 3
    rate: float = 0.4
    bins: int = 32
    penalty: float = 1.0


def fit_forest(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    params: ForestParams = ForestParams(),
) -> str:
    """Fit on all rows with logistic loss and return a SQL expression for the log-odds that the 0/1 ``label`` is 1.

    Features must be numeric and non-null. For single-class or empty input, the expression is the smoothed prior.
    """
    percentiles = [step / params.bins for step in range(1, params.bins + 1)]
    quantiles = [
        percentile_approx(col(name).cast("double"), percentiles) for name in features
    ]
    n_rows, n_positive, *bin_edges = df.agg(
        count("*"), count_if(col(label) == 1), *quantiles
    ).first()
    terms = [
        _double_literal(math.log((n_positive + 0.5) / (n_rows - n_positive + 0.5)))
    ]
    if not 0 < n_positive < n_rows:
        return terms[0]
    # Rows in the same bins get the same predictions, so aggregate them into one weighted training row.
    bin_cols = [
        expr(_build_bin_edge_sql(name, edges)).alias(name)
        for name, edges in zip(features, bin_edges, strict=True)
    ]
    bin_counts = checkpoint(
        df.groupBy(*bin_cols).agg(
            count("*").alias("_n"), F.sum(label).alias("_positives")
        )
    )
    for _ in range(params.trees):
        gradients = bin_counts.withColumn(
            "_chance", expr(f"1 / (1 + exp(-({' + '.join(terms)})))")
        ).withColumns(
            {
                "_pull": expr("_positives - _n * _chance"),
                "_weight": expr("_n * _chance * (1 - _chance)"),
            }
        )
        terms.append(_grow_tree(gradients, features, params))
    return " + ".join(terms)


def _grow_tree(
    gradients: DataFrame, features: Sequence[str], params: ForestParams
) -> str:
    """Fit one tree and return its SQL. Nodes are heap-indexed from 1: ``n`` has children ``2n`` and ``2n + 1``."""
    split_conditions: dict[int, str] = {}
    totals: dict[int, tuple[float, float]] = {}

    def to_sql(node: int, render_leaf) -> str:
        if node not in split_conditions:
            return render_leaf(node)
        return f"CASE WHEN {split_conditions[node]} THEN {to_sql(2 * node, render_leaf)} ELSE {to_sql(2 * node + 1, render_leaf)} END"

    for level in range(params.depth):
        unpivot_expr = f"posexplode(array({', '.join(map(quote_identifier, features))})) AS (feature, edge)"
        level_rows = gradients.withColumn("_node", expr(to_sql(1, str))).filter(
            col("_node") >= 2**level
        )
        grouped = level_rows.selectExpr(
            "_node", unpivot_expr, "_pull", "_weight"
        ).groupBy("_node", "feature", "edge")
        for node, bins in groupby(
            sorted(grouped.sum("_pull", "_weight").collect()), key=lambda row: row[0]
        ):
            gain, feature, edge, left, right = max(
                _enumerate_splits(list(bins), params.penalty)
            )
            totals[node] = left[0] + right[0], left[1] + right[1]
            if gain > 0:
                split_conditions[node] = (
                    f"{quote_identifier(features[feature])} <= {_double_literal(edge)}"
                )
                totals[2 * node], totals[2 * node + 1] = left, right
        if max(split_conditions, default=0) < 2**level:
            break
    return to_sql(
        1,
        lambda node: _double_literal(
            params.rate * totals[node][0] / (totals[node][1] + params.penalty)
        ),
    )


def _enumerate_splits(bins: list[tuple], l2_penalty: float) -> Iterator[tuple]:
    """Yield ``(gain, feature, edge, left totals, right totals)`` for every split of a node's sorted histograms."""

    def score_leaf(gradient: float, hessian: float) -> float:
        return gradient * gradient / (hessian + l2_penalty)

    for feature, feature_bins in groupby(bins, key=lambda row: row[1]):
        _, _, edges, gradients, hessians = zip(*feature_bins)
        parent = sum(gradients), sum(hessians)
        for n_left, edge in enumerate(edges, 1):
            left = (sum(gradients[:n_left]), sum(hessians[:n_left]))
            right = (sum(gradients[n_left:]), sum(hessians[n_left:]))
            # Round the gain so that Spark's floating-point summation order does not break ties between splits.
            yield round(
                score_leaf(*left) + score_leaf(*right) - score_leaf(*parent), 6
            ), feature, edge, left, right


def _build_bin_edge_sql(feature: str, edges: Sequence[float]) -> str:
    cases = " ".join(
        f"WHEN {quote_identifier(feature)} <= {_double_literal(edge)} THEN {_double_literal(edge)}"
        for edge in sorted(set(edges))
    )
    return f"CASE {cases} ELSE double('inf') END"


def _double_literal(value: float) -> str:
    return f"{value!r}D"
