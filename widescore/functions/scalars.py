"""Scalar column expressions for scores and logits."""

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    exp,
    floor,
    greatest,
    isnan,
    lit,
    log1p,
    unix_seconds,
    when,
)

# Scores outside these thresholds are treated as certain and rounded to 0 or 1.
SNAP_LOW = 0.001
SNAP_HIGH = 0.98


def is_number(value: Column) -> Column:
    """Check that the value is neither null nor NaN."""
    return value.isNotNull() & ~isnan(value)


def sigmoid(logit: Column) -> Column:
    """Convert a logit to a probability, saturating at exactly 0 or 1 for extreme logits."""
    return 1.0 / (1.0 + exp(-logit))


def softplus(logit: Column) -> Column:
    """Compute ``ln(1 + exp(logit))`` without overflow."""
    return greatest(logit, lit(0.0)) + log1p(exp(-F.abs(logit)))


def cross_entropy(logit: Column, label: Column) -> Column:
    """Compute the per-row binary cross-entropy; numerically stable for logits of any magnitude."""
    return softplus(when(label == 1, -logit).otherwise(logit))


def clip(score: Column, upper: float = 1.0) -> Column:
    """Cap a score at ``upper``, preserving null and NaN."""
    return when(is_number(score) & (score > upper), upper).otherwise(score)


def snap(score: Column, low: float = SNAP_LOW, high: float = SNAP_HIGH) -> Column:
    """Return 0 for scores strictly below ``low``, 1 for scores strictly above ``high``, and the score otherwise."""
    return (
        when(score < low, 0.0)
        .when(is_number(score) & (score > high), 1.0)
        .otherwise(score)
    )


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Compute the unnormalized weighted sum of columns, left to right; null if any column is null."""
    return reduce(add, (weight * col(name) for name, weight in weights.items()))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))
