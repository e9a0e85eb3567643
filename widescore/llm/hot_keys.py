"""Skew-aware joins of rows to per-group entries, where one duplicate group may contain a third of all rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from widescore.operators.skew import MIN_SLICE_ROWS, salted_join
from widescore.runtime import MAX_BROADCAST_ROWS, checkpoint

_MAX_LARGE_GROUPS = 10_000
_MIN_LARGE_GROUP = 100


def broadcast_or_salted_join(
    df: DataFrame, entries: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join distinct rows to uniquely keyed ``entries``, broadcasting them if small and salting hot keys otherwise."""
    entries = checkpoint(entries)
    if entries.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(entries), list(keys), how)
    df = checkpoint(df)
    return salted_join(df, entries, keys, df.count(), how, MIN_SLICE_ROWS)


def join_skewed_groups(
    df: DataFrame, groups: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Join ``df`` to ``groups``, broadcasting the entries of large groups to avoid shuffling their rows.

    A group is large if its row count in ``count_col`` exceeds 1/10,000 of the total, which bounds the broadcast size.
    """
    n_rows = groups.agg(F.sum(count_col)).first()[0] or 0
    large_groups = broadcast(
        groups.filter(
            col(count_col) > max(_MIN_LARGE_GROUP, n_rows // _MAX_LARGE_GROUPS)
        )
    )
    return df.join(large_groups, key).unionByName(
        df.join(large_groups, key, "left_anti").join(groups, key)
    )
