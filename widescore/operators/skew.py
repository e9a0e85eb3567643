"""A salted many-to-one join for skewed data that stays balanced even when one key has a third of the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from widescore.runtime import checkpoint

MIN_SLICE_ROWS = 16_384
MAX_HOT_KEYS = 100_000


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    n_rows: int,
    how: str = "inner",
    rows_per_salt: int = MIN_SLICE_ROWS,
    use_shuffle_hash: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, salting hot keys and replicating their lookup rows once per salt value.

    ``lookup_df`` must be unique on ``keys``. The salt is derived from a hash of all columns of ``df``, so aggregate
    duplicate rows first. ``rows_per_salt`` is scaled up with ``n_rows``, the approximate row count of ``df``, so that
    at most ``MAX_HOT_KEYS`` keys are hot. Set ``use_shuffle_hash`` to avoid sorting ``df`` when each partition of
    ``lookup_df`` fits in a hash table.
    """
    rows_per_salt = max(rows_per_salt, math.ceil(n_rows / MAX_HOT_KEYS))
    row_hash = xxhash64(*df.columns)
    df, lookup_df = (
        side.withColumn("_key", xxhash64(*keys)) for side in (df, lookup_df)
    )
    key_counts = df.groupBy("_key").agg(count("*").alias("_rows"))
    hot_keys = broadcast(checkpoint(key_counts.filter(col("_rows") > rows_per_salt)))
    n_salts = coalesce(ceil(col("_rows") / rows_per_salt), lit(1))
    salted_df = df.join(hot_keys, "_key", "left").withColumn(
        "_salt", pmod(row_hash, n_salts)
    )
    replicated_df = lookup_df.join(hot_keys, "_key", "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    replicated_df = (
        replicated_df.hint("shuffle_hash") if use_shuffle_hash else replicated_df
    )
    return (
        salted_df.drop(*hot_keys.columns)
        .join(replicated_df.drop(*hot_keys.columns), [*keys, "_salt"], how)
        .drop("_salt")
    )
