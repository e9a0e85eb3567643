"""Shared fragments for the SQL definitions of the queries.

The definitions are straightforward DuckDB reference implementations. They use explicit range joins, full-partition
windows and built-in quantiles, so they share no optimisations with the Spark plans they validate.
"""

from widescore.columns import FEATURES

FEATURE_VECTOR = (
    f"list_transform([{', '.join(FEATURES)}], lambda x: nullif(x, 'NaN'::DOUBLE))"
)

PACKED_ROWS = f"""
packed AS (
    SELECT 'train' AS split, id_code, target, {FEATURE_VECTOR} AS features FROM train_rows
    UNION ALL SELECT 'valid', id_code, target, {FEATURE_VECTOR} FROM valid_rows
    UNION ALL SELECT 'test', id_code, NULL, {FEATURE_VECTOR} FROM test_rows
)"""

CELLS = f"""{PACKED_ROWS},
cells AS (
    SELECT split, id_code, target, place, 'var_' || place AS feature, value
    FROM (SELECT split, id_code, target, unnest(range(len(features))) AS place, unnest(features) AS value FROM packed)
),
train_cells AS (SELECT * FROM cells WHERE split = 'train'),
train_values AS (SELECT * FROM train_cells WHERE value IS NOT NULL),
scales AS (
    SELECT feature, favg(value) AS m, if(min(value) = max(value), 0, stddev_pop(value)) AS s
    FROM train_cells GROUP BY feature
)"""

CROSS_ENTROPY = "greatest(logit, 0) - target * logit + ln(1 + exp(-abs(logit)))"


def grouped_auc_sql(source: str, keys: str, score_col: str) -> str:
    """Build a query for ``(keys, n_pos, n_neg, auc)`` using the rank-sum formula with average ranks for ties."""
    return f"""
    SELECT {keys}, count({score_col}) FILTER (target = 1) AS n_pos, count({score_col}) FILTER (target = 0) AS n_neg,
           (sum(mean_rank) FILTER (target = 1 AND {score_col} IS NOT NULL) - n_pos * (n_pos + 1) / 2)
               / nullif(n_pos * n_neg, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY {score_col} NULLS LAST)
                  + (count(*) OVER (PARTITION BY {keys}, {score_col}) - 1) / 2 AS mean_rank
        FROM {source}
    )
    GROUP BY {keys}"""


def histogram_ctes(source: str, keys: str, n_bins: int) -> str:
    """Build the ``spans``, ``binned`` (each ``value`` with its bin) and ``histogram`` CTEs."""
    return f"""
    spans AS (
        SELECT {keys}, min(value) - if(min(value) = max(value), 0.5, 0) AS start,
               if(min(value) = max(value), 1, max(value) - min(value)) / {n_bins} AS w, count(value) AS total
        FROM {source} WHERE value IS NOT NULL GROUP BY {keys}
    ),
    binned AS (
        SELECT *, if(value IS NULL, NULL, least(floor((value - start) / w + 1e-7), {n_bins - 1}))::INT AS bin_no
        FROM {source} LEFT JOIN spans USING ({keys})
    ),
    histogram AS (
        SELECT {keys}, bin_no, start + bin_no * w AS lo, lo + w AS hi, coalesce(filled, 0) AS n,
               n / (w * total) AS density
        FROM (SELECT *, unnest(range({n_bins}))::INT AS bin_no FROM spans)
        LEFT JOIN (SELECT {keys}, bin_no, count(*) AS filled FROM binned GROUP BY ALL) USING ({keys}, bin_no)
    )"""
