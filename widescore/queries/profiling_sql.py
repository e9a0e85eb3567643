"""SQL definitions of the profiling queries."""

from widescore.columns import FEATURES
from widescore.queries.shared_sql import CELLS, grouped_auc_sql, histogram_ctes

_PROFILE = """
profile AS (
    SELECT split, feature, count(*) FILTER (value IS NULL) AS num_missing, count(*) FILTER (value = 0) AS num_zero,
           count(DISTINCT value) + least(num_missing, 1) AS num_unique
    FROM cells WHERE split <> 'valid' GROUP BY split, feature
),
coarsest AS (
    SELECT row_number() OVER (ORDER BY num_unique, feature)::INT AS rank_no, * EXCLUDE (split)
    FROM profile WHERE split = 'train' QUALIFY rank_no <= 20
)"""

_TOP_VALUES = """
commonest AS (
    SELECT feature, row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value)::INT AS rank_no,
           value, count(*) AS n
    FROM train_values GROUP BY feature, value QUALIFY rank_no <= 10
)"""

_BOX_STATS = """
quartiles AS (
    SELECT feature, target, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3, 1.5 * (q3 - q1) + 1e-9 AS reach
    FROM train_values GROUP BY feature, target
),
sided AS (
    SELECT *, CASE WHEN q1 - value > reach THEN 'low' WHEN value - q3 > reach THEN 'high' END AS side
    FROM train_values JOIN quartiles USING (feature, target)
),
boxes AS (
    SELECT feature, target, count(*) AS n, q1, median, q3,
           min(value) FILTER (side IS NULL) AS lo, max(value) FILTER (side IS NULL) AS hi,
           count(*) FILTER (side = 'low') AS n_low, count(*) FILTER (side = 'high') AS n_high
    FROM sided GROUP BY feature, target, q1, median, q3
)"""

TABLE_SHAPE_SQL = f"""
SELECT 'train' AS split, count(*) AS n_rows, {len(FEATURES) + 2} AS n_columns FROM train_rows
UNION ALL SELECT 'valid', count(*), {len(FEATURES) + 2} FROM valid_rows
UNION ALL SELECT 'test', count(*), {len(FEATURES) + 1} FROM test_rows
"""

CLASS_BALANCE_SQL = """
SELECT split, target, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM (SELECT 'train' AS split, target FROM train_rows UNION ALL SELECT 'valid', target FROM valid_rows)
GROUP BY split, target
"""

COLUMN_PROFILE_SQL = f"WITH {CELLS}, {_PROFILE} SELECT * FROM profile"

LOWEST_CARDINALITY_SQL = f"WITH {CELLS}, {_PROFILE} SELECT * FROM coarsest"

FEATURE_MOMENTS_SQL = f"""
WITH {CELLS}
SELECT feature, count(value) AS n, favg(value) AS mean, stddev_pop(value) AS std_pop, stddev_samp(value) AS std_samp
FROM train_cells GROUP BY feature
"""

VALUE_COUNTS_SQL = (
    f"WITH {CELLS} SELECT feature, value, count(*) AS n FROM train_values GROUP BY ALL"
)

MERGED_COUNTS_SQL = f"""
WITH {CELLS}
SELECT feature, value, count(*) FILTER (split = 'train') AS n_before, count(*) FILTER (split = 'valid') AS n_added,
       count(*) AS n
FROM cells
WHERE value IS NOT NULL AND (split = 'train' OR split = 'valid' AND id_code NOT IN (SELECT id_code FROM train_rows))
GROUP BY feature, value
"""

COMPARE_COUNTS_SQL = f"""
WITH {CELLS}
SELECT feature, value, count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test,
       n_train - n_test AS diff
FROM cells WHERE value IS NOT NULL GROUP BY feature, value HAVING n_train > 0 AND n_test > 0
"""

TOP_VALUES_SQL = f"WITH {CELLS}, {_TOP_VALUES} SELECT * FROM commonest"

HISTOGRAM_SQL = f"WITH {CELLS}, {histogram_ctes('train_values', 'feature', 200)} SELECT * FROM histogram"

BOX_STATS_SQL = f"WITH {CELLS}, {_BOX_STATS} SELECT * EXCLUDE (n_low, n_high), n_low + n_high AS n_outliers FROM boxes"

BOX_OUTLIERS_SQL = f"""
WITH {CELLS}, {_BOX_STATS} SELECT id_code, feature, target, value, side FROM sided WHERE side IS NOT NULL
"""

KERNEL_DENSITY_SQL = f"""
WITH {CELLS},
members AS (SELECT feature, unnest(['all', target::VARCHAR]) AS class_name, value FROM train_values),
bandwidths AS (
    SELECT feature, class_name, stddev_samp(value) * pow(count(*), -0.2) AS h,
           min(value) - 3 * h AS start, max(value) + 3 * h AS stop
    FROM members GROUP BY feature, class_name HAVING count(DISTINCT value) > 1
),
points AS (
    SELECT *, start + k * (stop - start) / 99 AS x FROM (SELECT *, unnest(range(100))::INT AS k FROM bandwidths)
)
SELECT feature, class_name, k, x, sum(n * exp(-pow((x - value) / h, 2) / 2) / (h * sqrt(2 * pi()))) / sum(n) AS density
FROM points JOIN (SELECT *, count(*) AS n FROM members GROUP BY ALL) USING (feature, class_name)
GROUP BY feature, class_name, k, x
"""

FEATURE_AUC_SQL = f"WITH {CELLS} {grouped_auc_sql('train_cells', 'feature', 'value')}"

FEATURE_REPORT_SQL = f"""
WITH {CELLS}, {_PROFILE}, {_TOP_VALUES}, {_BOX_STATS}, {histogram_ctes("train_values", "feature", 200)}
SELECT * FROM (
    SELECT feature, 'histogram' AS section, bin_no::VARCHAR AS item, lo AS value, n FROM histogram
    UNION ALL SELECT feature, 'top', rank_no::VARCHAR, value, n FROM commonest
    UNION ALL SELECT feature, 'box_' || target, unnest(['q1', 'median', 'q3', 'low', 'high']),
                     unnest([q1, median, q3, lo, hi]), unnest([n, n, n, n_low, n_high]) FROM boxes
)
WHERE feature IN (SELECT feature FROM coarsest)
"""

FEATURE_DRIFT_SQL = f"""
WITH {CELLS},
shares AS (
    SELECT feature, split, value,
        count(value) FILTER (split = 'train') OVER so_far / nullif(count(value) FILTER (split = 'train') OVER whole, 0)
        - count(value) FILTER (split = 'test') OVER so_far / nullif(count(value) FILTER (split = 'test') OVER whole, 0)
        AS gap
    FROM cells WHERE split <> 'valid'
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY value)
)
SELECT feature, count(value) FILTER (split = 'train') AS n_train, count(value) FILTER (split = 'test') AS n_test,
       avg((value IS NULL)::INT) FILTER (split = 'test') - avg((value IS NULL)::INT) FILTER (split = 'train')
           AS missing_shift,
       max(abs(gap)) AS distance
FROM shares GROUP BY feature
"""
