"""Reference SQL for the score file auditing, blending and export queries."""

from widescore.queries.shared_sql import histogram_ctes

CURRENT_SCORES_SQL = """
SELECT * FROM score_files WHERE id_code IS NOT NULL AND NOT isnan(target)
QUALIFY row_number() OVER (PARTITION BY model_name, id_code ORDER BY written_at DESC, target DESC, delivery_no) = 1
"""

_ALIGNED = f"""
aligned AS (
    SELECT id_code, max(target) FILTER (model_name = 'model_a') AS a, max(target) FILTER (model_name = 'model_b') AS b,
           max(target) FILTER (model_name = 'model_c') AS c, max(target) FILTER (model_name = 'model_d') AS d,
           max(target) FILTER (model_name = 'model_e') AS e
    FROM (SELECT id_code FROM score_template) LEFT JOIN ({CURRENT_SCORES_SQL}) USING (id_code) GROUP BY id_code
)"""

SCORE_FILE_AUDIT_SQL = """
WITH marked AS (
    SELECT *, count(*) OVER (PARTITION BY delivery_no, model_name, id_code) AS copies,
           id_code IN (SELECT id_code FROM score_template) AS known
    FROM score_files
)
SELECT delivery_no, model_name, count(*) AS n_rows, count(*) FILTER (id_code IS NULL) AS n_null_ids,
       count(*) FILTER (target IS NULL OR isnan(target)) AS n_missing_scores,
       count(*) FILTER (NOT isnan(target) AND (target < 0 OR target > 1)) AS n_out_of_range,
       count(DISTINCT id_code) FILTER (NOT known) AS n_unknown_ids,
       count(DISTINCT id_code) FILTER (copies > 1) AS n_repeated_ids,
       (SELECT count(*) FROM score_template) - count(DISTINCT id_code) FILTER (known) AS n_absent_ids
FROM marked GROUP BY delivery_no, model_name
"""

ALIGN_SCORES_SQL = f"""
WITH {_ALIGNED}
SELECT id_code, a AS score_a, b AS score_b, c AS score_c, d AS score_d, e AS score_e,
       list_count([a, b, c, d, e])::INT AS n_present
FROM aligned
"""

BLEND_SQL = f"""
WITH {_ALIGNED}
SELECT unnest([1, 2, 3, 4, 5]) AS recipe_no, id_code,
       unnest([0.15 * a + 0.05 * b + 0.70 * c, 0.07 * a + 0.01 * b + 0.92 * c, 0.08 * a + 0.92 * c,
               0.90 * d + 0.05 * c + 0.05 * e, 0.08 * a + 0.02 * b + 0.08 * d + 0.82 * c]) AS score
FROM aligned
"""

TWO_STAGE_BLEND_SQL = f"""
WITH {_ALIGNED}
SELECT id_code, CASE WHEN raw < 0.001 THEN 0 WHEN raw > 0.98 THEN 1 ELSE raw END AS first_blend,
       0.08 * first_blend + 0.02 * b + 0.08 * d + 0.82 * c AS target
FROM (SELECT *, 0.90 * d + 0.05 * c + 0.05 * e AS raw FROM aligned)
"""

SNAP_SCORES_SQL = f"""
SELECT model_name, id_code, target AS score,
       CASE WHEN target < 0.001 THEN 0 WHEN target > 0.98 THEN 1 ELSE target END AS snapped
FROM ({CURRENT_SCORES_SQL})
"""

CLIP_SCORES_SQL = f"""
SELECT model_name, id_code, target AS score, least(target, 1) AS clipped FROM ({CURRENT_SCORES_SQL})
"""

SCORE_HISTOGRAM_SQL = f"""
WITH capped AS (SELECT model_name, clipped AS value FROM ({CLIP_SCORES_SQL})), {histogram_ctes("capped", "model_name", 200)}
SELECT * EXCLUDE (density) FROM histogram
"""

EXPORT_SCORES_SQL = f"WITH {_ALIGNED} SELECT id_code, c AS target FROM aligned"
