"""SQL definitions of the posterior-curve queries."""

from widescore.queries.shared_sql import CELLS, grouped_auc_sql


def posterior_ctes(
    source: str = "train_cells", divisors: str = "[3]", supports: str = "[500]"
) -> str:
    """Build the ``curves``, ``looked_up`` and ``bayes_scores`` CTEs for each pair of smoothing parameters."""
    return f"""{CELLS},
    grid AS (
        SELECT *, m + s * (k - 250) / 50 AS x, unnest({divisors}) AS c
        FROM (SELECT *, unnest(range(501))::INT AS k FROM scales)
    ),
    bands AS (
        SELECT c, grid.feature, k, x, coalesce(sum(n) FILTER (target = 1), 0)::BIGINT AS n_pos,
               coalesce(sum(n) FILTER (target = 0), 0)::BIGINT AS n_neg
        FROM grid LEFT JOIN (SELECT feature, value, target, count(*) AS n FROM {source} GROUP BY ALL) counts
            ON grid.feature = counts.feature AND value > x - s / c AND value < x + s / c
        GROUP BY c, grid.feature, k, x
    ),
    curves AS (
        SELECT *, if(n_pos + n_neg < min_support, 0.1, n_pos / (n_pos + n_neg)) AS p,
               if(n_pos + n_neg < min_support, 0.1, n_pos / nullif(n_neg, 0)) AS odds
        FROM (SELECT *, unnest({supports}) AS min_support FROM bands)
    ),
    placed AS (
        SELECT split, id_code, target, place, feature, unnest({divisors}) AS c,
               if(value IS NOT NULL AND s > 0, least(greatest(floor(50 * (value - m) / s + 250.5), 0), 500), NULL)::INT
                   AS k
        FROM cells JOIN scales USING (feature)
    ),
    looked_up AS (
        SELECT c, min_support, split, id_code, target, place, feature, k, coalesce(p, 0.1) AS p
        FROM (SELECT *, unnest({supports}) AS min_support FROM placed)
        LEFT JOIN curves USING (c, min_support, feature, k)
    ),
    bayes_scores AS (
        SELECT c, min_support, split, id_code, target, 0.1 * list_product(list(10 * p ORDER BY place)) AS score
        FROM looked_up GROUP BY c, min_support, split, id_code, target
    )"""


POSTERIORS = posterior_ctes()

BAND_COUNTS_SQL = f"WITH {POSTERIORS} SELECT feature, k, x, n_pos, n_neg FROM curves"

POSTERIOR_CURVES_SQL = (
    f"WITH {POSTERIORS} SELECT feature, k, x, n_pos, n_neg, p, odds FROM curves"
)

SMOOTH_CURVE_SQL = f"""
WITH RECURSIVE {POSTERIORS},
passes AS (
    SELECT feature, 0 AS pass_no, list(p ORDER BY k) AS curve FROM curves GROUP BY feature
    UNION ALL
    SELECT feature, pass_no + 1,
           [0.1::DOUBLE] || list_transform(
               list_zip(curve[1:499], curve[2:500], curve[3:501]), lambda t: 0.25 * t[1] + 0.5 * t[2] + 0.25 * t[3]
           ) || [0.1::DOUBLE]
    FROM passes WHERE pass_no < 50
)
SELECT feature, k, p, p_smooth
FROM (SELECT feature, unnest(range(501))::INT AS k, unnest(curve) AS p_smooth FROM passes WHERE pass_no = 50)
JOIN curves USING (feature, k)
"""

GRID_LOOKUP_SQL = f"WITH {POSTERIORS} SELECT id_code, feature, k, p FROM looked_up WHERE split = 'test'"

POSTERIOR_CORRELATION_SQL = f"""
WITH {POSTERIORS}, train AS (SELECT id_code, place, p FROM looked_up WHERE split = 'train')
SELECT 'var_' || a.place AS feature_a, 'var_' || b.place AS feature_b,
       if(min(a.p) < max(a.p) AND min(b.p) < max(b.p), corr(a.p, b.p), NULL) AS corr
FROM train a JOIN train b USING (id_code) GROUP BY a.place, b.place
"""

POSTERIOR_VECTORS_SQL = f"""
WITH {POSTERIORS}
SELECT id_code, target, list(p ORDER BY place) AS posteriors FROM looked_up WHERE split = 'train' GROUP BY ALL
"""

BAYES_SCORE_SQL = f"WITH {POSTERIORS} SELECT split, id_code, target, score FROM bayes_scores WHERE split <> 'test'"

SPOT_CHECK_SQL = f"""
WITH {POSTERIORS}
SELECT row_number() OVER (ORDER BY id_code) - 1 AS row_pos, id_code, target, score
FROM bayes_scores WHERE split = 'train' QUALIFY row_pos % 100 = 0
"""

BAYES_AUC_SQL = f"""
WITH {POSTERIORS}, labelled AS (SELECT * FROM bayes_scores WHERE split <> 'test') {grouped_auc_sql("labelled", "split", "score")}
"""

SMOOTHING_SEARCH_SQL = f"""
WITH {posterior_ctes(divisors="[2, 3, 5]", supports="[100, 500, 1000]")},
held_out AS (SELECT * FROM bayes_scores WHERE split = 'valid')
SELECT c, min_support, auc FROM ({grouped_auc_sql("held_out", "c, min_support", "score")})
"""

BAYES_SCORE_FILE_SQL = f"""
WITH {POSTERIORS}
SELECT id_code, score AS target
FROM score_template LEFT JOIN (SELECT id_code, score FROM bayes_scores WHERE split = 'test') USING (id_code)
"""
