"""Reference SQL for the queries that score with saved models."""

from widescore.queries.posteriors_sql import BAYES_SCORE_FILE_SQL, POSTERIORS
from widescore.queries.shared_sql import CELLS, CROSS_ENTROPY, grouped_auc_sql


def _leaves_cte(split: str) -> str:
    """Build the ``leaves`` CTE, which holds each saved tree's leaf value for each row in a split.

    Each internal node takes one bit of a BIGINT bitmask, so trees are limited to 64 leaves.
    """
    return f"""
    nodes AS (
        SELECT tree_no, unnest(range(len(threshold))) AS node, unnest(split_feature) AS place,
               unnest(threshold) AS threshold, unnest(missing_left) AS missing_left,
               unnest(left_child) AS left_child, unnest(right_child) AS right_child
        FROM booster_trees
    ),
    paths_to AS (
        SELECT tree_no, 0 AS node, 0::BIGINT AS passed, 0::BIGINT AS left_turns FROM booster_trees
        UNION ALL
        SELECT tree_no, unnest([left_child, right_child]), passed + bit, unnest([left_turns + bit, left_turns])
        FROM paths_to JOIN (SELECT *, 1::BIGINT << node AS bit FROM nodes) USING (tree_no, node)
    ),
    decisions AS (
        SELECT id_code, target, tree_no,
               bit_or(coalesce(value <= threshold, missing_left)::BIGINT << node) AS goes_left
        FROM cells JOIN nodes USING (place) WHERE split = '{split}' GROUP BY id_code, target, tree_no
    ),
    leaves AS (
        SELECT id_code, target, tree_no, leaf
        FROM decisions JOIN (
            SELECT tree_no, passed, left_turns, leaf_value[-node] AS leaf
            FROM paths_to JOIN booster_trees USING (tree_no) WHERE node < 0
        ) USING (tree_no)
        WHERE goes_left & passed = left_turns
    )"""


def _dense_layer_sql(layer_no: int, input_table: str) -> str:
    """Build a subquery for a saved dense layer's pre-ReLU output, ``(id_code, unit_no, output)``."""
    return f"""(
        SELECT id_code, unit_no, bias + list_dot_product(weights, inputs) AS output
        FROM (SELECT *, {layer_no} AS layer_no FROM {input_table}) JOIN net_weights USING (layer_no)
    )"""


_IS_BEST = "auc IS NOT NULL AND row_number() OVER (ORDER BY auc DESC NULLS LAST, {}) = 1 AS is_best"
_RELU_VECTOR = "SELECT id_code, list(greatest(output, 0) ORDER BY unit_no) AS inputs FROM {} GROUP BY id_code"

BOOSTER_SCORE_SQL = f"""
WITH RECURSIVE {CELLS}, {_leaves_cte("test")}
SELECT id_code, sum(leaf) AS logit, 1 / (1 + exp(-logit)) AS score, (logit > 0)::INT AS prediction
FROM leaves GROUP BY id_code
"""

STAGED_METRICS_SQL = f"""
WITH RECURSIVE {CELLS}, {_leaves_cte("valid")},
paths AS (SELECT target, list(leaf ORDER BY tree_no) AS path FROM leaves GROUP BY id_code, target),
staged AS (
    SELECT target, round_no::INT AS round_no, list_sum(path[1:round_no]) AS logit
    FROM (SELECT *, unnest(range(1, len(path) + 1)) AS round_no FROM paths)
)
SELECT round_no, loss, auc, {_IS_BEST.format("round_no")}
FROM (SELECT round_no, avg({CROSS_ENTROPY}) AS loss FROM staged GROUP BY round_no)
JOIN ({grouped_auc_sql("staged", "round_no", "logit")}) USING (round_no)
"""

NETWORK_SCORE_SQL = f"""
WITH {CELLS},
z_scores AS (
    SELECT id_code, place, coalesce((value - m) / if(s = 0, 1, s), 0) AS z, 1 AS layer_no
    FROM cells JOIN scales USING (feature) WHERE split = 'test'
),
embedded AS (
    SELECT id_code, list(greatest(bias + weights[1] * z, 0) ORDER BY place, unit_no) AS inputs
    FROM z_scores JOIN net_weights USING (layer_no) GROUP BY id_code
),
after_two AS ({_RELU_VECTOR.format(_dense_layer_sql(2, "embedded"))}),
after_three AS ({_RELU_VECTOR.format(_dense_layer_sql(3, "after_two"))})
SELECT id_code, output AS logit, 1 / (1 + exp(-output)) AS score FROM {_dense_layer_sql(4, "after_three")}
"""

BLEND_WEIGHT_SEARCH_SQL = f"""
WITH RECURSIVE {POSTERIORS}, {_leaves_cte("valid")},
both_scores AS (
    SELECT target, score AS a, b, unnest(range(0, 101, 2))::INT AS weight_pct
    FROM bayes_scores JOIN (SELECT id_code, 1 / (1 + exp(-list_sum(list(leaf ORDER BY tree_no)))) AS b
                            FROM leaves GROUP BY id_code) USING (id_code)
    WHERE split = 'valid'
),
blends AS (SELECT *, weight_pct / 100 * a + (1 - weight_pct / 100) * b AS score FROM both_scores)
SELECT weight_pct, auc, {_IS_BEST.format("weight_pct")} FROM ({grouped_auc_sql("blends", "weight_pct", "score")})
"""

STORED_MODEL_SCORES_SQL = f"""
SELECT 'bayes' AS model_name, id_code, target FROM ({BAYES_SCORE_FILE_SQL})
UNION ALL SELECT 'booster', id_code, score FROM score_template LEFT JOIN ({BOOSTER_SCORE_SQL}) USING (id_code)
UNION ALL SELECT 'network', id_code, score FROM score_template LEFT JOIN ({NETWORK_SCORE_SQL}) USING (id_code)
"""
