"""Reference SQL for the score log evaluation queries."""

from widescore.queries.shared_sql import CROSS_ENTROPY, grouped_auc_sql

_MODEL_KEYS = "run_id, repeat_no, fold_no"

_REPORTS = f"""
reports AS (
    SELECT log.*, target FROM fold_scores log JOIN train_rows USING (id_code)
    WHERE NOT isnan(logit) AND split IN ('train', 'valid')
    QUALIFY row_number() OVER (PARTITION BY {_MODEL_KEYS}, step, split, id_code ORDER BY logged_at DESC, logit DESC) = 1
),
held_out AS (SELECT * FROM reports WHERE split = 'valid')"""

ROC_AUC_SQL = f"WITH {_REPORTS} {grouped_auc_sql('held_out', 'run_id, step', 'logit')}"

LOG_LOSS_SQL = f"""
WITH {_REPORTS} SELECT run_id, step, split, count(*) AS n, avg({CROSS_ENTROPY}) AS loss FROM reports GROUP BY ALL
"""

LEARNING_CURVE_SQL = f"""
WITH {_REPORTS}
SELECT {_MODEL_KEYS}, step,
       max(loss) FILTER (split = 'train') AS train_loss, max(loss) FILTER (split = 'valid') AS valid_loss,
       max(auc) FILTER (split = 'train') AS train_auc, max(auc) FILTER (split = 'valid') AS valid_auc
FROM (SELECT {_MODEL_KEYS}, step, split, avg({CROSS_ENTROPY}) AS loss FROM reports GROUP BY ALL)
JOIN ({grouped_auc_sql("reports", f"{_MODEL_KEYS}, step, split", "logit")}) USING ({_MODEL_KEYS}, step, split)
GROUP BY {_MODEL_KEYS}, step
"""

EARLY_STOPPING_SQL = f"""
WITH RECURSIVE {_REPORTS},
steps AS (
    SELECT *, row_number() OVER (PARTITION BY {_MODEL_KEYS} ORDER BY step) AS turn
    FROM ({grouped_auc_sql("held_out", f"{_MODEL_KEYS}, step", "logit")}) WHERE auc IS NOT NULL
),
walk AS (
    SELECT {_MODEL_KEYS}, turn + 1 AS turn, step AS best_step, auc AS best_auc, NULL::INT AS stop_step
    FROM steps WHERE turn = 1
    UNION ALL
    SELECT {_MODEL_KEYS}, turn + 1, if(auc > best_auc, step, best_step), greatest(auc, best_auc),
           if(auc <= best_auc AND step - best_step >= 3000, step, NULL)
    FROM walk JOIN steps USING ({_MODEL_KEYS}, turn) WHERE stop_step IS NULL
)
SELECT * EXCLUDE (turn) FROM walk QUALIFY turn = max(turn) OVER (PARTITION BY {_MODEL_KEYS})
"""

CV_SUMMARY_SQL = f"""
WITH {_REPORTS},
last_reports AS (SELECT * FROM reports QUALIFY step = max(step) OVER (PARTITION BY {_MODEL_KEYS})),
last_held_out AS (SELECT * FROM last_reports WHERE split = 'valid'),
losses AS (SELECT {_MODEL_KEYS}, split, avg({CROSS_ENTROPY}) AS loss FROM last_reports GROUP BY ALL)
SELECT run_id, count(DISTINCT (repeat_no, fold_no))::INT AS n_models,
       avg(loss) FILTER (split = 'train') AS train_loss, avg(loss) FILTER (split = 'valid') AS valid_loss, auc
FROM losses LEFT JOIN ({grouped_auc_sql("last_held_out", "run_id", "logit")}) USING (run_id)
GROUP BY run_id, auc
"""

TEST_PROBABILITIES_SQL = f"""
SELECT {_MODEL_KEYS}, id_code, logit, 1 / (1 + exp(-logit)) AS score
FROM fold_scores WHERE split = 'test' AND id_code IS NOT NULL AND NOT isnan(logit)
QUALIFY row_number() OVER (PARTITION BY {_MODEL_KEYS}, id_code ORDER BY step DESC, logged_at DESC, logit DESC) = 1
"""

FOLD_AVERAGE_SQL = f"""
SELECT run_id, id_code, count(*)::INT AS n_models, avg(score) AS score FROM ({TEST_PROBABILITIES_SQL}) GROUP BY ALL
"""
