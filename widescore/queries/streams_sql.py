"""SQL definitions of the streaming jobs' expected results after all available input has been processed."""

from widescore.queries.blending_sql import CURRENT_SCORES_SQL
from widescore.queries.files_sql import VALIDATED_LINES
from widescore.queries.posteriors_sql import POSTERIORS, posterior_ctes
from widescore.queries.shared_sql import CELLS, CROSS_ENTROPY

_TRAIN_AND_NEW_VALID_CELLS = """(
    SELECT * FROM cells WHERE split = 'train' OR split = 'valid' AND id_code NOT IN (SELECT id_code FROM train_rows)
)"""

INGESTED_CUSTOMERS_SQL = f"""
WITH {VALIDATED_LINES}
SELECT split, id_code, file_name, line_no, target, (len(features) - list_count(features))::INT AS n_missing
FROM judged WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY split, id_code ORDER BY file_name DESC, line_no DESC) = 1
"""

STREAMED_SCORES_SQL = (
    f"WITH {POSTERIORS} SELECT id_code, score FROM bayes_scores WHERE split = 'test'"
)

RUNNING_PROFILE_SQL = f"""
WITH {CELLS}
SELECT feature, target, count(value) AS n, count(*) FILTER (value IS NULL) AS num_missing,
       count(*) FILTER (value = 0) AS num_zero, min(value) AS min_value, max(value) AS max_value,
       favg(value) AS mean, stddev_pop(value) AS std_pop
FROM train_cells GROUP BY feature, target
"""

REFRESHED_CURVES_SQL = f"WITH {posterior_ctes(_TRAIN_AND_NEW_VALID_CELLS)} SELECT feature, k, n_pos, n_neg, p FROM curves"

RUNNING_BLEND_SQL = f"""
WITH scores AS ({CURRENT_SCORES_SQL})
SELECT id_code, 0.90 * d.target + 0.05 * c.target + 0.05 * e.target AS score,
       greatest(c.written_at, d.written_at, e.written_at) AS as_of
FROM scores c JOIN scores d USING (id_code) JOIN scores e USING (id_code)
WHERE c.model_name = 'model_c' AND d.model_name = 'model_d' AND e.model_name = 'model_e'
"""

DAILY_LOSS_SQL = f"""
SELECT run_id, make_timestamp(epoch_us(logged_at))::DATE AS log_day, split, count(*) AS n, avg({CROSS_ENTROPY}) AS loss
FROM (SELECT DISTINCT * FROM fold_scores) JOIN train_rows USING (id_code)
WHERE split IN ('train', 'valid') AND NOT isnan(logit) GROUP BY ALL
"""
