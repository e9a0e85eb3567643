"""Reference SQL for the feature queries."""

from widescore.columns import FEATURES
from widescore.queries.shared_sql import CELLS, PACKED_ROWS, histogram_ctes

SELECT_ROLES_SQL = f"SELECT id_code, target, {', '.join(FEATURES)} FROM train_rows"

ASSEMBLE_FEATURES_SQL = f"""
WITH {PACKED_ROWS}
SELECT id_code, target AS label, list_transform(features, lambda x: coalesce(x, 0)::FLOAT) AS features
FROM packed WHERE split = 'train'
"""

FILL_MISSING_SQL = f"""
WITH {PACKED_ROWS}
SELECT id_code, (len(features) - list_count(features))::INT AS n_filled,
       list_transform(features, lambda x: coalesce(x, 0)) AS features
FROM packed WHERE split = 'test'
"""

STANDARDIZE_SQL = f"""
WITH {CELLS}
SELECT split, id_code, target, list((value - m) / if(s = 0, 1, s) ORDER BY place) AS features
FROM cells JOIN scales USING (feature) WHERE split <> 'valid' GROUP BY split, id_code, target
"""

XLOG_SQL = f"""
WITH {PACKED_ROWS}
SELECT split, id_code, target, list_transform(features, lambda x: x * ln(abs(2 * nullif(x, 0)))) AS features
FROM packed WHERE split <> 'valid'
"""

ATTACH_LOOKUP_SQL = f"""
WITH {CELLS}
SELECT id_code, feature, n_train
FROM cells LEFT JOIN (SELECT feature, value, count(*) AS n_train FROM train_values GROUP BY ALL) USING (feature, value)
WHERE split = 'test'
"""

DENSITY_ENCODE_SQL = f"""
WITH {CELLS}, {histogram_ctes("cells", "split, feature", 1000)}
SELECT split, id_code, feature, density
FROM binned LEFT JOIN histogram USING (split, feature, bin_no) WHERE split <> 'valid'
"""
