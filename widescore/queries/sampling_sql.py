"""SQL definitions of the deterministic sampling queries."""

from widescore.queries.shared_sql import FEATURE_VECTOR

POSITIVE_ROWS_SQL = f"SELECT id_code, target, {FEATURE_VECTOR} AS features FROM train_rows WHERE target = 1"

HOLDOUT_SPLIT_SQL = """
SELECT id_code, target, row_number() OVER (ORDER BY id_code) - 1 AS row_pos,
       if(row_pos < 4 * count(*) OVER () // 5, 'train', 'valid') AS split
FROM train_rows
"""
