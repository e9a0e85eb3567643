"""Reference SQL for the file queries."""

from widescore.queries.shared_sql import PACKED_ROWS

_FIELDS = r"""
lines AS (
    SELECT *, list_transform(string_split(line_text, ','), lambda f: trim(f, ' ' || chr(13))) AS fields,
           len(fields)::INT AS n_fields, if(split = 'test', 1, 2) AS n_leading
    FROM csv_lines
),
fields AS (
    SELECT *, field IN ('', 'NA', 'NaN', 'null') AS is_missing,
           regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND coalesce(isfinite(try_cast(field AS DOUBLE)), false) AS is_number
    FROM (
        SELECT file_name, line_no, n_fields, n_leading, unnest(fields) AS field, unnest(range(n_fields)) AS column_no
        FROM lines
    )
)"""

VALIDATED_LINES = f"""{_FIELDS},
typed AS (
    SELECT file_name, line_no, list(if(is_number, try_cast(field AS DOUBLE), NULL) ORDER BY column_no) AS features,
           min(column_no - n_leading) FILTER (NOT is_missing AND NOT is_number) AS first_bad
    FROM fields WHERE column_no >= n_leading GROUP BY file_name, line_no
),
judged AS (
    SELECT *, fields[1] AS id_code, if(split = 'test', NULL, try_cast(fields[2] AS INT)) AS target,
           CASE WHEN n_fields <> n_leading + 200 THEN 'field_count'
                WHEN fields[1] = '' THEN 'empty_id'
                WHEN split <> 'test' AND fields[2] NOT IN ('0', '1') THEN 'bad_target'
                WHEN first_bad IS NOT NULL THEN 'bad_number' END AS reason
    FROM lines LEFT JOIN typed USING (file_name, line_no)
    WHERE line_no <> 1 AND fields <> ['']
)"""

LOAD_SPLITS_SQL = f"WITH {PACKED_ROWS} SELECT * FROM packed"

GOOD_LINES_SQL = f"""
WITH {VALIDATED_LINES} SELECT file_name, line_no, split, id_code, target, features FROM judged WHERE reason IS NULL
"""

BAD_LINES_SQL = f"""
WITH {VALIDATED_LINES}
SELECT file_name, line_no, n_fields, reason, if(reason = 'bad_number', 'var_' || first_bad, NULL) AS feature
FROM judged WHERE reason IS NOT NULL
"""

INFERRED_SCHEMA_SQL = f"""
WITH {_FIELDS}
SELECT header.file_name, header.column_no::INT AS column_no, header.field AS column_name,
       count(*) FILTER (body.is_missing) AS n_missing, count(*) FILTER (NOT body.is_missing) AS n_values,
       CASE WHEN bool_and(regexp_full_match(body.field, '[+-]?[0-9]{{1,18}}')) THEN 'bigint'
            WHEN coalesce(bool_and(body.is_missing OR body.is_number), true) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM (SELECT * FROM fields WHERE line_no = 1) header
LEFT JOIN (SELECT * FROM fields WHERE line_no <> 1) body USING (file_name, n_fields, column_no)
GROUP BY header.file_name, header.column_no, header.field
"""

CSV_RECORDS_SQL = rf"""
WITH {PACKED_ROWS}
SELECT id_code,
       if(regexp_matches(id_code, '[,"\r\n]'), '"' || replace(id_code, '"', '""') || '"', id_code) || ',' || target
           || ',' || array_to_string(list_transform(features, lambda x: coalesce(printf('%.6f', x), '')), ',')
           AS line_text
FROM packed WHERE split = 'train'
"""
