"""Helpers for comparing Spark results with DuckDB SQL results over the same Parquet tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from widescore.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with each known table in ``data_dir`` registered as a view."""
    with duckdb.connect(config={"memory_limit": "4GB"}) as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')"
                )
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table, atol: float = 1e-12) -> None:
    """Assert that schemas and rows match, ignoring row order. Floats are compared with ``rtol=1e-9`` and ``atol``."""
    assert [_get_field_signature(field) for field in actual.schema] == [
        _get_field_signature(field) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left, right = actual[name].combine_chunks(), expected[name].combine_chunks()
        if pa.types.is_list(left.type):
            assert left.value_lengths().equals(right.value_lengths()), name
            left, right = left.flatten(), right.flatten()
        assert left.is_null().equals(right.is_null()), f"nulls differ in {name}"
        values = [array.to_numpy(zero_copy_only=False) for array in (left, right)]
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(*values, rtol=1e-9, atol=atol, err_msg=name)
        else:
            np.testing.assert_array_equal(*values, err_msg=name)


def _get_field_signature(field: pa.Field) -> tuple[str, str]:
    if pa.types.is_list(field.type):
        return field.name, f"list of {field.type.value_type}"
    return field.name, (
        "timestamp" if pa.types.is_timestamp(field.type) else str(field.type)
    )
