"""Expressions over hundreds of feature columns.

They are built as SQL strings and parsed in one call, which is much cheaper than one JVM round trip per operator and
column.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, get


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def nan_as_null(name: str) -> str:
    """Return SQL that casts a column to double and replaces NaN with null."""
    return f"nanvl(double({quote_identifier(name)}), double(NULL))"


def double_literal(value: float | None) -> str:
    """Return a full-precision SQL double literal, or a typed null for ``None``."""
    return "double(NULL)" if value is None else f"double('{value!r}')"


def string_literal(text: str) -> str:
    """Return an escaped SQL string literal. Braces are escaped to prevent variable substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def assemble_vector(columns: Sequence[str]) -> Column:
    """Assemble the columns into one array in the given order, with null for missing values."""
    return expr(f"array({', '.join(map(nan_as_null, columns))})")


def name_at(index: Column, names: Sequence[str]) -> Column:
    """Look up the name at a 0-based index."""
    return get(expr(f"array({', '.join(map(string_literal, names))})"), index)


def replace_columns(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Replace columns with SQL expressions in a single projection, preserving column order."""
    missing_columns = exprs.keys() - set(df.columns)
    if missing_columns:
        raise ValueError(f"The table lacks the columns {sorted(missing_columns)}")
    return df.selectExpr(
        *(
            f"{exprs.get(name, quote_identifier(name))} AS {quote_identifier(name)}"
            for name in df.columns
        )
    )
