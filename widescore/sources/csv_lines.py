"""Validation, parsing and schema inference for raw CSV lines: ``(file_name, line_no, split, line_text)``.

Line 1 of each file is the header. Lines are split on every comma with no quote handling, and spaces and carriage
returns around a field are trimmed. A valid line has a non-empty ID, a literal 0 or 1 target (unless its split is
'test'), and then exactly the declared features, each either missing or a finite decimal number.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    btrim,
    coalesce,
    col,
    count_if,
    get,
    lit,
    monotonically_increasing_id,
    nanvl,
    posexplode_outer,
    regexp_extract,
    size,
    split,
    transform,
    when,
)

from widescore.columns import FEATURE, FEATURES, ID, LABEL, SPLIT, VECTOR
from widescore.functions.wide import name_at
from widescore.operators.ordering import RANGE, with_positions
from widescore.runtime import checkpoint

LINE_KEY = ["file_name", "line_no"]

# Case-sensitive tokens that represent a missing value.
NULL_TOKENS = ("", "NA", "NaN", "null")

DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
FILE_NAME_PATTERN = r".*/((?:train|valid|test)[^/]*\.csv(?:/[^/]+)?)\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]{1,18}\z"

# Valid values are never infinite, so infinity is a safe sentinel for fields that fail numeric parsing.
INVALID_NUMBER_SENTINEL = float("inf")


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read raw lines from the ``train*.csv``, ``valid*.csv`` and ``test*.csv`` files or directories in ``input_dir``.

    Large files are read in parallel: lines are numbered within each block and offset by earlier blocks' line counts.
    """
    file_name = regexp_extract("_metadata.file_path", FILE_NAME_PATTERN, 1)
    lines_df = spark.read.text(
        f"{input_dir}/{{train,valid,test}}*.csv", lineSep="\n"
    ).select(
        file_name.alias("file_name"),
        col("_metadata.file_block_start").alias(RANGE),
        monotonically_increasing_id().alias("_order"),
        regexp_extract(file_name, "^(train|valid|test)", 1).alias(SPLIT),
        col("value").alias("line_text"),
    )
    numbered_df = with_positions(checkpoint(lines_df), ["_order"], by=["file_name"])
    return numbered_df.select(
        "file_name", (col("row_pos") + 1).alias("line_no"), SPLIT, "line_text"
    )


def parse_lines(lines_df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Parse and validate lines, skipping headers and blanks. Split the result with ``good_rows`` and ``bad_lines``."""
    is_labelled = col(SPLIT) != "test"
    n_leading = when(is_labelled, 2).otherwise(1)
    fields = split("line_text", ",")
    has_expected_field_count = size(fields) == n_leading + len(features)
    feature_values = transform(
        F.slice(fields, n_leading + 1, len(features)),
        lambda field: _parse_number(_trim(field)),
    )
    parsed_df = lines_df.filter(
        (col("line_no") != 1) & (_trim(col("line_text")) != "")
    ).withColumns(
        {
            "n_fields": size(fields),
            ID: _trim(fields[0]),
            LABEL: when(is_labelled, _trim(get(fields, 1))),
            VECTOR: when(has_expected_field_count, feature_values),
        }
    )
    first_invalid_pos = array_position(VECTOR, INVALID_NUMBER_SENTINEL).cast("int")
    reason = (
        when(col("n_fields") != n_leading + len(features), "field_count")
        .when(col(ID) == "", "empty_id")
        .when(~col(LABEL).isin("0", "1"), "bad_target")
        .when(first_invalid_pos > 0, "bad_number")
    )
    return parsed_df.withColumn("reason", reason).withColumns(
        {
            LABEL: col(LABEL).try_cast("int"),
            FEATURE: when(
                col("reason") == "bad_number", name_at(first_invalid_pos - 1, features)
            ),
            "line_text": when(col("reason").isNotNull(), col("line_text")),
        }
    )


def good_rows(parsed_df: DataFrame) -> DataFrame:
    """Return ``(file_name, line_no, split, id_code, target, features)`` for each valid line."""
    return parsed_df.filter(col("reason").isNull()).select(
        *LINE_KEY, SPLIT, ID, LABEL, VECTOR
    )


def bad_lines(parsed_df: DataFrame) -> DataFrame:
    """Return ``(file_name, line_no, n_fields, reason, feature, line_text)`` for each rejected line.

    ``reason`` is the first failed check among 'field_count', 'empty_id', 'bad_target' and 'bad_number'. For
    'bad_number', ``feature`` names the first invalid field.
    """
    return parsed_df.filter(col("reason").isNotNull()).select(
        *LINE_KEY, "n_fields", "reason", FEATURE, "line_text"
    )


def infer_schemas(lines_df: DataFrame) -> DataFrame:
    """Return ``(file_name, column_no, column_name, n_missing, n_values, inferred_type)`` for each header field.

    Lines whose field count differs from the header's are ignored. A column is 'bigint' if all values are integers
    and none are missing, 'double' if all non-missing values are numeric, and 'string' otherwise. Lines are grouped by
    field count rather than joined to their header, so one aggregation suffices and large files are split across tasks.
    """
    fields = split("line_text", ",")
    field = _trim(col("_field"))
    is_header = col("line_no") == 1
    is_missing = field.isin(*NULL_TOKENS)
    is_value = ~is_header & ~is_missing
    column_stats_df = (
        lines_df.select(
            *LINE_KEY, size(fields).alias("_n_fields"), fields.alias("_fields")
        )
        .select(
            *LINE_KEY,
            "_n_fields",
            posexplode_outer("_fields").alias("column_no", "_field"),
        )
        .groupBy("file_name", "_n_fields", "column_no")
        .agg(
            count_if(~is_header & is_missing).alias("n_missing"),
            count_if(is_value).alias("n_values"),
            count_if(is_value & field.rlike(INTEGER_PATTERN)).alias("_n_integers"),
            count_if(
                is_value & (_parse_number(field) == INVALID_NUMBER_SENTINEL)
            ).alias("_n_texts"),
        )
    )
    headers_df = lines_df.filter(is_header).select(
        "file_name",
        size(fields).alias("_n_fields"),
        posexplode_outer(fields).alias("column_no", "_field"),
    )
    n_values = col("n_values")
    inferred_type = (
        when(
            (n_values > 0) & (col("n_missing") == 0) & (col("_n_integers") == n_values),
            "bigint",
        )
        .when(col("_n_texts") == 0, "double")
        .otherwise("string")
    )
    return headers_df.join(
        column_stats_df, ["file_name", "_n_fields", "column_no"]
    ).select(
        "file_name",
        "column_no",
        field.alias("column_name"),
        "n_missing",
        "n_values",
        inferred_type.alias("inferred_type"),
    )


def _trim(text: Column) -> Column:
    return btrim(text, lit(" \r"))


def _parse_number(field: Column) -> Column:
    """Parse a finite decimal number. Return null if missing and ``INVALID_NUMBER_SENTINEL`` if invalid."""
    value = when(field.rlike(DECIMAL_PATTERN), field.cast("double"))
    # Modulo infinity leaves finite values unchanged and yields NaN for values that overflowed in either direction.
    value_or_sentinel = coalesce(
        nanvl(value % INVALID_NUMBER_SENTINEL, lit(INVALID_NUMBER_SENTINEL)),
        lit(INVALID_NUMBER_SENTINEL),
    )
    return when(~field.isin(*NULL_TOKENS), value_or_sentinel)
