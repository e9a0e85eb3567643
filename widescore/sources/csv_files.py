"""Read and write RFC 4180 CSV files with a header. Text is preserved as is and quotes are escaped by doubling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode_outer,
    format_string,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructType

from widescore.functions.wide import nan_as_null, replace_columns, assemble_vector

DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The writer quotes fields that start with the comment character, so use a character that requires quoting anyway.
WRITE_OPTIONS = {"emptyValue": "", "lineSep": "\n", "comment": '"'}

# Numeric text has little repetition, so higher compression levels are much slower and save little space.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

HEADER_PATTERN = r"\A[^\n]*+\n"
RECORD_PATTERN = r'((?:"[^"]*+")*+[^\n]*+)\n'
QUOTED_FIELD_PATTERN = r'(?s)\A"(.*)"'


def write_csv(
    df: DataFrame,
    path: str,
    decimals: int | None = None,
    single_file: bool = False,
    max_file_rows: int = 0,
    partition_by: Sequence[str] = (),
    gzip: bool = False,
) -> None:
    """Write a directory of CSV files, each with a header, overwriting any existing output.

    Null and NaN become empty fields. Floating-point columns keep full precision unless ``decimals`` is set.
    ``single_file`` writes all rows in one task, so use it only for small outputs. ``gzip`` writes
    ``.csv.gz`` files, which halves the size of full-precision numbers.
    """
    float_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]
    if decimals is None or not float_cols:
        output_df = replace_columns(
            df, {name: nan_as_null(name) for name in float_cols}
        )
    else:
        output_df = _format_fixed_decimals(df, float_cols, decimals)
    if single_file:
        output_df = output_df.repartition(1)
    writer = output_df.write.options(
        **DIALECT,
        **WRITE_OPTIONS,
        maxRecordsPerFile=0 if single_file else max_file_rows,
    )
    writer = writer.options(**GZIP_OPTIONS) if gzip else writer
    writer.partitionBy(list(partition_by)).csv(path, mode="overwrite")


def has_line_breaks(spark: SparkSession, path: str | list[str]) -> bool:
    """Return whether any quoted field spans multiple lines, using one parallel scan without CSV parsing."""
    n_quotes = octet_length("value") - octet_length(replace("value", lit('"')))
    return not spark.read.text(path).filter(n_quotes % 2 == 1).isEmpty()


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files, failing on a malformed record. Without a schema the types are inferred in an extra pass.

    ``multiline`` allows line breaks inside quoted fields, but each file must then be read by a single task.
    """
    reader = spark.read.options(
        **DIALECT, multiLine=multiline, mode="FAILFAST", enforceSchema=False
    )
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(first_field, line_text)`` for each data record in files where only the first field is quoted.

    Record splitting is quote-aware because the first field may contain line breaks. Each file is loaded
    whole, so limit file size with ``max_file_rows`` when writing.
    """
    record = explode_outer(
        regexp_extract_all(
            regexp_replace("value", HEADER_PATTERN, ""), lit(RECORD_PATTERN)
        )
    )
    line = col("line_text")
    unquoted = replace(
        regexp_extract(line, QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
    )
    first_field = when(line.startswith('"'), unquoted).otherwise(
        substring_index(line, ",", 1)
    )
    records_df = (
        spark.read.text(path, wholetext=True).select(record.alias("line_text")).dropna()
    )
    return records_df.select(first_field.alias("first_field"), line)


def _format_fixed_decimals(
    df: DataFrame, cols: Sequence[str], decimals: int
) -> DataFrame:
    def format_number(number: Column) -> Column:
        # Casting to decimal gives the same string twice as fast, but drops negative zero and has a limited range.
        can_cast = F.abs(number).between(
            10.0 ** -min(decimals, 6), 10.0 ** (17 - decimals)
        )
        decimal_string = number.try_cast(f"decimal(18, {decimals})").cast("string")
        return when(can_cast, decimal_string).when(
            number.isNotNull(), format_string(f"%.{decimals}f", number)
        )

    formatted_df = df.withColumn(
        "_texts", transform(assemble_vector(cols), format_number)
    )
    return replace_columns(
        formatted_df, {name: f"_texts[{index}]" for index, name in enumerate(cols)}
    ).drop("_texts")
