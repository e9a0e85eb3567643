"""Readers and declared schemas for the input tables.

An input directory stores each table as ``<name>.parquet`` or ``<name>.csv``, either a single file or a directory. The
customer tables may also be named ``train.csv``, ``valid.csv`` and ``test.csv``, and the score template
``sample_submission.csv``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructField, StructType

from widescore.columns import FEATURES, ID, LABEL
from widescore.functions.wide import quote_identifier
from widescore.runtime import scratch_path
from widescore.sources import files
from widescore.sources.csv_files import has_line_breaks, read_csv

SPLIT_TABLES = {"train": "train_rows", "valid": "valid_rows", "test": "test_rows"}
TABLE_ALIASES = {table: split for split, table in SPLIT_TABLES.items()} | {
    "score_template": "sample_submission"
}

# The three customer tables also have one double column per feature, after the columns listed here.
SCHEMAS = {
    "train_rows": f"{ID} string, {LABEL} int",
    "valid_rows": f"{ID} string, {LABEL} int",
    "test_rows": f"{ID} string",
    "csv_lines": "file_name string, line_no bigint, split string, line_text string",
    "score_template": f"{ID} string, {LABEL} double",
    "score_files": f"model_name string, {ID} string, {LABEL} double, written_at timestamp, delivery_no int",
    "fold_scores": (
        f"run_id bigint, repeat_no int, fold_no int, step int, split string, {ID} string, logit double, "
        "logged_at timestamp"
    ),
    "booster_trees": (
        "tree_no bigint, split_feature array<int>, threshold array<double>, missing_left array<boolean>, "
        "left_child array<int>, right_child array<int>, leaf_value array<double>"
    ),
    "net_weights": "layer_no bigint, unit_no bigint, bias double, weights array<double>",
    "model_curves": "feature int, k int, mean double, std_pop double, p double, prior double, z_max double, points int",
    "model_features": "feature int, name string, mean double, deviation double",
}


def declared_schema(name: str, features: Sequence[str] = FEATURES) -> StructType:
    """Return the expected schema of a table."""
    feature_columns = features if name in SPLIT_TABLES.values() else ()
    return StructType(
        [
            *StructType.fromDDL(SCHEMAS[name]),
            *(StructField(column, DoubleType()) for column in feature_columns),
        ]
    )


def find_table(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the path of a table in ``folder``, or None if it is missing. Parquet takes precedence over CSV."""
    candidates = (
        f"{folder}/{name}.parquet",
        f"{folder}/{name}.csv",
        f"{folder}/{TABLE_ALIASES.get(name, name)}.csv",
    )
    return next((path for path in candidates if files.exists(spark, path)), None)


def read_table(
    spark: SparkSession, folder: str, name: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Read a table from ``folder`` with its declared schema, raising an error if a column is missing."""
    path = find_table(spark, folder, name)
    if path is None:
        raise FileNotFoundError(f"{folder} holds neither {name}.parquet nor {name}.csv")
    return read_path(spark, path, name, features)


def read_template(
    spark: SparkSession, folder: str, path: str | None = None
) -> DataFrame:
    """Read the score template from ``path`` if given, otherwise from ``folder``."""
    return (
        read_path(spark, path, "score_template")
        if path
        else read_table(spark, folder, "score_template")
    )


def read_path(
    spark: SparkSession, path: str, name: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Read any Parquet or CSV path with the schema of table ``name``, raising an error if a column is missing.

    CSV is parsed once and staged as Parquet in the shared scratch directory, because most jobs make several passes
    over a few columns each.
    """
    schema = declared_schema(name, features)
    if not path.endswith(".parquet") and not files.is_parquet(spark, path):
        return files.write_table(
            _read_csv_by_name(spark, path, schema), scratch_path(spark, name)
        )
    _require_columns(path, spark.read.parquet(path).columns, schema)
    df = spark.read.schema(schema).parquet(path)
    return (
        df
        if df.columns == schema.names
        else df.selectExpr(*map(quote_identifier, schema.names))
    )


def read_splits(
    spark: SparkSession,
    folder: str,
    splits: Sequence[str],
    features: Sequence[str] = FEATURES,
) -> dict[str, DataFrame]:
    """Read the customer tables of the given splits ('train', 'valid', 'test'), keyed by split."""
    return {
        split: read_table(spark, folder, SPLIT_TABLES[split], features)
        for split in splits
    }


def available_splits(spark: SparkSession, folder: str) -> list[str]:
    """Return the required 'train' and 'test' splits, plus 'valid' if that optional table exists."""
    return [
        split
        for split, name in SPLIT_TABLES.items()
        if split != "valid" or find_table(spark, folder, name)
    ]


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    features: Sequence[str] = FEATURES,
    max_files: int | None = None,
) -> DataFrame:
    """Read a Parquet table as a file stream with its declared schema."""
    path = f"{folder}/{name}.parquet"
    schema = declared_schema(name, features)
    if not spark.read.schema(schema).parquet(path).isEmpty():
        _require_columns(path, spark.read.parquet(path).columns, schema)
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # The file source requires a directory or a glob, so pass a single file as a glob that matches only that file.
    return reader.parquet(
        f"{folder}/{{{name}.parquet}}"
        if files.get_path_status(spark, path).is_file
        else path
    )


def _require_columns(path: str, columns: Sequence[str], schema: StructType) -> None:
    present = {name.lower() for name in columns}
    missing = [name for name in schema.names if name.lower() not in present]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")


def _read_csv_by_name(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    header_schema = spark.read.csv(path, header=True).schema
    _require_columns(path, header_schema.names, schema)
    declared_fields = {field.name.lower(): field for field in schema}
    read_schema = StructType(
        [declared_fields.get(field.name.lower(), field) for field in header_schema]
    )
    return read_csv(spark, path, read_schema, has_line_breaks(spark, path)).selectExpr(
        *map(quote_identifier, schema.names)
    )
