"""Loading, validating and writing files."""

from pyspark.sql import DataFrame, SparkSession

from widescore.columns import FEATURES, ID, LABEL, SPLIT, VECTOR
from widescore.operators.reshape import pack, stack
from widescore.plans import dataset_jobs
from widescore.runtime import scratch_path, repartition_if_single_file
from widescore.sources.csv_files import read_records, write_csv
from widescore.sources.csv_lines import bad_lines, infer_schemas, parse_lines
from widescore.sources.tables import available_splits, read_splits, read_table

# About 20 MB of text, small enough for a single task to read a whole file back.
ROWS_PER_CSV_FILE = 10_000


def load_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training, test and optional validation tables, with a split column and features packed in an array."""
    tables = read_splits(spark, data_dir, available_splits(spark, data_dir))
    return stack({split: pack(df, FEATURES) for split, df in tables.items()}).select(
        SPLIT, ID, LABEL, VECTOR
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid raw CSV lines into typed rows and quarantine the malformed lines."""
    return dataset_jobs.csv_scan_job(spark, data_dir, scratch_path(spark, "csv-scan"))


def csv_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each malformed raw CSV line with its rejection reason."""
    return bad_lines(
        parse_lines(
            repartition_if_single_file(read_table(spark, data_dir, "csv_lines"))
        )
    ).drop("line_text")


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each raw CSV file from all of its lines."""
    return infer_schemas(
        repartition_if_single_file(read_table(spark, data_dir, "csv_lines"))
    )


def csv_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table as CSV with six decimal places and read the records back as text."""
    path = scratch_path(spark, "csv-write")
    write_csv(
        repartition_if_single_file(read_table(spark, data_dir, "train_rows")),
        path,
        decimals=6,
        max_file_rows=ROWS_PER_CSV_FILE,
    )
    return read_records(spark, path).withColumnRenamed("first_field", ID)
