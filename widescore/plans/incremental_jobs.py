"""Idempotent batch jobs that update stored tables incrementally. Reruns ingest new data without duplicating rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, xxhash64
from pyspark.sql.types import StructType

from widescore.columns import FEATURE, FEATURES, ID, VALUE
from widescore.operators.profile import add_counts, value_counts
from widescore.operators.reshape import name_features, to_cells
from widescore.operators.scores import current_scores
from widescore.sources import files
from widescore.sources.score_files import read_deliveries, source_of
from widescore.sources.stored_table import UpsertTable, StoredTable
from widescore.sources.tables import SCHEMAS, read_splits, read_table

COUNTS_SCHEMA = (
    f"{FEATURE} string, {VALUE} double, n_before bigint, n_added bigint, n bigint"
)


def score_import_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    model_name: str | None = None,
    written_at: datetime | None = None,
    delivery_no: int | None = None,
) -> DataFrame:
    """Append the ``id_code,target`` files at or below ``input_dir`` to the ``score_files`` table used for blending.

    The model and delivery are parsed from ``model_name=...`` and ``delivery_no=...`` directories, and the UTC write
    time from a timestamp in the path; the parameters provide fallback values. All records are kept. The table is
    partitioned by source file, so it tracks which files were ingested and a rerun reads only new or modified files.
    """
    path = f"{output_dir}/score_files.parquet"

    def read_imported() -> DataFrame:
        reader = spark.read.schema(f"{SCHEMAS['score_files']}, source string")
        return reader.parquet(path) if files.exists(spark, path) else reader.parquet()

    input_files = files.list_data_files(spark, input_dir).withColumn(
        "source", source_of("path", "modified", "size")
    )
    new_files = input_files.join(
        read_imported().select("source").distinct(), "source", "left_anti"
    )
    deliveries = read_deliveries(
        spark,
        [file.path for file in new_files.collect()],
        model_name,
        written_at,
        delivery_no,
    )
    deliveries.write.parquet(path, mode="append", partitionBy="source")
    return read_imported().drop("source")


def score_upsert_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Upsert the delivered score files into the ``current_scores`` table in arrival order.

    Late-arriving files add missing scores but never overwrite newer ones. Each delivery is committed separately with
    a checksum of its rows, so a restart resumes after the last committed delivery, and a delivery with an added file
    is merged again. Returns ``(model_name, id_code, target, written_at, delivery_no)``.
    """
    deliveries = read_table(spark, input_dir, "score_files")
    table = StoredTable(
        spark,
        f"{output_dir}/current_scores",
        deliveries.schema,
        current_scores,
        ["model_name"],
    )
    checksum_expr = concat_ws(
        ":", count("*"), F.sum(xxhash64(*deliveries.columns).cast("decimal(20)"))
    )
    for delivery_no, checksum in (
        deliveries.groupBy("delivery_no")
        .agg(checksum_expr)
        .orderBy("delivery_no")
        .toLocalIterator()
    ):
        if table.notes.get(str(delivery_no)) != checksum:
            table.merge(
                deliveries.filter(col("delivery_no") == delivery_no),
                table.next_batch,
                {str(delivery_no): checksum},
            )
    return table.read()


def merge_counts(
    df: DataFrame, output_dir: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Merge the value counts of rows with unprocessed ids into the ``value_counts`` table and return it.

    The table holds each value's total ``n``, plus ``n_before`` and ``n_added`` for the last batch with new rows. Only
    ids are reread from earlier batches. A batch's ids are written first, but are treated as processed only once its
    counts are committed.
    """
    spark = df.sparkSession
    table = UpsertTable(
        spark,
        f"{output_dir}/value_counts",
        StructType.fromDDL(COUNTS_SCHEMA),
        [FEATURE, VALUE],
    )
    *previous_paths, current_path = (
        f"{output_dir}/counted_ids/batch_{batch_no}"
        for batch_no in range(table.next_batch + 1)
    )
    new_rows = (
        df.join(spark.read.parquet(*previous_paths), ID, "left_anti")
        if previous_paths
        else df
    )
    if not files.write_table(new_rows.select(ID), current_path).isEmpty():
        new_counts = name_features(
            value_counts(to_cells(new_rows, features, striped=not previous_paths)),
            features,
        )
        table.replace(add_counts(table.read(), new_counts), table.next_batch)
    return table.read()


def value_counts_merge_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Merge the training table and then the validation table into the stored counts, counting each customer once.

    Returns ``(feature, value, n_before, n_added, n)``.
    """
    train, valid = read_splits(spark, input_dir, ["train", "valid"], features).values()
    merge_counts(train, output_dir, features)
    return merge_counts(valid, output_dir, features)
