"""The corpus tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>, label int",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and cast it to its declared schema. Fail if a column is missing."""
    columns = [
        col(field.name).cast(field.dataType)
        for field in StructType.fromDDL(SCHEMAS[name])
    ]
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns)
