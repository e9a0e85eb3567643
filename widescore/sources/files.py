"""Parquet writers and path utilities for any Hadoop-compatible file system."""

import hashlib
import re
from collections.abc import Callable, Iterable
from contextlib import closing
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"
PARQUET_MAGIC = b"PAR1"

# Dictionary encoding doubles the write time for hundreds of numeric columns, so it is disabled for wider tables.
MAX_DICTIONARY_COLUMNS = 100

# For outputs much larger than their input. Columns that exceed the dictionary page size fall back to plain encoding.
COMPACT_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": True,
    "parquet.dictionary.page.size": 128 * 1024,
}


class PathStatus(NamedTuple):
    is_file: bool
    size: int


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_path_status(spark: SparkSession, path: str) -> PathStatus:
    """Return whether an existing path is a file, and its size in bytes."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    return PathStatus(status.isFile(), status.getLen())


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list data files as ``(path, modified, size)``. Spark lists large directories in parallel."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.selectExpr(
        "_metadata.file_path AS path", "modificationTime AS modified", "length AS size"
    )


def fingerprint_paths(spark: SparkSession, paths: Iterable[str]) -> str:
    """Return a short hash that changes whenever a file under any of the paths is added, removed or rewritten."""
    summaries = [
        list_data_files(spark, path)
        .selectExpr("count(*)", "bit_xor(xxhash64(*))")
        .first()[:]
        for path in paths
    ]
    return hashlib.sha256(repr(summaries).encode()).hexdigest()[:16]


def single_file_size(df: DataFrame) -> int:
    """Return the size in bytes of a DataFrame's only input file, or 0 if it has none or several."""
    paths = df._jdf.inputFiles()
    if len(paths) != 1:
        return 0
    return get_path_status(df.sparkSession, unquote(paths[0])).size


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether an output directory has a ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def list_committed_outputs(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of the immediate subdirectories that have a ``_SUCCESS`` marker."""
    file_system, pattern = resolve_hadoop_path(spark, f"{directory}/*/{SUCCESS_MARKER}")
    return [
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(pattern) or []
    ]


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the base names of the paths that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path that matches a glob pattern, or None if there is no match."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def uri_to_escaped_glob(uri: str) -> str:
    """Convert a URI from ``list_data_files`` to a glob pattern that matches only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether the first data file at or under a path starts with the Parquet magic bytes."""
    first_file = list_data_files(spark, path).first()
    if first_file is None:
        return False
    file_system, hadoop_path = resolve_hadoop_path(spark, unquote(first_file.path))
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(len(PARQUET_MAGIC))) == PARQUET_MAGIC


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    (file_system, temp_path), (_, target_path) = resolve_hadoop_path(
        spark, f"{path}.draft"
    ), resolve_hadoop_path(spark, path)
    with closing(file_system.create(temp_path)) as stream:
        stream.write(text.encode())
    if not file_system.rename(temp_path, target_path):
        raise OSError(f"Could not create {path}")


def write_table(
    df: DataFrame, path: str, partition_by: str | None = None, compact: bool = False
) -> DataFrame:
    """Write a Parquet table in overwrite mode and read it back. ``compact`` trades write speed for smaller files."""
    writer = df.write.option(
        "parquet.enable.dictionary", len(df.columns) <= MAX_DICTIONARY_COLUMNS
    )
    writer = writer.options(**COMPACT_OPTIONS) if compact else writer
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_once(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    compact: bool = False,
) -> DataFrame:
    """Return the table at ``path``, building and writing it only if it has not been committed yet.

    This makes jobs restartable: committed output is reused and partial output is overwritten.
    """
    if is_committed(spark, path):
        return spark.read.parquet(path)
    return write_table(build(), path, compact=compact)
