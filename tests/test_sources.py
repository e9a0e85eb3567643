import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, raise_error
from pyspark.sql.types import StructType

from tests.samples import (
    NAN,
    SYNTHETIC_FEATURES,
    read_csv_output_lines,
    make_synthetic_rows,
    collect_sorted_tuples,
)
from widescore.operators.reshape import pack
from widescore.sources.csv_files import read_csv, write_csv
from widescore.sources.files import write_once
from widescore.sources.stored_table import UpsertTable, StoredTable
from widescore.sources.tables import available_splits, read_table, stream_table

TOTALS_SCHEMA = StructType().add("key", "string").add("n", "long")


def sum_by_key(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def fail_if_rebuilt():
    raise AssertionError("a finished step was built again")


@pytest.mark.parametrize("reader", [read_table, stream_table])
def test_missing_column_raises(spark, tmp_path, reader):
    pq.write_table(
        make_synthetic_rows(5, 0).drop_columns("noise"), tmp_path / "train_rows.parquet"
    )
    with pytest.raises(ValueError, match="lacks the columns noise"):
        reader(spark, str(tmp_path), "train_rows", SYNTHETIC_FEATURES)


def test_missing_table_raises_but_validation_split_is_optional(
    spark, tmp_path, planted_dir
):
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), "train_rows")
    assert available_splits(spark, str(tmp_path)) == ["train", "test"]
    assert available_splits(spark, planted_dir) == ["train", "valid", "test"]


def test_csv_and_parquet_reads_match(spark, tmp_path, planted_dir):
    parquet_df = read_table(spark, planted_dir, "valid_rows", SYNTHETIC_FEATURES)
    reordered_df = parquet_df.selectExpr(
        *reversed(SYNTHETIC_FEATURES), "'x' AS extra", "target", "id_code AS ID_code"
    )
    write_csv(reordered_df, f"{tmp_path}/valid_rows.csv")
    csv_df = read_table(spark, str(tmp_path), "valid_rows", SYNTHETIC_FEATURES)
    assert csv_df.schema == parquet_df.schema
    assert collect_sorted_tuples(
        pack(csv_df, SYNTHETIC_FEATURES)
    ) == collect_sorted_tuples(pack(parquet_df, SYNTHETIC_FEATURES))
    with pytest.raises(ValueError, match="lacks the columns absent"):
        read_table(spark, str(tmp_path), "valid_rows", ["absent"])


def test_write_csv_adds_headers_formats_decimals_and_overwrites(spark, tmp_path):
    path = str(tmp_path / "out")
    rows = [("a", -0.0), ("b", NAN), ("c", None), ("d", 12345678.5), ("e", 0.0001)]
    df = spark.createDataFrame(rows, "id string, x double")
    write_csv(df.repartition(3), path, decimals=6)
    assert (
        [lines[0] for lines in read_csv_output_lines(path)]
        == ["id,x"] * len(read_csv_output_lines(path))
        != ["id,x"]
    )
    write_csv(df, path, decimals=6, single_file=True)
    ((_, *lines),) = read_csv_output_lines(path)
    assert sorted(lines) == [
        "a,-0.000000",
        "b,",
        "c,",
        "d,12345678.500000",
        "e,0.000100",
    ]
    assert read_csv(spark, path).dtypes == df.dtypes


def test_write_once_rebuilds_partial_output_and_reuses_complete_output(spark, tmp_path):
    pq.write_table(make_synthetic_rows(5, 0), tmp_path / "left-over.parquet")
    assert collect_sorted_tuples(
        write_once(spark, str(tmp_path), lambda: spark.range(2))
    ) == [(0,), (1,)]
    assert collect_sorted_tuples(write_once(spark, str(tmp_path), fail_if_rebuilt)) == [
        (0,),
        (1,),
    ]


def test_stored_table_merge_is_idempotent_across_snapshots_and_restarts(
    spark, tmp_path
):
    def open_table():
        return StoredTable(spark, str(tmp_path), TOTALS_SCHEMA, sum_by_key, max_parts=3)

    assert collect_sorted_tuples(open_table().read()) == []
    for batch_id in range(5):
        batch_df = spark.createDataFrame(
            [("all", 1), ("all", 1), (f"only {batch_id}", 1)], TOTALS_SCHEMA
        )
        open_table().merge(batch_df, batch_id)
        open_table().merge(batch_df, batch_id)
        open_table().merge(batch_df, 0)
    assert collect_sorted_tuples(open_table().read()) == [
        ("all", 10),
        *((f"only {i}", 1) for i in range(5)),
    ]
    assert {
        int(path.split("/")[-3].removeprefix("batch_"))
        for path in open_table().read().inputFiles()
    } == {3, 4}


def test_small_batch_reads_and_rewrites_only_affected_bucket(spark, tmp_path):
    def get_buckets(df):
        return {path.split("/")[-2] for path in df.inputFiles()}

    table = StoredTable(
        spark,
        str(tmp_path),
        TOTALS_SCHEMA,
        sum_by_key,
        ["key"],
        n_buckets=8,
        max_parts=1,
    )
    table.merge(spark.range(200).selectExpr("string(id) AS key", "1L AS n"), 0)
    batch_df = spark.createDataFrame([("7", 5)], TOTALS_SCHEMA)
    table.merge(batch_df, 1)
    pruned_df = table.read(only=batch_df.select("key"))
    assert (
        collect_sorted_tuples(pruned_df) == [("7", 6)]
        and len(get_buckets(pruned_df)) == 1
        and len(get_buckets(table.read())) == 8
    )
    assert {path.name for path in tmp_path.glob("batch_*1/bucket=*")} == get_buckets(
        pruned_df
    )
    assert table.read().agg(count("*"), F.sum("n")).first()[:] == (200, 205)


def test_csv_round_trip_preserves_special_characters_in_ids(spark, tmp_path):
    # Synthetic IDs that exercise CSV quoting and parsing edge cases.
    ids = [
        "plain",
        "line\nbreak",
        "both\r\nkinds",
        'a "quote',
        "com,ma",
        " padded ",
        "#hash",
        "\ufeffmark",
    ]
    df = spark.createDataFrame(
        [(id_code, 1, 0.5) for id_code in ids], "id_code string, target int, x double"
    )
    write_csv(df, f"{tmp_path}/valid_rows.csv")
    assert collect_sorted_tuples(
        read_table(spark, str(tmp_path), "valid_rows", ["x"])
    ) == collect_sorted_tuples(df)


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), TOTALS_SCHEMA, ["key"])
    table.merge(spark.createDataFrame([("a", 9), ("b", 9)], TOTALS_SCHEMA), 0)
    updates_df = spark.createDataFrame([("a", 1)], TOTALS_SCHEMA)
    with pytest.raises(Exception, match="disk on fire"):
        table.merge(
            updates_df.withColumn("n", raise_error("disk on fire").cast("long")), 1
        )
    assert collect_sorted_tuples(table.read()) == [("a", 9), ("b", 9)]
    table.merge(updates_df, 1)
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 9)]
