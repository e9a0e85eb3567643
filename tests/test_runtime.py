from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.samples import make_synthetic_rows, collect_sorted_tuples
from widescore.runtime import (
    WorkingTable,
    broadcast_if_small,
    bulk_step,
    collect_model,
    max_concurrent_jobs,
    run_concurrently,
    get_shared_dir,
    repartition_if_single_file,
)


def make_stub_session(master, checkpoint_dir):
    """Build a minimal SparkSession stub for testing shared directory resolution."""
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_shared_dir_uses_checkpoint_dir_and_requires_it_on_cluster():
    assert (
        get_shared_dir(make_stub_session("yarn", "hdfs:///shared")) == "hdfs:///shared"
    )
    assert Path(get_shared_dir(make_stub_session("local[2]", None))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_stub_session("yarn", None))


@pytest.mark.parametrize(
    ("max_rows", "join"), [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_only_small_tables_are_broadcast(spark, configure, capsys, max_rows, join):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.range(100).join(broadcast_if_small(spark.range(10), max_rows), "id").explain()
    assert join in capsys.readouterr().out


def test_oversized_model_is_rejected_before_collect(spark):
    with pytest.raises(ValueError, match="exceeds"):
        collect_model(spark.range(100), lit(10**6))


def test_working_table_keeps_only_latest_version_and_cleans_up(spark):
    def get_table_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    with WorkingTable(spark, "test") as state:
        first_df = state.advance(spark.range(2))
        second_df = state.advance(first_df.select((col("id") + 1).alias("id")))
        assert collect_sorted_tuples(second_df) == [(1,), (2,)]
        assert (
            get_table_dir(second_df).exists() and not get_table_dir(first_df).exists()
        )
    assert not get_table_dir(second_df).exists()


def test_only_single_large_file_is_repartitioned(spark, tmp_path):
    input_dir = tmp_path / "with space"
    input_dir.mkdir()
    for name in ("a", "b"):
        pq.write_table(make_synthetic_rows(50_000, 0), input_dir / f"{name}.parquet")
    multi_file_df = spark.read.parquet(str(input_dir))
    single_file_df = spark.read.parquet(f"{input_dir}/a.parquet")
    assert repartition_if_single_file(multi_file_df) is multi_file_df
    assert (
        repartition_if_single_file(single_file_df)
        .select(spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])


@pytest.mark.parametrize(
    ("tasks_per_job", "expected"), [(0, 4), (2, 4), (12, 2), (27, 1)]
)
def test_job_concurrency_is_limited_by_available_cores(tasks_per_job, expected):
    stub_session = SimpleNamespace(sparkContext=SimpleNamespace(defaultParallelism=12))
    assert max_concurrent_jobs(stub_session, tasks_per_job, most=4) == expected


def test_overlapping_bulk_steps_restore_conf_after_last_exit(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(conf_key)
    first_step = ExitStack()
    first_step.enter_context(bulk_step(spark))
    with bulk_step(spark):
        first_step.close()
        assert spark.conf.get(conf_key) == "true"
    assert spark.conf.get(conf_key) == original_value
