import time
from pathlib import Path

from widescore.llm.frames import checkpoint_bulk
from widescore.runtime import checkpoint


def list_shuffle_files(spark):
    local_dirs = spark._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir.getPath()).glob("*/shuffle_*.data")
    }


def test_checkpoint_bulk_cleans_up_shuffle_files_and_restores_conf(spark):
    original_conf = spark.conf.getAll
    existing_files = list_shuffle_files(spark)
    shuffled_df = spark.range(1000).repartition("id")
    assert len(checkpoint_bulk(shuffled_df).collect()) == 1000
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - existing_files:
        assert time.monotonic() < deadline
        time.sleep(0.05)
    assert all(spark.conf.get(name) == value for name, value in original_conf.items())
    checkpoint(shuffled_df)
    assert list_shuffle_files(spark) - existing_files
