"""Test that streaming jobs match the batch result regardless of arrival order or restarts."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, run_sql
from widescore.queries import evaluation_sql, files_sql, streams_sql
from widescore.sources.tables import SCHEMAS
from widescore.streaming import customers, scores
from widescore.streaming.runner import TriggerConfig

CASES = {
    customers.ingest_csv_lines: ("csv_lines", streams_sql.INGESTED_CUSTOMERS_SQL),
    customers.score_customers: ("test_rows", streams_sql.STREAMED_SCORES_SQL),
    customers.profile_features: ("train_rows", streams_sql.RUNNING_PROFILE_SQL),
    customers.refresh_posteriors: ("valid_rows", streams_sql.REFRESHED_CURVES_SQL),
    scores.blend_scores: ("score_files", streams_sql.RUNNING_BLEND_SQL),
    scores.average_folds: ("fold_scores", evaluation_sql.FOLD_AVERAGE_SQL),
    scores.monitor_loss: ("fold_scores", streams_sql.DAILY_LOSS_SQL),
}


class IncrementalInput:
    """An input directory where one table arrives in three shuffled batches and all other tables are static."""

    def __init__(self, data_dir: str, input_dir: Path, streamed_table: str):
        self._folder = input_dir / f"{streamed_table}.parquet"
        self._folder.mkdir(parents=True)
        for name in SCHEMAS.keys() - {streamed_table}:
            (input_dir / f"{name}.parquet").symlink_to(f"{data_dir}/{name}.parquet")
        table = pq.read_table(f"{data_dir}/{streamed_table}.parquet")
        permutation = np.random.default_rng(0).permutation(len(table))
        self._pieces = [
            table.take(indices) for indices in np.array_split(permutation, 3)
        ]

    def deliver(self, *batch_indices: int) -> None:
        for index in batch_indices:
            pq.write_table(self._pieces[index], self._folder / f"piece-{index}.parquet")


def delete_batch_commit(output_dir: Path, batch_id: int) -> None:
    """Simulate a crash after a batch is written to the sink but before Spark commits it to the checkpoint."""
    (commits_dir,) = output_dir.glob("progress/*/commits")
    (commits_dir / str(batch_id)).unlink()
    (commits_dir / f".{batch_id}.crc").unlink()


@pytest.mark.parametrize("job", CASES)
def test_restart_does_not_lose_or_duplicate_rows(spark, data_dir, tmp_path, job):
    streamed_table, sql = CASES[job]
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    source = IncrementalInput(data_dir, input_dir, streamed_table)

    def run_and_compare():
        actual_df = job(
            spark, str(input_dir), str(output_dir), pace=TriggerConfig(max_files=1)
        )
        expected = run_sql(sql, str(input_dir))
        assert_same_rows(actual_df.select(expected.column_names).toArrow(), expected)

    source.deliver(0, 1)
    run_and_compare()
    delete_batch_commit(output_dir, 1)
    source.deliver(2)
    run_and_compare()

    if job is scores.blend_scores:
        assert any(output_dir.glob("progress/blends/state/**/*.changelog"))
    if job is customers.ingest_csv_lines:
        quarantined_df = spark.read.parquet(
            *map(str, output_dir.glob("quarantine/*/bucket=*"))
        ).drop("line_text")
        assert_same_rows(
            quarantined_df.toArrow(), run_sql(files_sql.BAD_LINES_SQL, data_dir)
        )


def test_redelivered_log_file_is_deduplicated(spark, data_dir, tmp_path):
    IncrementalInput(data_dir, tmp_path / "in", "fold_scores")
    for name in ("first", "second"):
        shutil.copyfile(
            f"{data_dir}/fold_scores.parquet",
            tmp_path / "in" / "fold_scores.parquet" / f"{name}.parquet",
        )
    daily_loss_df = scores.monitor_loss(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", TriggerConfig(max_files=1)
    )
    assert_same_rows(
        daily_loss_df.toArrow(), run_sql(streams_sql.DAILY_LOSS_SQL, data_dir)
    )


def test_job_starts_with_empty_source(spark, data_dir, tmp_path):
    IncrementalInput(data_dir, tmp_path / "in", "score_files")
    assert scores.blend_scores(spark, f"{tmp_path}/in", f"{tmp_path}/out").isEmpty()
