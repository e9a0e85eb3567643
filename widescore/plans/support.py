"""Shared job helpers for resumable work directories, report logging and score file output."""

import dataclasses
import inspect
import logging
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from widescore.columns import SPLIT
from widescore.functions.hashing import derive_seed
from widescore.operators.scores import fill_template
from widescore.sources import files
from widescore.sources.score_files import write_score_file
from widescore.sources.tables import SPLIT_TABLES, find_table
from widescore.sources.training_log import read_log

log = logging.getLogger(__name__)


def get_work_dir(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    splits: Iterable[str],
    job_name: str,
    *settings: object,
) -> str:
    """Return the directory where a job saves its completed steps.

    The name ends in a hash of the settings and of each input file's path, size and modification time, so a restart
    reuses earlier results while a run with different settings or newer inputs starts from scratch.
    """
    fingerprint = files.fingerprint_paths(
        spark, [find_table(spark, input_dir, SPLIT_TABLES[split]) for split in splits]
    )
    return f"{output_dir}/{job_name}-{derive_seed(fingerprint, *map(stable_repr, settings)):016x}"


def stable_repr(setting: object) -> str:
    """Return a repr that is stable across processes. Functions are represented by bytecode and referenced values."""
    if dataclasses.is_dataclass(setting):
        return repr({name: stable_repr(value) for name, value in vars(setting).items()})
    if inspect.isfunction(setting):
        code = setting.__code__
        closure_vars = inspect.getclosurevars(setting)
        values = sorted({**closure_vars.globals, **closure_vars.nonlocals}.items())
        setting = (
            code.co_code,
            code.co_consts,
            code.co_names,
            setting.__defaults__,
            values,
        )
    return re.sub(" at 0x[0-9a-f]+", "", repr(setting))


def log_rows(title: str, report: DataFrame) -> None:
    """Log one line per row of a report, fetching a partition at a time."""
    for row in report.toLocalIterator():
        log.info(
            "%s: %s",
            title,
            ", ".join(f"{name}={value}" for name, value in row.asDict().items()),
        )


def round_report(report: DataFrame) -> DataFrame:
    """Round a report's double columns to four decimal places for display."""
    return report.withColumns(
        {name: F.round(name, 4) for name, dtype in report.dtypes if dtype == "double"}
    )


def filter_by_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.filter(col(SPLIT) == split)


def write_fold_scores(
    spark: SparkSession, steps_dir: str, output_dir: str
) -> DataFrame:
    """Consolidate the per-step training logs into the ``fold_scores`` table."""
    return files.write_table(
        read_log(spark, steps_dir), f"{output_dir}/fold_scores.parquet"
    )


def write_test_scores(
    template: DataFrame,
    scores: DataFrame,
    output_dir: str,
    file_name: str,
    single_file: bool,
) -> DataFrame:
    """Save all scores to the ``scores`` table, then fill the template with test scores and write the score file."""
    saved_scores = files.write_table(scores, f"{output_dir}/scores")
    write_score_file(
        fill_template(template, filter_by_split(saved_scores, "test")),
        output_dir,
        file_name,
        single_file,
    )
    return saved_scores
