"""Small synthetic datasets and brute-force reference implementations shared across tests."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from widescore.sources.tables import declared_schema, read_splits

NAN = float("nan")

# Split small inputs across multiple partitions and Arrow batches to mimic large inputs.
SMALL_BATCH_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
}

SYNTHETIC_FEATURES = (
    "shifted",
    "spread",
    "coarse",
    "gappy",
    "noise",
    "narrow",
    "constant",
    "empty",
)


def make_synthetic_rows(n_rows: int, seed: int, id_prefix: str = "c") -> pa.Table:
    """Generate rows with about 20% positives. Four features are predictive; the rest are noise, constant or all null."""
    rng = np.random.default_rng(seed)
    label = (rng.random(n_rows) < 0.2).astype(np.int32)
    normal = rng.normal(size=(6, n_rows))
    values_with_nans = np.where(
        rng.random(n_rows) < 0.05 + 0.3 * label, NAN, normal[3].round(4)
    )
    return pa.table(
        {
            "id_code": [f"{id_prefix}{i:05d}" for i in rng.permutation(n_rows)],
            "target": label,
            "shifted": (normal[0] + 1.5 * label).round(4),
            "spread": (normal[1] * (1 + label)).round(4),
            "coarse": (normal[2] - label).round(),
            "gappy": pa.array(values_with_nans, mask=rng.random(n_rows) < 0.05),
            "noise": np.where(rng.random(n_rows) < 1 / 3, 0.0, normal[4].round(2)),
            "narrow": (22 + 0.001 * normal[5]).round(4),
            "constant": np.full(n_rows, 0.1),
            "empty": pa.nulls(n_rows, pa.float64()),
        }
    )


def write_synthetic_tables(data_dir: Path) -> str:
    """Write the input tables and return their directory. The template omits one test ID and adds one unmatched ID."""
    test_table = make_synthetic_rows(300, 3, "u").drop_columns("target")
    template_ids = [*test_table["id_code"].to_pylist()[1:], "stranger"]
    tables = {
        "train_rows": make_synthetic_rows(2000, 1),
        "valid_rows": make_synthetic_rows(600, 2, "h"),
        "test_rows": test_table,
        "score_template": pa.table(
            {"id_code": template_ids, "target": np.full(len(template_ids), 0.5)}
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def make_table_with_schema(table_name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows using the schema declared for `table_name`."""
    schema = to_arrow_schema(declared_schema(table_name))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_feature_cells(
    spark: SparkSession, values: list, labels: list | None = None
) -> DataFrame:
    """Build a long-format DataFrame for a single feature, with one row per value."""
    pairs = zip(values, labels or [0] * len(values), strict=True)
    rows = [(f"r{i:03d}", label, 0, value) for i, (value, label) in enumerate(pairs)]
    return spark.createDataFrame(
        rows, "id_code string, target int, feature int, value double"
    )


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Fail each task's first attempt after it emits its rows. Retries emit the same rows with each batch reversed."""

    def inject_failure(batches):
        is_retry = TaskContext.get().attemptNumber() > 0
        for batch in batches:
            yield batch[::-1] if is_retry else batch
        if not is_retry:
            raise RuntimeError("made-up loss of an executor")

    return df.mapInArrow(inject_failure, df.schema)


def count_reads(
    spark: SparkSession, monkeypatch, jobs_module: str
) -> dict[str, Accumulator]:
    """Patch `read_splits` in `jobs_module` and return per-split accumulators of rows read by subsequent scans."""
    counters = {split: spark.sparkContext.accumulator(0) for split in ("train", "test")}

    def with_row_counter(df, counter):
        def count_rows(batches):
            for batch in batches:
                counter.add(len(batch))
                yield batch

        return df.mapInArrow(count_rows, df.schema)

    def read_splits_with_counters(*args):
        return {
            split: with_row_counter(df, counters[split])
            for split, df in read_splits(*args).items()
        }

    monkeypatch.setattr(f"{jobs_module}.read_splits", read_splits_with_counters)
    return counters


def collect_column(df: DataFrame, column: str, order_by: str = "id_code") -> list:
    """Collect the values of `column`, sorted by `order_by`."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=repr)


def compute_pairwise_auc(labels, scores) -> float:
    """Compute the AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    score_diffs = scores[labels == 1, np.newaxis] - scores[labels == 0]
    return float(np.mean(score_diffs > 0) + np.mean(score_diffs == 0) / 2)


def compute_split_auc(
    scores: pd.DataFrame, data_dir: str, split: str, score_col: str = "score"
) -> float:
    """Compute the AUC for one split, checking that its rows and scores match one-to-one."""
    labels = pd.read_parquet(
        f"{data_dir}/{split}_rows.parquet", columns=["id_code", "target"]
    )
    joined = labels.merge(
        scores.loc[scores.split == split, ["id_code", score_col]],
        how="outer",
        validate="one_to_one",
    )
    assert not joined.isna().any(axis=None)
    return compute_pairwise_auc(joined.target, joined[score_col])


def read_csv_output_lines(output_dir) -> list[list[str]]:
    """Return the lines of each CSV file in `output_dir`."""
    return [
        path.read_text().splitlines() for path in sorted(Path(output_dir).glob("*.csv"))
    ]


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written so far in a local Spark session."""
    context = spark._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()
