"""Streaming jobs for delivered scores and the training log.

Reports can arrive days late and must still be included, so these queries set no watermark and their state grows
with the number of keys. State is kept on disk, either in the RocksDB state store or in stored tables where a batch
accesses only the buckets for the runs it contains.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count
from pyspark.sql.types import StructType

from widescore.columns import ID, LABEL, SPLIT
from widescore.functions.scalars import softplus, utc_date, weighted_sum
from widescore.operators.score_log import (
    LABELLED_SPLITS,
    final_reports,
    fold_average,
    usable_reports,
)
from widescore.operators.scores import RECIPES, scores_by_model
from widescore.runtime import WorkingTable, cached
from widescore.sources.stored_table import UpsertTable, StoredTable
from widescore.sources.tables import read_table, stream_table
from widescore.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    foreach_batch_writer,
    run_stream,
    rocksdb_state_store,
)

DAY_KEYS = ["run_id", "log_day", SPLIT]
DAILY_LOSS_SCHEMA = (
    f"run_id bigint, log_day date, {SPLIT} string, n bigint, loss double"
)


def blend_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    weights: Mapping[str, float] = RECIPES[4],
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``blends``: ``(id_code, score, as_of)`` for every customer scored by all models.

    The streaming state holds the latest score per customer and model. A newer score updates the blend; an older one
    is used only if that model's score is missing.
    """
    scores_df = stream_table(spark, input_dir, "score_files", max_files=pace.max_files)
    blends_df = scores_by_model(scores_df, list(weights)).select(
        ID, weighted_sum(weights).alias("score"), "as_of"
    )
    blends_table = UpsertTable(
        spark,
        f"{output_dir}/blends",
        blends_df.schema,
        [ID],
        bucket_by=[ID],
        n_buckets=8,
    )
    complete_blends_df = blends_df.filter(col("score").isNotNull())
    with rocksdb_state_store(spark):
        run_stream(
            foreach_batch_writer(complete_blends_df, blends_table.merge, "update"),
            output_dir,
            "blends",
            pace,
        )
    return blends_table.read()


def average_folds(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``fold_averages``: ``(run_id, id_code, n_models, score)`` over the models' final test reports.

    The ``final_reports`` table holds each model's latest report, so a correction replaces the earlier one. Only
    the averages affected by a batch are recomputed.
    """
    keys = ["run_id", ID]
    log_df = usable_reports(
        stream_table(spark, input_dir, "fold_scores", max_files=pace.max_files),
        ["test"],
    )
    reports_table = StoredTable(
        spark, f"{output_dir}/final_reports", log_df.schema, final_reports, ["run_id"]
    )
    averages_table = UpsertTable(
        spark,
        f"{output_dir}/fold_averages",
        fold_average(log_df).schema,
        keys,
        bucket_by=["run_id"],
    )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        reports_table.merge(batch_df, batch_no)
        averages_table.merge(
            fold_average(reports_table.read(only=batch_df.select(keys).distinct())),
            batch_no,
        )

    run_stream(
        foreach_batch_writer(log_df, process_batch), output_dir, "fold_averages", pace
    )
    return averages_table.read()


def monitor_loss(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``daily_loss``: ``(run_id, log_day, split, n, loss)`` by the UTC date of ``logged_at``.

    Exact duplicates are counted once: ``seen_reports`` holds the rows processed so far, bucketed by run and day. Each
    batch is pre-aggregated per customer for both label values before the join with the labels, so a hot key does not
    skew the join. The labels are read and partitioned once.
    """
    log_df = usable_reports(
        stream_table(spark, input_dir, "fold_scores", max_files=pace.max_files),
        LABELLED_SPLITS,
    )
    log_df = log_df.withColumn("log_day", utc_date(col("logged_at")))

    def aggregate_daily_loss(df: DataFrame) -> DataFrame:
        weighted_mean = F.sum(col("n") * col("loss")) / F.sum("n")
        return df.groupBy(*DAY_KEYS).agg(
            F.sum("n").alias("n"), weighted_mean.alias("loss")
        )

    loss_table = StoredTable(
        spark,
        f"{output_dir}/daily_loss",
        StructType.fromDDL(DAILY_LOSS_SCHEMA),
        aggregate_daily_loss,
        max_parts=1,
    )
    seen_table = StoredTable(
        spark,
        f"{output_dir}/seen_reports",
        log_df.schema,
        lambda df: df,
        ["run_id", "log_day"],
        1024,
    )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        with WorkingTable(spark, "new-reports") as staging:
            seen_df = seen_table.read(
                only=batch_df.select("run_id", "log_day").distinct()
            )
            new_reports_df = staging.advance(
                batch_df.distinct().join(seen_df, batch_df.columns, "left_anti")
            )
            loss_by_label = array(
                avg(softplus(col("logit"))), avg(softplus(-col("logit")))
            ).alias("by_label")
            customer_loss_df = (
                new_reports_df.groupBy(*DAY_KEYS, ID)
                .agg(count("*").alias("n"), loss_by_label)
                .join(labels_df, ID)
            )
            # Commit the loss first, so a replayed batch either finds the same new rows or has already been counted.
            loss_table.merge(
                customer_loss_df.select(
                    *DAY_KEYS, "n", col("by_label")[col(LABEL)].alias("loss")
                ),
                batch_no,
            )
            seen_table.merge(new_reports_df, batch_no)

    with cached(
        read_table(spark, input_dir, "train_rows", features=()).repartition(ID)
    ) as labels_df:
        run_stream(
            log_df.writeStream.foreachBatch(process_batch),
            output_dir,
            "daily_loss",
            pace,
        )
    return loss_table.read()
