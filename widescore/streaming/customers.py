"""Streaming jobs for customer rows and raw CSV lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, size
from pyspark.sql.types import StructType

from widescore.columns import FEATURE, FEATURES, ID, LABEL, SPLIT, VECTOR
from widescore.models.posterior import (
    DEFAULT_CURVES,
    CurveParams,
    PosteriorModel,
    band_counts,
    fit_curves,
    grid_scales,
    with_posteriors,
)
from widescore.operators.ordering import deduplicate_by_max
from widescore.operators.profile import moments
from widescore.operators.reshape import name_features, to_cells, unpack
from widescore.runtime import WorkingTable, cached, repartition_if_single_file
from widescore.sources import files
from widescore.sources.csv_lines import LINE_KEY, bad_lines, good_rows, parse_lines
from widescore.sources.stored_table import UpsertTable, StoredTable
from widescore.sources.tables import read_table, stream_table
from widescore.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    foreach_batch_writer,
    run_stream,
)

CURVES_SCHEMA = f"{FEATURE} string, k int, x double, n_pos bigint, n_neg bigint, p double, odds double"


def ingest_csv_lines(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    features: Sequence[str] = FEATURES,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert valid CSV lines into the wide table ``customers`` and write each invalid line to ``quarantine`` once.

    Keeps each customer's line with the greatest file name and line number, regardless of arrival order. Returns
    ``customers``: ``(split, id_code, file_name, line_no, target, n_missing, *features)``.
    """

    def to_customer_rows(parsed_df: DataFrame) -> DataFrame:
        n_missing = size(F.filter(VECTOR, isnull)).alias("n_missing")
        return unpack(
            good_rows(parsed_df).select(SPLIT, ID, *LINE_KEY, LABEL, n_missing, VECTOR),
            features,
        )

    def deduplicate_customers(rows: DataFrame) -> DataFrame:
        return deduplicate_by_max(rows, [SPLIT, ID], LINE_KEY)

    lines_df = stream_table(spark, input_dir, "csv_lines", max_files=pace.max_files)
    parsed_stream_df = parse_lines(lines_df, features)
    customers_table = StoredTable(
        spark,
        f"{output_dir}/customers",
        to_customer_rows(parsed_stream_df).schema,
        deduplicate_customers,
        [ID],
        8,
    )
    quarantine_table = StoredTable(
        spark,
        f"{output_dir}/quarantine",
        bad_lines(parsed_stream_df).schema,
        _deduplicate,
        ["file_name"],
    )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        with WorkingTable(spark, "parsed-lines") as staging:
            parsed_df = staging.advance(
                parse_lines(repartition_if_single_file(batch_df), features)
            )
            customers_table.merge(to_customer_rows(parsed_df), batch_no)
            quarantine_table.merge(bad_lines(parsed_df), batch_no)

    run_stream(
        foreach_batch_writer(lines_df, process_batch), output_dir, "customers", pace
    )
    return customers_table.read()


def score_customers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    features: Sequence[str] = FEATURES,
    curves: CurveParams = DEFAULT_CURVES,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Score incoming test rows with the posterior-curve model and append ``(id_code, score)`` to ``bayes_scores``.

    The curves are fitted and saved on the first run, so the same model is used after a restart.
    """

    def fit() -> DataFrame:
        return fit_curves(
            read_table(spark, input_dir, "train_rows", features), features, curves
        )

    model = PosteriorModel.from_curves(
        files.write_once(spark, f"{output_dir}/bayes_curves", fit), features, curves
    )
    scores_df = model.score(
        stream_table(spark, input_dir, "test_rows", features, pace.max_files)
    )
    path = f"{output_dir}/bayes_scores"
    run_stream(
        scores_df.writeStream.format("parquet").option("path", path),
        output_dir,
        "bayes_scores",
        pace,
    )
    return spark.read.schema(scores_df.schema).parquet(path)


def profile_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    features: Sequence[str] = FEATURES,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``feature_profile``: counts, range and moments of incoming training rows, per feature and class.

    The streaming state holds one row per feature and class.
    """
    train_df = stream_table(spark, input_dir, "train_rows", features, pace.max_files)
    keys = [FEATURE, LABEL]
    profile_df = name_features(
        moments(to_cells(train_df, features, [LABEL]), keys), features
    )
    profile_table = UpsertTable(
        spark, f"{output_dir}/feature_profile", profile_df.schema, keys
    )
    run_stream(
        foreach_batch_writer(profile_df, profile_table.replace, "complete"),
        output_dir,
        "feature_profile",
        pace,
    )
    return profile_table.read()


def refresh_posteriors(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    features: Sequence[str] = FEATURES,
    curves: CurveParams = DEFAULT_CURVES,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update ``posterior_curves`` as validation rows arrive, using a fixed grid derived from the training table.

    Band counts are additive, so each batch is aggregated separately and added to the stored counts. Rows whose ID is
    already in the training table are skipped. Returns ``(feature, k, x, n_pos, n_neg, p, odds)``.
    """
    train_df = read_table(spark, input_dir, "train_rows", features)
    train_cells_df = to_cells(train_df, features, [LABEL])
    scales_df = files.write_once(
        spark, f"{output_dir}/posterior_grid", lambda: grid_scales(train_cells_df)
    )

    def aggregate_bands(rows: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in ("n_pos", "n_neg")]
        return with_posteriors(rows.groupBy(FEATURE, "k", "x").agg(*sum_exprs), curves)

    schema = StructType.fromDDL(CURVES_SCHEMA)
    curves_table = StoredTable(
        spark, f"{output_dir}/posterior_curves", schema, aggregate_bands, max_parts=1
    )

    def merge_cells(cells_df: DataFrame, batch_no: int) -> None:
        bands_df = with_posteriors(band_counts(cells_df, scales_df, curves), curves)
        curves_table.merge(
            name_features(bands_df, features).select(schema.names), batch_no
        )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        new_rows_df = batch_df.join(train_ids_df, ID, "left_anti")
        merge_cells(
            to_cells(new_rows_df, features, [LABEL], striped=False), batch_no + 1
        )

    merge_cells(train_cells_df, batch_no=0)
    validation_df = stream_table(
        spark, input_dir, "valid_rows", features, pace.max_files
    )
    with cached(train_df.select(ID).repartition(ID)) as train_ids_df:
        run_stream(
            validation_df.writeStream.foreachBatch(process_batch),
            output_dir,
            "posterior_curves",
            pace,
        )
    return curves_table.read()


def _deduplicate(rows: DataFrame) -> DataFrame:
    return rows.distinct()
