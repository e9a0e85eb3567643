"""Corpus preprocessing pipeline: toxicity filtering, document and passage deduplication, decontamination, tokenization.

Run with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``. The data directory must contain the ``documents``,
``labels`` and ``benchmark`` tables. Each stage's result is persisted under the output directory, so a rerun on the
same inputs resumes after the last completed stage.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from widescore.llm.decontamination import drop_contaminated, find_leaks
from widescore.llm.frames import get_unused_column_name
from widescore.llm.jaccard_join import drop_near_duplicates
from widescore.llm.queries import TOXICITY_THRESHOLD, encode_and_decode, toxicity_model
from widescore.llm.substring_dedup import remove_repeated_passages
from widescore.llm.tables import read_corpus_table
from widescore.llm.toxicity import score_toxicity
from widescore.runtime import build_session, scratch_path
from widescore.sources import files


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that score below the toxicity threshold, preserving all columns.

    Null and empty texts get the lowest score. Duplicate rows are kept or dropped together. Empty input is supported.
    """
    score_col = get_unused_column_name(docs, "score")
    scored_df = score_toxicity(
        docs, toxicity_model(spark, docs, sf_dir), score_col=score_col
    )
    return scored_df.filter(col(score_col) < TOXICITY_THRESHOLD).drop(score_col)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near-duplicates, preserving all columns.

    Rows with no words or a null id are kept. Rows sharing an id are kept or dropped together. Empty input is supported.
    """
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, update ``n_chars``, and drop documents that become empty.

    All other rows, including those with null or empty text, and all other columns pass through unchanged.
    """
    passages_col = get_unused_column_name(docs, "passages")
    removed_col = get_unused_column_name(docs, "removed")
    cleaned_df = remove_repeated_passages(
        docs, passages_col=passages_col, removed_col=removed_col
    )
    is_unchanged = col(removed_col) == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    return (
        cleaned_df.filter(is_unchanged | (col("text") != ""))
        .withColumn("n_chars", n_chars)
        .drop(passages_col, removed_col)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item, preserving all columns. Rows with no words or a null id are kept."""
    return drop_contaminated(
        docs, find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece token ids, with digests of the ids and decoded text. Null text yields no ids."""
    return encode_and_decode(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", deduplicate_documents),
    ("repeated_passages", deduplicate_passages),
    ("decontamination", drop_benchmark_leaks),
    ("sentence_pieces", encode),
]


def run_stages(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Run the stages on ``documents``, each reading the previous stage's Parquet output, and return the final result."""
    version = files.fingerprint_paths(
        spark,
        [f"{data_dir}/{name}.parquet" for name in ("documents", "labels", "benchmark")],
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    for stage_no, (name, stage) in enumerate(STAGES, 1):
        docs = files.write_once(
            spark,
            f"{output_dir}/{version}/{stage_no}_{name}",
            partial(stage, spark, docs, data_dir),
        )
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the encoded documents, writing stage outputs to the session's shared scratch directory."""
    return run_stages(spark, sf_dir, scratch_path(spark, "corpus"))


def main() -> None:
    """Run the pipeline on the directories given on the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and encode a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output_dir",
        help="folder for the stages' results; give the same one to continue a run",
    )
    args = parser.parse_args()
    run_stages(build_session("corpus-pipeline"), args.data_dir, args.output_dir)


if __name__ == "__main__":
    main()
