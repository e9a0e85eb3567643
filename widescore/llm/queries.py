"""Queries that run each corpus operator on its full table in a data directory, called as ``query(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)
from tokenizers import Tokenizer

from widescore.llm.bpe import token_ids
from widescore.llm.decontamination import find_leaks
from widescore.llm.embedding_dedup import cluster_embeddings
from widescore.llm.jaccard_join import cluster_by_jaccard
from widescore.llm.sentence_pieces import encode_pieces
from widescore.llm.sharding import shard_documents
from widescore.llm.substring_dedup import remove_repeated_passages
from widescore.llm.tables import read_corpus_table
from widescore.llm.token_counts import count_tokens
from widescore.llm.token_store import read_token_store, write_token_store
from widescore.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from widescore.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    classify_urls,
    label_by_rules,
    train_url_model,
)
from widescore.llm.vocabularies import vocabulary_path
from widescore.runtime import scratch_path, repartition_if_single_file

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2
TOKEN_LIMIT = 512
TOXICITY_THRESHOLD = 0.3
N_SHARDS = 8

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that duplicate an earlier one, and report their positions per document."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    has_repeats = (col("n_removed_words") > 0).alias("has_repeats")
    return cleaned.select("doc_id", has_repeats, "n_removed_words", "passages", "text")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, using 5-word shingles and a 0.8 Jaccard threshold."""
    return cluster_by_jaccard(read_corpus_table(spark, data_dir, "documents"))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label at a cosine similarity of 0.93, and flag the ones to keep."""
    return cluster_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read it back, and return each one's start offset, length and checksum."""
    vocab_path = vocabulary_path(BYTE_VOCABULARY)
    store_path = scratch_path(spark, "tokens")
    documents = repartition_if_single_file(
        read_corpus_table(spark, data_dir, "documents")
    )
    encoded = documents.withColumn(
        "token_ids", token_ids("text", vocab_path, END_OF_DOCUMENT)
    )
    write_token_store(
        encoded, store_path, Tokenizer.from_file(vocab_path).get_vocab_size()
    )
    stored = read_token_store(spark, store_path, as_bytes=True)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 25% holdout set, whose labels are never used for training."""
    return crc32(doc_id.cast("string")) % 4 == 2


def toxicity_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a model with the documents marked toxic in ``labels`` as positives. Labels of 0 only inform the class prior."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out(col("doc_id"))
    )
    is_toxic = col("toxic") == 1
    prior = labels.agg(avg(is_toxic.cast("int"))).first()[0] or 0.0
    return train_toxicity_model(documents, labels.filter(is_toxic), prior)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(documents, toxicity_model(spark, documents, data_dir))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out(col("doc_id")).alias("held_out"), "score", predicted
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by its matching URL rule, falling back to a tree model trained on the rule-labelled pages."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    classified = classify_urls(
        pages, train_url_model(label_by_rules(pages, URL_RULES)), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length in bytes and tokens, and whether it exceeds 512 tokens."""
    counted = count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        vocabulary_path(BYTE_VOCABULARY),
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")
    return counted.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def encode_and_decode(documents: DataFrame) -> DataFrame:
    """Return ``(doc_id, n_tokens, ids_sha256, decoded_sha256, token_ids)`` using the SentencePiece vocabulary."""
    return encode_pieces(
        documents, vocabulary_path(PIECE_VOCABULARY), decode=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    return encode_and_decode(read_corpus_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of near-equal byte size, keeping identical texts together."""
    sharded = shard_documents(read_corpus_table(spark, data_dir, "documents"), N_SHARDS)
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark items, and maximum question and answer overlaps."""
    documents = read_corpus_table(spark, data_dir, "documents")
    metrics = ["score", "question_overlap", "answer_overlap"]
    leaks = find_leaks(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    ).groupBy("doc_id")
    summary = leaks.agg(
        sort_array(collect_list("item_id")).alias("item_ids"),
        *(F.max(m).alias(m) for m in metrics)
    )
    contaminated = col("item_ids").isNotNull().alias("contaminated")
    report = documents.join(summary, "doc_id", "left").fillna(0.0, metrics)
    return report.select(
        "doc_id",
        contaminated,
        coalesce("item_ids", array()).alias("item_ids"),
        *metrics
    )
