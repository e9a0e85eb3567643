"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. Convert each text to compact windows under several MinHash functions.
2. Link each window to the first occurrence of its signature, so the number of links grows linearly rather than
   quadratically with the number of copies.
3. Run an interval join across the hash functions to keep the spans where enough of them agree.
4. Verify those candidates against the shingles of their source documents.
5. Run an exact comparison among the spans that matched under every hash function but have no verified source.
6. Verify words that may still be part of a near duplicate against the other documents containing their shingles.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from widescore.llm import passage_matching as matching
from widescore.llm.first_holders import RECORDS_PER_BUCKET, find_repeat_occurrences
from widescore.llm.frames import (
    broadcast_if_light,
    compute_bucket_count,
    checkpoint_bulk,
    select_texts_with_id,
    sort_partitions_deterministically,
    count_text_bytes,
    get_unused_column_name,
)
from widescore.llm.hidden_sources import with_hidden_matches
from widescore.llm.passage_matching import CHUNK_SIZE, PassageParams
from widescore.llm.texts import split_on_whitespace, slice_text_batch
from widescore.runtime import checkpoint

PASSAGES_TYPE = "array<struct<first_word:bigint,end_word:bigint,source_id:bigint>>"

_BYTES_PER_WORD = 6
_CHUNKS_PER_BUCKET = 100_000


def find_repeated_passages(
    documents: DataFrame,
    params: PassageParams = PassageParams(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(id_col, first_word, end_word, source_id)`` for passages duplicated from a document with a smaller id.

    Word ranges are zero-based and half-open, and may overlap. Words are split on ASCII whitespace, with A-Z lowercased.
    Near duplicates are found with high probability. Exact duplicates are always found: outside the ranges, no
    ``min_words`` consecutive words occur in two documents, unless they begin or end inside a short periodic run.
    Duplicates within a single document are ignored.

    Null, blank and short texts, rows with a null id and empty input produce no rows. Rows with the same id are assumed
    to be identical, and other columns are ignored.
    """

    def verify(pairs: DataFrame) -> DataFrame:
        return checkpoint_bulk(
            _verify_candidates(
                pairs, texts, matching.verify_suspects, matching.MATCH_SCHEMA, params
            )
        )

    texts = select_texts_with_id(documents, id_col, text_col)
    candidates = checkpoint_bulk(_find_candidates(texts, params))
    with_source = candidates.filter(col("source").isNotNull()).withColumn(
        "last_shift", col("shift")
    )
    results = checkpoint_bulk(
        _verify_candidates(
            with_source,
            texts,
            matching.verify_candidates,
            matching.VERIFICATION_SCHEMA,
            params,
        )
    )
    verified = results.filter(col("doubtful").isNull()).drop("doubtful")
    matches = verified.unionByName(
        _resolve_uncertain_matches(results.filter(col("doubtful").isNotNull()), params)
    )
    return with_hidden_matches(
        matches, candidates.filter(col("source").isNull()), texts, verify, params
    ).select(
        col("id").alias(id_col),
        col("start").alias("first_word"),
        (col("stop") + params.min_words - 1).alias("end_word"),
        col("source").alias("source_id"),
    )


def remove_repeated_passages(
    documents: DataFrame,
    params: PassageParams = PassageParams(),
    id_col: str = "doc_id",
    text_col: str = "text",
    passages_col: str = "passages",
    removed_col: str = "n_removed_words",
) -> DataFrame:
    """Remove the passages reported by ``find_repeated_passages``, keeping only the first occurrence of each.

    Keeps every row and adds the sorted passage list and the removed word count, replacing columns of the same names.
    Texts without duplicate passages, including nulls, are unchanged. Fully duplicated texts become empty.
    """
    join_key, spans_col, result_col = (
        get_unused_column_name(documents, prefix)
        for prefix in ("owner", "found", "cut")
    )
    passages = find_repeated_passages(
        select_texts_with_id(documents, id_col, text_col), params, "id"
    )
    sorted_spans = sort_array(
        collect_set(struct("first_word", "end_word", "source_id"))
    )
    spans_by_document = passages.groupBy(col("id").alias(join_key)).agg(
        sorted_spans.alias(spans_col)
    )
    joined = documents.join(
        broadcast_if_light(spans_by_document, 3 * size(spans_col)),
        col(id_col).cast("long") == col(join_key),
        "left",
    )

    @arrow_udf("text string, n_removed_words long")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        parts = (
            list(_strip_passages(texts[row_slice], spans[row_slice].to_pylist()))
            for row_slice in slice_text_batch(texts)
        )
        result_type = pa.struct({"text": pa.string(), "n_removed_words": pa.int64()})
        return pa.concat_arrays([pa.array(part, result_type) for part in parts])

    output_cols = {
        text_col: coalesce(col(result_col).text, text_col),
        passages_col: coalesce(spans_col, array().cast(PASSAGES_TYPE)),
        removed_col: col(result_col).n_removed_words,
    }
    affected_text = when(col(spans_col).isNotNull(), col(text_col))
    # Mark the UDF nondeterministic so that a downstream filter on the text does not evaluate it twice.
    joined = joined.withColumn(
        result_col, remove_spans.asNondeterministic()(affected_text, spans_col)
    )
    return joined.withColumns(output_cols).drop(join_key, spans_col, result_col)


def _find_candidates(texts: DataFrame, params: PassageParams) -> DataFrame:
    def emit_signatures(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for row_slice in slice_text_batch(batch["text"]):
            yield matching.compute_signatures(
                batch["id"][row_slice].to_numpy(), batch["text"][row_slice], params
            )

    def join_intervals(repeats: np.ndarray) -> pa.RecordBatch:
        return matching.generate_candidates(repeats, params)

    n_windows = 2 * count_text_bytes(texts) / _BYTES_PER_WORD / (params.width + 1)
    n_buckets = compute_bucket_count(
        texts.sparkSession, 2 * params.hashes * n_windows, RECORDS_PER_BUCKET
    )
    sorted_df = sort_partitions_deterministically(texts)
    return find_repeat_occurrences(
        sorted_df,
        emit_signatures,
        matching.SIGNATURE_DTYPE,
        n_buckets,
        join_intervals,
        matching.CANDIDATE_SCHEMA,
    )


def _verify_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    verify_fn: Callable[[pa.Table, pa.Table, PassageParams], pa.Table],
    schema: str,
    params: PassageParams,
) -> DataFrame:
    """Cogroup candidates with the chunks they need and verify them. A hot chunk is sent at most once per bucket."""

    def get_chunk_requests(
        id_col: str, min_shift: Column, max_shift: Column
    ) -> DataFrame:
        first = col("start") + min_shift - params.drift
        last = col("stop") + max_shift + params.width + params.drift - 2
        chunk_numbers = sequence(floor(first / CHUNK_SIZE), floor(last / CHUNK_SIZE))
        return bucketed.select(
            "bucket",
            col(id_col).alias("holder"),
            explode(chunk_numbers).alias("chunk_no"),
        )

    def emit_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_text_batch(batch["text"])
        ):
            yield matching.extract_chunks(
                rows["id"].to_numpy(), rows["text"], rows["chunk_nos"], params
            )

    def verify_bucket(bucket_candidates: pa.Table, chunks: pa.Table) -> pa.Table:
        return verify_fn(bucket_candidates, chunks, params)

    n_shingles = (
        candidates.agg(
            F.sum(col("stop") - col("start") + params.width + CHUNK_SIZE)
        ).first()[0]
        or 0
    )
    n_buckets = compute_bucket_count(
        texts.sparkSession, 2 * n_shingles / CHUNK_SIZE, _CHUNKS_PER_BUCKET
    )
    bucketed = candidates.withColumn("bucket", pmod(xxhash64("id"), n_buckets))
    target_requests = get_chunk_requests("id", lit(0), lit(0))
    source_requests = get_chunk_requests("source", col("shift"), col("last_shift"))
    requests = checkpoint(target_requests.union(source_requests).distinct())
    requests_by_document = requests.groupBy(col("holder").alias("id")).agg(
        collect_set("chunk_no").alias("chunk_nos")
    )
    requested_texts = texts.join(
        broadcast_if_light(requests_by_document, size("chunk_nos")), "id"
    )
    chunks = requested_texts.mapInArrow(
        emit_chunks, "holder long, chunk_no long, shingles binary"
    )
    bucketed_chunks = requests.toDF("receiver", "holder", "chunk_no").join(
        chunks, ["holder", "chunk_no"]
    )
    return (
        bucketed.groupBy("bucket")
        .cogroup(bucketed_chunks.groupBy("receiver"))
        .applyInArrow(verify_bucket, schema)
    )


def _resolve_uncertain_matches(
    uncertain_matches: DataFrame, params: PassageParams
) -> DataFrame:
    def emit_fingerprints(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for row_slice in slice_text_batch(batch["doubtful"]):
            yield matching.compute_fingerprints(batch[row_slice], params)

    n_windows = uncertain_matches.agg(F.sum(col("stop") - col("start"))).first()[0] or 0
    n_buckets = compute_bucket_count(
        uncertain_matches.sparkSession, n_windows, RECORDS_PER_BUCKET
    )
    sorted_df = sort_partitions_deterministically(uncertain_matches)
    return find_repeat_occurrences(
        sorted_df,
        emit_fingerprints,
        matching.FINGERPRINT_DTYPE,
        n_buckets,
        matching.find_exact_matches,
        matching.MATCH_SCHEMA,
    )


def _strip_passages(
    texts: pa.Array, passages: list[list[dict] | None]
) -> Iterator[tuple[str | None, int]]:
    """Yield each text with its passages and their trailing whitespace removed, plus the removed word count."""
    words = split_on_whitespace(texts)
    raw_texts = texts.cast(pa.binary())
    for row, spans in enumerate(passages):
        if not spans or not raw_texts[row].is_valid:
            yield None, 0
            continue
        text = raw_texts[row].as_py()
        starts = (
            words.starts[words.offsets[row] : words.offsets[row + 1]]
            - words.texts.offsets[row]
        )
        starts = np.append(starts, len(text))
        starts[0], n_words = 0, len(starts) - 1
        segments, n_retained, cursor = [], 0, 0
        for first, end in [
            *((span["first_word"], span["end_word"]) for span in spans),
            (n_words, n_words),
        ]:
            if cursor < (first := min(first, n_words)):
                segments.append(text[starts[cursor] : starts[first]])
                n_retained += first - cursor
            cursor = max(cursor, end)
        yield b"".join(segments).decode(), n_words - n_retained
