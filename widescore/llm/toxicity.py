"""Toxicity scoring with positive-unlabelled (PU) learning, which requires no labelled non-toxic examples."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    lit,
    ln,
    when,
    xxhash64,
)

from widescore.llm.arrays import mix64, lengths_to_offsets, lengths_to_parent_indices
from widescore.llm.frames import select_texts_with_id
from widescore.llm.pu_learning import SparseRows, fit_non_negative_pu, sigmoid
from widescore.llm.texts import hash_spans, split_alphanumeric_words, slice_text_batch
from widescore.runtime import broadcast_if_small, checkpoint, repartition_if_single_file

# Terms are hashed words plus hashed prefixes of longer words, which act as stems to group inflected forms.
_STEM_BYTES = 6
_TERM_BITS = 40

# A term's feature saturates at this relative frequency. Word counts are padded to smooth very short texts.
_FULL_SHARE = 0.02
_PADDING_WORDS = 20

# Long texts are also scored in sections of at least this many words, so that clean text cannot dilute toxic text.
_SECTION_WORDS = 200

# One occurrence in a section has a feature value of about 0.2, so this weight makes it count as much as one document.
_DENSITY_WEIGHT = 5
_MIN_DOC_FREQUENCY_EVIDENCE = 2.0

# Features are quantized to integers before summing, so that term selection does not depend on task order.
_DENSITY_STEPS = 1024
_TERM_STATS_COLUMNS = ("holders", "toxic_holders", "density", "toxic_density")


@dataclass(frozen=True)
class ToxicityParams:
    """Sampling, term selection and training parameters for the toxicity model.

    The model is fitted on at most ``max_confirmed`` toxic and ``max_unlabelled`` unlabelled documents, sampled by hash.
    It keeps up to ``max_terms`` terms with higher document frequency and density in toxic documents. A term's G
    statistics must sum to at least ``min_evidence``, and its precision, estimated from the class prior, must be at
    least ``min_precision``. Term statistics are computed over all documents, not just the training sample.
    """

    max_confirmed: int = 8000
    max_unlabelled: int = 32_000
    max_terms: int = 1024
    min_evidence: float = 16.0
    min_precision: float = 0.35
    steps: int = 400
    rate: float = 0.3
    penalty: float = 2e-5


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over the hashed ``terms``."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxicity probability: the maximum of its full-text and per-section scores."""
        rows, columns, positions, n_words = _find_term_occurrences(texts, self.terms)
        n_sections = np.maximum(n_words // _SECTION_WORDS, 1)
        section_offsets = lengths_to_offsets(n_sections)[:-1]
        sections = section_offsets[rows] + positions * n_sections[rows] // n_words[rows]
        section_logits = _features(
            sections, columns, np.repeat(n_words / n_sections, n_sections)
        ).times(self.weights)
        text_logits = _features(rows, columns, n_words).times(self.weights)
        return sigmoid(
            np.maximum(
                text_logits, np.maximum.reduceat(section_logits, section_offsets)
            )
            + self.bias
        )


def train_toxicity_model(
    documents: DataFrame,
    confirmed: DataFrame,
    prior: float,
    params: ToxicityParams = ToxicityParams(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train a model with the documents listed in ``confirmed`` as positives and all documents as unlabelled examples.

    ``prior`` is the fraction of all documents that are toxic. Null and unmatched ids are ignored, null texts are
    treated as empty, and rows are deduplicated by id. Without confirmed documents, or with a prior of 0 or 1, the
    model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior must lie between 0 and 1")
    texts = select_texts_with_id(documents, id_col, text_col)
    confirmed_ids = confirmed.select(id_col).toDF("id")
    examples = _build_examples(texts, confirmed_ids)
    n_confirmed, n_unlabelled = examples.agg(
        count_if("confirmed"), count_if(~col("confirmed"))
    ).first()
    terms = (
        _select_discriminative_terms(examples, n_confirmed, n_unlabelled, prior, params)
        if n_confirmed and 0 < prior < 1
        else []
    )
    if not len(terms):
        clipped_prior = np.clip(prior, 1e-9, 1 - 1e-9)
        return ToxicityModel(
            np.zeros(0, np.int64),
            np.zeros(0),
            float(np.log(clipped_prior / (1 - clipped_prior))),
        )
    matrix, is_toxic = _collect_features(
        _sample_examples(texts, confirmed_ids, params), terms
    )
    weights, bias = fit_non_negative_pu(
        matrix, len(terms), is_toxic, prior, params.steps, params.rate, params.penalty
    )
    return ToxicityModel(terms, weights, bias)


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add or replace ``score_col`` with each document's toxicity probability, without a shuffle.

    The score depends only on the text. Null and empty texts get the model's lowest score. All rows are preserved.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    model.scores(texts[row_slice])
                    for row_slice in slice_text_batch(texts)
                ]
            )
        )

    return repartition_if_single_file(documents).withColumn(
        score_col, score(col(text_col).cast("string"))
    )


def _build_examples(texts: DataFrame, confirmed_ids: DataFrame) -> DataFrame:
    """Return ``(id, text, confirmed)`` with an unlabelled row per document and a positive row per confirmed document.

    Only rows with duplicate ids are aggregated, to avoid shuffling the whole corpus for deduplication.
    """
    duplicate_ids = broadcast_if_small(
        texts.groupBy("id").count().filter(col("count") > 1).select("id")
    )
    merged = (
        texts.join(duplicate_ids, "id", "left_semi")
        .groupBy("id")
        .agg(F.max("text").alias("text"))
    )
    deduplicated = (
        repartition_if_single_file(texts)
        .join(duplicate_ids, "id", "left_anti")
        .unionByName(merged)
    )
    toxic = deduplicated.join(
        broadcast_if_small(confirmed_ids.distinct()), "id", "left_semi"
    )
    return toxic.withColumn("confirmed", lit(True)).union(
        deduplicated.withColumn("confirmed", lit(False))
    )


def _sample_examples(
    texts: DataFrame, confirmed_ids: DataFrame, params: ToxicityParams
) -> DataFrame:
    """Sample ``(id, confirmed, text)``. Positive and unlabelled samples may overlap, as the risk estimator expects."""

    def sample_ids(ids: DataFrame, limit: int, is_confirmed: bool) -> DataFrame:
        sampled_ids = (
            ids.distinct().orderBy(xxhash64("id", lit(is_confirmed)), "id").limit(limit)
        )
        return sampled_ids.withColumn("confirmed", lit(is_confirmed))

    ids = texts.select("id")
    toxic_ids = sample_ids(
        ids.join(confirmed_ids, "id", "left_semi"), params.max_confirmed, True
    )
    sampled = texts.join(
        broadcast(toxic_ids.union(sample_ids(ids, params.max_unlabelled, False))), "id"
    )
    return checkpoint(
        sampled.groupBy("id", "confirmed").agg(F.max("text").alias("text"))
    )


def _select_discriminative_terms(
    examples: DataFrame,
    n_confirmed: int,
    n_unlabelled: int,
    prior: float,
    params: ToxicityParams,
) -> np.ndarray:
    """Select the terms most significantly overrepresented in confirmed examples, by document frequency and density."""

    def g_statistic(observed: Column, total: Column) -> Column:
        expected = (total + 1) * n_confirmed / (n_confirmed + n_unlabelled)
        return when(
            observed > expected,
            2 * (observed * ln(observed / expected) - observed + expected),
        ).otherwise(0.0)

    stats = _compute_term_stats(examples)
    doc_freq_evidence = g_statistic(stats.toxic_holders, stats.holders)
    evidence = doc_freq_evidence + _DENSITY_WEIGHT * g_statistic(
        stats.toxic_density, stats.density
    )
    precision = (
        prior
        * (stats.toxic_density / n_confirmed)
        / ((stats.density - stats.toxic_density + 1) / n_unlabelled)
    )
    # Require support from multiple documents, since repetition within a single document does not generalize.
    has_support = (stats.toxic_holders > 1) & (
        doc_freq_evidence >= _MIN_DOC_FREQUENCY_EVIDENCE
    )
    candidates = stats.filter(
        has_support
        & (evidence >= params.min_evidence)
        & (precision >= params.min_precision)
    )
    return (
        candidates.orderBy(evidence.desc(), "term")
        .limit(params.max_terms)
        .toArrow()["term"]
        .to_numpy()
    )


def _compute_term_stats(examples: DataFrame) -> DataFrame:
    """Compute per-term document frequency (``holders``) and feature sum (``density``), overall and for positives."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_text_batch(batch["text"])
        ):
            rows, hashes, _, n_words = _extract_terms(batch["text"])
            terms = pa.array(hashes).dictionary_encode()
            matrix = _features(rows, terms.indices.to_numpy(), n_words)
            is_toxic, quantized = batch["confirmed"].to_numpy(False)[
                matrix.rows
            ], np.ceil(matrix.values * _DENSITY_STEPS)
            sums = (
                np.bincount(matrix.columns, weights)
                for weights in (None, is_toxic, quantized, quantized * is_toxic)
            )
            yield pa.record_batch(
                [terms.dictionary, *(stat.astype(np.int64) for stat in sums)],
                ["term", *_TERM_STATS_COLUMNS],
            )

    counts = examples.mapInArrow(
        count_terms,
        ", ".join(f"{name} long" for name in ("term", *_TERM_STATS_COLUMNS)),
    )
    stats = counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in _TERM_STATS_COLUMNS)
    )
    return stats.withColumns(
        {name: col(name) / _DENSITY_STEPS for name in ("density", "toxic_density")}
    )


def _collect_features(
    examples: DataFrame, terms: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Collect the sample's feature matrix and labels to the driver. ``ToxicityParams`` bounds their size."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_text_batch(batch["text"])
        ):
            rows, columns, _, n_words = _find_term_occurrences(batch["text"], terms)
            matrix = _features(rows, columns, n_words)
            offsets = np.searchsorted(matrix.rows, np.arange(len(batch) + 1))
            columns = pa.ListArray.from_arrays(offsets, matrix.columns.astype(np.int32))
            values = pa.ListArray.from_arrays(offsets, matrix.values.astype(np.float32))
            yield batch.drop_columns("text").append_column(
                "columns", columns
            ).append_column("values", values)

    rows = examples.mapInArrow(
        featurize, "id long, confirmed boolean, columns array<int>, values array<float>"
    )
    rows = rows.toArrow().sort_by([("confirmed", "ascending"), ("id", "ascending")])
    columns, values = (
        pc.list_flatten(rows[name]).to_numpy() for name in ("columns", "values")
    )
    row_indices = lengths_to_parent_indices(
        pc.list_value_length(rows["columns"]).to_numpy()
    )
    return (
        SparseRows(row_indices, columns, values, len(rows)),
        rows["confirmed"].to_numpy(),
    )


def _extract_terms(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash and word position of every term occurrence, plus each text's word count."""
    words = split_alphanumeric_words(texts)
    hashed = words.hashed()
    long_indices = np.flatnonzero(words.ends - words.starts > _STEM_BYTES)
    stems = mix64(
        hash_spans(
            words.texts.values,
            words.starts[long_indices],
            words.starts[long_indices] + _STEM_BYTES,
        )
    )
    word_indices = np.append(np.arange(len(hashed.values)), long_indices)
    hashes = np.append(hashed.values, stems) >> 64 - _TERM_BITS
    rows = lengths_to_parent_indices(hashed.lengths)[word_indices]
    return (
        rows,
        hashes.view(np.int64),
        word_indices - hashed.offsets[rows],
        hashed.lengths,
    )


def _find_term_occurrences(
    texts: pa.Array, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the output of ``_extract_terms`` filtered to ``terms``, with term indices instead of hashes."""
    rows, hashes, positions, n_words = _extract_terms(texts)
    columns = pc.index_in(hashes, pa.array(terms)).fill_null(-1).to_numpy()
    matched = np.flatnonzero(columns >= 0)
    return rows[matched], columns[matched], positions[matched], n_words


def _features(rows: np.ndarray, columns: np.ndarray, n_words: np.ndarray) -> SparseRows:
    packed_keys, counts = np.unique(rows << 32 | columns, return_counts=True)
    rows, columns = np.divmod(packed_keys, 1 << 32)
    return SparseRows(
        rows,
        columns,
        np.tanh(counts / (n_words[rows] + _PADDING_WORDS) / _FULL_SHARE),
        len(n_words),
    )
