"""Detect benchmark contamination in training documents: BM25 and n-gram retrieval, verified by n-gram overlap."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from widescore.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
)
from widescore.llm.bm25 import Bm25Index
from widescore.llm.frames import select_texts_with_id, get_unused_column_name
from widescore.llm.texts import (
    Ragged,
    split_alphanumeric_words,
    hash_shingles,
    slice_text_batch,
)
from widescore.runtime import (
    broadcast_if_small,
    checkpoint,
    scoped_broadcast,
    repartition_if_single_file,
)

_METRIC_COLUMNS = ("score", "question_overlap", "answer_overlap")


@dataclass(frozen=True)
class LeakParams:
    """Parameters for deciding whether a document contains a benchmark item.

    Items are indexed as entries of up to ``entry_words`` words, and documents are queried as passages of twice that
    length with 50% overlap. A passage retrieves an entry if it reaches ``min_score`` times the entry's BM25 self-score.
    Partial quotes can score lower, so a passage also retrieves items that share an n-gram with it and could meet the
    overlap threshold. A candidate has leaked if shared n-grams of ``run_words`` words cover ``min_overlap`` of its
    question or of the whole item, or at least ``entry_words`` words. Up to about ``index_bytes`` of items are
    broadcast at a time; a larger benchmark is searched in several passes, each with its own term statistics.
    """

    entry_words: int = 32
    min_score: float = 0.5
    run_words: int = 4
    min_overlap: float = 0.5
    index_bytes: int = 8 * 1024 * 1024

    def __post_init__(self):
        if not (0 < self.min_score < 1 and 0 < self.min_overlap <= 1):
            raise ValueError("min_score must lie in (0, 1) and min_overlap in (0, 1]")


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    params: LeakParams = LeakParams(),
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    question_col: str = "text",
    answer_col: str | None = None,
) -> DataFrame:
    """Return ``(id_col, item_id, score, question_overlap, answer_overlap)`` for each document and leaked item.

    Matching ignores case and punctuation. The overlaps are the fractions of question and answer words matched.
    Without ``answer_col``, the last quarter of an item is treated as its answer. An empty part has overlap 0.

    Null or blank texts, documents with a null id and items shorter than ``run_words`` never match. A null item id
    is reported as null, duplicate rows are collapsed, other columns are ignored, and empty input returns no rows.
    Documents are never shuffled.
    """
    answer = lit(None) if answer_col is None else coalesce(answer_col, lit(""))
    qa_columns = col(question_col).cast("string").alias("question"), answer.cast(
        "string"
    ).alias("answer")
    items = benchmark.select(col(item_col).alias("item_id"), *qa_columns).distinct()
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "question", "answer")))
    ).first()[0]
    n_passes = math.ceil((total_bytes or 1) / params.index_bytes)
    texts = repartition_if_single_file(
        select_texts_with_id(documents, id_col, text_col)
    )
    pass_id = pmod(xxhash64(*items.columns), n_passes)
    matches = reduce(
        DataFrame.union,
        [
            _search_benchmark_items(texts, items.filter(pass_id == i), params)
            for i in range(n_passes)
        ],
    )
    return matches.groupBy(col("id").alias(id_col), "item_id").agg(
        *(F.max(name).alias(name) for name in _METRIC_COLUMNS)
    )


def drop_contaminated(
    documents: DataFrame, leaks: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, preserving all columns."""
    leaked_id_col = get_unused_column_name(documents, "leaked_id")
    leaked_ids = broadcast_if_small(
        leaks.select(col(id_col).alias(leaked_id_col)).distinct()
    )
    return documents.join(leaked_ids, col(id_col) == col(leaked_id_col), "left_anti")


class ItemIndex:
    """Search index for finding benchmark items in batches of texts."""

    def __init__(self, items: pa.RecordBatch, params: LeakParams):
        self._params, self._items = params, []
        entries, entry_items = [], []
        questions, answers = (
            split_alphanumeric_words(items[name]).hashed().lists()
            for name in ("question", "answer")
        )
        for item_idx, (question, answer, raw_answer) in enumerate(
            zip(questions, answers, items["answer"], strict=True)
        ):
            words = np.concatenate([question, answer])
            question_length = (
                len(question) if raw_answer.is_valid else len(words) - len(words) // 4
            )
            self._items.append((words, question_length))
            if len(words) >= params.run_words:
                chunks = np.array_split(
                    words, math.ceil(len(words) / params.entry_words)
                )
                # Index a short question separately, since it could not retrieve its entry without the answer.
                chunks += (
                    [words[:question_length]]
                    if params.run_words <= question_length < 0.7 * len(chunks[0])
                    else []
                )
                entries += chunks
                entry_items += [item_idx] * len(chunks)
        self._entry_items = np.array(entry_items)
        offsets = lengths_to_offsets(list(map(len, entries)))
        self._index = (
            Bm25Index(Ragged(np.concatenate(entries), offsets)) if entries else None
        )
        if entries:
            self._index_runs()

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, int, float, float, float]]:
        """Yield ``(text index, item index, score, question_overlap, answer_overlap)`` for each item occurrence."""
        if self._index is None:
            return
        params = self._params
        words = split_alphanumeric_words(texts).hashed()
        passage_offsets = lengths_to_offsets(words.lengths // params.entry_words + 1)
        terms = self._passages(words, passage_offsets)
        passages, entries, scores = self._index.search(terms, params.min_score)
        ngram_passages, ngram_items = (
            np.array(list(self._quotes(words, passage_offsets)), np.int64)
            .reshape(-1, 2)
            .T
        )
        passages = np.append(passages, ngram_passages)
        items = np.append(self._entry_items[entries], ngram_items)
        order = np.lexsort((passages, items))
        passages = passages[order]
        items = items[order]
        scores = np.append(scores, np.zeros(len(ngram_items)))[order]
        rows = np.searchsorted(passage_offsets, passages, side="right") - 1
        for first, count in zip(
            *find_runs(items, rows, np.cumsum(np.diff(passages, prepend=0) > 1)),
            strict=True,
        ):
            row, (item_words, question_length) = rows[first], self._items[items[first]]
            start, end = (
                passages[[first, first + count - 1]] - passage_offsets[row] + [0, 2]
            ) * params.entry_words
            text_words = words.values[words.offsets[row] : words.offsets[row + 1]]
            context = text_words[
                max(start - len(item_words), 0) : end + len(item_words)
            ]
            overlap_mask = _get_ngram_overlap_mask(
                item_words, context, params.run_words
            )
            question_overlap = overlap_mask[:question_length].sum() / max(
                question_length, params.run_words
            )
            if (
                max(question_overlap, overlap_mask.mean()) >= params.min_overlap
                or overlap_mask.sum() >= params.entry_words
            ):
                answer = item_words[question_length:]
                answer_mask = overlap_mask[question_length:] | _get_ngram_overlap_mask(
                    answer, context, np.clip(len(answer), 1, params.run_words)
                )
                group = slice(first, first + count)
                best_score = min(
                    scores[group].max()
                    or self._best_score(terms, passages[group], items[first]),
                    1.0,
                )
                yield row, items[first], round(
                    best_score, 9
                ), question_overlap, answer_mask.sum() / max(len(answer), 1)

    def _index_runs(self) -> None:
        """Build an inverted index of n-gram positions and compute the minimum matched words for each item to leak."""
        params, (words, question_lengths) = self._params, zip(*self._items)
        ngrams = hash_shingles(
            Ragged(np.concatenate(words), lengths_to_offsets(list(map(len, words)))),
            params.run_words,
        )
        self._run_places = concat_ranges(np.arange(len(words)) << 32, ngrams.lengths)[
            np.argsort(ngrams.values)
        ]
        self._runs, self._run_sizes = np.unique(ngrams.values, return_counts=True)
        self._run_starts = lengths_to_offsets(self._run_sizes)
        self._least_covered = np.minimum(
            np.floor(params.min_overlap * np.array(question_lengths)),
            params.entry_words,
        )

    def _quotes(
        self, words: Ragged, passage_offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(passage, item)`` pairs sharing an n-gram, skipping items with too little overlap in the full text."""
        ngram_size = self._params.run_words
        ngrams = hash_shingles(words, ngram_size)
        ngram_ids = (
            pc.index_in(ngrams.values, pa.array(self._runs)).fill_null(-1).to_numpy()
        )
        hit_positions = np.flatnonzero(ngram_ids >= 0)
        hit_offsets = np.searchsorted(hit_positions, ngrams.offsets)
        for row in np.flatnonzero(np.diff(hit_offsets)):
            row_hits = hit_positions[hit_offsets[row] : hit_offsets[row + 1]]
            matched_ids = np.unique(ngram_ids[row_hits])
            postings = self._run_places[
                concat_ranges(
                    self._run_starts[matched_ids], self._run_sizes[matched_ids]
                )
            ]
            order = np.argsort(postings)
            postings = postings[order]
            matched_ids = np.repeat(matched_ids, self._run_sizes[matched_ids])[order]
            starts, counts = find_runs(postings >> 32)
            n_covered = np.add.reduceat(
                np.minimum(np.diff(postings, prepend=-ngram_size), ngram_size), starts
            )
            is_candidate = n_covered >= self._least_covered[postings[starts] >> 32]
            for start, count in zip(
                starts[is_candidate], counts[is_candidate], strict=True
            ):
                shared_positions = (
                    row_hits[
                        np.isin(ngram_ids[row_hits], matched_ids[start : start + count])
                    ]
                    - ngrams.offsets[row]
                )
                for passage_idx in np.unique(
                    shared_positions // self._params.entry_words
                ):
                    yield passage_offsets[row] + passage_idx, postings[start] >> 32

    def _best_score(self, terms: Ragged, passages: np.ndarray, item_idx: int) -> float:
        entries = np.arange(
            *np.searchsorted(self._entry_items, [item_idx, item_idx + 1])
        )
        queries = (
            terms.values[terms.offsets[passage] : terms.offsets[passage + 1]]
            for passage in passages
        )
        return max(self._index.scores(query, entries).max() for query in queries)

    def _passages(self, words: Ragged, passage_offsets: np.ndarray) -> Ragged:
        """Return each passage's distinct indexed terms. Words in its first half also belong to the previous passage."""
        terms = self._index.terms_of(words.values)
        positions = np.flatnonzero(terms >= 0)
        rows = lengths_to_parent_indices(
            np.diff(np.searchsorted(positions, words.offsets))
        )
        passage_indices = (positions - words.offsets[rows]) // self._params.entry_words
        keys = (passage_offsets[rows] + passage_indices) << 32 | terms[positions]
        keys = np.sort(np.concatenate([keys, keys[passage_indices > 0] - (1 << 32)]))
        keys = keys[find_runs(keys)[0]]
        return Ragged(
            keys & 0xFFFFFFFF,
            np.searchsorted(keys, np.arange(passage_offsets[-1] + 1) << 32),
        )


def _search_benchmark_items(
    texts: DataFrame, items: DataFrame, params: LeakParams
) -> DataFrame:
    local_items = items.toArrow().sort_by(
        [(name, "ascending") for name in items.columns]
    )
    local_items = pa.RecordBatch.from_arrays(
        [column.combine_chunks() for column in local_items.columns],
        local_items.schema.names,
    )
    with scoped_broadcast(
        texts.sparkSession, (local_items["item_id"], ItemIndex(local_items, params))
    ) as broadcast_index:

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            item_ids, index = broadcast_index.value
            for batch in (
                batch[row_slice]
                for batch in batches
                for row_slice in slice_text_batch(batch["text"])
            ):
                if matches := list(index.leaks(batch["text"])):
                    row_indices, item_indices, *metrics = map(np.array, zip(*matches))
                    id_columns = {
                        "id": batch["id"].take(row_indices),
                        "item_id": item_ids.take(item_indices),
                    }
                    yield pa.record_batch(
                        id_columns | dict(zip(_METRIC_COLUMNS, metrics, strict=True))
                    )

        schema_fields = [
            "id long",
            f"item_id {dict(items.dtypes)['item_id']}",
            *(f"{name} double" for name in _METRIC_COLUMNS),
        ]
        return checkpoint(texts.mapInArrow(search_partition, ", ".join(schema_fields)))


def _get_ngram_overlap_mask(
    item: np.ndarray, text: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return a mask of the item's words that are covered by an n-gram also present in the text."""
    if min(len(item), len(text)) < ngram_size:
        return np.zeros(len(item), bool)
    item_ngrams, text_ngrams = hash_shingles(
        Ragged(
            np.concatenate([item, text]), lengths_to_offsets([len(item), len(text)])
        ),
        ngram_size,
    ).lists()
    return (
        np.convolve(np.isin(item_ngrams, text_ngrams, kind="sort"), np.ones(ngram_size))
        > 0
    )
