import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_words,
    get_ngrams,
    make_documents_df,
    split_words,
)
from widescore.llm import queries
from widescore.llm.arrays import lengths_to_offsets
from widescore.llm.bm25 import Bm25Index
from widescore.llm.decontamination import LeakParams, drop_contaminated, find_leaks
from widescore.llm.texts import Ragged


def make_ragged(lists):
    return Ragged(np.concatenate(lists), lengths_to_offsets(list(map(len, lists))))


@pytest.mark.parametrize(
    ("threshold", "block_entries"), [(0.1, 8), (0.3, 1), (0.5, 8), (0.35, 64)]
)
def test_wand_matches_exhaustive_scoring(threshold, block_entries):
    rng = np.random.default_rng(0)
    entries = [
        (rng.zipf(1.3, rng.integers(1, 25)) % 400).astype(np.uint64) for _ in range(100)
    ]
    passages = [
        np.unique(rng.zipf(1.2, rng.integers(0, 150)) % 450).astype(np.uint64)
        for _ in range(200)
    ]
    doc_freq = Counter(w for entry in entries for w in set(entry))
    mean_length = np.mean(list(map(len, entries)))
    expected = {}
    for entry_id, entry in enumerate(entries):
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        idf = {
            word: math.log(1 + (100 - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5))
            for word in entry
        }
        weights = {
            word: idf[word] * tf * 2.2 / (tf + length_norm)
            for word, tf in Counter(entry).items()
        }
        for query_id, passage in enumerate(passages):
            if (
                score := sum(weights.get(word, 0) for word in passage)
                / sum(weights.values())
            ) >= threshold:
                expected[query_id, entry_id] = score
    index = Bm25Index(make_ragged(entries), block_entries)
    known_terms = [terms[terms >= 0] for terms in map(index.terms_of, passages)]
    query_ids, entry_ids, scores = index.search(make_ragged(known_terms), threshold)
    assert len(scores) == len(expected) > 20
    assert dict(
        zip(zip(query_ids.tolist(), entry_ids.tolist()), scores)
    ) == pytest.approx(expected)


@pytest.mark.parametrize("params", [LeakParams(), LeakParams(index_bytes=3000)])
def test_detects_injected_items_at_every_offset(spark, params):
    items = [
        generate_words(seed, n_words)
        for seed, n_words in enumerate([8, 14, 31, 32, 33, 59, 400, 40])
    ]
    texts = [
        generate_words(100 + i, i) + items[i % 7] + generate_words(500 + i, i * 3 % 50)
        for i in range(140)
    ]
    altered_texts = [
        [f"“{word.upper()}”," for word in items[7]],
        replace_random_words(items[7], 2, 0),
        items[6][100:170],
    ]
    clean_texts = [sorted(items[7]), items[7][:6], generate_words(9, 50_000)]
    benchmark = make_documents_df(spark, items).toDF("item_id", "text")
    leaks = sorted(
        find_leaks(
            make_documents_df(spark, texts + altered_texts + clean_texts),
            benchmark,
            params,
        ).collect()
    )
    assert [row[:2] for row in leaks] == [(i, i % 7) for i in range(140)] + [
        (140, 7),
        (141, 7),
        (142, 6),
    ]
    assert {row[2:] for row in leaks[:141]} == {(1.0, 1.0, 1.0)}


def test_detects_question_overlap_of_at_least_half_regardless_of_score(spark):
    item = generate_words(0, 58)
    # The other items contain the middle words in reverse order, which sharply lowers those words' IDF.
    benchmark = make_documents_df(
        spark, [item, *(item[45:10:-1] + generate_words(i, 5) for i in range(1, 9))]
    ).toDF("item_id", "text")
    spans = [
        (start, start + size) for size in (21, 22, 26) for start in range(59 - size)
    ]
    texts = [
        generate_words(100 + i, i) + item[start:end] + generate_words(500 + i, 20)
        for i, (start, end) in enumerate(spans)
    ]
    leaks = find_leaks(make_documents_df(spark, texts), benchmark).collect()
    overlaps = {
        (i, 0): (min(end, 44) - start) / 44 for i, (start, end) in enumerate(spans)
    }
    assert {row[:2]: row.question_overlap for row in leaks} == {
        key: overlap for key, overlap in overlaps.items() if overlap >= 0.5
    }
    assert all(0 < row.score <= 1 for row in leaks)


def test_reports_question_and_answer_overlap_separately(spark):
    question, long_answer, other_question = (
        " ".join(generate_words(seed, size)) for seed, size in enumerate([9, 60, 20])
    )
    items = [("long", question, long_answer), ("short", other_question, "42")]
    benchmark = spark.createDataFrame(
        items, "item_id string, question string, answer string"
    )
    documents = make_documents_df(
        spark,
        [
            question,
            f"{question}? {long_answer}",
            f"{other_question}. The answer is 42.",
            other_question,
            "42",
        ],
    )
    leaks = (
        find_leaks(documents, benchmark, question_col="question", answer_col="answer")
        .drop("score")
        .collect()
    )
    assert sorted(map(tuple, leaks)) == [
        (0, "long", 1, 0),
        (1, "long", 1, 1),
        (2, "short", 1, 1),
        (3, "short", 1, 0),
    ]


def test_handles_nulls_duplicate_rows_empty_input_and_column_name_collisions(spark):
    item = generate_words(1, 20)
    benchmark = make_documents_df(
        spark, [item, item, None, "", "one"], [None, None, 1, 2, 3]
    ).toDF("item_id", "text")
    ids = [*range(len(EDGE_CASE_TEXTS)), 99, 99, None]
    documents = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, item, item, item], ids
    ).withColumn("leaked_id", lit(0))
    leaks = find_leaks(documents, benchmark)
    assert [row[:2] for row in leaks.collect()] == [(99, None)]
    clean_df = drop_contaminated(documents, leaks)
    assert clean_df.columns == documents.columns and {
        row.doc_id for row in clean_df.collect()
    } == set(ids) - {99}
    assert (
        find_leaks(documents.limit(0), benchmark).isEmpty()
        and find_leaks(documents, benchmark.limit(0)).isEmpty()
    )


def test_query_flags_all_verbatim_items_and_requires_ngram_overlap(spark, data_dir):
    texts, items = (
        dict(
            zip(
                *pq.read_table(f"{data_dir}/{name}.parquet")
                .select([0, 1])
                .to_pydict()
                .values()
            )
        )
        for name in ("documents", "benchmark")
    )
    rows = queries.benchmark_leaks(spark, data_dir).collect()
    assert len(rows) == len(texts) and any(row.contaminated for row in rows)
    for row in rows:
        assert {
            item_id for item_id, item in items.items() if item in texts[row.doc_id]
        } <= set(row.item_ids)
        for item_id in row.item_ids:
            assert set(get_ngrams(split_words(items[item_id]), 6)) & set(
                get_ngrams(split_words(texts[row.doc_id]), 6)
            )
