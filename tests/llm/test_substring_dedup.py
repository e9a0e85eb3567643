import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_words,
    get_ngrams,
    make_documents_df,
    split_words,
)
from tests.samples import fail_first_task_attempt
from widescore.llm import hidden_sources, passage_matching, queries
from widescore.llm.arrays import lengths_to_offsets
from widescore.llm.compact_windows import find_quorum_intervals, find_compact_windows
from widescore.llm.substring_dedup import (
    remove_repeated_passages,
    find_repeated_passages,
)


def cartesian_nodes(values, left, right, width):
    if right - left + 1 < width:
        return []
    centre = left + int(np.argmin(values[left : right + 1]))
    left_nodes = cartesian_nodes(values, left, centre - 1, width)
    right_nodes = cartesian_nodes(values, centre + 1, right, width)
    return [*left_nodes, (left, centre, right), *right_nodes]


@given(
    st.lists(st.integers(0, 90), min_size=1, max_size=5),
    st.integers(1, 20),
    st.integers(0, 999),
)
@settings(deadline=None, database=None)
def test_compact_windows_match_cartesian_tree_nodes_meeting_min_width(
    lengths, width, seed
):
    offsets = lengths_to_offsets(lengths)
    values = np.random.default_rng(seed).permutation(offsets[-1])
    windows = find_compact_windows(values, offsets, width)
    expected = [
        node
        for a, b in zip(offsets, offsets[1:])
        for node in cartesian_nodes(values, a, b - 1, width)
    ]
    assert list(zip(windows.left, windows.centre, windows.right)) == expected
    starts = [
        start
        for first, stop in zip(*windows.starts(width))
        for start in range(first, stop)
    ]
    assert starts == [
        start for a, b in zip(offsets, offsets[1:]) for start in range(a, b - width + 1)
    ]


@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(1, 9), st.integers(0, 3))),
    st.integers(1, 4),
)
@settings(deadline=None, database=None)
def test_interval_join_counts_each_hash_function_once(intervals, quorum):
    starts, lengths, hash_ids = np.array(intervals, np.int64).reshape(-1, 3).T
    actual = [
        point
        for a, b in zip(
            *find_quorum_intervals(starts, starts + lengths, hash_ids, quorum)
        )
        for point in range(a, b)
    ]
    assert actual == [
        p
        for p in range(40)
        if len({hash_id for a, n, hash_id in intervals if a <= p < a + n}) >= quorum
    ]


def test_removes_only_later_occurrences_of_passages(spark):
    long = generate_words(1, 200)
    shortest_match = generate_words(2, 50)
    too_short = generate_words(3, 49)
    split = generate_words(4, 60)
    near_duplicate = [*long[:60], "changed", *long[61:130], "two", "more", *long[130:]]
    # Cases are (passage, should_remove). The overlapping parts of ``split`` come first and mask its first full occurrence.
    cases = [
        (long, False),
        (long, True),
        (near_duplicate, True),
        ([word.upper() for word in long[20:90]], True),
    ]
    cases += [
        (shortest_match, False),
        (shortest_match, True),
        (too_short, False),
        (too_short, False),
    ]
    cases += [
        (split[:45], False),
        (split[15:], False),
        (split, False),
        (split, True),
        (split, True),
    ]
    cases += [(generate_words(5, 70) * 2, False)] + [(long, True)] * 100
    unique_words = [[f"own{i}x{pos}" for pos in range(70)] for i in range(len(cases))]
    contexts = [
        (words[: i % 40], words[40 : 40 + i * 7 % 30])
        for i, words in enumerate(unique_words)
    ]
    texts = [
        prefix + passage + suffix
        for (prefix, suffix), (passage, _) in zip(contexts, cases)
    ]
    rows = sorted(remove_repeated_passages(make_documents_df(spark, texts)).collect())
    for row, text, (prefix, suffix), (passage, should_remove) in zip(
        rows, texts, contexts, cases, strict=True
    ):
        assert row.text.split() == (
            prefix + suffix if should_remove else text
        ), row.doc_id
        assert row.n_removed_words == should_remove * len(passage)
    assert list(map(tuple, rows[1].passages)) == [(1, 201, 0)]


def find_near_duplicate_words(text, earlier_texts):
    """Return word positions in spans of 50+ words with Jaccard similarity >= 0.8 to an aligned span of an earlier text."""
    shingles = get_ngrams(text, 5)
    word_positions = set()
    for source in earlier_texts:
        source_positions = defaultdict(list)
        matches_by_shift = defaultdict(list)
        for pos, shingle in enumerate(get_ngrams(source, 5)):
            source_positions[shingle].append(pos)
        for pos, shingle in enumerate(shingles):
            for source_pos in source_positions[shingle]:
                matches_by_shift[source_pos - pos].append(pos)
        for matches in matches_by_shift.values():
            for (i, first), (j, last) in combinations(enumerate(matches), 2):
                length, n_shared = last - first + 1, j - i + 1
                if length >= 46 and n_shared / (2 * length - n_shared) >= 0.8:
                    word_positions.update(range(first, last + 5))
    return word_positions


def get_removed_words(spark, texts):
    word_positions = [set() for _ in texts]
    for doc_id, start, end, _ in find_repeated_passages(
        make_documents_df(spark, texts)
    ).collect():
        word_positions[doc_id].update(range(start, end))
    return word_positions


def test_detects_long_passages_when_no_single_window_meets_threshold(spark):
    texts = []
    for n_words in (57, 58, 60, 70, 80, 90, 100, 160):
        passage = generate_words(n_words, n_words)
        middle = n_words // 2
        # Synthetic near-duplicate with two words deliberately replaced.
        near_duplicate = [
            *passage[: middle - 1],
            "two",
            "edits",
            *passage[middle + 1 :],
        ]
        texts += [
            passage,
            generate_words(1000 + n_words, 9)
            + near_duplicate
            + generate_words(2000 + n_words, 9),
        ]
    expected = [
        find_near_duplicate_words(text, texts[:i]) for i, text in enumerate(texts)
    ]
    assert list(map(len, expected[1::2])) == [0, 58, 60, 70, 80, 90, 100, 160]
    assert get_removed_words(spark, texts) == expected


def test_detects_near_duplicates_masked_by_earlier_partial_matches(spark):
    texts = []
    for seed, n_partial_copies in enumerate([1, 1, 2, 5, 40]):
        passage = generate_words(seed, 60)
        # The last text is a synthetic near-duplicate with one word deliberately replaced.
        texts += [passage[:45], passage[15:]] * n_partial_copies + [
            passage,
            [*passage[:30], "changed", *passage[31:]],
        ]
    assert get_removed_words(spark, texts) == [
        set(range(60 * ("changed" in text))) for text in texts
    ]


def test_near_duplicates_made_of_frequent_lines_match_brute_force(spark):
    rng = random.Random(0)
    lines = [generate_words(seed, 20) for seed in range(12)]
    texts = [sum(rng.sample(lines, 4), []) for _ in range(100)]
    # Synthetic near-duplicates, each with one word deliberately replaced.
    texts += [
        [*text[:40], f"changed{i}", *text[41:]] for i, text in enumerate(texts[50:])
    ]
    expected = [
        find_near_duplicate_words(text, texts[:i]) for i, text in enumerate(texts)
    ]
    assert all(len(word_positions) == 80 for word_positions in expected[100:])
    assert get_removed_words(spark, texts) == expected


def test_avoids_all_pairs_comparison_for_texts_just_below_threshold(spark, monkeypatch):
    passage = generate_words(0, 54)
    original_pairs = hidden_sources._pairs
    pair_counts = []

    def spy_pairs(candidates, sources):
        pairs = original_pairs(candidates, sources)
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(hidden_sources, "_pairs", spy_pairs)
    # Synthetic variants with a pairwise Jaccard similarity of 44 / 56, deliberately just below the 0.8 threshold.
    texts = [[*passage[:26], f"own{i}", f"edit{i}", *passage[28:]] for i in range(300)]
    assert not any(get_removed_words(spark, texts))
    assert sum(pair_counts) < len(texts)
    # A variant that omits the two edited words has a similarity of 44 / 54 with all the others.
    texts[200] = passage[:26] + passage[28:]
    assert get_removed_words(spark, texts) == [
        set(range(len(text) * (i >= 200))) for i, text in enumerate(texts)
    ]
    assert sum(pair_counts) < 2 * len(texts)


def test_keeps_periodic_text_only_in_first_document_regardless_of_length(spark):
    passages = [
        pattern * n_repeats
        for pattern in (["ha"], ["tick", "tock"], generate_words(0, 7))
        for n_repeats in (60, 400, 150)
    ]
    texts = [
        [f"before{i}", *passage, f"after{i}"] for i, passage in enumerate(passages)
    ]
    rows = sorted(remove_repeated_passages(make_documents_df(spark, texts)).collect())
    assert [row.n_removed_words for row in rows] == [
        len(passage) * (i % 3 > 0) for i, passage in enumerate(passages)
    ]


def test_repeated_word_collapses_to_two_shingle_position_ranges():
    batch = pa.record_batch(
        {"id": [7], "text": ["ha " * 504], "stretches": [[{"start": 0, "stop": 455}]]}
    )
    positions = passage_matching.get_shingle_positions(
        passage_matching.extract_span_shingles(batch, passage_matching.PassageParams())
    )
    assert (positions["pos"].to_pylist(), positions["last_pos"].to_pylist()) == (
        [0, 1],
        [0, 499],
    )


def test_sources_with_same_partial_match_are_pruned_together(monkeypatch):
    # Synthetic periodic texts. The candidate is the last text, and only the last source contains both of its patterns.
    texts = ["ha " * 45 + " ".join(generate_words(seed, 45)) for seed in range(200)] + [
        "ha " * 45 + "ho " * 45
    ] * 2
    params = passage_matching.PassageParams()
    original_similar_ranges = passage_matching._similar_ranges
    position_counts = []
    chunks = passage_matching.extract_chunks(
        np.arange(202), pa.array(texts), pa.array([[-1, 0, 1]] * 202), params
    )
    candidate = {
        "id": 201,
        "start": 0,
        "stop": 41,
        "shift": 0,
        "last_shift": 0,
        "cuts": [{"start": 0, "end": 1}],
    }
    candidate_pairs = pa.Table.from_pylist(
        [candidate | {"source": source_id} for source_id in range(201)]
    )

    def spy_similar_ranges(positions, *args):
        position_counts.append(len(positions))
        return original_similar_ranges(positions, *args)

    monkeypatch.setattr(passage_matching, "_similar_ranges", spy_similar_ranges)
    matches = passage_matching.verify_suspects(
        candidate_pairs, pa.table(chunks), params
    )
    assert matches.to_pylist() == [{"id": 201, "source": 200, "start": 0, "stop": 41}]
    assert sum(position_counts) < 300


def test_removes_all_shared_windows_regardless_of_partitioning_or_retries(spark):
    rng = random.Random(0)
    fragments = [generate_words(seed, 10 + 2 * seed) for seed in range(8)]
    texts = [sum(rng.choices(fragments, k=rng.randint(1, 9)), []) for _ in range(120)]
    passages = sorted(
        find_repeated_passages(make_documents_df(spark, texts, partitions=1)).collect()
    )
    assert passages == sorted(
        find_repeated_passages(
            fail_first_task_attempt(make_documents_df(spark, texts, partitions=7))
        ).collect()
    )
    masked_texts = [list(text) for text in texts]
    for doc_id, start, end, source_id in passages:
        assert source_id < doc_id and end - start >= 50
        masked_texts[doc_id][start:end] = [None] * (end - start)
    doc_freq = Counter(
        window
        for text in masked_texts
        for window in set(get_ngrams(text, 50))
        if None not in window
    )
    assert max(doc_freq.values()) == 1


def test_removes_repeated_passages_without_broadcast_joins(spark, beyond_broadcast):
    passage = generate_words(0, 80)
    prefixes = [generate_words(seed, 30) for seed in range(1, 60)]
    rows = sorted(
        remove_repeated_passages(
            make_documents_df(spark, [prefix + passage for prefix in prefixes])
        ).collect()
    )
    assert [row.text.split() for row in rows] == [prefixes[0] + passage, *prefixes[1:]]


def test_query_removes_only_passages_found_in_earlier_documents(spark, data_dir):
    originals = (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    seen_shingles, seen_windows = set(), set()
    for row, original in zip(
        sorted(queries.substring_dedup(spark, data_dir).collect()),
        originals,
        strict=True,
    ):
        words = split_words(original)
        assert row.has_repeats == (row.text != original) == bool(row.passages)
        assert len(split_words(row.text)) == len(words) - row.n_removed_words
        for start, end, _ in row.passages:
            assert (
                np.mean(
                    [
                        shingle in seen_shingles
                        for shingle in get_ngrams(words[start:end], 5)
                    ]
                )
                >= 0.8
            )
        retained_windows = set(get_ngrams(split_words(row.text), 50)) & set(
            get_ngrams(words, 50)
        )
        assert not retained_windows & seen_windows
        seen_windows |= retained_windows
        seen_shingles.update(get_ngrams(words, 5))


def test_handles_edge_case_texts_nulls_duplicate_rows_and_column_name_collisions(spark):
    long_text = " ".join(generate_words(1, 60_000))
    texts = [*EDGE_CASE_TEXTS, long_text, long_text, long_text, long_text, long_text]
    ids = [*range(len(EDGE_CASE_TEXTS)), -1, -1, 99, 99, None]
    documents = make_documents_df(spark, texts, ids).withColumns(
        {name: lit(7) for name in ("id", "cut", "owner", "passages")}
    )
    rows = remove_repeated_passages(documents).collect()
    expected = [
        (doc_id, "" if doc_id == 99 else text) for doc_id, text in zip(ids, texts)
    ]
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(expected)
    assert {(row.id, row.cut, row.owner) for row in rows} == {(7, 7, 7)}


def test_handles_empty_input(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []
