import hashlib
import zlib
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    generate_words,
    make_documents_df,
)
from widescore.llm import queries
from widescore.llm.bpe import Vocabulary, token_ids
from widescore.llm.sentence_pieces import decode_pieces, encode_pieces
from widescore.llm.token_counts import count_tokens, find_single_token_strings
from widescore.llm.token_store import read_token_store, write_token_store
from widescore.llm.vocabularies import vocabulary_path

# Synthetic fragments that exercise edge cases in pre-tokenization and word boundary marking.
FRAGMENTS = [
    *"ab Z1.,'\n\t\u00a0\u2003éß×÷ÿ▁日",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
    "\x1c",
    "\u0085",
]


@cache
def load_reference_tokenizer(name=queries.BYTE_VOCABULARY):
    return Tokenizer.from_file(vocabulary_path(name))


@cache
def encoder():
    return Vocabulary(load_reference_tokenizer().to_str()).encoder()


def get_reference_token_ids(text, name=queries.BYTE_VOCABULARY):
    return (
        load_reference_tokenizer(name).encode(text or "", add_special_tokens=False).ids
    )


def make_edge_case_texts():
    rng = np.random.default_rng(0)
    return [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(0, 30_000)),
        *("".join(rng.choice(FRAGMENTS, 12)) for _ in range(1000)),
    ]


@pytest.fixture(scope="module")
def given_texts(data_dir):
    documents = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    return dict(
        zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist(), strict=True)
    )


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
@settings(deadline=None, database=None, max_examples=300)
def test_chunked_encoding_matches_reference_tokenizer(texts):
    assert [ids.tolist() for ids in encoder()(pa.array(texts)).lists()] == list(
        map(get_reference_token_ids, texts)
    )


def test_single_token_strings_exclude_tokens_unreachable_by_merges():
    vocab = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(BPE(vocab, [("a", "b"), ("b", "c"), ("a", "bc")]))
    assert find_single_token_strings(tokenizer) == set(vocab) - {"abc"}


@pytest.mark.parametrize("name", [queries.BYTE_VOCABULARY, "word_bpe_49k.json"])
def test_token_counts_match_reference_tokenizer(spark, name):
    texts = make_edge_case_texts()
    documents_df = make_documents_df(spark, texts, [None] * len(texts)).withColumn(
        "n_tokens", lit("mine")
    )
    rows = count_tokens(documents_df, vocabulary_path(name)).collect()
    assert Counter((row.text, row.n_tokens) for row in rows) == Counter(
        (t, len(get_reference_token_ids(t, name))) for t in texts
    )
    assert (
        count_tokens(make_documents_df(spark, []), vocabulary_path(name)).collect()
        == []
    )


def test_count_tokens_does_not_shuffle(spark):
    texts_df = spark.range(10).select(col("id").cast("string").alias("text"))
    assert "Exchange" not in get_physical_plan(
        count_tokens(texts_df, vocabulary_path(queries.BYTE_VOCABULARY))
    )


def test_token_counts_query(spark, data_dir, given_texts):
    counts = {
        doc_id: (len(text.encode()), len(get_reference_token_ids(text)))
        for doc_id, text in given_texts.items()
    }
    expected = [
        (doc_id, n_bytes, n_tokens, n_tokens > 512)
        for doc_id, (n_bytes, n_tokens) in counts.items()
    ]
    assert (
        sorted(map(tuple, queries.token_counts(spark, data_dir).collect())) == expected
    )


def test_token_store_round_trip_query(spark, data_dir, given_texts):
    expected, start = [], 0
    for doc_id, text in given_texts.items():
        ids = np.array([*get_reference_token_ids(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.token_store_round_trip(spark, data_dir).collect()))
        == expected
    )


def test_token_store_random_access_needs_only_index_and_dictionary(spark, tmp_path):
    texts = [
        " ".join(generate_words(seed % 5, 30) + generate_words(seed, 3))
        for seed in range(600)
    ]
    store_dir = tmp_path / "a store"
    token_ids_col = token_ids("text", vocabulary_path(queries.BYTE_VOCABULARY))
    write_token_store(
        make_documents_df(spark, texts).withColumn("token_ids", token_ids_col),
        str(store_dir),
        50_257,
        n_shards=3,
    )
    (manifest,), index = pq.read_table(
        store_dir / "manifest"
    ).to_pylist(), pq.read_table(store_dir / "index").sort_by("id")
    assert index.sort_by([("file", "ascending"), ("offset", "ascending")]).equals(index)
    entry = index.to_pylist()[321]
    assert (
        entry["dictionary_sha256"] == hashlib.sha256(manifest["dictionary"]).hexdigest()
    )
    frame = (store_dir / "frames" / entry["file"]).read_bytes()[entry["offset"] :][
        : entry["n_bytes"]
    ]
    decompressed = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(manifest["dictionary"])
    ).decompress(frame)
    assert np.frombuffer(decompressed, "<u2").tolist() == get_reference_token_ids(
        texts[321]
    )
    assert len(frame) < len(zstandard.compress(decompressed)) / 2

    # Orphaned files from failed task attempts must be ignored on read.
    Path(store_dir, "frames", "000000-lost.zst").write_bytes(b"made-up rubbish")
    selected_rows = read_token_store(
        spark, str(store_dir), spark.range(5, 600, 97)
    ).collect()
    assert {row.doc_id: row.token_ids for row in selected_rows} == {
        doc_id: get_reference_token_ids(texts[doc_id]) for doc_id in range(5, 600, 97)
    }


def test_token_store_round_trips_edge_cases_and_large_token_ids(spark, tmp_path):
    rows = [
        (None, [1]),
        (-3, None),
        (0, []),
        (5, [99_999] * 200_000),
        (6, [7, 8]),
        (6, [7, 8]),
    ]
    df = spark.createDataFrame(rows, "doc_id long, token_ids array<int>").withColumn(
        "shard", lit("mine")
    )
    write_token_store(df, f"{tmp_path}/odd", 100_000)
    actual = (
        read_token_store(spark, f"{tmp_path}/odd").orderBy("doc_id", "start").collect()
    )
    assert [(row.doc_id, row.token_ids) for row in actual] == [
        (doc_id, ids or []) for doc_id, ids in rows
    ]
    assert [row.start for row in actual] == [0, 1, 1, 1, 200_001, 200_003]
    write_token_store(df.limit(0), f"{tmp_path}/empty", 100_000)
    assert read_token_store(spark, f"{tmp_path}/empty").collect() == []
    with pytest.raises(Exception, match="Token ids must lie between"):
        write_token_store(df, f"{tmp_path}/narrow", 50_000)


def test_sentencepiece_round_trip_matches_reference_processor(spark):
    path, texts = vocabulary_path(queries.PIECE_VOCABULARY), make_edge_case_texts()
    processor = SentencePieceProcessor(model_file=path)
    doc_ids = [*range(len(texts)), None, 4]
    texts += ["no id", texts[4]]
    encoded_df = encode_pieces(
        make_documents_df(spark, texts, doc_ids).withColumn("block", lit("mine")), path
    )
    actual = encoded_df.withColumn(
        "decoded", decode_pieces("token_ids", path)
    ).collect()
    reference_ids = [processor.encode(text or "") for text in texts]
    expected = [
        (doc_id, tuple(piece_ids), processor.decode(piece_ids) or "")
        for doc_id, piece_ids in zip(doc_ids, reference_ids, strict=True)
    ]
    assert Counter(
        (row.doc_id, tuple(row.token_ids), row.decoded) for row in actual
    ) == Counter(expected)
    assert encode_pieces(make_documents_df(spark, []), path).collect() == []


def test_sentencepiece_round_trip_query(spark, data_dir, given_texts):
    processor = SentencePieceProcessor(
        model_file=vocabulary_path(queries.PIECE_VOCABULARY)
    )
    expected = []
    for doc_id, text in given_texts.items():
        ids = processor.encode(text)
        hash_inputs = ",".join(map(str, ids)), processor.decode(ids)
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert (
        sorted(map(tuple, queries.sentence_piece_round_trip(spark, data_dir).collect()))
        == expected
    )
