import pandas as pd
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, replace_random_words, generate_words
from widescore.llm.queries import PIECE_VOCABULARY
from widescore.llm.tables import read_corpus_table
from widescore.llm.vocabularies import vocabulary_path

PASSAGE = generate_words(1, 80)
ITEM = generate_words(2, 25)
CLEAN_DOCS = [generate_words(100 + i, 120) for i in range(200)]

# Synthetic corpus, in order: clean documents, toxic documents, duplicates, a shared passage, a benchmark leak, edge cases.
TOXIC_DOCS = [generate_words(500 + i, 100) + ["zork"] * 3 for i in range(30)]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    replace_random_words(CLEAN_DOCS[1], 1, 0),
    generate_words(3, 90) + PASSAGE,
    PASSAGE + generate_words(4, 90),
    PASSAGE,
]
DUPLICATE_DOCS += [generate_words(5, 99) + ITEM]
TEXTS = [" ".join(words) for words in CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS] + [
    text for text in EDGE_CASE_TEXTS if text != "ONE"
]


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("corpus")
    documents = pd.DataFrame(
        {"doc_id": range(len(TEXTS)), "text": TEXTS, "lang": "xx", "source": "test"}
    )
    documents.assign(n_chars=documents.text.str.len().astype("Int64")).to_parquet(
        base_dir / "documents.parquet"
    )
    labels = pd.DataFrame(
        {"doc_id": range(230), "quality": 1, "toxic": [0] * 200 + [1] * 30}
    )
    labels.to_parquet(base_dir / "labels.parquet")
    pd.DataFrame({"item_id": [0], "text": [" ".join(ITEM)]}).to_parquet(
        base_dir / "benchmark.parquet"
    )
    return str(base_dir)


def test_applies_all_stages_and_reuses_outputs_on_rerun(
    spark, corpus_dir, tmp_path, monkeypatch
):
    expected = {
        doc_id: TEXTS[doc_id] for doc_id in [*range(200), 232, *range(236, len(TEXTS))]
    }
    expected[233] = " ".join(generate_words(4, 90))
    encode = SentencePieceProcessor(model_file=vocabulary_path(PIECE_VOCABULARY)).encode
    rows = corpus_pipeline.run_stages(spark, corpus_dir, str(tmp_path)).collect()
    assert {row.doc_id: row.token_ids for row in rows} == {
        doc_id: encode(text or "") for doc_id, text in expected.items()
    }
    stage_outputs = [
        pd.read_parquet(stage_dir) for stage_dir in sorted(tmp_path.glob("*/[1-4]_*"))
    ]
    assert [len(TEXTS) - len(output) for output in stage_outputs] == [30, 32, 33, 34]
    for output in stage_outputs:
        assert list(output) == ["doc_id", "text", "lang", "source", "n_chars"]
        assert (output.n_chars == output.text.str.len())[output.text.notna()].all()

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES],
    )
    assert corpus_pipeline.run_stages(spark, corpus_dir, str(tmp_path)).count() == len(
        expected
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_handle_nulls_duplicate_rows_column_name_collisions_and_empty_input(
    spark, corpus_dir, stage
):
    documents = read_corpus_table(spark, corpus_dir, "documents").where("doc_id < 3")
    null_row_df = spark.range(1).select(
        *(lit(None).cast(dtype).alias(name) for name, dtype in documents.dtypes)
    )
    colliding_cols = {
        name: lit("mine")
        for name in ("id", "score", "passages", "removed", "token_ids")
    }
    documents = (
        documents.union(documents).union(null_row_df).withColumns(colliding_cols)
    )
    result = stage(spark, documents, corpus_dir)
    if stage is corpus_pipeline.encode:
        assert result.count() == 7
    else:
        assert (
            result.columns == documents.columns
            and result.exceptAll(documents).isEmpty()
            and result.count() == 7
        )
    assert stage(spark, documents.limit(0), corpus_dir).collect() == []
