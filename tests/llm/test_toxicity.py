import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import EDGE_CASE_TEXTS, generate_words, make_documents_df
from widescore.llm import queries
from widescore.llm.pu_learning import compute_risk_gradients
from widescore.llm.toxicity import ToxicityParams, score_toxicity, train_toxicity_model

# Synthetic placeholders for toxic words.
TOXIC_WORDS = ["zork", "blarghs", "snurflewit", "quozzy"]


def make_corpus(n_documents):
    rng = random.Random(0)
    common_words = generate_words(0, 300)
    texts = [
        rng.choices(common_words, k=rng.randint(30, 200)) for _ in range(n_documents)
    ]
    return [
        text + rng.choices(TOXIC_WORDS, k=4 * (doc_id % 7 == 0))
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("lift", [0.0, 9.0])
def test_gradients_match_finite_differences_with_and_without_negative_risk_correction(
    lift,
):
    is_confirmed, prior = np.arange(20) < 5, 0.3
    logits = np.random.default_rng(0).normal(size=20) + lift * is_confirmed

    def objective(z):
        probs = 1 / (1 + np.exp(-z))
        negative_term = np.mean(probs[~is_confirmed] ** 2) - prior * np.mean(
            probs[is_confirmed] ** 2
        )
        return (
            -negative_term
            if negative_term < 0
            else prior * np.mean((1 - probs[is_confirmed]) ** 2) + negative_term
        )

    gradients, negative_risk = compute_risk_gradients(logits, is_confirmed, prior)
    assert (negative_risk < 0) == (lift > 0)
    numerical_gradients = [
        (objective(logits + step) - objective(logits - step)) / 2e-6
        for step in 1e-6 * np.eye(20)
    ]
    np.testing.assert_allclose(gradients, numerical_gradients, atol=1e-7)


def test_detects_unlabelled_toxic_documents(spark):
    documents_df = make_documents_df(spark, make_corpus(1400))
    confirmed_df = spark.range(0, 1400, 21).toDF("doc_id")
    model = train_toxicity_model(
        documents_df,
        confirmed_df,
        1 / 7,
        ToxicityParams(max_confirmed=60, max_unlabelled=1000),
    )
    scores = (
        score_toxicity(documents_df, model)
        .toArrow()
        .sort_by("doc_id")["score"]
        .to_numpy()
    )
    is_toxic = np.arange(1400) % 7 == 0
    assert (scores[is_toxic] >= 0.3).mean() > 0.97 and (
        scores[~is_toxic] >= 0.3
    ).mean() < 0.01
    clean_text = " ".join(sum(make_corpus(7)[1:], []) * 50)
    toxic_text = " ".join(TOXIC_WORDS * 3)
    assert list(
        model.scores(pa.array([clean_text, f"{clean_text} {toxic_text}"])) >= 0.3
    ) == [False, True]


def test_learns_stem_with_high_term_frequency_in_few_confirmed_documents(spark):
    texts = make_corpus(1400)
    rare_stem_doc_ids = range(1, 1400, 70)
    for doc_id in rare_stem_doc_ids:
        # Add a synthetic toxic stem with a different suffix on each occurrence.
        texts[doc_id] += [f"grumbl{suffix}" for suffix in generate_words(doc_id, 5)]
    documents_df = make_documents_df(spark, texts)
    confirmed_df = spark.createDataFrame(
        [(doc_id,) for doc_id in [*range(0, 1400, 21), *rare_stem_doc_ids[:5]]],
        "doc_id long",
    )
    model = train_toxicity_model(documents_df, confirmed_df, 220 / 1400)
    is_flagged = model.scores(pa.array(map(" ".join, texts))) >= 0.3
    assert set(np.flatnonzero(is_flagged)) == {*range(0, 1400, 7), *rare_stem_doc_ids}


def test_term_selection_uses_full_corpus_regardless_of_training_sample_size(spark):
    documents_df = make_documents_df(spark, make_corpus(700))
    confirmed_df = spark.range(0, 700, 14).toDF("doc_id")
    full_model = train_toxicity_model(documents_df, confirmed_df, 1 / 7)
    duplicated_df = documents_df.union(
        documents_df.where("doc_id % 7 = 0").crossJoin(spark.range(9)).drop("id")
    )
    sampled_model = train_toxicity_model(
        duplicated_df,
        confirmed_df,
        1 / 7,
        ToxicityParams(max_confirmed=20, max_unlabelled=10),
    )
    assert len(full_model.terms) >= len(TOXIC_WORDS) and list(
        sampled_model.terms
    ) == list(full_model.terms)


def test_handles_edge_case_rows_column_collisions_and_empty_training_set(spark):
    texts = [
        *make_corpus(140),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_words(1, 100_000),
    ]
    doc_ids = [*range(140), *2 * list(range(200, 200 + len(EDGE_CASE_TEXTS))), None]
    documents_df = make_documents_df(spark, texts, doc_ids).withColumns(
        {name: lit("mine") for name in ("id", "confirmed", "score")}
    )
    confirmed_df = make_documents_df(
        spark, [None] * 23, [*range(0, 140, 7), 0, None, 9999]
    )
    rows = score_toxicity(
        documents_df, train_toxicity_model(documents_df, confirmed_df, 0.125)
    ).collect()
    assert len(rows) == len(texts) and all(0 <= row.score <= 1 for row in rows)
    assert {row.score for row in rows if not row.text} == {
        min(row.score for row in rows)
    }
    prior_only_model = train_toxicity_model(documents_df.limit(0), confirmed_df, 0.2)
    assert {
        round(row.score, 9)
        for row in score_toxicity(documents_df, prior_only_model).collect()
    } == {0.2}
    assert score_toxicity(documents_df.limit(0), prior_only_model).collect() == []


def test_held_out_labels_do_not_leak_into_scores(spark, data_dir, tmp_path):
    baseline_scores = (
        queries.toxicity_scores(spark, data_dir).toArrow().sort_by("doc_id").to_pandas()
    )
    labels = pd.read_parquet(f"{data_dir}/labels.parquet")
    held_out = baseline_scores[baseline_scores.held_out].merge(labels)
    assert (held_out.predicted == held_out.toxic).mean() > 0.9

    # Deliberately flip the held-out labels in a test-only copy; the scores must not change.
    labels.loc[labels.doc_id.isin(held_out.doc_id), "toxic"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    pd.read_parquet(f"{data_dir}/documents.parquet").to_parquet(
        tmp_path / "documents.parquet"
    )
    rerun_scores = (
        queries.toxicity_scores(spark, str(tmp_path))
        .toArrow()
        .sort_by("doc_id")
        .to_pandas()
    )
    pd.testing.assert_frame_equal(rerun_scores, baseline_scores)
