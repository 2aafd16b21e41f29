from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from cardmill.llm.attention import AttentionModel, TrainingConfig
from cardmill.llm.corpus import read_table
from cardmill.llm.quality_classifier import (
    PASSAGE_WORDS,
    fit_quality_model,
    extract_passage_features,
    score_quality,
)
from cardmill.llm.queries import quality_scores
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_low_quality_text,
    generate_clean_text,
)
from tests.support import assert_same_rows, make_df

LABEL_SCHEMA = "doc_id bigint, label int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    passages = rng.normal(size=(9, 4))
    sizes = np.array([1, 5, 3])
    labels = np.array([1.0, 0.0, 1.0])
    model = AttentionModel.fit(
        passages, sizes, labels, TrainingConfig(hidden=5, attention=3, steps=20)
    )

    def compute_loss():
        scores, _ = model.predict(passages, sizes)
        return -np.mean(np.log(np.where(labels, scores, 1 - scores)))

    for name, gradient in model.gradients(passages, sizes, labels).items():
        for index in np.ndindex(gradient.shape):
            loss_before = compute_loss()
            model.weights[name][index] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


def test_attention_locates_low_quality_passage_at_any_position(spark, draw):
    bad_positions = {doc_id: draw.randrange(8) for doc_id in range(0, 400, 2)}
    texts = {}
    for doc_id in range(400):
        bad_position = bad_positions.get(doc_id)
        passages = (
            (
                generate_low_quality_text(draw, n % 2, PASSAGE_WORDS)
                if n == bad_position
                else generate_clean_text(draw, PASSAGE_WORDS)
            )
            for n in range(8)
        )
        texts[doc_id] = " ".join(passages)
    docs = documents(spark, texts)
    model = fit_quality_model(
        docs,
        make_df(spark, [(doc_id, doc_id % 2) for doc_id in range(300)], LABEL_SCHEMA),
    )
    held_out = collect_by_id(
        score_quality(docs.filter("doc_id >= 300"), model), "score", "attention"
    )
    for doc_id, (score, attention) in held_out.items():
        assert round(score) == doc_id % 2
        assert doc_id % 2 or np.argmax(attention) == bad_positions[doc_id]


def test_predicts_held_out_labels_without_leakage(spark, samples, tmp_path):
    source_dir = str(samples / "sf0.01")
    docs = read_table(spark, source_dir, "documents")
    labels = read_table(spark, source_dir, "labels")
    scored = collect_by_id(
        quality_scores(spark, source_dir), "held_out", "predicted", "score"
    )
    assert all(
        is_held_out == (crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, (is_held_out, *_) in scored.items()
    )
    is_correct = [
        scored[doc_id][1] == label
        for doc_id, label in collect_by_id(labels, "quality").items()
        if scored[doc_id][0]
    ]
    assert np.mean(is_correct) > 0.97

    is_held_out = col("doc_id").isin([doc_id for doc_id in scored if scored[doc_id][0]])
    flipped_labels = labels.withColumn(
        "quality", when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rescored = collect_by_id(quality_scores(spark, str(tmp_path)), "score")
    assert rescored == pytest.approx(
        {doc_id: score for doc_id, (*_, score) in scored.items()}
    )


def test_training_sample_respects_document_and_passage_limits(spark, draw, monkeypatch):
    monkeypatch.setattr(
        AttentionModel, "fit", lambda passages, sizes, *_: sizes.tolist()
    )
    docs = documents(
        spark,
        {doc_id: generate_clean_text(draw, 3 * PASSAGE_WORDS) for doc_id in range(30)},
    )
    labels = make_df(spark, [(doc_id, 1) for doc_id in range(90)], LABEL_SCHEMA)
    assert fit_quality_model(docs, labels, max_documents=4) == [3] * 4
    assert fit_quality_model(docs, labels, max_passages=20) == [3] * 6


def test_features_are_independent_of_batching(draw):
    texts = [
        (text or "").encode()
        for text in (
            *EDGE_CASE_TEXTS,
            generate_clean_text(draw, 200),
            generate_clean_text(draw, PASSAGE_WORDS),
        )
    ] * 2
    assert (
        extract_passage_features(texts)[0]
        == np.vstack([extract_passage_features([text])[0] for text in texts])
    ).all()


def test_scores_all_rows_with_edge_case_documents_and_labels(spark, draw):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (3, "other"),
        (9, generate_clean_text(draw, 100_000)),
    ]
    docs = documents(spark, rows)
    labels = make_df(
        spark, [(0, 0), (1, None), (None, 1), (3, 0), (3, 1), (4, 1)], LABEL_SCHEMA
    )
    scored = score_quality(
        docs, fit_quality_model(docs, labels, training=TrainingConfig(steps=20))
    ).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert max(row.n_passages for row in scored) == -(-100_000 // PASSAGE_WORDS)


def test_empty_labels_and_documents(spark):
    model = fit_quality_model(documents(spark, {}), make_df(spark, [], LABEL_SCHEMA))
    assert_same_rows(
        score_quality(documents(spark, {1: "a"}), model).select("score"), [(0.5,)]
    )
    assert score_quality(documents(spark, {}), model).collect() == []
