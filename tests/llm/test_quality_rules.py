import re
from collections import Counter

import pytest

from cardmill.llm.corpus import WORD_PATTERN
from cardmill.llm.quality_rules import (
    ABSTAIN,
    LabelModel,
    drop_low_quality,
    evaluate_quality,
)
from cardmill.llm.quality_signals import quality_signals
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_low_quality_text,
    generate_overlapping_texts,
    generate_clean_text,
)
from tests.support import assert_same_rows, make_df, get_query_plan

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_base_metrics_match_brute_force(spark, draw):
    repetitive_texts = [" ".join(draw.choices("abc", k=size)) for size in range(60)] + [
        "a " * 5,
        "a " * 6,
    ]
    multiline_texts = ["a\n\n \na\na \n\na\r\n", "<a> #1 | 😀 &\n" * 3]
    boundary_texts = [
        " ".join(["p q r s t"] * 2 + [f"w{n}" for n in range(size)])
        for size in (39, 40)
    ]
    long_text = generate_clean_text(draw, 100_000)
    texts = dict(
        enumerate(
            [
                *generate_overlapping_texts(draw, 40, 300),
                *repetitive_texts,
                *multiline_texts,
                *boundary_texts,
                long_text + long_text[:5_000],
            ]
        )
    )
    expected = {doc_id: brute_force(text or "") for doc_id, text in texts.items()}
    assert (
        collect_by_id(evaluate_quality(documents(spark, texts)), *BASE_METRIC_COLUMNS)
        == expected
    )


def test_rejects_low_quality_text_but_tolerates_single_rule_failure(spark, draw):
    clean = [generate_clean_text(draw, draw.randrange(15, 400)) for _ in range(200)] + [
        generate_clean_text(draw, 300).replace(".", "")
    ]
    texts = dict(
        enumerate(
            [
                *clean,
                *(generate_low_quality_text(draw, kind) for kind in range(40)),
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    results = collect_by_id(
        evaluate_quality(documents(spark, texts)), "kept", "objections"
    )
    assert {doc_id for doc_id, (kept, _) in results.items() if kept} == set(
        range(len(clean))
    )
    assert results[len(clean) - 1] == (True, "sentences")


def test_keeps_all_documents_in_clean_corpus(spark, draw):
    docs = documents(
        spark,
        dict(
            enumerate(
                generate_clean_text(draw, draw.choice([12, 500])) for _ in range(150)
            )
        ),
    )
    assert_same_rows(drop_low_quality(docs), docs)


def test_label_model_estimates_accuracies_without_ground_truth(draw):
    accuracies = (0.95, 0.9, 0.85, 0.8, 0.6)
    pattern_counts = Counter()
    for _ in range(30_000):
        true_label = 1 if draw.random() < 0.7 else -1
        votes = (
            true_label if draw.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        pattern_counts[
            tuple(ABSTAIN if draw.random() < 0.2 else vote for vote in votes)
        ] += 1
    model = LabelModel.fit(pattern_counts, len(accuracies))
    assert model.good_share == pytest.approx(0.7, abs=0.05)
    assert model.on_good == pytest.approx(accuracies, abs=0.03)
    assert model.on_bad == pytest.approx(accuracies, abs=0.12)
    assert sorted(model.on_bad, reverse=True) == list(model.on_bad)


def test_evaluates_rows_with_null_and_duplicate_ids(spark, draw):
    text = generate_clean_text(draw, 50)
    docs = documents(spark, [(None, text), (1, text), (1, text), (1, None)])
    assert_same_rows(
        evaluate_quality(docs).select("doc_id", "kept"),
        [(None, True), (1, True), (1, True), (1, False)],
    )
    assert list(collect_by_id(drop_low_quality(docs), "text").values()) == [text, text]


def test_empty_input(spark):
    assert drop_low_quality(documents(spark, {})).collect() == []


def test_quality_signals_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_query_plan(
        quality_signals(make_df(spark, [(1, "a")], "doc_id bigint, text string"))
    )
    assert not re.search("Python|InArrow|InPandas|Exchange", plan)
