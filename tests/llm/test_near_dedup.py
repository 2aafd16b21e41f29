import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from cardmill.llm import near_dedup
from cardmill.llm.arrays import mix64
from cardmill.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from cardmill.llm.weighted_minhash import SparseVectors, WeightedMinHashSampler
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    numbered,
    generate_clean_text,
)
from tests.support import assert_same_rows


def brute_force(texts, config):
    """Return each document's duplicate class, using pairwise weighted Jaccard similarity over distinct texts."""
    words = {
        doc_id: tuple((text or "").lower().encode().split())
        for doc_id, text in texts.items()
    }
    shingle_size = 5
    bags = {
        text: Counter(
            text[n : n + shingle_size]
            for n in range(max(len(text) - shingle_size + 1, 1))
        )
        for text in words.values()
    }
    doc_freqs = Counter(shingle for bag in bags.values() for shingle in bag)
    idf = {
        shingle: 1 - (1 - config.common_weight) * math.log(doc_freq, len(bags))
        for shingle, doc_freq in doc_freqs.items()
    }
    weights = {
        text: Counter({shingle: tf * idf[shingle] for shingle, tf in bag.items()})
        for text, bag in bags.items()
    }
    classes = {
        text: {doc_id for doc_id in words if words[doc_id] == text} for text in bags
    }
    for left, right in combinations(bags, 2):
        if classes[left] is not classes[right] and not bags[left].keys().isdisjoint(
            bags[right]
        ):
            intersection = weights[left] & weights[right]
            union = weights[left] | weights[right]
            if intersection.total() >= config.threshold * union.total():
                merged_class = classes[left] | classes[right]
                classes.update({words[doc_id]: merged_class for doc_id in merged_class})
    class_by_id = {doc_id: classes[text] for doc_id, text in words.items()}
    return {
        doc_id: (min(members), len(members), min(members) == doc_id)
        for doc_id, members in class_by_id.items()
    }


def collect_duplicate_classes(spark, texts, config=SimilarityConfig()):
    return collect_by_id(
        near_duplicate_classes(documents(spark, texts), config),
        "class_id",
        "class_size",
        "kept",
    )


def generate_groups_and_chains(rng):
    """Generate a large group near the threshold, small groups, a chain with dissimilar ends, and unrelated texts."""
    template = generate_clean_text(rng, 150)
    chain = [generate_clean_text(rng, 200)]
    for _ in range(15):
        chain.append(replace_random_words(rng, chain[-1], 3))
    originals = [generate_clean_text(rng, rng.randrange(20, 300)) for _ in range(40)]
    variants = [
        replace_random_words(rng, text, rng.randrange(6))
        for text in originals[:20]
        for _ in range(2)
    ]
    return [
        *(replace_random_words(rng, template, rng.randrange(1, 5)) for _ in range(70)),
        *chain,
        *originals,
        *variants,
    ]


def test_matches_brute_force(spark, draw):
    long_text = generate_clean_text(draw, 30_000)
    texts = numbered(
        draw,
        [
            *generate_groups_and_chains(draw),
            *EDGE_CASE_TEXTS,
            "ONE ",
            long_text,
            long_text + " the end",
            long_text[:100_000],
        ],
    )
    assert collect_duplicate_classes(spark, texts) == brute_force(
        texts, SimilarityConfig()
    )


def test_extended_copy_joins_class_without_matching_its_representative(spark, draw):
    # Synthetic texts. The truncated copy has the smallest id, so it is the class representative;
    # the extended copy matches only the original.
    texts = {}
    for first_id in range(0, 24, 3):
        original = generate_clean_text(draw, 1_000)
        truncated = " ".join(original.split()[:880])
        extended = f"{original} {generate_clean_text(draw, 150)}"
        texts.update(enumerate([truncated, original, extended], first_id))
    expected = brute_force(texts, SimilarityConfig())
    assert {size for _, size, _ in expected.values()} == {3}
    assert collect_duplicate_classes(spark, texts) == expected


@pytest.mark.usefixtures("as_if_large")
def test_matches_brute_force_when_buckets_span_multiple_blocks(
    spark, draw, monkeypatch
):
    monkeypatch.setattr(near_dedup, "MAX_BLOCK_SHINGLES", 600)
    texts = numbered(draw, generate_groups_and_chains(draw) + ["copy " * 9] * 80)
    config = SimilarityConfig(0.7, rows=4)
    assert collect_duplicate_classes(spark, texts, config) == brute_force(texts, config)


def test_drop_near_duplicates_keeps_one_full_row_per_class(spark, draw):
    text = generate_clean_text(draw, 300)
    unrelated_text = generate_clean_text(draw, 300)
    docs = documents(
        spark,
        [
            (3, text),
            (3, text),
            (8, replace_random_words(draw, text, 1)),
            (None, f" {text}"),
            (9, unrelated_text),
        ],
    )
    assert_same_rows(
        drop_near_duplicates(docs), docs.filter("doc_id IN (3, 9)").distinct()
    )


@pytest.mark.parametrize("texts", [{}, {4: "alone"}])
def test_empty_or_single_document_input(spark, texts):
    assert collect_duplicate_classes(spark, texts) == {
        doc_id: (doc_id, 1, True) for doc_id in texts
    }


@pytest.mark.parametrize("size", [3, 700, 20_000])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    sampler = WeightedMinHashSampler(1_500, seed=1)
    features = mix64(np.arange(1, size + 1, dtype=np.uint64))
    left_weights = rng.uniform(0.2, 5, size)
    right_weights = left_weights * rng.choice([1, 1, 0.3, 2.5], size)
    totals = np.array([left_weights.sum(), right_weights.sum()])
    vectors = SparseVectors(
        np.tile(features, 2),
        np.append(left_weights, right_weights),
        np.array([size] * 2),
        totals,
    )
    [similarity] = vectors.similarities(0, np.array([1]))
    assert similarity == pytest.approx(
        np.minimum(left_weights, right_weights).sum()
        / np.maximum(left_weights, right_weights).sum()
    )
    collisions = sampler.signature(features, left_weights) == sampler.signature(
        features, right_weights
    )
    assert collisions.mean() == pytest.approx(similarity, abs=0.04)
