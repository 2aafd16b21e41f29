import os
import tracemalloc
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardmill.llm import bpe
from cardmill.llm.arrays import start_offsets
from cardmill.llm.bpe import decode, decode_tokens, encode, encode_texts
from cardmill.llm.bpe_vocabulary import Vocabulary
from cardmill.llm.queries import VOCABULARY_FILE
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_clean_text,
)
from tests.support import make_df, get_query_plan

FRAGMENTS = [
    *"'stmdS  \n\t10!=é\xa0\x1c\x85\x00²😀́",
    "re",
    "ve",
    "ll",
    "aa",
    "<|endoftext|>",
    "<|",
]


def read_tokenizer_file(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_json(read_tokenizer_file(VOCABULARY_FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_tokenizer_file(VOCABULARY_FILE))


def ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=200)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_encoding_matches_reference_tokenizer_and_round_trips(
    vocabulary, library, texts
):
    tokens = encode_texts(texts, vocabulary)
    assert tokens.to_pylist() == [ids(library, text) for text in texts]
    assert decode_tokens(tokens, vocabulary).to_pylist() == texts


@settings(max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), min_size=1
    ),
    st.integers(1, 9),
)
def test_chunk_size_does_not_affect_tokens(vocabulary, library, texts, chunk_size):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bpe, "ENCODED_BYTES", chunk_size)
        patch.setattr(bpe, "DECODED_TOKENS", chunk_size)
        tokens = encode_texts(texts, vocabulary)
        assert tokens.to_pylist() == [ids(library, text) for text in texts]
        assert decode_tokens(tokens, vocabulary).to_pylist() == texts


def test_peak_memory_is_bounded_for_long_text(vocabulary, draw):
    text = f"{generate_clean_text(draw, 1_000)}\n" * 1_500
    tracemalloc.start()
    try:
        decode_tokens(encode_texts([text], vocabulary), vocabulary)
        assert tracemalloc.get_traced_memory()[1] < 12 * len(text)
    finally:
        tracemalloc.stop()


def test_encodes_very_long_words(vocabulary, library, draw):
    texts = [
        "a" * 100_001,
        " " * 5_000 + "x",
        "".join(draw.choices("abcdefghijklmnop", k=100_000)),
        "=-" * 9_000,
    ]
    assert encode_texts(texts, vocabulary).to_pylist() == [
        ids(library, text) for text in texts
    ]


def test_token_pair_is_compatible_iff_it_round_trips_through_merge(vocabulary):
    rng = np.random.default_rng(0)
    pairs = np.vstack(
        [rng.integers(50_256, size=(20_000, 2)), rng.integers(600, size=(20_000, 2))]
    )
    pairs = np.vstack([pairs, pairs[:, [0, 0]]])
    data, sizes = vocabulary.spell(pairs.ravel())
    sizes = sizes.reshape(-1, 2).sum(axis=1)
    tokens, counts = vocabulary.merge(data, start_offsets(sizes), sizes)
    round_trips = (counts == 2) & (tokens[start_offsets(counts)] == pairs[:, 0])
    assert 0.1 < round_trips.mean() < 0.99
    assert (vocabulary.compatible(*pairs.T) == round_trips).all()


def test_falls_back_to_merge_only_when_proposed_tokens_are_wrong(
    vocabulary, library, monkeypatch, draw
):
    def propose_tokens(word):
        data = np.frombuffer(word.encode(), np.uint8)
        return vocabulary.propose(data, np.array([0]), np.array([len(data)]))[
            0
        ].tolist()

    words = {
        f" {word}" for word in generate_clean_text(draw, 300).replace(".", "").split()
    }
    mismatched_words = [
        word for word in words if propose_tokens(word) != ids(library, word)
    ]
    original_merge = vocabulary.merge
    merged_sizes = []
    with monkeypatch.context() as patch:
        patch.setattr(
            Vocabulary,
            "merge",
            lambda _, *args: merged_sizes.extend(args[2]) or original_merge(*args),
        )
        encode_texts(["".join(words)], vocabulary)
    assert 0 < len(mismatched_words) < len(words)
    assert sorted(merged_sizes) == sorted(
        len(word.encode()) for word in mismatched_words
    )


def test_encodes_and_decodes_all_rows_without_shuffle(spark, vocabulary, library, draw):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "it's"),
        (7, "twice"),
        (7, "twice"),
        (8, generate_clean_text(draw, 100_000)),
    ]
    actual = encode(documents(spark, rows), vocabulary, decoded=True).collect()
    expected = [(doc_id, ids(library, text), text or "") for doc_id, text in rows]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    unshuffled_df = make_df(spark, rows[:2], "doc_id bigint, text string")
    assert "Exchange" not in get_query_plan(
        decode(encode(unshuffled_df, vocabulary), vocabulary)
    )


def test_decoding_arbitrary_ids_matches_reference_tokenizer(
    spark, vocabulary, library, draw
):
    tokens_by_id = dict(
        enumerate(
            [[], [50_256, 60_000], *(draw.choices(range(400), k=9) for _ in range(200))]
        )
    )
    tokens_df = make_df(
        spark,
        [*tokens_by_id.items(), (-1, None), (-2, [None, -5, 64])],
        "doc_id bigint, tokens array<int>",
    )
    expected = {
        doc_id: library.decode(tokens, skip_special_tokens=False)
        for doc_id, tokens in tokens_by_id.items()
    }
    assert collect_by_id(decode(tokens_df, vocabulary), "text") == expected | {
        -1: "",
        -2: "a",
    }


def test_empty_input(spark, vocabulary):
    assert decode(encode(documents(spark, {}), vocabulary), vocabulary).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="only byte-level"):
        Vocabulary.from_json(read_tokenizer_file("word_bpe_49k.json"))
