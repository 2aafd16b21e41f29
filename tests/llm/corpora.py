"""Test document generators. All texts are synthetic, including the malformed and low-quality ones."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

SYLLABLES = ("ka", "lo", "mi", "ne", "su", "ra", "té", "vo", "bi", "du", "ßa", "pe")

# Names that collide with the operators' intermediate or output columns.
CLASHING_COLUMNS = (
    "kept",
    "size",
    "row",
    "key",
    "n_words",
    "draw",
    "copies",
    "words",
    "group",
    "score",
    "tokens",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a\x00b \x1c \xa0   😀",
    "x" * 3_000,
)


def generate_clean_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences and lines of synthetic words that resemble clean text."""
    parts = []
    for i in range(num_words):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        separator = ".\n" if i % 36 == 35 else ". " if i % 12 == 11 else " "
        parts.append((word.capitalize() if i % 12 == 0 else word) + separator)
    return "".join(parts).strip()


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = "".join(rng.choices(SYLLABLES, k=5))
    return " ".join(words)


def generate_low_quality_text(
    rng: random.Random, variant: int, num_words: int = 80
) -> str:
    """Generate all-caps text, symbol noise, a navigation menu or repeated words, selected by ``variant % 4``."""
    clean_words = generate_clean_text(rng, num_words).split()
    return [
        " ".join(f"{word.upper()}!!" for word in clean_words),
        " ".join(word + 3 * rng.choice("#$%&*") for word in clean_words),
        " | ".join(clean_words),
        " ".join(word for word in clean_words[: num_words // 10] for _ in range(10)),
    ][variant % 4]


def generate_overlapping_texts(
    rng: random.Random, count: int, fragment_length: int
) -> list[str]:
    """Generate texts from overlapping substrings of a few sources, mixed with duplicates, repetition and new text."""
    repetitive_texts = ["ab " * fragment_length, "na " * 7 + "hey " * fragment_length]
    sources = [
        generate_clean_text(rng, fragment_length // 2) for _ in range(4)
    ] + repetitive_texts

    def sample_fragment() -> str:
        source = rng.choice(sources)
        start = rng.randrange(len(source))
        return (
            generate_clean_text(rng, 6)
            if rng.random() < 0.3
            else source[start : start + rng.randrange(fragment_length)]
        )

    texts = [
        " ".join(sample_fragment() for _ in range(rng.randrange(6)))
        for _ in range(count)
    ]
    return [*texts, *rng.choices(texts, k=count // 5), *EDGE_CASE_TEXTS]


def numbered(rng: random.Random, texts: Iterable[str | None]) -> dict[int, str | None]:
    """Key the texts by unique random ids that are unordered, sparse and sometimes negative."""
    texts = list(texts)
    return dict(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))


def documents(
    spark: SparkSession,
    texts: Mapping[int, str | None] | Iterable[tuple],
    partitions: int = 3,
) -> DataFrame:
    """Build a DataFrame from texts by id or ``(doc_id, text)`` rows, adding ``source`` and ``CLASHING_COLUMNS``."""
    pairs = texts.items() if isinstance(texts, Mapping) else texts
    schema = ", ".join(
        [
            "doc_id bigint",
            *(f"`{name}` string" for name in ("text", "source", *CLASHING_COLUMNS)),
        ]
    )
    rows = [
        (doc_id, text, ("a", "b", None)[len(text or "") % 3], *CLASHING_COLUMNS)
        for doc_id, text in pairs
    ]
    return make_df(spark, rows, schema).repartition(partitions)


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect a dict mapping each ``doc_id`` to its column value, or to a tuple of values for multiple columns."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {
        doc_id: values[0] if len(values) == 1 else tuple(values)
        for doc_id, *values in rows
    }
