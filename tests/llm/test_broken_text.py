"""Tests for invalid UTF-8, which crawled text can contain because Spark does not validate string bytes."""

import pytest
from pyspark.sql.functions import col

from cardmill.llm.bpe import encode
from cardmill.llm.exact_dedup import exact_duplicate_groups
from cardmill.llm.near_dedup import near_duplicate_classes
from cardmill.llm.quality_signals import quality_signals
from cardmill.llm.queries import load_default_vocabulary
from cardmill.scratch import materialize
from tests.support import make_df

# Deliberately malformed: Latin-1 text, a truncated multibyte character, and bytes that are never valid in UTF-8.
MALFORMED_UTF8_SAMPLES = (
    b"caf\xe9 au lait",
    b"caf\xe8 au lait",
    b"the price is 5 \xe2\x82",
    b"\xff\xfe",
    b"clean text",
)


def tokens(docs):
    return encode(docs, load_default_vocabulary(docs.sparkSession), decoded=True)


@pytest.mark.parametrize(
    "operator",
    [tokens, quality_signals, exact_duplicate_groups, near_duplicate_classes],
)
def test_invalid_utf8_is_treated_as_replacement_characters(spark, operator):
    def run_operator(texts):
        binary_df = make_df(spark, enumerate(texts), "doc_id bigint, text binary")
        return sorted(
            operator(
                materialize(binary_df.withColumn("text", col("text").cast("string")))
            ).collect()
        )

    assert run_operator(MALFORMED_UTF8_SAMPLES) == run_operator(
        text.decode(errors="replace").encode() for text in MALFORMED_UTF8_SAMPLES
    )
