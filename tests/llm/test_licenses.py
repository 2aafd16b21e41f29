import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardmill.llm.license_rules import SIGNATURES
from cardmill.llm.licenses import (
    Detection,
    LicenseScanner,
    resolve_overlaps,
    scan_licenses,
)
from cardmill.llm.queries import license_labels
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_clean_text,
)
from tests.support import assert_same_rows

SCANNER = LicenseScanner(SIGNATURES)

# Synthetic license notices modeled on real-world wording, mapped to their expected labels.
NOTICES = {
    "Licensed under CC BY-NC 4.0.": {"cc-by-nc-4.0"},
    "Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported": {
        "cc-by-nc-sa-3.0"
    },
    "See https://creativecommons.org/licenses/by-sa/4.0/": {"cc-by-sa-4.0"},
    "This work is licensed under the GNU General Public License, version 3.": {
        "gpl-3.0"
    },
    "the GNU Lesser General\n * Public License, version 2.1": {"lgpl-2.1"},
    "GNU Affero General Public License": {"agpl"},
    "GNU General Public License as published by the Free Software Foundation; either version 2 of the License, "
    "or (at your option) any later version.": {"gpl-2.0-or-later"},
    "Dual licensed: GPLv2, or the MIT License": {"gpl-2.0", "mit"},
    "SPDX-License-Identifier: Apache-2.0": {"apache-2.0"},
    "SPDX-License-Identifier: BSD-3-Clause": {"bsd-3-clause"},
    "Licensed under the Apache License, Version 2.0.": {"apache-2.0"},
    "Released under the MIT License.": {"mit"},
    "subject to the terms of the Mozilla Public License, v. 2.0": {"mpl-2.0"},
    "Copyright © 2021 Example. Tous droits réservés.": {"copyright", "reserved"},
    "These pages may not be used to train AI models.": {"no-ai-training"},
    "Er kam mit Apache-Hubschraubern to the general public by road.": set(),
}


@pytest.mark.parametrize("text", NOTICES)
def test_detects_most_specific_license_label(text):
    assert {
        detection.label
        for detection in SCANNER.scan(text.encode())[1]
        if not detection.suppressed
    } == NOTICES[text]


@settings(max_examples=1_000)
@given(st.sampled_from(SIGNATURES), st.data())
def test_keyword_prefilter_has_no_false_negatives(signature, data):
    text = data.draw(st.from_regex(signature.pattern, fullmatch=True))
    assert set(signature.keywords.split()) & set(text.split(" "))


def test_resolves_overlaps_by_containment_then_priority():
    def get_unsuppressed_spans(*spans):
        resolved = resolve_overlaps(
            Detection(start, end, rule, "", 1.0, False) for start, end, rule in spans
        )
        return [detection[:3] for detection in resolved if not detection.suppressed]

    assert get_unsuppressed_spans((0, 9, 5), (2, 4, 0)) == [(0, 9, 5)]
    assert get_unsuppressed_spans((0, 4, 5), (0, 4, 2)) == [(0, 4, 2)]
    assert get_unsuppressed_spans((0, 4, 1), (3, 7, 2), (6, 9, 3), (9, 10, 4)) == [
        (0, 4, 1),
        (6, 9, 3),
        (9, 10, 4),
    ]


def test_base_phrases_match_brute_force_even_inside_longer_notices(
    spark, tmp_path, draw
):
    phrase_labels = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    fragments = [
        "CC-BY",
        "cc",
        "by",
        "nc",
        "Lesser",
        "General\nPublic_License",
        "ALL rights...reserved",
        "é",
        "K",
        "x",
    ]
    separators = ["", " ", " ", "\x7f"]
    texts = [
        "".join(draw.choice(fragments) + draw.choice(separators) for _ in range(n % 20))
        for n in range(300)
    ]
    texts = dict(
        enumerate(
            [*texts, *EDGE_CASE_TEXTS, generate_clean_text(draw, 200_000) + " cc by"]
        )
    )
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    columns = (
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "base_labels",
        "labels",
        "score",
    )
    actual = collect_by_id(license_labels(spark, str(tmp_path)), *columns)
    for doc_id, text in texts.items():
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        ngrams = (
            (n, " ".join(words[n : n + size]))
            for size in (2, 3)
            for n in range(len(words))
        )
        matches = {
            n: phrase_labels[phrase] for n, phrase in ngrams if phrase in phrase_labels
        }
        *base_metrics, labels, score = actual[doc_id]
        match_bounds = min(matches, default=None), max(matches, default=None)
        assert base_metrics == [
            len(words),
            len(matches),
            *match_bounds,
            ",".join(sorted(set(matches.values()))),
        ]
        assert set(matches.values()) <= set(labels.split(",")) and (
            0 < score <= 1
        ) == bool(labels)


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    scanned_df = scan_licenses(
        documents(spark, [(None, "MIT License"), (1, None), (1, None)])
    )
    assert_same_rows(
        scanned_df.select("doc_id", "score"), [(None, 0.95), (1, 0.0), (1, 0.0)]
    )
    assert scan_licenses(documents(spark, {})).collect() == []
