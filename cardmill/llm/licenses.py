"""License detection using prioritized signature rules. Requires no shuffle.

Text is normalized and tokenized into words, so case, punctuation and line breaks don't affect matching, and URLs and
SPDX identifiers are matched like prose. A keyword prefilter runs only the rules with a keyword in the text.
Overlapping detections are resolved by span containment and rule priority.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_max, coalesce, lit, sort_array
from pyspark.sql.pandas.types import from_arrow_schema

from cardmill.llm.arrays import iter_chunks, to_utf8_bytes
from cardmill.llm.corpus import select_id_and_text
from cardmill.llm.license_rules import SIGNATURES, LicenseSignature

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else 0x20 for byte in range(256)
).lower()

DETECTION_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "rule": pa.int32(),
        "label": pa.string(),
        "confidence": pa.float64(),
        "is_base": pa.bool_(),
        "suppressed": pa.bool_(),
    }
)
SCAN_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "detections": pa.list_(DETECTION_TYPE),
    }
)


class Detection(NamedTuple):
    """A match spanning words ``[start, end)``. ``rule`` is the signature's index; lower means higher priority."""

    start: int
    end: int
    rule: int
    label: str
    confidence: float
    is_base: bool
    suppressed: bool = False


def scan_licenses(
    docs: DataFrame, signatures: Sequence[LicenseSignature] = SIGNATURES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, all ``detections`` in text order, ``labels`` and ``score``.

    ``labels`` holds the sorted, distinct labels of unsuppressed detections and of base phrases, which are always
    reported. ``score`` is the highest confidence among these, or 0 if there are none.

    Null text is treated as empty and gets no labels; long texts are scanned in full. Rows with null or duplicate ids
    are scanned like any other. Other columns are ignored. Empty input produces empty output.
    """

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(signatures)
        for chunk in iter_chunks(batches):
            word_counts, detections = zip(
                *map(scanner.scan, to_utf8_bytes(chunk["text"]))
            )
            yield pa.record_batch(
                [chunk["doc_id"], word_counts, detections], schema=SCAN_RESULT_SCHEMA
            )

    reported = F.filter(
        "detections", lambda detection: detection["is_base"] | ~detection["suppressed"]
    )
    summary = {
        "labels": sort_array(array_distinct(reported["label"])),
        "score": coalesce(array_max(reported["confidence"]), lit(0.0)),
    }
    return (
        select_id_and_text(docs)
        .mapInArrow(scan_batches, from_arrow_schema(SCAN_RESULT_SCHEMA))
        .withColumns(summary)
    )


class LicenseScanner:
    """Matches text against signatures given in priority order, which are precompiled and indexed by keyword."""

    def __init__(self, signatures: Sequence[LicenseSignature]) -> None:
        self._signatures = signatures
        self._patterns = [
            re.compile(f" (?:{signature.pattern})(?= )".encode())
            for signature in signatures
        ]
        self._gated: dict[bytes, list[int]] = defaultdict(list)
        for rule, signature in enumerate(signatures):
            for keyword in signature.keywords.encode().split():
                self._gated[keyword].append(rule)
        self._keywords = frozenset(self._gated)

    def scan(self, text: bytes) -> tuple[int, list[Detection]]:
        """Return the word count and the detections for a text."""
        words = text.translate(NORMALIZATION_TABLE).split()
        rules = {
            rule
            for keyword in self._keywords.intersection(words)
            for rule in self._gated[keyword]
        }
        if not rules:
            return len(words), []
        normalized = b" ".join([b"", *words, b""])
        return len(words), resolve_overlaps(
            match for rule in rules for match in self._matches(rule, normalized)
        )

    def _matches(self, rule: int, normalized: bytes) -> Iterator[Detection]:
        signature = self._signatures[rule]
        start = 0
        byte_offset = 0
        for match in self._patterns[rule].finditer(normalized):
            start = start + normalized.count(b" ", byte_offset, match.start())
            byte_offset = match.start()
            end = start + match[0].count(b" ")
            yield Detection(
                start,
                end,
                rule,
                signature.label,
                signature.confidence,
                signature.is_base,
            )


def resolve_overlaps(detections: Iterable[Detection]) -> list[Detection]:
    """Flag detections that are suppressed by overlapping ones, and return all detections sorted by position.

    A detection contained in another is suppressed regardless of priority, since the longer match covers more of the
    notice. For identical spans and for the remaining partial overlaps, the higher-priority rule wins.
    """
    outermost, contained, max_end = [], [], 0
    for detection in sorted(detections, key=lambda d: (d.start, -d.end, d.rule)):
        (outermost if detection.end > max_end else contained).append(detection)
        max_end = max(max_end, detection.end)

    resolved = [detection._replace(suppressed=True) for detection in contained]
    covered_positions = set()
    for detection in sorted(outermost, key=lambda d: d.rule):
        span = range(detection.start, detection.end)
        if is_disjoint := covered_positions.isdisjoint(span):
            covered_positions.update(span)
        resolved.append(detection._replace(suppressed=not is_disjoint))
    return sorted(resolved)
