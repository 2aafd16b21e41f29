"""Remove spans from documents. Spans are zero-based, half-open intervals: ``[start, end)``."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from cardmill.llm.arrays import (
    to_list_array,
    iter_chunks,
    segment_ids,
    runs,
    to_utf8_bytes,
)
from cardmill.operators.groups import aggregate_by


def merge_spans(
    doc_ids: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each document. The result is sorted by document and start."""
    order = np.lexsort((start, doc_ids))
    doc_ids = doc_ids[order]
    start = start[order]
    end = end[order]
    doc_offsets = segment_ids(runs(doc_ids)[1]) << 32
    group_starts = np.flatnonzero(
        doc_offsets + start
        > np.append(-1, np.maximum.accumulate(doc_offsets + end))[:-1]
    )
    return (
        doc_ids[group_starts],
        start[group_starts].astype(np.int32),
        np.maximum.reduceat(end, group_starts).astype(np.int32),
    )


def remove_spans(
    docs: DataFrame,
    spans: DataFrame,
    split_fn: Callable[[bytes], Sequence],
    join_fn: Callable[[list[Sequence]], bytes],
) -> DataFrame:
    """Remove ``(doc_id, start, end)`` spans from each document. Offsets index the tokens returned by ``split_fn``.

    Returns one row per document with ``doc_id``, the token counts ``size`` and ``n_removed``, the merged ``spans``
    that were removed, and ``remainder``, the result of applying ``join_fn`` to the remaining segments.
    """

    def remove_from_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            span_fields = (
                field.to_numpy() for field in chunk["spans"].flatten().flatten()
            )
            row, start, end = merge_spans(
                segment_ids(chunk["spans"].value_lengths().fill_null(0).to_numpy()),
                *span_fields,
            )
            counts = np.bincount(row, minlength=len(chunk))
            sizes, remainders = [], []
            bounds_by_doc = np.split(
                np.column_stack([start, end]).ravel(), 2 * np.cumsum(counts)[:-1]
            )
            for tokens, span_bounds in zip(
                map(split_fn, to_utf8_bytes(chunk["text"])), bounds_by_doc
            ):
                bounds = [0, *span_bounds.tolist(), len(tokens)]
                sizes.append(len(tokens))
                remainders.append(
                    join_fn(
                        [
                            tokens[low:high]
                            for low, high in zip(bounds[::2], bounds[1::2])
                        ]
                    )
                )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "size": pa.array(sizes, pa.int64()),
                    "n_removed": np.bincount(row, end - start, len(chunk)).astype(
                        np.int64
                    ),
                    "spans": to_list_array(
                        pa.StructArray.from_arrays([start, end], ["start", "end"]),
                        counts,
                    ),
                    "remainder": pa.array(remainders, pa.binary()),
                }
            )

    spans_by_doc = aggregate_by(
        spans, "doc_id", spans=collect_list(struct("start", "end"))
    )
    return docs.join(spans_by_doc, "doc_id", "left").mapInArrow(
        remove_from_partition,
        "doc_id bigint, size bigint, n_removed bigint, spans array<struct<start: int, end: int>>, remainder binary",
    )
