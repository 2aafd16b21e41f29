"""Find fingerprints that occur more than once in a corpus and group the matching records by document.

A corpus has about as many fingerprints as words, and most are unique. Records are therefore shuffled as array
columns, one row per sender and receiver, and only those with duplicate keys are sent back:

1. Each task groups whole documents into batches of bounded size, identified by the ``lot`` column. For each
   distinct key in a batch, it sends one record and a count to the key's reducer. The batch's remaining records for
   that key bypass the reducers, so even a hot key found in a third of the corpus costs its reducer only one record
   per batch.
2. Each reducer sums the counts and responds only for keys that occur more than once.
3. The responses and bypassed records are regrouped by batch, which colocates each document's records.

With millions of reducers, a batch would have one record per reducer and packing into arrays would save nothing.
In that case records are routed over multiple shuffle hops, each resolving one digit of the destination address.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cardmill.llm.arrays import (
    to_list_array,
    iter_chunks,
    first_occurrences,
    mix64,
    runs,
)
from cardmill.session import get_shuffle_partitions

# Maps column names to arrays of equal length.
Records = dict[str, np.ndarray]

RECORDS_PER_GROUP = 500_000
REDUCERS_PER_PARTITION = 3
MAX_RECEIVERS = 10_000


def process_duplicate_keys(
    docs: DataFrame,
    extract_fn: Callable[[pa.RecordBatch], Records],
    process_fn: Callable[[Records], pa.Table],
    schema: str,
    *,
    fields: Sequence[str],
    expected_records: int,
    from_first: Sequence[str] = (),
) -> DataFrame:
    """Apply ``process_fn`` to the records whose key occurs more than once and return its output with ``schema``.

    ``extract_fn`` converts documents with unique ids to records, preserving document order. Each record has a
    64-bit ``key`` and ``doc_id``, and 32-bit ``fields``. ``process_fn`` receives all duplicate-key records for a
    subset of the documents, in arbitrary order. These are enriched with the key's corpus-wide ``count`` and, as
    ``first_<name>``, the ``from_first`` columns of the key's first record in the document with the smallest id.
    ``expected_records`` is only used to size the groups.
    """
    min_reducers = REDUCERS_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    router = _ShuffleRouter.among(
        max(min_reducers, expected_records // RECORDS_PER_GROUP)
    )
    types = {
        "key": "bigint",
        "doc_id": "bigint",
        **dict.fromkeys(fields, "int"),
        "lot": "bigint",
    }
    response_types = {
        "count": "bigint",
        **{f"first_{name}": types[name] for name in from_first},
    }
    request_schema = _message_schema(types | {"count": "int"})
    response_schema = _message_schema(types | response_types)

    def emit_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batch_records(map(extract_fn, iter_chunks(batches))):
            yield from _build_requests(batch, router).to_batches()

    def shuffle_hop(
        messages: DataFrame, route_fn: Callable[[Records, int, int], pa.Table], hop: int
    ) -> DataFrame:
        def forward(rows: pa.Table) -> pa.Table:
            return (
                rows
                if rows["bypass"][0].as_py()
                else route_fn(_unpack_messages(rows), rows["address"][0].as_py(), hop)
            )

        return messages.groupBy("bypass", "address").applyInArrow(
            forward, messages.schema
        )

    # Sort so that a task retried after executor loss builds the same batches.
    messages = docs.sortWithinPartitions("doc_id").mapInArrow(
        emit_requests, request_schema
    )
    for hop in range(1, router.hops):
        messages = shuffle_hop(messages, router.to_owners, hop)
    messages = messages.groupBy("bypass", "address").applyInArrow(
        lambda rows: _build_responses(rows, from_first, router), response_schema
    )
    for hop in range(1, router.hops):
        messages = shuffle_hop(messages, router.to_lots, hop)
    return messages.groupBy("address").applyInArrow(
        lambda rows: process_fn(_merge_responses(rows, list(response_types))), schema
    )


def take(records: Records, rows: np.ndarray) -> Records:
    return {name: column[rows] for name, column in records.items()}


class _ShuffleRouter(NamedTuple):
    """Route records over one or more shuffle hops.

    An address has one base-``receivers`` digit per hop. Each hop replaces one digit with the destination's.
    """

    receivers: int
    hops: int

    @classmethod
    def among(cls, num_reducers: int) -> _ShuffleRouter:
        hops = max(math.ceil(math.log(num_reducers, MAX_RECEIVERS)), 1)
        return cls(math.ceil(num_reducers ** (1 / hops)), hops)

    def home(self, batch_ids: np.ndarray) -> np.ndarray:
        return (mix64(batch_ids.view(np.uint64)) % self.receivers**self.hops).view(
            np.int64
        )

    def to_owners(
        self, records: Records, current_address: int, hop: int = 0
    ) -> pa.Table:
        return self._towards(records["key"], records, current_address, hop)

    def to_lots(self, records: Records, current_address: int, hop: int = 0) -> pa.Table:
        if hop + 1 == self.hops:
            return _pack_messages(records, records["lot"])
        return self._towards(self.home(records["lot"]), records, current_address, hop)

    def _towards(
        self, destination: np.ndarray, records: Records, current_address: int, hop: int
    ) -> pa.Table:
        modulus = self.receivers ** (hop + 1)
        return _pack_messages(
            records, current_address - current_address % modulus + destination % modulus
        )


def _batch_records(chunks: Iterator[Records]) -> Iterator[Records]:
    while True:
        buffered, size = [], 0
        for chunk in chunks:
            buffered.append(chunk)
            size += len(chunk["key"])
            if size >= RECORDS_PER_GROUP:
                break
        if not size:
            return
        yield {
            name: np.concatenate([chunk.pop(name) for chunk in buffered])
            for name in list(buffered[0])
        }


def _build_requests(lot: Records, router: _ShuffleRouter) -> pa.Table:
    """Build one request per distinct key in a batch, using the batch's first ``doc_id`` as the batch id.

    The remaining records bypass the reducers and have a count of 0.
    """
    batch_id = lot["doc_id"][:1].copy()
    size = len(lot["key"])
    first_indices, counts = first_occurrences(lot["key"])
    lot |= {"lot": np.repeat(batch_id, size), "count": np.zeros(size, np.int32)}
    lot["count"][first_indices] = counts
    bypassed = take(lot, lot["count"] == 0)
    requests = {column: lot.pop(column)[first_indices] for column in list(lot)}
    return pa.concat_tables(
        [
            router.to_owners(requests, router.home(batch_id)[0]),
            _pack_messages(bypassed, bypassed["lot"], True),
        ]
    )


def _build_responses(
    messages: pa.Table, from_first: Sequence[str], router: _ShuffleRouter
) -> pa.Table:
    records = _unpack_messages(messages)
    records["count"] = records["count"].astype(np.int64)
    if messages["bypass"][0].as_py():
        records |= {
            f"first_{name}": np.zeros_like(records[name]) for name in from_first
        }
        return _pack_messages(records, records["lot"], bypass=True)

    order = np.argsort(records["key"])
    starts, sizes = runs(records["key"][order])
    records["count"][order] = np.repeat(
        np.add.reduceat(records["count"][order], starts), sizes
    )
    duplicate_indices = np.flatnonzero(records["count"] > 1)
    records = take(
        records,
        duplicate_indices[
            np.argsort(records["doc_id"][duplicate_indices], kind="stable")
        ],
    )
    _, first_indices, group_ids = np.unique(
        records["key"], return_index=True, return_inverse=True
    )
    records |= {
        f"first_{name}": records[name][first_indices][group_ids] for name in from_first
    }
    return router.to_lots(records, messages["address"][0].as_py())


def _merge_responses(messages: pa.Table, response_columns: Sequence[str]) -> Records:
    records = _unpack_messages(messages.drop_columns("lot"))
    response_indices = np.flatnonzero(records["count"])
    response_indices = response_indices[np.argsort(records["key"][response_indices])]
    match_indices = response_indices[
        np.searchsorted(records["key"][response_indices], records["key"])
    ]
    return records | {name: records[name][match_indices] for name in response_columns}


def _message_schema(types: dict[str, str]) -> str:
    return ", ".join(
        [
            "address bigint, bypass boolean",
            *(f"{name} array<{dtype}>" for name, dtype in types.items()),
        ]
    )


def _pack_messages(
    records: Records, addresses: np.ndarray, bypass: bool = False
) -> pa.Table:
    order = pc.sort_indices(addresses).to_numpy()
    starts, sizes = runs(addresses[order])
    list_arrays = {
        name: to_list_array(column, sizes)
        for name, column in take(records, order).items()
    }
    return pa.table(
        {
            "address": addresses[order[starts]],
            "bypass": np.full(len(starts), bypass),
            **list_arrays,
        }
    )


def _unpack_messages(messages: pa.Table) -> Records:
    list_columns = (
        field.name for field in messages.schema if pa.types.is_list(field.type)
    )
    return {name: pc.list_flatten(messages[name]).to_numpy() for name in list_columns}
