"""Sorted suffix runs: front coding, k-way merging with a loser tree, and repeat detection on the merged output."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from operator import attrgetter

import numpy as np
import zstandard

from cardmill.llm.arrays import common_prefix

# Sentinel for an exhausted run. Its negative common prefix length makes it lose every comparison in the loser tree.
END_OF_RUN = (-1, None)
HEADER_FIELDS = 5


@dataclass(slots=True)
class Suffix:
    """A position in a document, with enough context on both sides to detect its repeats."""

    ahead: bytes
    behind: bytes
    """The bytes before the position, in reverse order."""
    doc_id: int
    position: int
    repeated_behind: int = 0
    repeated_ahead: int = 0

    def mark_repeated(self, behind: int, ahead: int) -> None:
        self.repeated_behind = max(self.repeated_behind, behind)
        self.repeated_ahead = max(self.repeated_ahead, ahead)


# (length of the longest common prefix (LCP) with the previous suffix, suffix)
LcpEntry = tuple[int, Suffix]


def encode_run(suffixes: list[Suffix]) -> bytes:
    """Sort, front-code and compress suffixes, omitting the prefix that each shares with its predecessor."""
    headers = [len(suffixes)]
    texts = []
    previous = b""
    for suffix in sorted(suffixes, key=attrgetter("ahead")):
        lcp = common_prefix(previous, suffix.ahead)
        headers += (
            lcp,
            len(suffix.ahead) - lcp,
            len(suffix.behind),
            suffix.doc_id,
            suffix.position,
        )
        texts += (suffix.behind[::-1], suffix.ahead[lcp:])
        previous = suffix.ahead
    return zstandard.compress(b"".join([np.array(headers, "<i8").tobytes(), *texts]), 1)


def decode_run(run: bytes) -> Iterator[LcpEntry]:
    data = zstandard.decompress(run)
    headers = np.frombuffer(
        data, "<i8", HEADER_FIELDS * int.from_bytes(data[:8], "little"), offset=8
    )
    offset, ahead = 8 + headers.nbytes, b""
    for lcp, tail_len, behind_len, doc_id, position in headers.reshape(
        -1, HEADER_FIELDS
    ).tolist():
        tail_start = offset + behind_len
        ahead = ahead[:lcp] + data[tail_start : tail_start + tail_len]
        yield lcp, Suffix(ahead, data[offset:tail_start][::-1], doc_id, position)
        offset = tail_start + tail_len


def merge_runs(runs: Sequence[Iterator[LcpEntry]]) -> Iterator[LcpEntry]:
    """Merge one or more sorted runs with an LCP-aware loser tree (Ng and Kakehi, 2008).

    Each node stores the loser of its comparison and the loser's LCP with the winner. In later comparisons, both
    candidates therefore have a known LCP with the last emitted suffix. The one with the longer LCP sorts first, so
    no bytes need to be read. On a tie, the byte comparison starts at the end of the known prefix.
    """
    num_runs = len(runs)
    heads: list[Suffix | None] = [None] * num_runs
    losers: list[tuple[int, int] | None] = [None] * num_runs

    def advance(run: int) -> tuple[int, int] | None:
        """Propagate a run's next suffix up the tree. During initialisation, stop at the first empty node."""
        lcp, heads[run] = next(runs[run], END_OF_RUN)
        node = (num_runs + run) // 2
        while node:
            if losers[node] is None:
                losers[node] = lcp, run
                return None
            other_lcp, other_run = losers[node]
            if other_lcp > lcp:
                losers[node], lcp, run = (lcp, run), other_lcp, other_run
            elif other_lcp == lcp >= 0:
                text = heads[run].ahead
                other_text = heads[other_run].ahead
                pair_lcp = common_prefix(text, other_text, lcp)
                if other_text[pair_lcp : pair_lcp + 1] < text[pair_lcp : pair_lcp + 1]:
                    run, other_run = other_run, run
                losers[node] = pair_lcp, other_run
            node //= 2
        return lcp, run

    for run in range(num_runs - 1):
        advance(run)
    lcp, run = advance(num_runs - 1)
    while heads[run]:
        yield lcp, heads[run]
        lcp, run = advance(run)


def mark_repeats(
    sorted_suffixes: Iterable[LcpEntry], min_length: int, min_prefix: int
) -> Iterator[Suffix]:
    """Mark each suffix with the backward and forward extent of its matches totalling at least ``min_length`` bytes.

    The best match is not necessarily adjacent in suffix order, because a shorter forward match may extend further
    backward. Groups with an LCP of at least ``min_prefix`` are therefore merged from longest LCP to shortest, each
    kept sorted by ``behind``. In that order, the best match at any prefix length is adjacent.
    """
    open_groups: list[tuple[int, list[Suffix]]] = []
    group: list[Suffix] = []
    for lcp, suffix in chain(sorted_suffixes, [END_OF_RUN]):
        while open_groups and open_groups[-1][0] >= lcp:
            group_lcp, previous_group = open_groups.pop()
            group = _merge_groups(previous_group, group, group_lcp, min_length)
        if lcp >= min_prefix:
            open_groups.append((lcp, group))
        else:
            yield from group
        group = [suffix]


def _merge_groups(
    group: list[Suffix], other: list[Suffix], ahead: int, min_length: int
) -> list[Suffix]:
    smaller, larger = (group, other) if len(group) < len(other) else (other, group)
    for suffix in smaller:
        insert_idx = bisect_left(larger, suffix.behind, key=attrgetter("behind"))
        for neighbour in larger[max(insert_idx - 1, 0) : insert_idx + 1]:
            behind = common_prefix(suffix.behind, neighbour.behind)
            if behind + ahead >= min_length:
                suffix.mark_repeated(behind, ahead)
                neighbour.mark_repeated(behind, ahead)
        larger.insert(insert_idx, suffix)
    return larger
