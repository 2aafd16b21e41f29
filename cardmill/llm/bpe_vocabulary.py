"""A byte-level BPE vocabulary that encodes words speculatively and then verifies the result.

A token sequence is the BPE encoding of its bytes if and only if each token, and each adjacent pair, is the
encoding of its own bytes (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). The encoder therefore
proposes greedy longest-match tokens for all words at once, validates all adjacent pairs at once, and falls back
to iterative merging only for words with an invalid pair.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd

from cardmill.llm.arrays import segment_ids, concat_ranges, runs, start_offsets

NO_MERGE_RANK = np.iinfo(np.int32).max

# Vectorization helps across many words, not within one. Words with more bytes than this go straight to a heap merge.
LONG_WORD_THRESHOLD = 256

# Bytes that map to themselves in a vocabulary file. The rest map to consecutive code points starting at U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class Vocabulary:
    """BPE tokens indexed by id, their merge rules in rank order, and a mapping from special token text to id."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[str, int],
    ) -> None:
        self.special = dict(special_tokens)
        id_to_token = {i: token for token, i in ids.items()} | {
            i: text.encode() for text, i in special_tokens.items()
        }
        tokens = [
            id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)
        ]
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._sizes = np.array(list(map(len, tokens)))
        self._byte_tokens = np.array(
            [ids[bytes([byte])] for byte in range(256)], np.int32
        )

        merge_table = np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in merges],
            np.int32,
        )
        self._left, self._right, self._merged = merge_table.reshape(-1, 3).T.copy()
        self._pairs = pd.Index(self._left.astype(np.int64) * len(self) + self._right)
        self._made_at = np.full(len(self), -1, np.int32)
        self._made_at[self._merged] = ranks = np.arange(len(merges))
        max_input_ranks = np.maximum(
            self._made_at[self._left], self._made_at[self._right]
        )
        if (self._made_at[self._merged] != ranks).any() or (
            max_input_ranks >= ranks
        ).any():
            raise ValueError("every merge must make a new token out of earlier ones")

        # Only tokens that encode to themselves can be proposed. Store them in a trie where edge n leads to node n.
        encoded, counts = self.merge(
            self._bytes, start_offsets(self._sizes), self._sizes
        )
        candidates = {
            tokens[token_id]: token_id
            for token_id in encoded[np.repeat(counts == 1, counts)].tolist()
        }
        prefixes = sorted(
            {token[:end] for token in candidates for end in range(1, len(token) + 1)}
        )
        prefix_to_node = {
            prefix: node for node, prefix in enumerate([b"", *prefixes], -1)
        }
        self._edges = pd.Index(
            [prefix_to_node[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self._node_tokens = np.array(
            [candidates.get(prefix, -1) for prefix in prefixes], np.int32
        )

    @classmethod
    def from_json(cls, json_text: str) -> Vocabulary:
        """Parse a plain byte-level BPE ``tokenizers`` file. Raise ``ValueError`` for any other tokenizer type."""
        config = json.loads(json_text)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported = [
            config["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
        ]
        unsupported += map(
            model.get,
            (
                "dropout",
                "ignore_merges",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            ),
        )
        unsupported += (
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
        if (
            model.get("type") != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or any(unsupported)
        ):
            raise ValueError(
                "only byte-level BPE without normalizer, prefixes, suffixes or dropout is supported"
            )

        unprintable_bytes = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        unicode_to_byte = dict(enumerate(unprintable_bytes, 0x100))
        token_bytes = {
            token: token.translate(unicode_to_byte).encode("latin-1")
            for token in model["vocab"]
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            {
                token_bytes[token]: token_id
                for token, token_id in model["vocab"].items()
            },
            [(token_bytes[left], token_bytes[right]) for left, right in pairs],
            {token["content"]: token["id"] for token in added_tokens},
        )

    def __len__(self) -> int:
        return len(self._sizes)

    def spell(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes of the tokens and the byte length of each."""
        sizes = self._sizes[tokens]
        return (
            self._bytes[concat_ranges(start_offsets(self._sizes)[tokens], sizes)],
            sizes,
        )

    def encode(
        self, data: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode concatenated words. Return a flat token array, and each word's offset into it and token count."""
        starts = start_offsets(sizes)
        is_long = sizes > LONG_WORD_THRESHOLD
        counts = np.zeros(len(sizes), np.int64)
        tokens, counts[~is_long] = self.propose(data, starts[~is_long], sizes[~is_long])
        word_ids = segment_ids(counts)
        pairs = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        fallback_words = np.union1d(
            word_ids[pairs[~self.compatible(tokens[pairs], tokens[pairs + 1])]],
            np.flatnonzero(is_long),
        )
        offsets = start_offsets(counts)
        fallback_tokens, counts[fallback_words] = self.merge(
            data, starts[fallback_words], sizes[fallback_words]
        )
        offsets[fallback_words] = len(tokens) + start_offsets(counts[fallback_words])
        return np.append(tokens, fallback_tokens), offsets, counts

    def propose(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize by greedy longest match: each word traverses the trie and restarts after its last matched token."""
        best_match = np.full(len(data), -1, np.int32)
        token_start = starts
        cursor = starts
        end = starts + sizes
        node = np.full(len(starts), -1)
        while len(cursor):
            node = self._edges.get_indexer(node * 256 + data[cursor])
            matched = np.flatnonzero((node >= 0) & (self._node_tokens[node] >= 0))
            best_match[token_start[matched]] = self._node_tokens[node[matched]]
            should_restart = (node < 0) | (cursor + 1 == end)
            token_start = np.where(
                should_restart,
                token_start + self._sizes[best_match[token_start]],
                token_start,
            )
            cursor = np.where(should_restart, token_start, cursor + 1)
            node = np.where(should_restart, -1, node)
            active = np.flatnonzero(cursor < end)
            token_start = token_start[active]
            cursor = cursor[active]
            end = end[active]
            node = node[active]
        positions = np.flatnonzero(best_match >= 0)
        return best_match[positions], np.diff(
            np.searchsorted(positions, starts), append=len(positions)
        )

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE-encoding the bytes of each token pair reproduces that pair.

        Merges at the boundary between the two tokens are undone in reverse order. A pair is incompatible if, at any
        step, the tokens adjacent to the boundary would merge across it before the merge that consumes either of
        them. Ties in rank go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), bool)
        pair_ids = np.arange(len(left))
        rank_limit = np.full(len(left), NO_MERGE_RANK)
        while len(pair_ids):
            crosses_boundary = self._ranks(left, right) < rank_limit
            is_compatible[pair_ids[crosses_boundary]] = False
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            active = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left_rank, right_rank) >= 0)
            )
            pair_ids = pair_ids[active]
            left_rank = left_rank[active]
            right_rank = right_rank[active]
            undo_left = left_rank > right_rank
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._right[left_rank], left[active])
            right = np.where(undo_left, right[active], self._left[right_rank])
        return is_compatible

    def merge(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run exact BPE: each pass applies every word's lowest-rank merge to all its matches, left to right."""
        tokens = self._byte_tokens[data[concat_ranges(starts, sizes)]]
        word_ids = segment_ids(sizes)
        is_long = sizes > LONG_WORD_THRESHOLD
        for start, end in zip(start_offsets(sizes)[is_long], np.cumsum(sizes)[is_long]):
            tokens[start:end] = self._merge_long(tokens[start:end].tolist())
        positions = np.flatnonzero(~is_long[word_ids])
        ranks = np.full(len(positions), NO_MERGE_RANK)
        stale = positions[:-1]
        while len(positions):
            active_word_ids = word_ids[positions]
            stale = stale[active_word_ids[stale] == active_word_ids[stale + 1]]
            ranks[stale] = self._ranks(
                tokens[positions[stale]], tokens[positions[stale + 1]]
            )
            word_starts, word_lengths = runs(active_word_ids)
            min_ranks = np.repeat(np.minimum.reduceat(ranks, word_starts), word_lengths)
            active = min_ranks < NO_MERGE_RANK
            matches = np.flatnonzero(active & (ranks == min_ranks))
            matches = matches[
                concat_ranges(0, runs(matches - np.arange(len(matches)))[1]) % 2 == 0
            ]
            (
                tokens[positions[matches]],
                tokens[positions[matches + 1]],
                active[matches + 1],
            ) = (self._merged[ranks[matches]], -1, False)
            ranks[matches] = -1
            positions = positions[active]
            ranks = ranks[active]
            is_new = ranks < 0
            ranks[is_new], stale = NO_MERGE_RANK, np.flatnonzero(
                is_new[:-1] | is_new[1:]
            )
        return tokens[tokens >= 0], np.bincount(
            word_ids[tokens >= 0], minlength=len(sizes)
        )

    def _merge_long(self, tokens: list[int]) -> list[int]:
        """Run heap-based BPE on one word. Tokens that were merged into their predecessor are replaced with -1."""
        size, pair_ranks = len(tokens), self._rank_of
        prev_pos, next_pos, tokens = (
            list(range(-1, size)),
            list(range(1, size + 2)),
            [*tokens, -1],
        )
        heap = sorted(
            (pair_ranks[pair], pos)
            for pos, pair in enumerate(pairwise(tokens))
            if pair in pair_ranks
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if pair_ranks.get((tokens[pos], tokens[next_pos[pos]])) != rank:
                continue
            tokens[pos], tokens[next_pos[pos]] = int(self._merged[rank]), -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (pair := (tokens[left], tokens[right])) in pair_ranks:
                    heapq.heappush(heap, (pair_ranks[pair], left))
        return tokens[:size]

    @cached_property
    def _rank_of(self) -> dict[tuple[int, int], int]:
        return {
            pair: rank
            for rank, pair in enumerate(zip(self._left.tolist(), self._right.tolist()))
        }

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left.astype(np.int64) * len(self) + right)
        return np.where(ranks < 0, NO_MERGE_RANK, ranks)
