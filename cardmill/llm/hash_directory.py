"""The directory of an extendible hash index."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import conv, lit, shiftright, substring

from cardmill.llm.arrays import find_run_starts, runs

KEY_BITS = 63

# About a million slots, which caps the directory at a few megabytes and addresses 256 TB in 256 MB buckets.
# A bucket at the maximum depth keeps growing instead of splitting; its task processes it as a stream.
MAX_DEPTH = 20


@dataclass(frozen=True)
class HashDirectory:
    """Maps the first ``depth`` bits of a key to a bucket, with one slot per prefix.

    A bucket id is a 1 bit followed by the prefix shared by all of its keys. Bucket 1 therefore covers every key, and
    bucket ``b`` splits into ``2b`` and ``2b + 1``. A bucket whose prefix is shorter than ``depth`` spans several slots.
    """

    slots: np.ndarray

    @classmethod
    def of(cls, buckets: Iterable[int]) -> HashDirectory:
        """Build a directory from buckets that cover the key space, or a single-bucket directory if none are given."""
        bucket_ids = sorted(buckets, key=bin) or [1]
        max_bits = max(bucket_ids).bit_length()
        return cls(
            np.repeat(
                bucket_ids,
                [1 << max_bits - bucket_id.bit_length() for bucket_id in bucket_ids],
            )
        )

    @property
    def depth(self) -> int:
        return len(self.slots).bit_length() - 1

    def buckets(self) -> list[int]:
        """Return all bucket ids in key order."""
        return self.slots[find_run_starts(self.slots)].tolist()

    def split(self, loads: np.ndarray, capacity: int) -> HashDirectory:
        """Split buckets until none exceeds ``capacity``, limited by the resolution of the ``loads`` histogram."""
        slots = self.slots
        while True:
            starts, widths = runs(slots)
            bins_per_slot = len(loads) // len(slots)
            needs_split = (
                np.add.reduceat(loads, starts * bins_per_slot) > capacity
            ) & (widths * bins_per_slot > 1)
            if not needs_split.any():
                return HashDirectory(slots)
            if (widths[needs_split] == 1).any():
                slots = np.repeat(slots, 2)
            else:
                next_bit = np.arange(len(slots)) >= np.repeat(
                    starts + widths // 2, widths
                )
                slots = np.where(
                    np.repeat(needs_split, widths), 2 * slots + next_bit, slots
                )

    def bucket_of(self, key_col: str) -> Column:
        return self._look_up(self.slots, key_col)

    def place_among(self, buckets: Sequence[int], key_col: str) -> Column:
        """Return the index of each key's bucket in ``buckets``, which must contain it. A null key gives null."""
        indices = np.zeros(self.slots.max() + 1, np.int64)
        indices[list(buckets)] = np.arange(len(buckets))
        return self._look_up(indices[self.slots], key_col)

    def _look_up(self, values: np.ndarray, key_col: str) -> Column:
        """Look up each key's slot in ``values``, embedded as one binary literal to keep the plan cheap at any depth."""
        slot = shiftright(key_col, KEY_BITS - self.depth).cast("int")
        entry = substring(lit(values.astype(">u4").tobytes()), 4 * slot + 1, lit(4))
        return conv(F.hex(entry), 16, 10).cast("int")
