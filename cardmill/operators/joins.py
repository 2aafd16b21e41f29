"""Joins with null-safe keys, hot key salting, and broadcasts based on measured size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    octet_length,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from cardmill.functions.columns import flag_not_null
from cardmill.operators.skew import (
    HotKeys,
    Transform,
    find_hot_keys,
    salt_join_inputs,
    add_duplicate_salt,
)
from cardmill.scratch import materialize

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
MAX_BROADCAST_KEYS = 1_000_000

# The Bloom filter uses one 64-bit word per few keys, capped at a broadcastable size. Each key sets three bits in one
# word; with too many keys per word, the false positive rate approaches 100%.
MAX_BLOOM_WORDS = 4_000_000
USUAL_KEYS_PER_WORD, MAX_KEYS_PER_WORD = 4, 32

JOIN_TYPES = ("inner", "left", "semi", "anti")


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    condition: Column | None = None,
    hot_left: HotKeys | None = None,
    hot_right: HotKeys | None = None,
) -> DataFrame:
    """Join on identically named key columns and an optional ``condition``. Duplicate keys multiply rows.

    The result has the left columns followed by the right non-key columns. ``nulls_match`` makes the key
    comparison null-safe. ``hot_left`` and ``hot_right``, from ``find_hot_keys``, list the keys to salt on
    that side so that their rows are spread over several tasks; they don't change the result.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"the join type must be one of {JOIN_TYPES}, not {how!r}")
    keys = [keys] if isinstance(keys, str) else list(keys)
    if hot_right and how != "inner":
        return _join_hot_right(
            left, right, keys, how, nulls_match, condition, hot_left, hot_right
        )

    salt_cols = []
    if hot_left:
        salt_cols.append("_left_piece")
        left, right = salt_join_inputs(left, right, keys, hot_left, salt_cols[-1])
    if hot_right:
        salt_cols.append("_right_piece")
        right, left = salt_join_inputs(right, left, keys, hot_right, salt_cols[-1])

    right_aliases = {key: f"_right_{key}" for key in keys + salt_cols}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) if nulls_match else col(key) == col(alias)
        for key, alias in right_aliases.items()
    ]
    if condition is not None:
        join_conditions.append(condition)
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values(), *salt_cols)


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    *,
    nulls_match: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Join a dimension table: a broadcast join if its measured size is small, otherwise a salted shuffle join."""
    size_bytes = (
        dimension.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    if size_bytes <= MAX_BROADCAST_BYTES:
        dimension, hot_keys = broadcast(dimension), None
    else:
        hot_keys = find_hot_keys(facts, key)
    return join_on(
        facts,
        dimension,
        key,
        how,
        nulls_match=nulls_match,
        condition=condition,
        hot_left=hot_keys,
    )


def is_broadcastable(keys: DataFrame) -> bool:
    """Return whether a DataFrame of ids or dates is small enough to broadcast. Triggers a count."""
    return keys.count() <= MAX_BROADCAST_KEYS


def build_prefilter(keys: DataFrame) -> Transform:
    """Build a transform that prefilters a large table by a batch's ids or dates before the two are joined.

    Non-matching rows are dropped during the scan, so the full table is never shuffled for a small batch.
    Small key sets use a broadcast semi join. Larger ones use a Bloom filter, which allows some false positives.
    Beyond the Bloom filter's capacity, the transform is a no-op and all rows reach the join.
    """
    if not is_broadcastable(keys):
        keys = materialize(keys.distinct())
        if (num_keys := keys.count()) > MAX_KEYS_PER_WORD * MAX_BLOOM_WORDS:
            return lambda rows: rows
        if num_keys > MAX_BROADCAST_KEYS:
            return _bloom_filter(
                keys, min(num_keys // USUAL_KEYS_PER_WORD + 1, MAX_BLOOM_WORDS)
            )
    return lambda rows: join_on(
        rows, broadcast(keys), keys.columns, "semi", nulls_match=True
    )


def _bloom_filter(keys: DataFrame, words: int) -> Transform:
    key_hash = xxhash64(
        *(col(field.name).cast(field.dataType) for field in keys.schema)
    )
    word_idx = shiftrightunsigned(key_hash, 18) % words
    bit_offsets = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit1, bit2, bit3 = (
        call_function("shiftleft", lit(1).cast("bigint"), offset)
        for offset in bit_offsets
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_df = materialize(
        keys.groupBy(word_idx.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (word_idx == col("_word")) & (
        mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return lambda rows: rows.join(broadcast(bloom_df), might_contain, "semi")


def join_attribute(
    entities: DataFrame,
    values: DataFrame,
    fields: DataFrame,
    entity_key: str,
    field_key: str,
    wanted: Column,
) -> DataFrame:
    """Join entities to their values for the fields matching ``wanted`` in an entity-attribute-value model.

    ``values`` is by far the largest table, so it is filtered by the field dictionary before the shuffle.
    """
    selected_values = join_dimension(
        values, fields.filter(wanted).select(field_key), field_key
    )
    if hot_keys := find_hot_keys(values, entity_key):
        selected_values = add_duplicate_salt(selected_values, "_copy")
    return join_on(selected_values, entities, entity_key, hot_left=hot_keys).drop(
        "_copy"
    )


def flag_exists(
    rows: DataFrame,
    other: DataFrame,
    key: str,
    name: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add a flag that is 1 if the row's key exists in ``other``, else 0."""
    return flag_exists_by_category(rows, other, key, {name: lit(True)}, hot_keys)


def flag_exists_by_category(
    rows: DataFrame,
    other: DataFrame,
    key: str,
    categories: Mapping[str, Column],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add a flag per category: 1 if a row of ``other`` with the same key meets its condition, else 0.

    ``other`` is first aggregated to one row per key, so a single join computes all flags without fan-out.
    Null keys never match.
    """
    flags = other.groupBy(key).agg(
        *(
            F.max(when(predicate, 1)).alias(name)
            for name, predicate in categories.items()
        )
    )
    joined = join_on(rows, flags, key, "left", hot_left=hot_keys)
    return joined.withColumns({name: flag_not_null(name) for name in categories})


def filter_new_rows(
    batch: DataFrame,
    known: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return the batch rows whose key isn't in ``known`` (null-safe). The batch itself isn't deduplicated."""
    return join_on(
        batch,
        known.select(*keys).distinct(),
        keys,
        "anti",
        nulls_match=True,
        hot_left=hot_keys,
    )


def _join_hot_right(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    nulls_match: bool,
    condition: Column | None,
    hot_left: HotKeys | None,
    hot_right: HotKeys,
) -> DataFrame:
    """Run a non-inner join using the distinct right keys, since no single salt bucket can tell a left row is unmatched."""
    if condition is not None:
        raise ValueError(
            "only an inner join can have both a condition and hot keys on the right"
        )
    options = {"nulls_match": nulls_match, "hot_left": hot_left}
    right_keys = right.select(*keys).distinct()
    if how != "left":
        return join_on(left, right_keys, keys, how, **options)
    matched = join_on(left, right, keys, "inner", hot_right=hot_right, **options)
    return matched.unionByName(
        join_on(left, right_keys, keys, "anti", **options), allowMissingColumns=True
    )
