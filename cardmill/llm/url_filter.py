"""Evaluate captures against the blocklist and allowlist as of fetch time, using only built-in Spark functions.

The lists are stored as a change log. Each change to an entry applies until that entry's next change, which defines
a validity interval. Each capture is expanded to every entry that could match its URL, and an as-of join finds the
interval, if any, that contains its fetch time. A domain that changed owners is therefore evaluated by its status at
crawl time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_position,
    array_remove,
    asc_nulls_first,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    element_at,
    explode,
    greatest,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    replace,
    rtrim,
    size,
    split,
    struct,
    substring_index,
    trim,
    try_url_decode,
    when,
)

from cardmill.functions.columns import all_not_null
from cardmill.operators.groups import aggregate_by
from cardmill.operators.joins import build_prefilter
from cardmill.operators.ordering import (
    WindowApplier,
    last_non_null_value,
    next_value,
    per_key_ordered,
)
from cardmill.operators.shaping import project, union_by_name
from cardmill.scratch import materialize

# Supported actions, from lowest to highest precedence. Breaks ties between simultaneous changes to the same entry.
ACTIONS = ("remove", "allow", "block")

BEGINNING_OF_TIME = "0001-01-03"
END_OF_TIME = "9999-12-30"

# Matches an optional scheme and user, the host, an optional port, and the path up to a query or fragment.
URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?+(?:[^/?#]*@)?(\[[^\]]+\]|[^/?#:\s]+)(?::\d*)?(?=[/?#]|\s*$)([^?#]*)"
IP_ADDRESS_PATTERN = r"^(\[.*|[0-9.]+)$"


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Convert ``(entry, action, effective_at)`` changes to ``(entry, action, valid_from, valid_to)`` intervals.

    An entry is a host, which also matches its subdomains, with an optional path, which also matches its subpaths.
    Entries are normalised like URLs. ``valid_to`` is exclusive, and null for an interval that is still active.
    A change with a null timestamp applies from ``BEGINNING_OF_TIME``. Changes with an unparseable entry or an
    unknown action are ignored, and identical changes are deduplicated.
    """
    host, segments = _parse_url(col("entry"))
    rank = array_position(lit(list(ACTIONS)), lower(trim("action"))).cast("int")
    valid_from = _timestamp_or_default("effective_at", BEGINNING_OF_TIME)
    valid_changes = changes.filter(all_not_null(host) & (rank > 0))
    normalized = project(
        valid_changes,
        entry=concat_ws("/", host, segments),
        valid_from=valid_from,
        rank=rank,
    )

    def add_valid_to(df: DataFrame, apply_window: WindowApplier) -> DataFrame:
        states = aggregate_by(
            df,
            "entry",
            "valid_from",
            action=element_at(lit(list(ACTIONS)), F.max("rank")),
        )
        return apply_window(states, valid_to=next_value("valid_from"))

    intervals = per_key_ordered(
        materialize(normalized), "entry", ["valid_from"], add_valid_to
    )
    return intervals.filter(col("action") != "remove").select(
        "entry", "action", "valid_from", "valid_to"
    )


def evaluate_captures(
    captures: DataFrame, changes: DataFrame, key: str = "page_id"
) -> DataFrame:
    """Return each capture's ``key``, ``url`` and ``fetched_at`` with the verdict of the entries active at that time.

    The most specific entry takes precedence: longest host first, then longest path. It is returned as ``entry``,
    with its ``valid_from`` and ``valid_to``. The ``verdict`` is ``block``, ``allow``, ``unlisted``, or ``malformed``
    if the URL is null or has no host. ``kept`` is true for ``allow`` and ``unlisted``.

    Matching ignores scheme, user, port, query, fragment, case, percent-encoding and empty path segments. As in a
    browser, backslashes are treated as slashes, and ``.`` and ``..`` path segments are resolved.

    A capture with a null timestamp is evaluated against the latest list state. Each input row produces one output
    row, even if its key is null or duplicated. Other columns are not read. Empty input produces an empty result,
    and an empty list blocks nothing.
    """
    intervals = materialize(build_validity_intervals(changes))
    host, segments = _parse_url(col("url"))
    # Materialize before use so that retried tasks see the same row ids.
    row_id = monotonically_increasing_id()
    parsed = materialize(
        project(
            captures,
            "url",
            "fetched_at",
            key=key,
            host=host,
            segments=segments,
            row=row_id,
        )
    )
    lookups = materialize(
        build_prefilter(intervals.select("entry"))(
            _build_lookup_keys(parsed, intervals)
        )
    )

    def match_active_intervals(df: DataFrame, apply_window: WindowApplier) -> DataFrame:
        interval = col("interval")
        forward_filled = apply_window(
            df, interval=last_non_null_value("listed")
        ).filter(all_not_null("row", interval))
        return forward_filled.filter(
            interval["valid_to"].isNull() | (col("time") < interval["valid_to"])
        )

    interval_starts = project(
        intervals,
        "entry",
        time="valid_from",
        listed=struct("action", "valid_from", "valid_to"),
    )
    matches = per_key_ordered(
        union_by_name([interval_starts, lookups]),
        "entry",
        ["time", asc_nulls_first("row")],
        match_active_intervals,
    )
    best_matches = aggregate_by(
        matches, "row", match=F.max(struct("labels", "depth", "entry", "interval"))
    )

    interval = col("match.interval")
    verdict = when(isnull("host"), "malformed").otherwise(
        coalesce(interval["action"], lit("unlisted"))
    )
    return project(
        parsed.join(best_matches, "row", "left"),
        col("key").alias(key),
        "url",
        "fetched_at",
        "host",
        verdict=verdict,
        kept=verdict.isin("allow", "unlisted"),
        entry="match.entry",
        valid_from=interval["valid_from"],
        valid_to=interval["valid_to"],
    )


def _build_lookup_keys(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return one row per capture and candidate entry, skipping label counts and path depths absent from the list."""
    entry_label_count = size(split(substring_index("entry", "/", 1), r"\."))
    distinct_sizes = intervals.agg(
        collect_set(entry_label_count), collect_set(size(split("entry", "/")) - 1)
    ).first()
    label_counts, depths = (
        lit(sorted(sizes)).cast("array<int>") for sizes in distinct_sizes
    )

    host_labels = split("host", r"\.")
    min_labels = when(
        col("host").rlike(IP_ADDRESS_PATTERN), size(host_labels)
    ).otherwise(1)
    hosts = captures.withColumn(
        "labels",
        explode(
            F.filter(label_counts, lambda n: n.between(min_labels, size(host_labels)))
        ),
    )
    paths = hosts.withColumn(
        "depth", explode(F.filter(depths, lambda depth: depth <= size("segments")))
    )
    host_suffix = array_join(F.slice(host_labels, -col("labels"), col("labels")), ".")
    entry = concat_ws("/", host_suffix, F.slice("segments", 1, col("depth")))
    return project(
        paths,
        "row",
        "labels",
        "depth",
        entry=entry,
        time=_timestamp_or_default("fetched_at", END_OF_TIME),
    )


def _parse_url(url: Column) -> tuple[Column, Column]:
    def extract_component(group: int) -> Column:
        raw = regexp_extract(replace(url, lit("\\"), lit("/")), URL_PATTERN, group)
        return lower(coalesce(try_url_decode(replace(raw, lit("+"), lit("%2B"))), raw))

    host = nullif(btrim(extract_component(1), lit("*.")), lit(""))
    return host, _normalize_path(split(rtrim(extract_component(2)), "/"))


def _normalize_path(segments: Column) -> Column:
    """Resolve dot segments: ``..`` removes the preceding segment, and ``.`` and empty segments are dropped."""

    def apply_segment(path: Column, segment: Column) -> Column:
        parent = F.slice(path, 1, greatest(size(path) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(path, segment))

    filtered = array_remove(array_remove(segments, ""), ".")
    resolved = aggregate(filtered, array().cast("array<string>"), apply_segment)
    return when(array_contains(filtered, ".."), resolved).otherwise(filtered)


def _timestamp_or_default(column: str, default: str) -> Column:
    return coalesce(
        col(column).cast("timestamp_ntz"), lit(default).cast("timestamp_ntz")
    )
