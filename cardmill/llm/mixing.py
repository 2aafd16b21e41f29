"""Weighted sampling of data sources using hash thresholds, without sorting documents.

Each document has a deterministic sampling hash (``draw``). If a source's target is 1.3 times its size, every
document is included once, and a second time if its hash is below the threshold that selects 0.3 of the source's
words. The threshold is found with a histogram of word counts over the leading hash bits. Only the bucket that
exhausts the budget is refined with further bits, until one document remains. Samples are nested: for a given seed,
a larger target includes everything a smaller one does, so a small trial mix is a subset of the full mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    xxhash64,
)

from cardmill.functions.columns import sum_counts
from cardmill.llm.corpus import WORD_PATTERN, text_or_empty, with_unique_ids
from cardmill.operators.groups import aggregate_by
from cardmill.operators.joins import join_dimension, join_on
from cardmill.operators.ordering import OrderedRows
from cardmill.operators.shaping import project, union_by_name
from cardmill.scratch import materialize

SAMPLE_HASH_BITS = 60
BUCKET_BITS = 10


class SourceMix:
    """Sample documents by ``source``, computing their sizes once for reuse across any number of mixes.

    A document's size is the word count of its full text, or 0 for null text. A null source is treated as a regular
    source. Null and duplicate ids are resolved by ``with_unique_ids``, and documents with equal sampling hashes are
    included or excluded together. Other columns are passed through by ``documents`` and otherwise ignored. Empty
    input produces empty output.
    """

    def __init__(self, docs: DataFrame, seed: int = 0) -> None:
        self._docs = with_unique_ids(docs)
        self._draw = shiftrightunsigned(
            xxhash64(lit(seed), col("doc_id").cast("bigint")), 64 - SAMPLE_HASH_BITS
        )
        word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")
        self._sizes = materialize(
            project(self._docs, "doc_id", "source", size=word_count, draw=self._draw)
        )
        self.sources = materialize(
            aggregate_by(self._sizes, "source", source_size=F.sum("size"))
        )

    def cycling_weights(self, *weights: float) -> DataFrame:
        """Return ``(source, weight)``, assigning weights round-robin to sources in code point order, nulls last."""
        ranked = OrderedRows(self.sources, [asc_nulls_last("source")]).numbered("rank")
        weight = lit(list(map(float, weights)))[
            (col("rank") % len(weights)).cast("int")
        ]
        return project(ranked, "source", weight=weight)

    def targets(
        self, weights: DataFrame, budget: float, max_epochs: float
    ) -> DataFrame:
        """Allocate ``budget`` times the corpus size by ``(source, weight)``. Return ``(source, source_size, target)``.

        Each target is capped at ``max_epochs`` times its source's size. The excess is redistributed to the other
        sources by weight until none exceeds its cap. Multiple weights for a source are summed, and a source without
        a positive weight gets a target of 0.
        """
        weight = greatest("weight", lit(0.0))
        cap = col("source_size") * float(max_epochs)
        source_weights = aggregate_by(weights, "source", weight=F.sum("weight"))
        sources = materialize(
            join_on(self.sources, source_weights, "source", "left", nulls_match=True)
        )
        words_per_weight = 0.0
        while True:
            is_capped = (weight > 0) & (weight * words_per_weight >= cap)
            sums = (
                sum_counts("source_size"),
                sum_counts(cap, is_capped),
                sum_counts(weight, ~is_capped),
            )
            total_words, capped_words, uncapped_weight = sources.agg(*sums).first()
            if (
                not uncapped_weight
                or (ratio := (budget * total_words - capped_words) / uncapped_weight)
                <= words_per_weight
            ):
                return project(
                    sources,
                    "source",
                    "source_size",
                    target=least(weight * words_per_weight, cap),
                )
            words_per_weight = ratio

    def plan(self, targets: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for each document.

        A source's sampled word count differs from its target by at most half of one document.
        """
        return self._with_copies(self._sizes, targets).drop("draw")

    def documents(self, targets: DataFrame) -> DataFrame:
        """Return the sampled documents with all columns, repeated according to the plan. No text is shuffled."""
        rows = self._with_copies(
            project(self._docs, "source", draw=self._draw, row=struct("*")), targets
        )
        return project(rows, row=explode(array_repeat("row", col("copies")))).select(
            "row.*"
        )

    def _with_copies(self, rows: DataFrame, targets: DataFrame) -> DataFrame:
        joined = join_dimension(
            rows, self._thresholds(targets), "source", nulls_match=True
        )
        copies = col("epochs") + (col("draw") < col("threshold")).cast("int")
        return joined.withColumn("copies", copies).drop("epochs", "threshold")

    def _thresholds(self, targets: DataFrame) -> DataFrame:
        """Compute each source's full ``epochs`` and the hash ``threshold`` that samples the remainder of its target."""
        epochs = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast(
            "int"
        )
        remainder = col("target") - epochs * col("source_size")
        plans = targets.withColumn("epochs", epochs)
        pending_sources = project(
            targets, "source", budget=remainder, prefix=lit(0).cast("bigint")
        ).filter("budget > 0")

        thresholds = []
        candidates = self._sizes.select("source", "size", "draw")
        for shift in range(SAMPLE_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
            in_cutoff_bucket = shiftright("draw", shift + BUCKET_BITS) == col("prefix")
            bucket_docs = join_dimension(
                candidates,
                pending_sources,
                "source",
                nulls_match=True,
                condition=in_cutoff_bucket,
            )
            if thresholds:
                bucket_docs = materialize(bucket_docs)
                candidates = bucket_docs.select(*candidates.columns)
            cutoffs = materialize(_find_cutoff_buckets(bucket_docs, shift))
            is_resolved = col("lowest") == col("highest")
            round_up = (2 * col("budget") >= col("words")).cast("int")
            thresholds.append(
                project(
                    cutoffs.filter(is_resolved),
                    "source",
                    threshold=col("lowest") + round_up,
                )
            )
            pending_sources = cutoffs.filter(~is_resolved).select(
                "source", "budget", "prefix"
            )
            if pending_sources.isEmpty():
                break
        result = join_on(
            plans, union_by_name(thresholds), "source", "left", nulls_match=True
        )
        return materialize(result.fillna(0, "threshold"))


def _find_cutoff_buckets(docs: DataFrame, shift: int) -> DataFrame:
    """Return the hash bucket that exhausts each source's budget, with the budget remaining at the start of it."""
    histogram = aggregate_by(
        docs,
        "source",
        "budget",
        shiftright("draw", shift).alias("prefix"),
        words=F.sum("size"),
        lowest=F.min("draw"),
        highest=F.max("draw"),
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("prefix")
    ) - col("words")
    return histogram.withColumn("budget", col("budget") - preceding_words).filter(
        "0 < budget AND budget <= words"
    )
