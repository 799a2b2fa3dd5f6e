"""Basket construction and item pair co-occurrence counts.

A *basket* is the set of items on one paid receipt that isn't a return. All counts are exact and
include every basket, regardless of size.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import zero_if_null
from tillhouse.operators.skew import adaptive_skew_join
from tillhouse.sources.scratch import materialize

# Receipts with up to this many lines are collected into one row. Also bounds join fan-out for larger receipts.
MAX_SMALL_BASKET_SIZE = 512

# Bounds the lookups per pair. Baskets that the prefix filter doesn't skip for an item are counted normally.
_MAX_SKIPPED_BASKETS = 9

_PAIR_COLUMNS = ("item_a", "item_b")


@dataclass(frozen=True)
class Baskets:
    """All baskets, materialized once so that later passes need no further shuffle.

    Attributes:
        total: The number of baskets.
        small: One row per ``document_id`` with its sorted ``items``.
        large: One row per ``document_id`` and ``item_id``, for receipts with more than
            ``small_basket`` lines. None if there is no such receipt.
    """

    total: int
    small: DataFrame
    large: DataFrame | None
    small_basket: int

    def items_held_by(self, min_baskets: int) -> DataFrame:
        """Return items found in at least ``min_baskets`` baskets, with the count in ``baskets``."""
        basket_items = self.small.select(F.explode("items").alias("item_id"))
        if self.large is not None:
            basket_items = basket_items.union(self.large.select("item_id"))
        return (
            basket_items.groupBy("item_id")
            .agg(F.count("*").alias("baskets"))
            .filter(F.col("baskets") >= min_baskets)
        )


@dataclass(frozen=True)
class PrunedBaskets:
    """Baskets deduplicated after dropping items found in fewer than ``min_baskets`` baskets.

    The ``weight`` column is the number of original baskets that each distinct basket represents.

    Attributes:
        items: The basket count (``baskets``) of each remaining ``item_id``.
        small: One row per distinct basket of two or more ``items``, stored as (``baskets``, ``item_id``)
            structs in ascending order of frequency.
        large: One row per item of each distinct large basket, with a representative ``document_id``
            and the basket's ``size``.
    """

    min_baskets: int
    items: DataFrame
    small: DataFrame
    large: DataFrame | None
    small_basket: int


def build_baskets(
    paid_receipts: DataFrame,
    document_lines: DataFrame,
    small_basket: int = MAX_SMALL_BASKET_SIZE,
) -> Baskets:
    """Build baskets from receipts and their staged lines. Lines are counted first to keep row sizes bounded."""
    purchases = paid_receipts.filter(F.col("is_return") == 0).select("document_id")
    lines = document_lines.select("document_id", "item_id")
    line_counts = lines.groupBy("document_id").agg(F.count("*").alias("line_count"))
    long_receipts = materialize(
        line_counts.filter(F.col("line_count") > small_basket), "long-receipts"
    )

    large, large_count = None, 0
    if not long_receipts.isEmpty():
        long_purchases = materialize(
            purchases.join(long_receipts, "document_id", "left_semi"), "long-purchases"
        )
        large = materialize(
            adaptive_skew_join(lines, long_purchases, "document_id").distinct(),
            "large-baskets",
        )
        large_count = long_purchases.count()
        lines = adaptive_skew_join(lines, long_receipts, "document_id", "left_anti")

    basket_items = lines.groupBy("document_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("items")
    )
    small = materialize(
        basket_items.join(purchases.hint("merge"), "document_id"), "baskets"
    )
    return Baskets(small.count() + large_count, small, large, small_basket)


def prune_infrequent_items(baskets: Baskets, min_baskets: int) -> PrunedBaskets:
    """Drop items found in fewer than ``min_baskets`` baskets and deduplicate the baskets before pair generation."""
    items = materialize(baskets.items_held_by(min_baskets), "basket-items")
    basket_items = baskets.small.filter(F.size("items") > 1).select(
        "document_id", F.explode("items").alias("item_id")
    )
    small = (
        adaptive_skew_join(basket_items, items, "item_id")
        .groupBy("document_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("baskets", "item_id"))).alias("items")
        )
        .filter(F.size("items") > 1)
        .groupBy("items")
        .agg(F.count("*").alias("weight"))
    )
    large = (
        None
        if baskets.large is None
        else _deduplicate_large_baskets(
            adaptive_skew_join(baskets.large, items, "item_id")
        )
    )
    return PrunedBaskets(
        min_baskets,
        items,
        materialize(small, "pruned-baskets"),
        large,
        baskets.small_basket,
    )


def pair_counts(pruned: PrunedBaskets, max_ratio: int | None = None) -> DataFrame:
    """Return pairs ``item_a`` < ``item_b`` that meet minimum support, with basket counts for the pair and each item.

    If ``max_ratio`` is set, exclude pairs where one item is more than ``max_ratio`` times as frequent as the other.
    """
    pairs = (
        generate_candidate_pairs(pruned, max_ratio)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("weight").alias("basket_count"))
    )
    if pruned.large is not None:
        pairs = _add_skipped_counts(pairs, pruned)
    pairs = pairs.filter(F.col("basket_count") >= pruned.min_baskets)
    for side in "ab":
        pairs = adaptive_skew_join(
            pairs, pruned.items.toDF(f"item_{side}", f"baskets_{side}"), f"item_{side}"
        )
    return pairs.select(*_PAIR_COLUMNS, "baskets_a", "baskets_b", "basket_count")


def generate_candidate_pairs(
    pruned: PrunedBaskets, max_ratio: int | None = None
) -> DataFrame:
    """Expand the distinct baskets into weighted candidate pairs.

    Applies the prefix filter from set-similarity joins: each item is skipped in its largest baskets, up to
    ``min_baskets - 1`` of them. A pair that meets minimum support is still generated from the smallest basket
    containing it, and the skipped baskets are looked up afterwards. This avoids expanding a few huge baskets,
    but with many distinct large baskets of frequent items, both cost and output remain quadratic in basket size.
    """
    exploded = pruned.small.select(
        "*", F.posexplode("items").alias("position", "first")
    )
    later_items = F.slice("items", F.col("position") + 2, F.size("items"))
    if max_ratio:
        later_items = F.filter(
            later_items,
            lambda item: item["baskets"] <= F.col("first.baskets") * max_ratio,
        )
    pairs = exploded.select("first", F.explode(later_items).alias("second"), "weight")
    if pruned.large is not None:
        prefix_items = pruned.large.join(
            _skipped_memberships(pruned), ["document_id", "item_id"], "left_anti"
        )
        pairs = pairs.union(
            _pairs_across_blocks(
                materialize(prefix_items, "members"), pruned.small_basket, max_ratio
            )
        )
    id_columns = "first.item_id", "second.item_id"
    return pairs.select(
        F.least(*id_columns).alias("item_a"),
        F.greatest(*id_columns).alias("item_b"),
        "weight",
    )


def _deduplicate_large_baskets(basket_items: DataFrame) -> DataFrame:
    """Deduplicate large baskets by size and a 128-bit fingerprint, to avoid collecting their items into one row."""
    basket_items = materialize(basket_items, "frequent-members")
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(half), "item_id")).alias(half)
        for half in ("high", "low")
    ]
    fingerprints = (
        basket_items.groupBy("document_id")
        .agg(F.count("*").alias("size"), *hashes)
        .filter("size > 1")
    )
    grouped = fingerprints.groupBy("size", "high", "low")
    distinct = grouped.agg(
        F.min("document_id").alias("document_id"), F.count("*").alias("weight")
    ).drop("high", "low")
    return materialize(
        adaptive_skew_join(basket_items, distinct, "document_id"),
        "pruned-large-baskets",
    )


def _skipped_memberships(pruned: PrunedBaskets) -> DataFrame:
    size_window = Window.partitionBy("item_id").orderBy(F.desc("size"), "document_id")
    # Spark also applies the rank filter before the shuffle, so window partitions stay small for popular items.
    return (
        pruned.large.withColumn("rank", F.row_number().over(size_window))
        .filter(F.col("rank") <= _MAX_SKIPPED_BASKETS)
        .withColumn("missed", F.sum("weight").over(size_window))
        .filter(F.col("missed") < pruned.min_baskets)
    )


def _pairs_across_blocks(
    basket_items: DataFrame, block_size: int, max_ratio: int | None
) -> DataFrame:
    """Generate pairs from large baskets with a self-join, salted by block to spread each basket across tasks."""
    block_counts = basket_items.groupBy("document_id").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    basket_items = adaptive_skew_join(basket_items, block_counts, "document_id")
    item = F.struct("baskets", "item_id")
    block_id = F.pmod(F.xxhash64("item_id"), "blocks")
    all_block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = basket_items.select(
        "document_id", block_id.alias("block"), item.alias("first"), "weight"
    )
    right = basket_items.select(
        "document_id", all_block_ids.alias("block"), item.alias("second")
    )
    pairs = (
        left.join(right, ["document_id", "block"])
        .filter("first < second")
        .select("first", "second", "weight")
    )
    return (
        pairs.filter(F.col("second.baskets") <= F.col("first.baskets") * max_ratio)
        if max_ratio
        else pairs
    )


def _add_skipped_counts(pairs: DataFrame, pruned: PrunedBaskets) -> DataFrame:
    """Add baskets skipped by the prefix filter to the counts of pairs that could still meet minimum support."""
    skipped = (
        _skipped_memberships(pruned)
        .groupBy("item_id")
        .agg(F.collect_list("document_id").alias("skipped"))
    )
    bounds = pruned.large.groupBy("item_id").agg(
        F.least(F.sum("weight"), F.lit(pruned.min_baskets - 1)).alias("most")
    )
    skipped = materialize(bounds.join(skipped, "item_id", "left"), "sat-out")
    for side in "ab":
        side_skipped = skipped.toDF(f"item_{side}", f"most_{side}", f"skipped_{side}")
        pairs = adaptive_skew_join(pairs, side_skipped, f"item_{side}", "left")
    skipped_a, skipped_b = (F.coalesce(f"skipped_{side}", F.array()) for side in "ab")

    def build_keys(doc_ids: Column, item_column: str) -> Column:
        return F.transform(
            doc_ids,
            lambda doc_id: F.struct(
                doc_id.alias("document_id"), F.col(item_column).alias("item_id")
            ),
        )

    join_keys = F.concat(
        build_keys(skipped_a, "item_b"),
        build_keys(F.array_except(skipped_b, skipped_a), "item_a"),
    )
    return (
        pairs.filter(
            F.col("basket_count")
            + F.least(zero_if_null("most_a"), zero_if_null("most_b"))
            >= pruned.min_baskets
        )
        .select(*_PAIR_COLUMNS, "basket_count", F.inline_outer(join_keys))
        .join(pruned.large, ["document_id", "item_id"], "left")
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            (F.max("basket_count") + zero_if_null(F.sum("weight"))).alias(
                "basket_count"
            )
        )
    )
