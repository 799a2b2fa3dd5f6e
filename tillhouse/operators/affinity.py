"""Market basket analysis: item pairs with lift, affinity groups and frequent itemsets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import safe_divide
from tillhouse.operators import union_by_name
from tillhouse.operators.baskets import (
    Baskets,
    PrunedBaskets,
    pair_counts,
    prune_infrequent_items,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.skew import adaptive_skew_join
from tillhouse.sources.scratch import Workspace, materialize


def item_pairs(baskets: Baskets, min_baskets: int = 5) -> DataFrame:
    """Return item pairs found in at least ``min_baskets`` baskets, with confidence in both directions and lift."""
    pair_count = F.col("basket_count").cast("double")
    item_count_product = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return pair_counts(prune_infrequent_items(baskets, min_baskets)).select(
        "item_a",
        "item_b",
        "basket_count",
        safe_divide(pair_count, "baskets_a").alias("confidence_a_to_b"),
        safe_divide(pair_count, "baskets_b").alias("confidence_b_to_a"),
        safe_divide(pair_count * baskets.total, item_count_product).alias("lift"),
    )


def affinity_groups(
    baskets: Baskets, min_baskets: int = 5, one_in: int = 20
) -> DataFrame:
    """Group items into connected components, using each component's smallest item ID as its group ID.

    Two items share an edge if they co-occur in at least ``min_baskets`` baskets and their Jaccard similarity
    is at least ``1 / one_in``. Items whose frequency ratio exceeds ``one_in`` are never paired.
    """
    union_count = F.col("baskets_a") + F.col("baskets_b") - F.col("basket_count")
    pairs = pair_counts(prune_infrequent_items(baskets, min_baskets), max_ratio=one_in)
    similar_pairs = pairs.filter(F.col("basket_count") * one_in >= union_count)
    edges = materialize(similar_pairs.select("item_a", "item_b"), "links")
    groups = connected_components(edges).toDF("item_id", "group_id")
    group_sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    degrees = _ends(edges).groupBy("item_id").agg(F.count("*").alias("link_count"))
    return adaptive_skew_join(groups, group_sizes, "group_id").join(degrees, "item_id")


def frequent_sets(
    baskets: Baskets, min_baskets: int = 10, one_in: int = 2_000
) -> DataFrame:
    """Return itemsets of two or more items in at least ``min_baskets`` baskets, with support >= ``1 / one_in``.

    Each pass extends the itemsets by one item, in ascending order of frequency, using only items that
    form a frequent pair with every existing member. Array sizes are bounded by the number of frequent
    items, which is at most ``one_in`` times the mean basket size. MLlib's FP-growth is not used because
    a single basket with a few thousand frequent items crashes its executor.
    """
    min_support_count = max(min_baskets, -(-baskets.total // one_in))
    pruned = prune_infrequent_items(baskets, min_support_count)
    pairs = materialize(pair_counts(pruned), "frequent-pairs")
    partners = materialize(_more_frequent_partners(pairs), "partners")

    frequent_itemsets = [
        pairs.select(F.array("item_a", "item_b").alias("items"), "basket_count")
    ]
    # Pairs are already counted, so only extend candidates that can still reach three items.
    candidates = _initial_itemsets(pruned, pairs)
    for items_needed in (3, 2):
        candidates = _extend_itemsets(
            candidates.filter(F.size("options") >= items_needed), partners
        )
    workspace = Workspace(pairs.sparkSession, "item-sets")
    while True:
        previous_workspace = workspace
        workspace = Workspace(pairs.sparkSession, "item-sets")
        extended = workspace.store(_extend_itemsets(candidates, partners))
        previous_workspace.close()
        counts = extended.groupBy("items").agg(F.sum("baskets").alias("basket_count"))
        # With both join sides materialized, Spark can broadcast the counts or split a skewed itemset's partition.
        frequent_itemsets.append(
            materialize(
                counts.filter(F.col("basket_count") >= min_support_count),
                "frequent-sets",
            )
        )
        candidates = extended.filter(F.size("options") > 0).join(
            frequent_itemsets[-1], "items", "left_semi"
        )
        if candidates.isEmpty():
            break
    workspace.close()
    return union_by_name(*frequent_itemsets).select(
        F.array_join(F.sort_array("items").cast("array<string>"), ",").alias(
            "item_ids"
        ),
        F.size("items").alias("set_size"),
        "basket_count",
        safe_divide("basket_count", F.lit(baskets.total)).alias("support"),
    )


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("item_a", "item_b")).alias("item_id"))


def _more_frequent_partners(pairs: DataFrame) -> DataFrame:
    """Group pairs by their less frequent item, which keeps the ``partners`` array small for popular items."""
    a_is_less_frequent = F.col("baskets_a") <= F.col("baskets_b")
    less_frequent = F.when(a_is_less_frequent, F.col("item_a")).otherwise(
        F.col("item_b")
    )
    more_frequent = F.when(a_is_less_frequent, F.col("item_b")).otherwise(
        F.col("item_a")
    )
    return pairs.groupBy(less_frequent.alias("item_id")).agg(
        F.collect_list(more_frequent).alias("partners")
    )


def _initial_itemsets(pruned: PrunedBaskets, pairs: DataFrame) -> DataFrame:
    """Seed an empty itemset for each distinct basket.

    Each row has the itemset (``items``), its candidate extensions in ascending order of frequency
    (``options``) and the number of baskets it represents (``baskets``).
    """
    basket_items = pruned.small
    if pruned.large is not None:
        paired_items = adaptive_skew_join(
            pruned.large, _ends(pairs).distinct(), "item_id"
        )
        items_by_frequency = F.sort_array(
            F.collect_list(F.struct("baskets", "item_id"))
        ).alias("items")
        large_basket_items = paired_items.groupBy("document_id", "weight").agg(
            items_by_frequency
        )
        basket_items = basket_items.unionByName(large_basket_items.drop("document_id"))
    return basket_items.selectExpr(
        "cast(array() as array<bigint>) items",
        "items.item_id options",
        "weight baskets",
    )


def _extend_itemsets(itemsets: DataFrame, partners: DataFrame) -> DataFrame:
    """Extend each itemset by each of its ``options`` and sum the basket counts of identical results.

    Only options that follow the added item and form a frequent pair with it are kept for the next pass.
    """
    exploded = itemsets.select(
        "*", F.posexplode("options").alias("position", "item_id")
    )
    exploded = exploded.withColumn(
        "options", F.slice("options", F.col("position") + 2, F.size("options"))
    )
    return (
        adaptive_skew_join(exploded, partners, "item_id", "left")
        .groupBy(
            F.array_append("items", F.col("item_id")).alias("items"),
            F.array_intersect("options", F.coalesce("partners", F.array())).alias(
                "options"
            ),
        )
        .agg(F.sum("baskets").alias("baskets"))
    )
