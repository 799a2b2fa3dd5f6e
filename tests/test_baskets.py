"""Tests for market basket analysis against a brute-force reference."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.helpers import assert_rows_equal, create_df, override_spark_conf, texts
from tillhouse.operators import affinity, baskets
from tillhouse.operators.components import connected_components


def create_lines_df(spark, transactions):
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(transactions)
        for item in items
    ]
    return create_df(spark, "document_id bigint, item_id bigint", rows)


def build_sale_baskets(lines_df, small_basket=baskets.MAX_SMALL_BASKET_SIZE):
    return baskets.build_baskets(
        lines_df.selectExpr("document_id", "0 as is_return").distinct(),
        lines_df,
        small_basket,
    )


def random_baskets(seed, count, items, largest):
    rng = random.Random(seed)
    return [
        sorted(rng.sample(range(-2, items), rng.randint(1, largest)))
        for _ in range(count)
    ]


def brute_force_pairs(transactions, min_baskets):
    item_counts = Counter(item for items in transactions for item in items)
    pair_counts = Counter(
        pair for items in transactions for pair in combinations(items, 2)
    )
    return [
        (a, b, item_counts[a], item_counts[b], n)
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    ]


def test_baskets_include_only_paid_purchases_and_deduplicate_items(spark):
    lines_df = create_lines_df(
        spark, [(2, 1, 2), (1, 2), (1, 2), (3, 1, 3, 3), (1, 2, 3, 4), (1, 2, 3, 4)]
    )
    paid_df = create_df(
        spark,
        "document_id bigint, is_return int",
        [(0, 0), (1, 1), (3, 0), (4, 1), (9, 0)],
    )
    result = baskets.build_baskets(paid_df, lines_df, small_basket=3)
    assert result.total == 2
    assert result.small.collect() == [(0, [1, 2])]
    assert texts(result.items_held_by(1)) == [(1, 2), (2, 1), (3, 1)]


@pytest.mark.parametrize(
    ("min_baskets", "small_basket"), [(5, 64), (5, 8), (3, 1), (1, 4)]
)
def test_pair_counts_are_exact_for_any_basket_size_threshold(
    spark, min_baskets, small_basket
):
    transactions = random_baskets(4, count=45, items=40, largest=20)
    expected = brute_force_pairs(transactions, min_baskets)
    assert expected
    counts_df = baskets.pair_counts(
        baskets.prune_infrequent_items(
            build_sale_baskets(create_lines_df(spark, transactions), small_basket),
            min_baskets,
        )
    )
    assert_rows_equal(counts_df.collect(), expected)


def test_pair_counts_are_exact_with_duplicate_baskets_and_broadcast_disabled(spark):
    transactions = random_baskets(9, count=70, items=25, largest=18)
    transactions += (
        transactions[:20]
        + transactions[:6] * 3
        + [[*transactions[0], 99], [*transactions[0], 98]]
    )
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        counts_df = baskets.pair_counts(
            baskets.prune_infrequent_items(
                build_sale_baskets(
                    create_lines_df(spark, transactions), small_basket=4
                ),
                12,
            )
        )
        assert_rows_equal(counts_df.collect(), brute_force_pairs(transactions, 12))


@pytest.mark.parametrize("small_basket", [512, 64])
def test_long_receipts_are_pruned_before_pair_expansion(spark, small_basket):
    # 300 receipts of 200 lines yield six million pairs. Each has one of three fixed 50-item sets plus 150 rare items.
    item_expr = "if(id % 200 < 50, id div 200 % 3 * 50 + id % 200, 1000 + id)"
    long_receipts_df = spark.range(60_000).selectExpr(
        "id div 200 as document_id", f"{item_expr} as item_id"
    )
    common_item_df = spark.range(3_000).selectExpr(
        "id as document_id", "-1L as item_id"
    )
    pruned = baskets.prune_infrequent_items(
        build_sale_baskets(long_receipts_df.union(common_item_df), small_basket),
        min_baskets=5,
    )
    assert texts(
        baskets.generate_candidate_pairs(pruned).groupBy("weight").count()
    ) == [(100, 3 * 51 * 50 // 2)]
    assert (
        baskets.generate_candidate_pairs(pruned, max_ratio=20).count()
        == 3 * 50 * 49 // 2
    )


def test_large_baskets_are_counted_without_pair_expansion(spark):
    # Expanding these four baskets would produce five billion pairs.
    large_baskets_df = spark.range(200_000).selectExpr(
        "100 + id % 4 as document_id", "id div 4 as item_id"
    )
    counts_df = baskets.pair_counts(
        baskets.prune_infrequent_items(
            build_sale_baskets(
                large_baskets_df.union(create_lines_df(spark, [(1, 2), (3, 60_000)]))
            ),
            5,
        )
    )
    assert texts(counts_df, "item_a", "item_b", "basket_count") == [(1, 2, 5)]


@pytest.mark.parametrize("small_basket", [64, 4])
def test_finds_frequent_itemsets_of_every_size(spark, small_basket):
    transactions = (
        random_baskets(5, count=90, items=11, largest=7) + [list(range(5, 11))] * 9
    )
    itemset_counts = Counter(
        subset
        for items in transactions
        for size in range(2, 8)
        for subset in combinations(items, size)
    )
    expected = [
        (",".join(map(str, s)), len(s), n, n / 99)
        for s, n in itemset_counts.items()
        if n >= 9
    ]
    assert max(size for _, size, _, _ in expected) == 6
    itemsets_df = affinity.frequent_sets(
        build_sale_baskets(create_lines_df(spark, transactions), small_basket),
        min_baskets=3,
        one_in=12,
    )
    assert_rows_equal(itemsets_df.collect(), expected)


def test_handles_basket_containing_every_frequent_item(spark):
    two_item_baskets_df = spark.range(19_000).selectExpr(
        "id div 2 as document_id", "id % 1900 as item_id"
    )
    all_items_basket_df = spark.range(1_900).selectExpr(
        "-1L as document_id", "id as item_id"
    )
    itemsets_df = affinity.frequent_sets(
        build_sale_baskets(two_item_baskets_df.union(all_items_basket_df))
    )
    assert texts(itemsets_df.groupBy("set_size", "basket_count").count()) == [
        (2, 11, 950)
    ]


def test_no_frequent_itemsets_below_min_support(spark):
    assert (
        affinity.frequent_sets(
            build_sale_baskets(create_lines_df(spark, [range(40)] * 9))
        ).collect()
        == []
    )


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(6).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(200, 250)),
        (400, 401),
        (401, 402),
        (402, 400),
    ]
    expected = {node: 0 for node in chain} | {
        node: 200 for node in (*range(200, 250), 300)
    }
    expected |= {400: 400, 401: 400, 402: 400}
    assert_rows_equal(
        connected_components(create_df(spark, "a bigint, b bigint", edges)).collect(),
        expected.items(),
    )
