"""Performance tests for large and skewed data: hot key handling, scan pruning and shuffle counts."""

import itertools
import random
import re
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_dataframes_equal,
    get_final_plan,
    create_df,
    create_raw_df,
    sample_data_dir,
    override_spark_conf,
)
from tillhouse.operators import (
    inventory,
    key_ranges,
    sales,
    seasonality,
    sketches,
    skew,
    staging,
    workforce,
)
from tillhouse.queries.inventory import current_stock, product_velocity
from tillhouse.queries.sales import (
    daily_product_sales,
    fct_sales,
    rpt_daily_sales,
    staged_receipts,
)
from tillhouse.queries.workforce import workforce_shifts

# Make Spark plan queries on the small test tables as if they were large.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.maxMetadataStringLength": "1000",
    skew.HOT_KEY_SETTING: str(skew.HOT_KEY_ROWS),
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with override_spark_conf(spark, LARGE_SCALE_CONF):
        yield


def override_hot_key_threshold(spark, threshold):
    return override_spark_conf(spark, {skew.HOT_KEY_SETTING: str(threshold)})


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def create_keyed_df(spark, num_rows, key_expr, id_column):
    return spark.range(num_rows, numPartitions=12).selectExpr(
        f"{key_expr} as key", f"id as {id_column}"
    )


def test_find_hot_keys_detects_skew_and_respects_max_hot_keys(spark, monkeypatch):
    df = create_keyed_df(
        spark,
        1_200_000,
        "case when id % 3 = 0 then 7 when id % 4 = 0 then null else id % 50 end",
        "n",
    )
    assert skew.find_hot_keys(df, "key") == {7, None}
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    assert skew.find_hot_keys(df, "key") == {7}


def test_line_items_distributes_hot_receipt_without_aqe(spark):
    lines = spark.range(900_000, numPartitions=12).selectExpr(
        "100000 + if(id % 3 = 0, 10, id % 1500) as document_id",
        "1L as item_id",
        "'' as item_name",
        "1.000 as quantity",
        "1.00 as line_total_inc_vat",
    )
    documents, _, payments = staged_receipts(spark, sample_data_dir("sf0.001"))
    with override_spark_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        sales_df = sales.line_items(documents, lines, payments)
        assert sales_df.filter("document_id = 100010").count() > 300_000
        assert largest_task_share(sales_df) < 1 / 10


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_plain_join(spark, how):
    df = create_keyed_df(
        spark,
        2_000,
        "case id % 5 when 0 then 7 when 1 then -1 when 2 then null else id % 90 end",
        "n",
    )
    lookup_df = create_keyed_df(spark, 50, "id", "n")
    with override_hot_key_threshold(spark, 100):
        assert_dataframes_equal(
            skew.lookup_join(df, lookup_df, "key", how), df.join(lookup_df, "key", how)
        )


def test_salted_join_distributes_hot_keys_from_either_or_both_tables(spark):
    lines = create_keyed_df(
        spark,
        3_000,
        "case when id < 30 then 3 when id < 2000 then 1 else id % 500 end",
        "line",
    )
    payments = create_keyed_df(
        spark,
        3_000,
        "case when id < 30 then 3 when id < 2000 then 2 else nullif(id % 400, 9) end",
        "pay",
    )
    headers = create_keyed_df(spark, 300, "id", "header")
    with override_hot_key_threshold(spark, 20):
        joined_df = skew.salted_join([headers, payments, lines], "key")
    assert_dataframes_equal(joined_df, headers.join(payments, "key").join(lines, "key"))
    assert largest_task_share(joined_df) < 1 / 4


def test_aqe_splits_skewed_join_between_two_aggregations(spark):
    df = create_keyed_df(
        spark, 30_000, "if(id % 3 = 0, 10, id % 1500)", "n"
    ).withColumn("n", F.xxhash64("n"))
    joined_df = skew.adaptive_skew_join(df, df.groupBy("key").count(), "key")
    assert "skew=true" in get_final_plan(
        joined_df.groupBy("key").agg(F.max("n"), F.max("count"))
    )


def create_skewed_lines(spark):
    return spark.range(30_000, numPartitions=12).selectExpr(
        "id as document_id",
        "if(id % 3 = 0, 10, id % 1500) as item_id",
        "date '2025-01-01' + int(id % 2) as receipt_date",
        "1.00 as line_total_inc_vat",
    )


def test_hot_item_is_salted_in_join_with_large_item_table(spark):
    lines = create_skewed_lines(spark)
    items = spark.range(1_400).selectExpr("id as item_id", "id % 7 as item_type_id")
    with override_hot_key_threshold(spark, 1_000), override_spark_conf(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ):
        hot_item_ids = skew.find_hot_keys(lines, "item_id")
        joined_df = skew.skew_aware_dimension_join(
            lines, items, "item_id", hot_item_ids, "document_id"
        )
        assert largest_task_share(joined_df) < 1 / 6
        assert "_salt" in get_final_plan(
            sketches.daily_category_summaries(lines, items, hot_item_ids)
        )
    assert_dataframes_equal(joined_df, lines.join(items, "item_id", "left"))


def test_seasonality_partially_aggregates_hot_item_before_shuffle(spark):
    items = spark.range(1_400).selectExpr("id as item_id", "id % 7 as item_type_id")
    with mock.patch.object(
        seasonality, "materialize", wraps=seasonality.materialize
    ) as materialize_spy:
        seasonality.category_indexes(create_skewed_lines(spark), items)
    assert re.search(
        r"Join.*keys=\[item_id#\w+, receipt_date.*partial_sum",
        get_final_plan(materialize_spy.call_args.args[0]),
        re.S,
    )


def test_hot_employee_id_is_split_in_join_with_large_employee_table(spark):
    template_row = (
        create_raw_df(spark, "pos_employeesattendance", (1, "2025-01-01", 0))
        .first()
        .asDict()
    )
    constant_columns = {name: F.lit(value or 0) for name, value in template_row.items()}
    varying_columns = {
        "emplyee_id": F.expr("if(id % 3 = 0, 10, id % 1500)"),
        "s__sequence": F.xxhash64("id"),
    }
    punches = spark.range(30_000, numPartitions=12).withColumns(
        constant_columns | varying_columns
    )
    events_df = staging.attendance_events(
        punches, spark.range(1_500).selectExpr("id employee_id", "'A' employee_name")
    )
    assert (
        largest_task_share(
            events_df.filter("coalesce(employee_name, '') != string(source_sequence)")
        )
        < 1 / 6
    )


def test_lookup_by_name_splits_hot_item_when_many_items_match(spark):
    stock = create_keyed_df(
        spark, 30_000, "if(id % 3 = 0, 10, id % 1500)", "n"
    ).selectExpr("key item_id", "xxhash64(n) card_id")
    matched_df = inventory.lookup_by_name(
        stock, spark.range(1_500).selectExpr("id item_id", "'Bag' itemdesc"), "Bag"
    )
    rows_per_task = Counter(
        row.task
        for row in matched_df.withColumn("task", F.spark_partition_id()).collect()
    )
    assert rows_per_task.total() == 30_000
    assert max(rows_per_task.values()) < 30_000 / 6


def test_key_range_filter_keeps_all_keys_with_many_and_extreme_values(
    spark, monkeypatch
):
    monkeypatch.setattr(key_ranges, "_MAX_CELLS", 50)
    keys = [-(2**63), 2**63 - 1, *range(0, 9_000, 30), *range(10**6, 10**6 + 99)]
    df = create_df(spark, "key bigint", zip([*keys, None]))
    range_filter = key_ranges.build_key_range_filter(df, "key")
    assert df.filter(range_filter).count() == len(keys)
    assert spark.range(10_000, 10**6).toDF("key").filter(range_filter).isEmpty()


@pytest.mark.parametrize(
    "operator", [workforce.pair_punches, workforce.unpaired_punches]
)
def test_hot_employee_path_matches_default_path(spark, operator):
    rng = random.Random(2)
    times = [None, *(f"2025-01-{day:02} 08:00" for day in range(1, 20))]
    choices = (
        (1, 1, 1, 2, 2, 3),
        (None, "A", "B"),
        (1, 2, 91, 92),
        times,
        (None, 1, 2),
    )
    rows = [tuple(map(rng.choice, choices)) for _ in range(600)] + [
        (1, "A", 1, times[5], 1)
    ] * 300
    rng.shuffle(rows)
    punches = create_raw_df(spark, "pos_fact_attendance_event", *rows)
    with override_hot_key_threshold(spark, 150):
        range_partitioned_df = operator(punches)
    assert_dataframes_equal(range_partitioned_df, operator(punches))


@pytest.mark.parametrize(
    "position", ["id", "0"], ids=["distinct rows", "copies of one row"]
)
def test_with_adjacent_rows_distributes_hot_key_across_tasks(spark, position):
    df = spark.range(20_000, numPartitions=32).selectExpr(
        "id * 0 as key", f"id * 0 + {position} as position"
    )
    with override_hot_key_threshold(spark, 100):
        adjacent_df = skew.with_adjacent_rows(df, "key", ["position"])
    assert largest_task_share(adjacent_df.filter("next is not null")) < 1 / 3
    assert adjacent_df.filter("next is null or previous is null").count() == 2


def test_sort_by_key_distributes_hot_key_across_tasks(spark):
    df = spark.range(20_000, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 7, id) as key"
    )
    sorted_rows = (
        skew.sort_by_key(df, "key").withColumn("task", F.spark_partition_id()).collect()
    )
    assert [row.key for row in sorted_rows] == sorted(row.key for row in sorted_rows)
    assert len({row.task for row in sorted_rows if row.key == 7}) > 4


def test_running_totals_accumulate_across_range_partitions(spark):
    values = sorted(
        enumerate(random.Random(3).choices(range(9), k=500)),
        key=lambda pair: (-pair[1], pair[0]),
    )
    totals = list(itertools.accumulate(value for _, value in values))
    ranked_df = skew.with_running_total(
        create_df(spark, "id int, value int", values),
        [F.desc("value"), F.asc("id")],
        "value",
    )
    expected = [
        (*pair, n, total, totals[-1])
        for n, (pair, total) in enumerate(zip(values, totals), start=1)
    ]
    assert ranked_df.orderBy("position").collect() == expected


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [(fct_sales, 3), (rpt_daily_sales, 4), (daily_product_sales, 4)],
)
def test_sales_queries_shuffle_each_table_once_and_prune_text_column(
    spark, dirty_folder, query, shuffles
):
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "1g"}):
        plan = get_final_plan(query(spark, dirty_folder))
    assert len(re.findall(r"Exchange hashpartitioning\(document_id", plan)) == 3
    assert plan.count("Exchange ") == shuffles
    assert "details" not in plan


def test_shifts_use_one_shuffle_and_no_join(spark, dirty_folder):
    plan = get_final_plan(workforce_shifts(spark, dirty_folder))
    assert plan.count("Exchange ") == 1
    assert "Join" not in plan


def test_filters_are_pushed_down_to_scans(spark, dirty_folder):
    assert "EqualTo(card_id,11), EqualTo(cardsgroup,3)" in get_final_plan(
        current_stock(spark, dirty_folder)
    )
    plan = get_final_plan(product_velocity(spark, dirty_folder))
    for column in ("recordingdate", "document_id", "receipt_id"):
        assert f"GreaterThanOrEqual({column}," in plan
