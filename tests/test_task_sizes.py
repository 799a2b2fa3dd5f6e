"""Test that task count scales with table size without changing results, and that tables are compressed."""

import re
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    assert_matches_sql,
    assert_dataframes_equal,
    list_data_files,
    get_final_plan,
    override_spark_conf,
)
from tillhouse.operators import sales, skew
from tillhouse.plans import exports
from tillhouse.plans.models import select_models
from tillhouse.queries.exports import (
    EXPORT_PRODUCT_PERFORMANCE_SQL,
    export_product_performance,
)
from tillhouse.queries.quality import DQ_DUPLICATE_KEYS_SQL, dq_duplicate_keys
from tillhouse.queries.reports import (
    MONTHLY_EXECUTIVE_SUMMARY_SQL,
    monthly_executive_summary,
)
from tillhouse.queries.sales import (
    DAILY_PRODUCT_SALES_SQL,
    daily_product_sales,
    fct_sales,
    sales_line_items,
)
from tillhouse.queries.staging import stg_document_lines
from tillhouse.sources.folder import ParquetStore

TASK_ROWS = 500


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with override_spark_conf(spark, {skew.TASK_ROWS_SETTING: str(TASK_ROWS)}):
        yield


def get_shuffle_partition_counts(df, first_key):
    return list(
        map(
            int,
            re.findall(
                rf"Exchange hashpartitioning\({first_key}#.*, (\d+)\)",
                get_final_plan(df),
            ),
        )
    )


def test_tables_use_zstd_compression(spark, folder):
    df = spark.range(10).selectExpr("id", "id % 2 as part")
    folder.replace("plain", df)
    folder.replace_partitioned("partitioned", df, "part")
    footers = [
        pq.read_metadata(Path(folder.root, file))
        for file in list_data_files(folder.root)
    ]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def assert_merged_in_small_tasks(df, data_dir):
    line_count = stg_document_lines(df.sparkSession, data_dir).count()
    assert (
        sum(
            num_partitions * TASK_ROWS >= line_count
            for num_partitions in get_shuffle_partition_counts(df, "document_id")
        )
        >= 3
    )


@pytest.mark.parametrize("hot_key_rows", [3, skew.HOT_KEY_ROWS])
def test_daily_product_sales_are_aggregated_in_small_tasks(
    spark, dirty_folder, hot_key_rows
):
    with override_spark_conf(spark, {skew.HOT_KEY_SETTING: str(hot_key_rows)}):
        daily_df = daily_product_sales(spark, dirty_folder)
    assert_merged_in_small_tasks(daily_df, dirty_folder)
    assert_matches_sql(daily_df, DAILY_PRODUCT_SALES_SQL, dirty_folder)
    if hot_key_rows == skew.HOT_KEY_ROWS:
        assert get_final_plan(daily_df).count("Exchange ") == 4


def test_product_performance_is_aggregated_in_small_tasks(spark, dirty_folder):
    with mock.patch.object(
        exports, "write_csv", wraps=exports.write_csv
    ) as write_csv_spy:
        exported_df = export_product_performance(spark, dirty_folder)
    assert_matches_sql(exported_df, EXPORT_PRODUCT_PERFORMANCE_SQL, dirty_folder)
    assert_merged_in_small_tasks(write_csv_spy.call_args.args[0], dirty_folder)


def test_product_performance_daily_aggregation_uses_small_tasks(spark, random_folder):
    with mock.patch.object(
        exports, "write_csv", wraps=exports.write_csv
    ) as write_csv_spy:
        with override_spark_conf(spark, {skew.TASK_ROWS_SETTING: "50"}):
            exported_df = export_product_performance(spark, random_folder)
    plan = get_final_plan(write_csv_spy.call_args.args[0])
    [num_partitions] = re.findall(
        r"Exchange hashpartitioning\(receipt_date#\w+, item_id#\w+, (\d+)\)", plan
    )
    assert int(num_partitions) * 50 >= stg_document_lines(spark, random_folder).count()
    assert_matches_sql(exported_df, EXPORT_PRODUCT_PERFORMANCE_SQL, random_folder)


def test_daily_product_sales_model_shuffles_once_into_small_tasks(
    spark, dirty_folder, folder
):
    lines = folder.replace("lines", sales_line_items(spark, dirty_folder))
    [model] = select_models(["daily_product_sales"])
    with override_spark_conf(spark, {skew.HOT_KEY_SETTING: str(skew.HOT_KEY_ROWS)}):
        daily_df = model.build(lines)
    [num_partitions] = get_shuffle_partition_counts(daily_df, "receipt_date")
    assert num_partitions * TASK_ROWS >= lines.count()
    assert_dataframes_equal(daily_df, sales.daily_product(lines))
    with override_spark_conf(spark, {skew.HOT_KEY_SETTING: "3"}):
        assert_dataframes_equal(model.build(lines), daily_df)


def test_sales_keys_are_counted_in_small_tasks(spark, dirty_folder):
    with override_spark_conf(spark, {skew.TASK_ROWS_SETTING: "100"}):
        duplicates_df = dq_duplicate_keys(spark, dirty_folder)
    *_, header_partitions, sales_partitions = sorted(
        get_shuffle_partition_counts(duplicates_df, "value")
    )
    assert (
        header_partitions * 100
        >= ParquetStore(spark, dirty_folder).read("pos_documents").count()
    )
    assert sales_partitions * 100 >= sales_line_items(spark, dirty_folder).count()
    assert_matches_sql(duplicates_df, DQ_DUPLICATE_KEYS_SQL, dirty_folder)


def test_executive_summary_is_aggregated_in_small_tasks(spark, dirty_folder):
    monthly_df = monthly_executive_summary(spark, dirty_folder)
    assert_merged_in_small_tasks(monthly_df, dirty_folder)
    assert_matches_sql(monthly_df, MONTHLY_EXECUTIVE_SUMMARY_SQL, dirty_folder)


def test_executive_summary_reuses_join_partitioning_to_count_tickets(
    spark, dirty_folder
):
    with override_spark_conf(spark, {skew.HOT_KEY_SETTING: str(skew.HOT_KEY_ROWS)}):
        monthly_df = monthly_executive_summary(spark, dirty_folder)
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)",
        re.sub(r"#\w+", "", get_final_plan(monthly_df)),
    )
    assert {keys for keys in shuffle_keys if "document_id" in keys} == {"document_id"}
    assert_matches_sql(monthly_df, MONTHLY_EXECUTIVE_SUMMARY_SQL, dirty_folder)
