"""Test that streaming jobs match their batch equivalents despite a restart after every batch and one crash."""

import os
import random
import time
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tests.helpers import (
    assert_matches_sql,
    assert_dataframes_equal,
    list_data_files,
    create_raw_df,
    override_spark_conf,
    texts,
)
from tillhouse.operators import workforce
from tillhouse.queries.incremental import DOCUMENT_FEED_INGEST_SQL, DOCUMENTS_UPSERT_SQL
from tillhouse.queries.sales import RPT_DAILY_SALES_SQL, SALES_LINE_ITEMS_SQL
from tillhouse.sources.folder import ParquetStore
from tillhouse.sources.raw import read_raw
from tillhouse.streaming import (
    batches,
    daily_sales,
    headers,
    line_items,
    shifts,
    stock_alerts,
    traffic,
)
from tillhouse.streaming.batches import TriggerConfig


@pytest.fixture
def inbox(spark, tmp_path):
    return ParquetStore(spark, str(tmp_path / "inbox"))


def split_into_two_batches(spark, data_dir, *table_names):
    """Split each table's rows into two arbitrary input batches by row hash."""
    tagged_dfs = {
        name: read_raw(spark, data_dir, name).withColumn("half", F.xxhash64("*") > 0)
        for name in table_names
    }
    return [
        {name: df.filter(condition).drop("half") for name, df in tagged_dfs.items()}
        for condition in ("half", "not half")
    ]


def append_to_inbox(inbox, tables):
    for name, df in tables.items():
        df.write.mode("append").parquet(inbox.path(name))


def fail_before_commit():
    """Patch foreachBatch to fail after the batch's writes, so that the batch is replayed on restart."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise OSError("made-up crash")

        return original_foreach_batch(writer, process_then_fail)

    return mock.patch.object(DataStreamWriter, "foreachBatch", failing_foreach_batch)


def run(start_query, inbox, input_batches):
    for batch_index, tables in enumerate(input_batches):
        append_to_inbox(inbox, tables)
        if batch_index == 1:
            with fail_before_commit(), pytest.raises(
                StreamingQueryException, match="made-up crash"
            ):
                start_query().awaitTermination()
        start_query().awaitTermination()


def test_daily_sales_count_receipt_once_when_split_across_batches(
    spark, dirty_folder, inbox, folder
):
    documents, payments = (
        read_raw(spark, dirty_folder, name)
        for name in ("pos_documents", "pos_receiptlines")
    )
    input_batches = split_into_two_batches(spark, dirty_folder, "pos_documentlines")
    invalid_batch = {
        "pos_documentlines": create_raw_df(spark, "pos_documentlines", (None, 1))
    }
    run(
        lambda: daily_sales.start(inbox.root, documents, payments, folder),
        inbox,
        [*input_batches, invalid_batch],
    )
    assert_matches_sql(
        folder.read(daily_sales.REPORT_TABLE), RPT_DAILY_SALES_SQL, dirty_folder
    )


def test_lines_are_buffered_until_header_and_first_payment_arrive(
    spark, dirty_folder, inbox, folder
):
    input_batches = split_into_two_batches(
        spark, dirty_folder, "pos_documents", "pos_documentlines", "pos_receiptlines"
    )
    run(lambda: line_items.start(inbox.root, folder), inbox, input_batches)
    lines = line_items.get_sales_lines_log(folder).read()
    assert_matches_sql(
        lines,
        f"select {', '.join(lines.columns)} from ({SALES_LINE_ITEMS_SQL})",
        dirty_folder,
    )


def test_batch_log_compacts_directories_and_replay_is_idempotent(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(batches, "MERGED_AT_ONCE", 3)
    log = batches.BatchLog(folder, "log", order=["id"])
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6, 7, 8, 9, 9, 10):
        added = log.add(batch_id, spark.range(batch_id, batch_id + 1))
    assert texts(log.before(10, added)) == list(zip(range(10)))
    assert texts(log.read()) == list(zip(range(11)))
    assert len({Path(file).parent for file in list_data_files(folder.path("log"))}) == 6


def test_small_late_batch_emits_buffered_lines_without_rewriting_compacted_state(
    spark, inbox, folder, monkeypatch
):
    monkeypatch.setattr(batches, "MERGED_AT_ONCE", 2)

    def create_batch(headers=(), lines=(), payments=()):
        rows_by_table = dict(
            pos_documents=zip(headers),
            pos_documentlines=zip(lines, lines),
            pos_receiptlines=zip(payments),
        )
        return {
            name: create_raw_df(spark, name, *rows)
            for name, rows in rows_by_table.items()
        }

    def list_compacted_files():
        return {file for file in list_data_files(folder.root) if "period=3" in file}

    early_batches = [
        create_batch(headers=[1, 2], lines=[1, 1, 2, 3]),
        create_batch(payments=[2]),
        create_batch(lines=[2], payments=[2]),
    ]
    run(lambda: line_items.start(inbox.root, folder), inbox, early_batches)
    assert texts(
        batches.BatchLog(folder, "live_waiting_lines").read(), "document_id"
    ) == [(1,), (1,), (3,)]
    existing_files = list_compacted_files()
    run(
        lambda: line_items.start(inbox.root, folder),
        inbox,
        [create_batch(payments=[1])],
    )
    assert existing_files and existing_files == list_compacted_files()
    assert texts(line_items.get_sales_lines_log(folder).read(), "document_id") == [
        (1,),
        (1,),
        (2,),
        (2,),
    ]


def test_late_receipt_is_counted_after_future_dated_receipt(spark, inbox, folder):
    initial_df = create_raw_df(
        spark,
        "pos_documents",
        (1, "2025-03-01", 0, 1, "10.005"),
        (2, "2030-01-01", 0),
        (3, None, 0),
    )
    late_df = create_raw_df(spark, "pos_documents", (4, "2025-03-01", -1, 3, "-4"))
    run(
        lambda: traffic.start(inbox.root, folder),
        inbox,
        [{"pos_documents": initial_df}, {"pos_documents": late_df}],
    )
    windows = texts(traffic.get_traffic_table(folder).read())
    assert windows[:5] == [
        ("2025-02-28 23:00:00", 1, "-4.00", 1),
        ("2025-02-28 23:15:00", 2, "6.01", 1),
        ("2025-02-28 23:30:00", 2, "6.01", 1),
        ("2025-02-28 23:45:00", 2, "6.01", 1),
        ("2025-03-01 00:00:00", 1, "10.01", 0),
    ]
    assert [window[1:] for window in windows[5:]] == [(1, "0.00", 0)] * 4


def test_traffic_limits_state_partitions_without_changing_caller_session(
    spark, inbox, folder
):
    append_to_inbox(
        inbox,
        {"pos_documents": create_raw_df(spark, "pos_documents", (1, "2025-03-01", 0))},
    )
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "5000"}):
        query = traffic.start(inbox.root, folder)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 4


def test_file_with_month_old_modification_time_is_ingested(spark, inbox, folder):
    table_dir = Path(inbox.path("pos_documents"))
    for document_id, days_old in enumerate((0, 30)):
        existing_files = set(table_dir.glob("*.parquet"))
        append_to_inbox(
            inbox,
            {
                "pos_documents": create_raw_df(
                    spark, "pos_documents", (document_id, "2025-03-01", 0)
                )
            },
        )
        for file in set(table_dir.glob("*.parquet")) - existing_files:
            os.utime(file, (time.time(), time.time() - days_old * 86_400))
        traffic.start(inbox.root, folder).awaitTermination()
    assert (
        texts(traffic.get_traffic_table(folder).read(), "receipt_count") == [(2,)] * 4
    )


def test_late_punches_update_shifts(spark, inbox, folder, monkeypatch):
    monkeypatch.setattr(batches, "MERGED_AT_ONCE", 2)
    # Low-cardinality values produce ties, duplicates and employees whose punch times are all null.
    rng = random.Random(8)
    times = [None, None, *(f"2025-0{month}-10 08:00" for month in range(1, 6))]
    choices = (range(120), [None], (1, 2, 91, 92, 7), times, (None, 1, 2))
    rows = [tuple(map(rng.choice, choices)) for _ in range(900)]
    table = "pos_fact_attendance_event"
    input_batches = [
        {table: create_raw_df(spark, table, *rows[batch_index::3])}
        for batch_index in range(3)
    ]
    run(lambda: shifts.start(inbox.root, folder), inbox, input_batches)
    stored_df = shifts.get_shift_table(folder).read()
    assert_dataframes_equal(
        stored_df,
        workforce.pair_punches(create_raw_df(spark, table, *rows)).select(
            stored_df.columns
        ),
    )


def test_cross_month_shifts_are_updated_without_rewriting_adjacent_partitions(
    spark, inbox, folder
):
    rng = random.Random(9)
    table = "pos_fact_attendance_event"

    def generate_punches(month):
        times = [f"2025-0{month}-{day} 08:00" if month else None for day in (10, 20)]
        choices = (range(100), (None, "A"), (1, 2, 91, 92), times, (None, 1, 2))
        return [tuple(map(rng.choice, choices)) for _ in range(180)]

    invalid_rows = [(1, "A", 7, None, None)]
    *early_batches, late_rows = (
        invalid_rows,
        generate_punches(1) + generate_punches(3) + generate_punches(None),
        generate_punches(4),
        generate_punches(2),
    )
    run(
        lambda: shifts.start(inbox.root, folder),
        inbox,
        [{table: create_raw_df(spark, table, *rows)} for rows in early_batches],
    )
    existing_files = {
        file
        for file in list_data_files(folder.path(shifts.SHIFT_TABLE))
        if "=2025-" in file
    }
    run(
        lambda: shifts.start(inbox.root, folder),
        inbox,
        [{table: create_raw_df(spark, table, *late_rows)}],
    )

    assert existing_files and existing_files < list_data_files(
        folder.path(shifts.SHIFT_TABLE)
    )
    stored_df = shifts.get_shift_table(folder).read()
    assert_dataframes_equal(
        stored_df, workforce.pair_punches(inbox.read(table)).select(stored_df.columns)
    )


def nights(spark, *balances):
    rows = [
        (date(2025, 6, day), item_id, 0, qty, None, 11, 3)
        for day, item_id, qty in balances
    ]
    return {
        "pos_inventory_nightly": create_raw_df(
            spark, "pos_inventory_nightly", *rows
        ).coalesce(1)
    }


def test_stock_alerts_fire_on_status_change_and_ignore_missing_items(
    spark, inbox, folder
):
    input_batches = [
        nights(spark, (1, 1, 0), (1, 2, 4)),
        nights(spark, (2, 2, 1), (2, 2, -2), (3, 2, 0)),
        nights(spark, (4, 1, -1), (5, 1, 2)),
    ]
    run(lambda: stock_alerts.start(inbox.root, folder), inbox, input_batches)
    assert texts(stock_alerts.get_alert_log(folder).read()) == [
        (1, "2025-06-01", "out_of_stock", "0.000", None),
        (1, "2025-06-05", "back_in_stock", "2.000", "-1.000"),
        (2, "2025-06-02", "out_of_stock", "-1.000", "4.000"),
    ]


def test_stock_alerts_fail_when_snapshot_is_split_across_batches(spark, inbox, folder):
    append_to_inbox(inbox, nights(spark, (1, 1, 5)))
    append_to_inbox(inbox, nights(spark, (1, 1, -2)))
    with pytest.raises(StreamingQueryException, match="late or in parts"):
        stock_alerts.start(
            inbox.root, folder, TriggerConfig(max_files_per_batch=1)
        ).awaitTermination()
