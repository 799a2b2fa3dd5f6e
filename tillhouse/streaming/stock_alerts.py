"""Emit out-of-stock and back-in-stock alerts as nightly inventory extracts arrive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators import union_by_name
from tillhouse.operators.inventory import nightly_stock
from tillhouse.operators.staging import own_stock_rows
from tillhouse.sources.folder import ParquetStore
from tillhouse.sources.raw import stream_raw
from tillhouse.sources.scratch import materialize_temporarily
from tillhouse.streaming.batches import (
    CATCH_UP,
    BatchLog,
    BatchStateStore,
    TriggerConfig,
    start_foreach_batch,
)

ALERT_TABLE = "live_stock_alerts"


def get_alert_log(target: ParquetStore) -> BatchLog:
    """Return the log of emitted stock alerts."""
    return BatchLog(target, ALERT_TABLE)


def start(
    inbox: str, target: ParquetStore, pace: TriggerConfig = CATCH_UP
) -> StreamingQuery:
    """Stream the stock extracts and append each alert to ``live_stock_alerts`` exactly once.

    Nightly extracts must arrive complete and in date order; otherwise the job fails rather than emit
    incorrect alerts. The only state is each item's latest stock level.
    """
    state_store = BatchStateStore(target, "latest_stock")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialize_temporarily(
            nightly_stock(batch_df), "nights"
        ) as new_snapshots:
            previous_snapshots = state_store.received(batch_id, new_snapshots)
            get_alert_log(target).add(
                batch_id, detect_stock_alerts(new_snapshots, previous_snapshots)
            )
            latest_snapshots = (
                union_by_name(new_snapshots, previous_snapshots)
                .groupBy("item_id")
                .agg(
                    F.max("night").alias("night"),
                    F.max_by("stock_qty", "night").alias("stock_qty"),
                )
            )
            state_store.hand_on(batch_id, latest_snapshots)

    extracts = stream_raw(
        target.spark, inbox, "pos_inventory_nightly", pace.max_files_per_batch
    )
    return start_foreach_batch(
        own_stock_rows(extracts), process_batch, target, ALERT_TABLE, pace
    )


def detect_stock_alerts(
    new_snapshots: DataFrame, previous_snapshots: DataFrame
) -> DataFrame:
    """Return the alerts for ``new_snapshots``, given each item's last known stock in ``previous_snapshots``."""
    timeline = union_by_name(
        previous_snapshots.withColumn("is_new", F.lit(False)),
        new_snapshots.withColumn("is_new", F.lit(True)),
    )
    item_window = Window.partitionBy("item_id").orderBy("is_new", "night")
    stock_qty = F.col("stock_qty")
    previous_qty = F.col("previous_qty")
    error_message = F.concat(
        F.lit("stock extract arrived late or in parts: "), F.col("night")
    )
    alert = (
        F.when(F.col("previous_night") >= F.col("night"), F.raise_error(error_message))
        .when(
            (stock_qty <= 0) & (previous_qty.isNull() | (previous_qty > 0)),
            "out_of_stock",
        )
        .when((stock_qty > 0) & (previous_qty <= 0), "back_in_stock")
    )
    return (
        timeline.withColumn("previous_qty", F.lag(stock_qty).over(item_window))
        .withColumn("previous_night", F.lag("night").over(item_window))
        .filter("is_new")
        .select(
            "item_id",
            F.col("night").alias("alert_date"),
            alert.alias("alert"),
            stock_qty,
            previous_qty,
        )
        .filter(F.col("alert").isNotNull())
    )
