"""Track customer traffic: receipt counts and revenue over a one-hour window that slides every 15 minutes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.clock import month_start
from tillhouse.functions.numbers import sum_money
from tillhouse.operators import sales, staging
from tillhouse.session import clone_session
from tillhouse.sources.dated_table import DatePartitionedTable, collect_partition_values
from tillhouse.sources.folder import ParquetStore
from tillhouse.sources.raw import stream_raw
from tillhouse.sources.scratch import materialize_temporarily
from tillhouse.streaming.batches import CATCH_UP, TriggerConfig, start_foreach_batch

TRAFFIC_TABLE = "live_receipt_traffic"

# Use few shuffle partitions: each commits a state store per batch, and a year of state is only 35,000 rows.
_STATE_PARTITION_CONFIG = {"spark.sql.shuffle.partitions": "4"}


def get_traffic_table(target: ParquetStore) -> DatePartitionedTable:
    """Return the table of windowed traffic aggregates, partitioned by month."""
    return DatePartitionedTable(target, TRAFFIC_TABLE, month_start("period_start"))


def aggregate_traffic_by_window(
    documents: DataFrame,
    window_duration: str = "60 minutes",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Aggregate receipts, revenue and returns per sliding window from staged headers, either streaming or static."""
    return documents.groupBy(
        F.window("receipt_datetime", window_duration, slide_duration)["start"].alias(
            "period_start"
        )
    ).agg(
        F.count("*").alias("receipt_count"),
        sum_money("total_amount_inc_vat").alias("takings"),
        F.sum(sales.is_return()).alias("return_count"),
    )


def start(
    inbox: str, target: ParquetStore, pace: TriggerConfig = CATCH_UP
) -> StreamingQuery:
    """Stream the headers and upsert window aggregates into ``live_receipt_traffic``, never dropping late receipts.

    The aggregation state is one row per 15 minutes, so it is bounded by the time span of the data. The
    query runs in a separate session, so monitor and stop it through the returned handle.
    """
    table = get_traffic_table(target)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.exists():
            table.replace(batch_df)
            return
        table.recover()
        with materialize_temporarily(batch_df, "traffic") as updates:
            affected_months = collect_partition_values(updates, table.period)
            table.revise(
                table.read(affected_months)
                .join(updates, "period_start", "left_anti")
                .unionByName(updates),
                affected_months,
            )

    session = clone_session(target.spark, _STATE_PARTITION_CONFIG)
    documents = staging.documents(
        stream_raw(session, inbox, "pos_documents", pace.max_files_per_batch)
    )
    return start_foreach_batch(
        aggregate_traffic_by_window(documents),
        upsert_batch,
        target,
        TRAFFIC_TABLE,
        pace,
        output_mode="update",
    )
