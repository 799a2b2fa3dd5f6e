"""Incrementally update the daily sales report as receipt lines arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators import sales, union_by_name, staging
from tillhouse.operators.key_ranges import build_key_range_filter
from tillhouse.sources.folder import ParquetStore
from tillhouse.sources.raw import stream_raw
from tillhouse.streaming.batches import (
    CATCH_UP,
    BatchLog,
    BatchStateStore,
    TriggerConfig,
    start_foreach_batch,
)

REPORT_TABLE = "live_daily_sales"


def start(
    inbox: str,
    raw_documents: DataFrame,
    raw_payments: DataFrame,
    target: ParquetStore,
    pace: TriggerConfig = CATCH_UP,
) -> StreamingQuery:
    """Stream receipt lines and maintain ``live_daily_sales``. Headers and payments are complete, static tables.

    Each batch adds its aggregates to the running totals. A ticket log prevents double counting when a
    receipt's lines span batches. Scans of headers, payments and the log are pruned to the batch's key ranges.
    """
    documents = staging.documents(raw_documents)
    payments = staging.receipt_lines(raw_payments)
    ticket_log = BatchLog(target, "live_ticket_parts", order=["document_id"])
    running_totals = BatchStateStore(target, "daily_totals")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        key_range_filter = build_key_range_filter(batch_df, "document_id")
        partial_tickets = sales.tickets(
            documents.filter(key_range_filter),
            batch_df,
            payments.filter(key_range_filter),
        )
        partial_tickets = ticket_log.add(
            batch_id,
            partial_tickets.select(
                "document_id", "receipt_date", "ticket_amount", "ticket_units"
            ),
        )
        previous_tickets = ticket_log.before(batch_id, partial_tickets).filter(
            key_range_filter
        )
        already_counted = partial_tickets.join(
            previous_tickets.hint("merge"), "document_id", "left_semi"
        )

        batch_totals = sales.daily_store(partial_tickets)
        count_adjustments = already_counted.select(
            F.col("receipt_date").alias("sale_date"), F.lit(-1).alias("ticket_count")
        )
        totals = (
            union_by_name(
                running_totals.received(batch_id, batch_totals),
                batch_totals,
                count_adjustments,
            )
            .groupBy("sale_date")
            .agg(
                *(
                    F.sum(measure).alias(measure)
                    for measure in batch_totals.columns
                    if measure != "sale_date"
                )
            )
        )
        target.replace(
            REPORT_TABLE, sales.daily_report(running_totals.hand_on(batch_id, totals))
        )

    lines = staging.document_lines(
        stream_raw(target.spark, inbox, "pos_documentlines", pace.max_files_per_batch)
    )
    return start_foreach_batch(
        lines.drop("item_name"), process_batch, target, REPORT_TABLE, pace
    )
