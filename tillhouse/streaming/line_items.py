"""Join the header, line and payment streams into sales lines, regardless of arrival order.

A stream-stream join without a watermark would keep every line in executor state indefinitely, and put a huge
receipt in one state partition. Instead, two logs sorted by receipt store the pending lines and each receipt's
header and payment arrivals. A batch appends to both and reads only its own key ranges. A receipt becomes
complete in exactly one batch, which emits its pending lines; compaction later removes them from the log.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators import sales, union_by_name, staging
from tillhouse.operators.key_ranges import build_key_range_filter
from tillhouse.operators.skew import lookup_join, adaptive_skew_join
from tillhouse.session import run_actions_concurrently
from tillhouse.sources.folder import ParquetStore
from tillhouse.sources.raw import stream_raw
from tillhouse.sources.scratch import materialize_temporarily
from tillhouse.streaming.batches import (
    CATCH_UP,
    BatchLog,
    TriggerConfig,
    start_foreach_batch,
)

LINES_TABLE = "live_sales_lines"

_HEADER_FIELDS = ("receipt_date", "receipt_datetime", "is_return")
_LINE_FIELDS = ("item_id", "quantity", "line_total_inc_vat")
_SALES_LINE_COLUMNS = (
    "document_id",
    "receipt_date",
    "receipt_datetime",
    *_LINE_FIELDS,
    "is_return",
)


def get_sales_lines_log(target: ParquetStore) -> BatchLog:
    """Return the log of emitted sales lines."""
    return BatchLog(target, LINES_TABLE)


def start(
    inbox: str, target: ParquetStore, pace: TriggerConfig = CATCH_UP
) -> StreamingQuery:
    """Append each line to ``live_sales_lines`` once its header and at least one valid payment have arrived."""
    arrival_log = BatchLog(target, "live_receipt_arrivals", order=["document_id"])
    pending_log = BatchLog(target, "live_waiting_lines", order=["document_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_line = F.col("item_id").isNotNull()
        # Only receipts present in this batch can have lines to emit.
        key_range_filter, arrivals = run_actions_concurrently(
            target.spark,
            lambda: build_key_range_filter(batch_df, "document_id"),
            lambda: arrival_log.add(
                batch_id,
                _aggregate_by_receipt(batch_df.filter(~is_line)),
                condense=_aggregate_by_receipt,
            ),
        )
        previous_arrivals = arrival_log.before(batch_id, arrivals)
        complete_receipts = _get_complete_receipts(
            union_by_name(arrivals, previous_arrivals.filter(key_range_filter))
        )
        newly_completed = complete_receipts.join(
            _get_complete_receipts(previous_arrivals.filter(key_range_filter)),
            "document_id",
            "left_anti",
        )

        def drop_emitted_lines(lines: DataFrame) -> DataFrame:
            emitted_receipts = _get_complete_receipts(
                previous_arrivals.filter(build_key_range_filter(lines, "document_id"))
            )
            return adaptive_skew_join(
                lines,
                emitted_receipts.select("document_id"),
                "document_id",
                "left_anti",
            )

        new_lines = batch_df.filter(is_line).select("document_id", *_LINE_FIELDS)
        with materialize_temporarily(
            lookup_join(new_lines, complete_receipts, "document_id", "left"),
            "matched-lines",
        ) as joined_lines:
            pending_lines = pending_log.add(
                batch_id,
                joined_lines.filter("is_paid is null").select(new_lines.columns),
                drop_emitted_lines,
            )
            ready_lines = adaptive_skew_join(
                pending_log.before(batch_id, pending_lines).filter(key_range_filter),
                newly_completed,
                "document_id",
            )
            get_sales_lines_log(target).add(
                batch_id,
                union_by_name(joined_lines.filter("is_paid"), ready_lines).select(
                    *_SALES_LINE_COLUMNS
                ),
            )

    def read_stream(table_name: str) -> DataFrame:
        return stream_raw(target.spark, inbox, table_name, pace.max_files_per_batch)

    payments = sales.valid_payments(
        staging.receipt_lines(read_stream("pos_receiptlines"))
    )
    events = union_by_name(
        staging.documents(read_stream("pos_documents")).withColumn(
            "is_return", sales.is_return()
        ),
        staging.document_lines(read_stream("pos_documentlines")),
        payments.withColumn("is_paid", F.lit(True)),
    )
    events = events.select("document_id", *_HEADER_FIELDS, *_LINE_FIELDS, "is_paid")
    return start_foreach_batch(events, process_batch, target, LINES_TABLE, pace)


def _aggregate_by_receipt(arrivals: DataFrame) -> DataFrame:
    """Aggregate each receipt's single header and any payments into one row, leaving missing fields null."""
    return arrivals.groupBy("document_id").agg(
        *(F.max(column).alias(column) for column in (*_HEADER_FIELDS, "is_paid"))
    )


def _get_complete_receipts(arrivals: DataFrame) -> DataFrame:
    return _aggregate_by_receipt(arrivals).filter(
        F.col("is_paid") & F.col("is_return").isNotNull()
    )
