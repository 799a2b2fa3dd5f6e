"""Sold lines and receipts, and the daily aggregates and sales fact table derived from them.

A line is *sold* if it has an item, a header and a valid payment. A *ticket* is a receipt with a sold
line. Transformations that need no item detail start from tickets: lines are aggregated before any join, so
map-side aggregation reduces a very large receipt to one row and counting tickets needs no distinct.

Headers, lines and payments all grow with sales, so they always use a sort-merge join on ``document_id``,
with one shuffle each. Otherwise Spark would rely on their compressed size and broadcast millions of rows.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import settings
from tillhouse.functions.clock import to_calendar_date, format_minutes
from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.numbers import (
    MONEY_TOTAL,
    QUANTITY_TOTAL,
    flag,
    safe_divide,
    integer_divide,
)
from tillhouse.operators import staging
from tillhouse.operators.key_ranges import build_key_range_filter
from tillhouse.operators.skew import (
    repartition_by_key,
    lookup_join,
    aggregate_groups,
    salted_join,
    estimate_partition_count,
)

_HEADER_COLUMNS = (
    "receipt_date",
    "receipt_datetime",
    "payment_type",
    "is_credit",
    "credit_card_type",
    "is_return",
)


def is_return() -> Column:
    """Flag a staged header as a return: 1 if its rounded total is negative, else 0."""
    return flag(F.col("total_amount_inc_vat") < 0)


def is_payment() -> Column:
    """Return a predicate for valid staged payment rows: those not booked to the non-payment account."""
    return ~F.col("account_number_moreinfo").eqNullSafe(settings.NON_PAYMENT_ACCOUNT)


def valid_payments(receipt_lines: DataFrame) -> DataFrame:
    """Return the valid staged payment rows."""
    return receipt_lines.filter(is_payment())


def payment_context(receipt_lines: DataFrame) -> DataFrame:
    """Aggregate valid payments to one row per receipt, so split payments don't cause join fan-out.

    Each column is aggregated independently: cash plus credit has payment type 1 and the credit flag set.
    """
    return (
        valid_payments(receipt_lines)
        .groupBy("document_id")
        .agg(
            F.min("payment_type").alias("payment_type"),
            F.max("is_credit").alias("is_credit"),
            F.min("credit_card_type").alias("credit_card_type"),
        )
    )


def paid_receipts(
    documents: DataFrame, receipt_lines: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Return staged headers that have a valid payment, with their payment context and return flag.

    ``tasks`` sets the partition count for the join. If it is None, Spark chooses.
    """
    payments = aggregate_groups(receipt_lines, ["document_id"], payment_context, tasks)
    documents, payments = (
        repartition_by_key(df, "document_id", tasks) for df in (documents, payments)
    )
    return documents.join(payments.hint("merge"), "document_id").withColumn(
        "is_return", is_return()
    )


def line_items(
    documents: DataFrame, document_lines: DataFrame, receipt_lines: DataFrame
) -> DataFrame:
    """Return every sold line with its receipt's date, total, payment context and return flag.

    The join's partition count scales with the lines, which also bounds downstream aggregations in the same stage.
    """
    num_partitions = estimate_partition_count(document_lines)
    receipts = paid_receipts(documents, receipt_lines, num_partitions)
    return lookup_join(
        document_lines, receipts, "document_id", tasks=num_partitions
    ).select(
        "document_id",
        "receipt_datetime",
        "receipt_date",
        F.col("receipt_time").alias("sale_time"),
        "document_type",
        "item_id",
        "item_name",
        "quantity",
        "line_total_inc_vat",
        F.col("total_amount_inc_vat").alias("receipt_total_inc_vat"),
        "payment_type",
        "is_credit",
        "credit_card_type",
        "is_return",
        "source_sequence",
    )


def line_items_between(
    documents: DataFrame,
    document_lines: DataFrame,
    receipt_lines: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return the sold lines in an inclusive date range, avoiding a full scan of lines and payments."""
    documents_in_range = documents.filter(
        F.col("receipt_date").between(start_date, end_date)
    )
    # Lines and payments have no date, but receipt IDs are sequential, so the dates map to one ID range plus outliers.
    key_filter = build_key_range_filter(documents_in_range, "document_id", max_ranges=4)
    return line_items(
        documents_in_range,
        document_lines.filter(key_filter),
        receipt_lines.filter(key_filter),
    )


def tickets(
    documents: DataFrame, document_lines: DataFrame, receipt_lines: DataFrame
) -> DataFrame:
    """Return one row per ticket with its total amount, units and line count."""
    headers = paid_receipts(documents, receipt_lines).select(
        "document_id", *_HEADER_COLUMNS
    )
    return headers.join(
        document_lines.groupBy("document_id").agg(*_ticket_aggregates()).hint("merge"),
        "document_id",
    )


def tickets_from_lines(sold_lines: DataFrame) -> DataFrame:
    """Build the same rows as ``tickets`` from materialized sold lines, using the header columns available."""
    # Aggregates, unlike grouping columns, are pruned from the shuffle when a report doesn't use them.
    header_aggregates = [
        F.max(name).alias(name)
        for name in _HEADER_COLUMNS
        if name in sold_lines.columns
    ]
    return sold_lines.groupBy("document_id").agg(
        *header_aggregates, *_ticket_aggregates()
    )


def _ticket_aggregates() -> list[Column]:
    return [
        F.sum("line_total_inc_vat").cast(MONEY_TOTAL).alias("ticket_amount"),
        F.sum("quantity").cast(QUANTITY_TOTAL).alias("ticket_units"),
        F.count("*").alias("line_count"),
    ]


def daily_product(sold_lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Aggregate quantity, revenue, returned quantity and tickets by day and item; null dates form their own group.

    ``tasks`` sets the partition count for the final aggregation. If it is None, Spark chooses. Lines are
    pre-aggregated by receipt and item, so even a high-volume item shuffles at most one row per receipt.
    """
    return_qty = F.when(F.col("is_return") == 1, F.col("quantity")).otherwise(0)
    ticket_item_totals = sold_lines.groupBy(
        "receipt_date", "item_id", "document_id"
    ).agg(
        F.sum("quantity").alias("quantity"),
        F.sum("line_total_inc_vat").alias("amount"),
        F.sum(return_qty).alias("returned"),
    )
    if tasks is not None:
        ticket_item_totals = ticket_item_totals.repartition(
            tasks, "receipt_date", "item_id"
        )
    return ticket_item_totals.groupBy(
        F.col("receipt_date").alias("sale_date"), "item_id"
    ).agg(
        F.sum("quantity").cast(QUANTITY_TOTAL).alias("sold_qty"),
        F.sum("amount").cast(MONEY_TOTAL).alias("net_sales_amount"),
        F.sum("returned").cast(QUANTITY_TOTAL).alias("return_qty"),
        F.count("document_id").alias("tickets_count"),
    )


def daily_product_from_stored(sold_lines: DataFrame) -> DataFrame:
    """Compute the ``daily_product`` aggregates from materialized sold lines; null dates form their own group.

    Materialized lines are no longer partitioned by receipt, so counting tickets would take two shuffles.
    Repartitioning by day and item takes one, with partition sizes independent of table size. Triggers Spark jobs.
    """
    return aggregate_groups(
        sold_lines,
        ["receipt_date", "item_id"],
        daily_product,
        estimate_partition_count(sold_lines),
    )


def daily_store(sold_tickets: DataFrame) -> DataFrame:
    """Aggregate store-wide revenue, units and tickets by day; null dates form their own group."""
    return sold_tickets.groupBy(F.col("receipt_date").alias("sale_date")).agg(
        F.sum("ticket_amount").alias("total_sales_amount"),
        F.sum("ticket_units").alias("total_units_sold"),
        F.count("*").alias("ticket_count"),
    )


def daily_report(daily_sales: DataFrame) -> DataFrame:
    """The shop's daily sales with the average ticket."""
    return daily_sales.select(
        "sale_date",
        "total_sales_amount",
        "total_units_sold",
        "ticket_count",
        safe_divide("total_sales_amount", "ticket_count").alias("avg_ticket_amount"),
    )


def sales_fact(sold_lines: DataFrame) -> DataFrame:
    """Build the sales fact table. The source has no line numbers, so duplicate lines on a receipt share a surrogate key."""
    sales_key = surrogate_key(
        "document_id",
        "item_id",
        "receipt_date",
        "source_sequence",
        "line_total_inc_vat",
    )
    return sold_lines.select(
        sales_key.alias("sales_key"),
        "document_id",
        "receipt_datetime",
        "receipt_date",
        "item_id",
        "quantity",
        F.col("line_total_inc_vat").alias("net_sales_amount"),
        F.col("receipt_total_inc_vat").alias("gross_sales_amount"),
        "is_return",
        "payment_type",
        "is_credit",
        "source_sequence",
    )


def returns(sold_lines: DataFrame) -> DataFrame:
    """Aggregate quantity and amount by return receipt and item, preserving the recorded signs."""
    return (
        sold_lines.filter(F.col("is_return") == 1)
        .groupBy("document_id", "item_id")
        .agg(
            F.sum("quantity").cast(QUANTITY_TOTAL).alias("return_qty"),
            F.sum("line_total_inc_vat").cast(MONEY_TOTAL).alias("return_amount"),
        )
    )


def lines_by_payment_row(
    raw_documents: DataFrame,
    raw_lines: DataFrame,
    raw_payments: DataFrame,
    raw_cards: DataFrame,
) -> DataFrame:
    """Build a denormalized extract with one row per receipt line and valid payment with a non-null account.

    The extract shows how each line was paid. Split payments duplicate the lines, so its amounts must not be summed.
    """
    sale_time = format_minutes(integer_divide("printtime", 60))
    receipt_datetime = F.concat_ws(
        "", to_calendar_date("recordingdate").cast("string"), F.lit(" "), sale_time
    )
    payments = staging.receipt_lines(raw_payments)
    payments = payments.filter(
        F.col("account_number_moreinfo") != settings.NON_PAYMENT_ACCOUNT
    )
    paid_lines = salted_join([raw_documents, payments, raw_lines], "document_id")
    return paid_lines.join(
        raw_cards, F.col("credit_card_type") == F.col("creditcardtype"), "left"
    ).select(
        "document_id",
        receipt_datetime.alias("receiptdatetime"),
        to_calendar_date("recordingdate").alias("receiptdate"),
        sale_time.alias("sale_time"),
        "documenttype",
        "item_id",
        F.col("details").alias("itemname"),
        F.col("itemsqty").alias("quantity"),
        F.col("totalperline_incvat").alias("linetotal_incvat"),
        F.col("generaltotalincludevat").alias("receipttotal_incvat"),
        F.col("payment_type").alias("paymenttype"),
        F.col("is_credit").alias("iscredit"),
        F.col("credit_card_type").alias("creditcardtype"),
        "carddesc",
        flag(F.col("generaltotalincludevat") < 0).alias("isreturn"),
        F.col("s__sequence").alias("sourcedocumentsequence"),
    )
