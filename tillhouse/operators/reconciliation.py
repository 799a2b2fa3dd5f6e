"""Reconciliation checks between source tables that should be consistent.

When all keys from all sources are needed, the sources are unioned and aggregated once. This takes a single
shuffle, and map-side partial aggregation reduces hot keys.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import settings
from tillhouse.functions.clock import truncate_to_second
from tillhouse.functions.numbers import MONEY_TOTAL, sum_money, zero_if_null
from tillhouse.operators import sales, union_by_name
from tillhouse.operators.skew import lookup_join

# Maximum absolute difference at which two amounts still match.
TOLERANCE = Decimal("0.01")

ACCEPTED = "accepted"


def receipts(
    documents: DataFrame, raw_lines: DataFrame, receipt_lines: DataFrame
) -> DataFrame:
    """Reconcile the header, lines and payments of every receipt ID in any source, reporting the first failed check."""
    is_present = F.lit(True)
    combined = union_by_name(
        documents.select(
            "document_id", "total_amount_inc_vat", is_present.alias("header")
        ),
        raw_lines.select(
            "document_id", "totalperline_incvat", is_present.alias("line")
        ),
        receipt_lines.select("document_id", sales.is_payment().alias("is_payment")),
    )
    status = (
        F.when(F.col("headers") == 0, "no_header")
        .when(F.col("line_count") == 0, "no_lines")
        .when(F.col("valid_payments") == 0, "no_payment")
        .when(F.col("header_total").isNull(), "no_total")
        .when(
            F.abs(F.col("header_total") - F.col("line_total")) > TOLERANCE, "mismatch"
        )
        .otherwise("ok")
    )
    return (
        combined.filter(F.col("document_id").isNotNull())
        .groupBy("document_id")
        .agg(
            F.count("header").alias("headers"),
            F.max("total_amount_inc_vat").alias("header_total"),
            F.count("line").alias("line_count"),
            sum_money("totalperline_incvat").alias("line_total"),
            F.count_if("is_payment").alias("valid_payments"),
        )
        .withColumn("status", status)
        .drop("headers")
    )


def validate_lines(
    raw_lines: DataFrame, documents: DataFrame, receipt_lines: DataFrame, run_date: date
) -> DataFrame:
    """Return every raw line unchanged, plus a ``verdict``: the first validation rule it fails, or ``accepted``."""
    paid_ids = (
        sales.valid_payments(receipt_lines)
        .select("document_id")
        .distinct()
        .withColumn("is_paid", F.lit(True))
    )
    headers = documents.join(paid_ids.hint("merge"), "document_id", "left").select(
        "document_id", "is_paid", "receipt_date", sales.is_return().alias("is_return")
    )
    receipt_date = F.col("receipt_date")
    amount = F.col("totalperline_incvat")
    validation_status = (
        F.when(F.col("document_id").isNull() | F.col("item_id").isNull(), "missing_key")
        .when(F.col("is_return").isNull(), "no_header")
        .when(F.col("is_paid").isNull(), "unpaid")
        .when(receipt_date.isNull() | (receipt_date > run_date), "invalid_date")
        .when(
            amount.isNull() | ((amount <= 0) & (F.col("is_return") == 0)),
            "invalid_amount",
        )
        .otherwise(ACCEPTED)
    )
    lines_with_headers = lookup_join(raw_lines, headers, "document_id", "left")
    return lines_with_headers.select(
        *raw_lines.columns, validation_status.alias("verdict")
    )


def reconcile_punch_sources(
    clock_punches: DataFrame, fact_punches: DataFrame
) -> DataFrame:
    """Return punches, truncated to the second, whose counts differ between the staged clock table and attendance fact."""
    key_columns = ["employee_id", "punch_time", "movement_type"]
    clock_keys = clock_punches.select(
        "employee_id", truncate_to_second("attendance_datetime"), "movement_type"
    )
    fact_keys = fact_punches.select(
        "employee_id", truncate_to_second("attendancedatetime"), "movementtype"
    )
    mismatch_type = (
        F.when(F.col("fact_rows") == 0, "clock_only")
        .when(F.col("clock_rows") == 0, "fact_only")
        .otherwise("count_differs")
    )
    return (
        union_by_name(
            clock_keys.toDF(*key_columns).withColumn("clock", F.lit(1)),
            fact_keys.toDF(*key_columns).withColumn("fact", F.lit(1)),
        )
        .dropna(subset=key_columns)
        .groupBy(*key_columns)
        .agg(F.count("clock").alias("clock_rows"), F.count("fact").alias("fact_rows"))
        .filter(F.col("clock_rows") != F.col("fact_rows"))
        .withColumn("finding", mismatch_type)
    )


def cash_takings(
    documents: DataFrame, receipt_lines: DataFrame, raw_shares: DataFrame
) -> DataFrame:
    """Return the ``business_date`` and cash amount bounds (``least``, ``most``) of each receipt with a cash payment.

    Cash-only receipts use their total, and split payments use their recorded cash shares. If a share is
    missing or has a null amount, ``is_uncertain`` is set and the bounds span zero to the receipt total.
    """
    is_cash = F.col("payment_type").eqNullSafe(settings.CASH_PAYMENT)
    cash_shares = raw_shares.filter(F.col("paymenttype") == settings.CASH_PAYMENT)
    cash_tenders = (
        union_by_name(
            sales.valid_payments(receipt_lines).select(
                "document_id", is_cash.alias("in_cash")
            ),
            cash_shares.select(F.col("receipt_id").alias("document_id"), "amount"),
        )
        .groupBy("document_id")
        .agg(
            F.count_if("in_cash").alias("cash_payments"),
            (~F.bool_and("in_cash")).alias("is_split"),
            F.count("amount").alias("cash_shares"),
            F.sum("amount").alias("cash_share"),
        )
        .filter("cash_payments > 0")
    )
    total = zero_if_null("total_amount_inc_vat")
    exact_amount = F.when(~F.col("is_split"), total).when(
        F.col("cash_shares") == F.col("cash_payments"), F.col("cash_share")
    )
    return documents.join(cash_tenders.hint("merge"), "document_id").select(
        "document_id",
        F.col("receipt_date").alias("business_date"),
        "is_split",
        exact_amount.isNull().alias("is_uncertain"),
        F.coalesce(exact_amount, F.least(total, F.lit(0))).alias("least"),
        F.coalesce(exact_amount, F.greatest(total, F.lit(0))).alias("most"),
    )


def cash(
    cash_receipts: DataFrame, raw_closings: DataFrame, raw_slips: DataFrame
) -> DataFrame:
    """Reconcile each business day's ``cash_takings`` against register closings and slips (one per cash payment).

    Only the latest closing per register and day is used. ``variance`` is how far the sum of closings falls outside
    the range expected from receipts. ``registers_unclosed`` counts registers with slips but no closing amount, and
    ``registers_differing`` counts those whose closing differs from their slip total. Null dates form their own group.
    """
    latest_closing_amount = F.max(F.struct("closing_no", "closed_with"))[
        "closed_with"
    ].alias("closed_with")
    register_totals = (
        union_by_name(
            raw_closings.withColumnRenamed("cash_amount", "closed_with"),
            raw_slips.withColumn("slip", F.lit(1)),
        )
        .groupBy("business_date", "register_id")
        .agg(
            latest_closing_amount,
            F.count("slip").alias("slips"),
            sum_money("cash_amount").alias("rung"),
        )
    )
    daily_totals = (
        union_by_name(cash_receipts, register_totals)
        .groupBy("business_date")
        .agg(
            F.count_if(~F.col("is_split")).alias("cash_receipts"),
            F.count_if("is_split").alias("split_receipts"),
            F.count_if("is_uncertain").alias("uncertain_receipts"),
            sum_money("least").alias("expected_min"),
            sum_money("most").alias("expected_max"),
            F.sum("closed_with").cast(MONEY_TOTAL).alias("summary_amount"),
            zero_if_null(F.sum("slips")).alias("register_receipts"),
            sum_money("rung").alias("register_receipts_amount"),
            F.count_if(F.col("closed_with").isNull() & (F.col("slips") > 0)).alias(
                "registers_unclosed"
            ),
            F.count_if(F.abs(F.col("closed_with") - F.col("rung")) > TOLERANCE).alias(
                "registers_differing"
            ),
        )
    )
    summary_amount = F.col("summary_amount")
    nearest_expected = F.least(
        F.greatest(summary_amount, "expected_min"), "expected_max"
    )
    status = (
        F.when(summary_amount.isNull(), "no_summary")
        .when(F.col("registers_unclosed") > 0, "unclosed_register")
        .when(F.col("variance") < -TOLERANCE, "short")
        .when(F.col("variance") > TOLERANCE, "over")
        .when(F.col("registers_differing") > 0, "receipts_differ")
        .otherwise("ok")
    )
    return daily_totals.withColumn(
        "variance", summary_amount - nearest_expected
    ).withColumn("status", status)
