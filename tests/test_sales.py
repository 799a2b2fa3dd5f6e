"""Tests for sales line item filtering and the downstream sales tables."""

import hashlib

import pytest

from tests.helpers import assert_dataframes_equal, create_raw_df, texts
from tillhouse.operators import sales, staging


@pytest.fixture(scope="module")
def raw(spark):
    documents_df = create_raw_df(
        spark,
        "pos_documents",
        (1, "2025-01-10", 90_061, 1, "24.60", 11),
        (2, "2025-01-10", 60, 1, "5.00", 12),
        (3, None, None, 3, "-0.50", None),
        (4, "2025-01-10", 60, 1, "-0.004", 14),
    )
    lines_df = create_raw_df(
        spark,
        "pos_documentlines",
        *[(1, 70, "twin", 1, "12.30")] * 2,
        (1, None, "no item", 1, "9.00"),
        (2, 70, "unpaid", 1, "5.00"),
        (3, 71, "refund", -1, "-0.50"),
        (4, 71, "no amount", None, None),
        (5, 70, "no header", 1, "1.00"),
    )
    payments_df = create_raw_df(
        spark,
        "pos_receiptlines",
        (1, 2, None, " 2"),
        (1, 3, 4, ""),
        (2, 1, None, "2"),
        (3, 1, None, None),
        (4, None, None, None),
        (5, 1, None, "1"),
    )
    return documents_df, lines_df, payments_df


@pytest.fixture(scope="module")
def staged(raw):
    documents_df, lines_df, payments_df = raw
    return (
        staging.documents(documents_df),
        staging.document_lines(lines_df),
        staging.receipt_lines(payments_df),
    )


def test_line_items_require_item_id_header_and_valid_payment(staged):
    assert texts(
        sales.line_items(*staged),
        "document_id",
        "item_name",
        "payment_type",
        "is_credit",
        "is_return",
    ) == [
        (1, "twin", 2, 1, 0),
        (1, "twin", 2, 1, 0),
        (3, "refund", 1, 0, 1),
        (4, "no amount", None, 0, 0),
    ]


def test_tickets_from_staging_match_tickets_from_line_items(staged):
    assert_dataframes_equal(
        sales.tickets(*staged), sales.tickets_from_lines(sales.line_items(*staged))
    )


def test_daily_report_keeps_null_dates_and_counts_tickets_with_null_amounts(staged):
    assert texts(sales.daily_report(sales.daily_store(sales.tickets(*staged)))) == [
        ("2025-01-10", "24.60", "2.000", 2, 12.3),
        (None, "-0.50", "-1.000", 1, -0.5),
    ]


def test_surrogate_key_is_shared_by_duplicate_lines_and_keeps_separators_for_nulls(
    staged,
):
    hash_inputs = ["1||70||2025-01-10||11||12.30"] * 2 + [
        "3||71||||||-0.50",
        "4||71||2025-01-10||14||",
    ]
    expected = sorted((hashlib.md5(text.encode()).hexdigest(),) for text in hash_inputs)
    assert texts(sales.sales_fact(sales.line_items(*staged)), "sales_key") == expected


def test_denormalized_extract_fans_out_lines_per_payment_and_card_name(spark, raw):
    card_types_df = create_raw_df(
        spark, "pos_creditcardstypes", (4, "Gold"), (4, "GOLD")
    )
    counts_df = (
        sales.lines_by_payment_row(*raw, card_types_df)
        .groupBy("document_id", "receiptdatetime", "carddesc")
        .count()
    )
    assert texts(counts_df) == [
        (1, "2025-01-10 25:01", card, 3) for card in ("GOLD", "Gold", None)
    ]
