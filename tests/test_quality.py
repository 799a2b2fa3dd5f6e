"""Tests for data quality checks and reconciliations."""

from datetime import date

from tests.helpers import create_df, create_raw_df, texts
from tillhouse.operators import profiling, reconciliation, staging
from tillhouse.operators.quality import (
    AcceptedValues,
    NotNull,
    Relationship,
    Unique,
    run_suite,
)
from tillhouse.plans import suites
from tillhouse.plans.quarantine import store_failing_rows, validate_sales


def create_table_reader(spark):
    child_df = create_df(
        spark,
        "id int, note string",
        [(1, "a"), (2, "b"), (2, "c"), (2, "d"), (None, "e"), (None, "f")],
    )
    return {
        "child": child_df,
        "parent": create_df(spark, "id int", [(1,), (1,), (None,)]),
    }.__getitem__


def test_suite_reports_all_checks_despite_failures_and_errors(spark):
    checks = [
        NotNull("lost", "id"),
        NotNull("child", "id"),
        NotNull("child", "note"),
        Unique("child", "id"),
        AcceptedValues("child", "id", (0, 1)),
        Relationship("child", "id", "parent", "id"),
    ]
    assert run_suite(spark, checks, create_table_reader(spark)).drop(
        "error"
    ).collect() == [
        ("lost", "id", "not_null", None, "error"),
        ("child", "id", "not_null", 2, "fail"),
        ("child", "note", "not_null", 0, "pass"),
        ("child", "id", "unique", 1, "fail"),
        ("child", "id", "accepted_values", 1, "fail"),
        ("child", "id", "relationships", 3, "fail"),
    ]


def test_failing_rows_include_all_columns(spark):
    read_table = create_table_reader(spark)
    assert texts(NotNull("child", "id").failing_rows(read_table)) == [
        (None, "e"),
        (None, "f"),
    ]
    assert texts(
        Relationship("child", "id", "parent", "id").failing_rows(read_table)
    ) == [(2, "b"), (2, "c"), (2, "d")]


def test_stored_failures_are_cleared_after_rows_are_fixed(spark, folder):
    checks = [NotNull("child", "id"), Unique("child", "id")]
    read_table = create_table_reader(spark)
    assert texts(store_failing_rows(checks, read_table, folder)) == [
        ("child__id__not_null", 2),
        ("child__id__unique", 3),
    ]
    store_failing_rows(checks, lambda name: read_table(name).dropna(), folder)
    assert texts(folder.read("child__id__not_null")) == []
    assert texts(folder.read("child__id__unique")) == [(2, "b"), (2, "c"), (2, "d")]


def test_suites_have_expected_check_counts():
    check_counts = [
        len(set(suite))
        for suite in (suites.SOURCE_SUITE, suites.MODEL_SUITE, suites.EXTENDED_SUITE)
    ]
    assert check_counts == [16, 30, 19]


def test_future_dated_rows_do_not_count_toward_freshness(spark):
    dates_df = create_df(
        spark, "day date", [("2025-06-28",), ("2025-06-28",), ("2025-07-15",), (None,)]
    )
    report = profiling.freshness({"t": (dates_df, "day")}, date(2025, 7, 1))
    assert texts(report) == [("t", "2025-06-28", 3, 1, 1, 29, "stale")]


def test_reconciliation_includes_receipt_with_only_a_non_payment_row(spark):
    result = reconciliation.receipts(
        staging.documents(
            create_raw_df(
                spark,
                "pos_documents",
                (1, None, 0, 1, "5.014"),
                (2, None, 0, 1, "5.015"),
            )
        ),
        create_raw_df(
            spark, "pos_documentlines", (1, None, "", 1, 5), (2, 7, "", 1, 5)
        ),
        staging.receipt_lines(
            create_raw_df(spark, "pos_receiptlines", (1,), (2,), (3, 1, None, "2"))
        ),
    )
    expected = [(1, 1, "ok"), (2, 1, "mismatch"), (3, 0, "no_header")]
    assert texts(result, "document_id", "valid_payments", "status") == expected


def test_validation_reports_first_failure_reason_and_rerun_overwrites_both_tables(
    spark, folder
):
    headers = [
        (1, "2025-06-30", 0, 1, 5),
        (2, "2025-06-30", 0, 3, -5),
        (3, "2025-07-01"),
        (4, None),
    ]
    lines = [
        (1, 7, "", 1, 5),
        (1, 7, "", 1, 0),
        (2, 7, "", 1, -5),
        (3, 7, "", 1, 0),
        (4, 7),
        (5, 7),
        (6, None),
    ]
    raw_dfs = (
        create_raw_df(spark, "pos_documents", *headers),
        create_raw_df(spark, "pos_documentlines", *lines),
        create_raw_df(spark, "pos_receiptlines", (1,), (2,), (3,), (4, 1, None, "2")),
    )
    validate_sales(folder, *raw_dfs, date(2025, 1, 1))
    result = validate_sales(folder, *raw_dfs, date(2025, 6, 30))
    assert texts(result.accepted, "document_id") == [(1,), (2,)]
    assert texts(result.quarantined, "document_id", "verdict") == [
        (1, "invalid_amount"),
        (3, "invalid_date"),
        (4, "unpaid"),
        (5, "no_header"),
        (6, "missing_key"),
    ]


def test_split_payment_cash_is_exact_when_known_and_otherwise_bounded_by_total(spark):
    payment_types = {1: [1], 2: [1, 3], 3: [1, 3], 4: [1, 1, 3], 5: [3], 6: [1, 3]}
    headers = [
        (doc_id, "2025-01-01", 0, 1, -10 if doc_id == 6 else 10)
        for doc_id in payment_types
    ]
    payments = [
        (doc_id, code) for doc_id, codes in payment_types.items() for code in codes
    ] + [(1, 3, None, "2")]
    takings_df = reconciliation.cash_takings(
        staging.documents(create_raw_df(spark, "pos_documents", *headers)),
        staging.receipt_lines(create_raw_df(spark, "pos_receiptlines", *payments)),
        create_raw_df(
            spark,
            "pos_split_payments",
            (2, 1, 4),
            (2, 3, 6),
            (3, 1, None),
            (4, 1, 2),
            (5, 1, 9),
        ),
    )
    assert texts(takings_df, "document_id", "least", "most") == [
        (1, "10.00", "10.00"),
        (2, "4.00", "4.00"),
        (3, "0.00", "10.00"),
        (4, "0.00", "10.00"),
        (6, "-10.00", "0.00"),
    ]


def test_latest_closings_must_be_within_expected_range_and_match_cash_receipts(spark):
    days = [f"2025-01-0{day}" for day in range(1, 7)]
    schema = "business_date date, is_split boolean, is_uncertain boolean, least decimal(18,2), most decimal(18,2)"
    receipts = [(False, False, 10, 10), (True, True, 0, 6)]
    takings_df = create_df(
        spark, schema, [(day, *receipt) for day in days for receipt in receipts]
    )
    closings = [
        (10 + i, 1, day, amount)
        for i, (day, amount) in enumerate(zip(days, (12, 9, 20, 12, None, 12)))
    ]
    cash_receipts = [
        (None, 1, day, amount) for day, amount in zip(days, (12, 9, 20, 11, 12, 12))
    ]
    result = reconciliation.cash(
        takings_df,
        create_raw_df(
            spark,
            "pos_dailypossum",
            *closings,
            (1, 1, days[0], 99),
            (2, 1, days[4], 12),
        ),
        create_raw_df(
            spark, "pos_cash_receipts", *cash_receipts, (None, 2, days[5], 1)
        ),
    )
    assert texts(result.select("expected_min", "expected_max").distinct()) == [
        ("10.00", "16.00")
    ]
    assert [
        row[1:] for row in texts(result, "business_date", "variance", "status")
    ] == [
        ("0.00", "ok"),
        ("-1.00", "short"),
        ("4.00", "over"),
        ("0.00", "receipts_differ"),
        (None, "no_summary"),
        ("0.00", "unclosed_register"),
    ]
