"""Tests for profiling an unknown source and handling schema drift."""

from pathlib import Path

from tests.helpers import create_df, create_raw_df, texts
from tillhouse.plans.discovery import discover
from tillhouse.queries.staging import items_passthrough


def test_reports_first_matching_finding_per_table_and_column(spark, folder):
    folder.replace(
        "ITEMS",
        create_df(
            spark,
            "ID bigint, price string, shelf string",
            [(1, "", None), (1, None, None)],
        ),
    )
    folder.replace(
        "cards", create_df(spark, "code int", [(1,), (None,)]).toDF("card.code")
    )
    # Deliberately corrupted for the test.
    Path(folder.path("broken")).write_text("not Parquet")
    report_df = discover(
        folder,
        {"items": "id bigint, price decimal(18,4), name string", "staff": "id int"},
    )
    assert texts(report_df.drop("error")) == [
        ("ITEMS", "ID", "bigint", "bigint", "as_declared", 2, 1, 0),
        ("ITEMS", "name", "string", None, "missing_column", 2, 1, None),
        ("ITEMS", "price", "decimal(18,4)", "string", "type_changed", 2, 1, 1),
        ("ITEMS", "shelf", None, "string", "new_column", 2, 1, 2),
        ("broken", None, None, None, "unreadable", None, None, None),
        ("cards", "card.code", None, "int", "new_table", 2, 2, 1),
        ("staff", "id", "int", None, "missing_table", None, None, None),
    ]
    assert texts(discover(folder).select("finding").distinct()) == [
        ("new_table",),
        ("unreadable",),
    ]


def test_passthrough_preserves_undeclared_column(spark, folder):
    folder.replace(
        "pos_items",
        create_raw_df(spark, "pos_items", (1, "Tea")).selectExpr("*", "'B7' as shelf"),
    )
    assert texts(items_passthrough(spark, folder.root), "item_id", "shelf") == [
        (1, "B7")
    ]
