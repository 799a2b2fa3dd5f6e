"""Tests for stock health, stockout periods, replenishment and the two persisted history tables."""

import random
from datetime import date

from tests.helpers import create_df, create_raw_df, texts
from tillhouse.operators import inventory, replenishment, staging, stock_history
from tillhouse.queries.inventory import inventory_fact

STOCK_COLUMNS = "item_id bigint, current_inventory_qty decimal(38,3)"
SALES_COLUMNS = "item_id bigint, sale_date date, sold_qty decimal(38,3)"


def june(day):
    return date(2025, 6, day)


def create_stock_extracts(spark, balances):
    """Build nightly inventory snapshots from an {item_id: {day_of_june: quantity}} mapping."""
    rows = [
        (june(day), item, 0, qty, None, 11, 3)
        for item, qty_by_day in balances.items()
        for day, qty in qty_by_day.items()
    ]
    return create_raw_df(spark, "pos_inventory_nightly", *rows)


def test_days_of_cover_at_threshold_is_healthy(spark):
    on_hand = enumerate(("0", "0.699", "0.7", "9", "9.001", "1"))
    stock_df = create_df(spark, STOCK_COLUMNS, on_hand)
    sales_rows = [(item, june(1), 3) for item in range(5)] + [
        (5, "2025-05-31", 3),
        (5, "2025-07-01", 3),
    ]
    health_df = inventory.health(
        inventory.velocity(
            stock_df, create_df(spark, SALES_COLUMNS, sales_rows), june(30)
        )
    )
    expected_statuses = [
        "stockout",
        "at_risk",
        "healthy",
        "healthy",
        "overstock",
        "dead_stock",
    ]
    assert texts(health_df, "item_id", "stock_status") == list(
        enumerate(expected_statuses)
    )


def test_inventory_fact_is_sorted_by_item_id(spark, dirty_folder):
    ids = [row.item_id for row in inventory_fact(spark, dirty_folder).collect()]
    assert ids and ids == sorted(ids)


def test_stockout_spans_missing_snapshot_but_ends_when_item_is_absent(spark):
    snapshots_df = create_stock_extracts(
        spark, {1: {1: 0, 2: -2, 4: None, 5: 3}, 2: {1: 0, 4: 0, 5: 0}}
    )
    assert texts(stock_history.stockout_spells(snapshots_df)) == [
        (1, "2025-06-01", "2025-06-04", 3, "-2.000", False),
        (2, "2025-06-01", "2025-06-01", 1, "0.000", False),
        (2, "2025-06-04", "2025-06-05", 2, "0.000", True),
    ]


def test_reorder_is_suggested_below_lead_time_demand_plus_safety_stock(spark):
    # Items 0-2 each sell 30 units in 30 days with a daily peak of 20: reorder point 27, order-up-to level 48.
    stock_df = create_df(spark, STOCK_COLUMNS, enumerate(("27", "26.999", "-5", "0")))
    sales_df = create_df(
        spark,
        SALES_COLUMNS,
        [(item, june(day), day) for item in range(3) for day in (10, 20)],
    )
    items_df = staging.items(create_raw_df(spark, "pos_items", (1, "Tea", 1, "0.5")))
    orders_df = replenishment.suggest_reorders(stock_df, sales_df, items_df, june(30))
    assert texts(orders_df, "item_id", "order_qty", "order_cost") == [
        (1, 22, "11.00"),
        (2, 48, None),
    ]


def test_lost_sales_start_on_the_day_after_the_item_sold_out(spark):
    stockouts_df = stock_history.stockout_spells(
        create_stock_extracts(
            spark, {1: {1: 0, 2: 0, 3: 0, 4: 9}, 2: {1: 0}, 3: {4: -1}}
        )
    )
    # Item 1's revenue averages 10 a day, is 500 on June 1 when it sells out, and totals 5 over the next two days.
    rows = [
        (1, "2025-05-03", 999),
        (1, "2025-05-04", 280),
        (1, june(1), 500),
        (1, june(2), 5),
        (1, june(4), 999),
    ]
    rows += [(2, "2025-05-04", 280), (2, june(1), 7), (1, None, 999)]
    revenue_df = create_df(
        spark, "item_id bigint, sale_date date, net_sales_amount decimal(38,2)", rows
    )
    lost_sales = texts(
        replenishment.estimate_lost_sales(stockouts_df, revenue_df),
        "item_id",
        "days_out",
        "spell_amount",
        "lost_amount",
    )
    assert lost_sales == [
        (1, 2, "5.00", 15.0),
        (2, 0, "0.00", 0.0),
        (3, 0, "0.00", 0.0),
    ]


def test_turnover_averages_available_snapshots_and_requires_positive_stock(spark):
    sales_rows = [
        (1, june(9), 30),
        (1, june(9), None),
        (1, "2025-05-31", 99),
        (1, None, 99),
    ]
    sales_rows += [(2, june(1), 4), (4, june(1), 1)]
    lines_df = create_df(
        spark, "item_id bigint, receipt_date date, quantity decimal(18,3)", sales_rows
    )
    turnover_df = inventory.turnover(
        create_stock_extracts(
            spark, {1: {1: 10, 2: None, 4: 20}, 2: {1: -1, 2: 1}, 3: {4: 8}}
        ),
        lines_df,
    )
    assert texts(turnover_df.drop("month_start")) == [
        (1, 3, 10.0, "30.000", 3.0),
        (2, 2, 0.0, "4.000", None),
        (3, 1, 8.0, "0.000", 0.0),
    ]


def test_unexplained_movements_are_snapshot_deltas_adjusted_for_sales(spark):
    sales_rows = [
        (1, june(1), 99),
        (1, june(2), 3),
        (1, june(3), 2),
        (1, june(4), 1),
        (1, june(5), None),
        (1, None, 99),
    ]
    movements_df = inventory.unexplained_movements(
        create_stock_extracts(spark, {1: {1: 10, 2: 7, 4: 24, 5: 23}}),
        create_df(spark, SALES_COLUMNS, sales_rows),
    )
    assert texts(movements_df) == [
        (1, "2025-06-02", "2025-06-04", "17.000", "3.000", "20.000"),
        (1, "2025-06-04", "2025-06-05", "-1.000", "0.000", "-1.000"),
    ]


def test_valuation_uses_only_positive_stock_and_counts_unknown_items_as_uncosted(spark):
    balances = [(1, 10, 2), (2, -5, -1), (3, 4, None), (9, 1, 1)]
    stock_df = create_df(
        spark, f"{STOCK_COLUMNS}, inventory_gap_qty decimal(38,3)", balances
    )
    items_df = staging.items(
        create_raw_df(
            spark,
            "pos_items",
            (1, "", 7, "1.50", 4),
            (2, "", 7, 2, 9),
            (3, "", 7, None, 1),
        )
    )
    assert texts(inventory.valuation(stock_df, items_df)) == [
        (7, 2, 1, "15.00", "44.00", "1.00"),
        (None, 1, 1, "0.00", "0.00", "0.00"),
    ]
