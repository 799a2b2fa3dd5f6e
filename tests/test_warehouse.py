"""Tests for building, selecting and resuming warehouse models."""

import inspect
from datetime import date
from unittest import mock

import pytest

from tests.helpers import texts
from tillhouse.plans.models import ALL_MODELS, select_models
from tillhouse.queries.warehouse import warehouse_full_refresh
from tillhouse.sources.folder import ParquetStore
from tillhouse.sources.raw import RAW_SCHEMAS

SELECTION = ["+dim_product", "dim_date"]


@pytest.fixture(scope="module")
def raw(spark, dirty_folder):
    return ParquetStore(spark, dirty_folder)


def inject_write_failure(store, failing_table, error):
    """Patch the store to raise ``error`` after a partial write of ``failing_table``."""
    original_replace = store.replace

    def failing_replace(name, df):
        stored_df = original_replace(name, df.limit(1) if name == failing_table else df)
        if name == failing_table:
            raise error
        return stored_df

    return mock.patch.object(store, "replace", failing_replace)


def get_model_statuses(report):
    return dict(texts(report, "model_name", "status"))


def test_models_are_listed_in_dependency_order():
    available_tables = set(RAW_SCHEMAS)
    for model in ALL_MODELS:
        assert available_tables.issuperset(model.inputs)
        available_tables.add(model.name)


def test_select_models_orders_by_dependency_and_rejects_unknown_names():
    def select_names(*patterns):
        return [model.name for model in select_models(patterns)]

    assert select_names("fct_sales", "sales_line_*") == [
        "sales_line_items",
        "fct_sales",
    ]
    assert select_names("+dim_employee") == [
        "stg_employees",
        "stg_attendance_events",
        "dim_employee",
    ]
    assert select_names("stock_health+") == ["stock_health", "rpt_inventory_risk"]
    assert select_names("+stg_inventory+") == [
        "stg_items",
        "stg_item_types",
        "stg_inventory",
    ]
    with pytest.raises(ValueError, match="no model matches"):
        select_names("fact_sales")


def test_full_refresh_raises_on_model_failure(spark, tmp_path):
    with pytest.raises(RuntimeError, match="could not build stg_documents"):
        warehouse_full_refresh(spark, str(tmp_path))
