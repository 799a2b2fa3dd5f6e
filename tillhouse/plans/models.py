"""Warehouse model definitions: dependencies, build functions and materialization."""

import inspect
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame

from tillhouse.functions.clock import month_start, timestamp_ntz_literal
from tillhouse.operators import dimensions, inventory, sales, staging, workforce
from tillhouse.plans.stock import SNAPSHOT_TABLE, store_snapshots
from tillhouse.sources.folder import (
    ParquetStore,
    rebalance_by_period,
    with_partition_column,
)

STAGING = "staging"
INTERMEDIATE = "intermediate"
MARTS = "marts"

# Audit metadata rather than business data: when a row was written and by which model.
RUN_COLUMNS = ("loaded_at", "source_relation", "run_started_at")


@dataclass(frozen=True)
class Model:
    """A table that is fully refreshed on every run.

    Attributes:
        build: Function that takes the ``inputs`` (raw tables or other models) in order.
        as_of_run_date: Whether ``build`` also takes a ``run_date`` keyword argument.
        audited: Whether to add audit columns with the load time and model name.
        stamped: Whether to add a column with the run's start time.
        month_of: Date column used to partition the table by month.
        keeps_months: Whether the input already has the same monthly partitions, so no shuffle is needed.
    """

    name: str
    layer: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    as_of_run_date: bool = False
    audited: bool = False
    stamped: bool = False
    month_of: str | None = None
    keeps_months: bool = False

    @property
    def description(self) -> str:
        """The table description, taken from the first line of the ``build`` docstring."""
        return inspect.getdoc(self.build).partition("\n")[0]

    def store(
        self,
        warehouse: ParquetStore,
        inputs: Sequence[DataFrame],
        run_date: date,
        started_at: datetime,
    ) -> DataFrame:
        """Build the model, write it to the warehouse and return the stored table."""
        df = (
            self.build(*inputs, run_date=run_date)
            if self.as_of_run_date
            else self.build(*inputs)
        )
        if self.audited:
            df = staging.with_audit_columns(df, self.name, started_at)
        if self.stamped:
            df = df.withColumn("run_started_at", timestamp_ntz_literal(started_at))
        if self.month_of:
            partition_fn = (
                with_partition_column if self.keeps_months else rebalance_by_period
            )
            df = partition_fn(df, month_start(self.month_of))
        return warehouse.replace(self.name, df)


class HistoryModel(Model):
    """A table that retains rows from earlier runs. ``build`` takes the warehouse first and handles the write."""

    def store(
        self,
        warehouse: ParquetStore,
        inputs: Sequence[DataFrame],
        run_date: date,
        started_at: datetime,
    ) -> DataFrame:
        return self.build(warehouse, *inputs)


def _staging_model(name: str, build: Callable[..., DataFrame], *inputs: str) -> Model:
    return Model(name, STAGING, build, inputs, audited=True)


def _calendar(raw_documents: DataFrame, run_date: date) -> DataFrame:
    """Build the date dimension from the first receipt through the run date, with weeks starting on Sunday."""
    return dimensions.calendar(raw_documents, "recordingdate", run_date)


def _daily_store(sold_lines: DataFrame) -> DataFrame:
    """Aggregate store-level revenue, units and ticket count by day."""
    return sales.daily_store(sales.tickets_from_lines(sold_lines))


# Topological order: every model is listed after its dependencies.
CORE_MODELS = (
    _staging_model("stg_documents", staging.documents, "pos_documents"),
    _staging_model("stg_document_lines", staging.document_lines, "pos_documentlines"),
    _staging_model("stg_receipt_lines", staging.receipt_lines, "pos_receiptlines"),
    _staging_model("stg_items", staging.items, "pos_items"),
    _staging_model("stg_item_types", staging.item_types, "pos_itemtypes"),
    _staging_model("stg_employees", staging.employees, "pos_employees"),
    _staging_model(
        "stg_inventory",
        staging.inventory,
        "pos_inventory",
        "stg_items",
        "stg_item_types",
    ),
    _staging_model(
        "stg_attendance_events",
        staging.attendance_events,
        "pos_employeesattendance",
        "stg_employees",
    ),
    Model(
        "workforce_shifts",
        INTERMEDIATE,
        workforce.shifts,
        ("pos_fact_attendance_event",),
    ),
    Model(
        "dim_date",
        MARTS,
        _calendar,
        ("pos_documents",),
        as_of_run_date=True,
        stamped=True,
    ),
    Model(
        "sales_line_items",
        INTERMEDIATE,
        sales.line_items,
        ("stg_documents", "stg_document_lines", "stg_receipt_lines"),
        audited=True,
        month_of="receipt_date",
    ),
    Model(
        "daily_product_sales",
        INTERMEDIATE,
        sales.daily_product_from_stored,
        ("sales_line_items",),
        month_of="sale_date",
    ),
    Model("daily_store_sales", INTERMEDIATE, _daily_store, ("sales_line_items",)),
    Model(
        "fct_sales",
        MARTS,
        sales.sales_fact,
        ("sales_line_items",),
        month_of="receipt_date",
        keeps_months=True,
    ),
    Model("rpt_daily_sales", MARTS, sales.daily_report, ("daily_store_sales",)),
)

EXTENDED_MODELS = (
    Model("current_stock", INTERMEDIATE, inventory.current_stock, ("pos_inventory",)),
    HistoryModel(
        SNAPSHOT_TABLE,
        MARTS,
        store_snapshots,
        ("pos_inventory_nightly", "daily_product_sales"),
    ),
    Model("sales_returns", INTERMEDIATE, sales.returns, ("sales_line_items",)),
    Model(
        "attendance_events_clean",
        INTERMEDIATE,
        workforce.clean_events,
        ("stg_attendance_events",),
    ),
    Model(
        "daily_employee_hours",
        INTERMEDIATE,
        workforce.daily_hours,
        ("workforce_shifts",),
    ),
    Model("dim_product", MARTS, dimensions.products, ("stg_items", "stg_item_types")),
    Model(
        "dim_employee",
        MARTS,
        dimensions.employees,
        ("stg_employees", "stg_attendance_events"),
    ),
    Model("fct_employee_shift", MARTS, workforce.shift_fact, ("workforce_shifts",)),
    Model(
        "product_velocity",
        INTERMEDIATE,
        inventory.velocity,
        ("current_stock", "daily_product_sales"),
        as_of_run_date=True,
    ),
    Model(
        "rpt_employee_productivity",
        MARTS,
        workforce.productivity,
        ("daily_employee_hours", "daily_store_sales"),
    ),
    Model("stock_health", INTERMEDIATE, inventory.health, ("product_velocity",)),
    Model(
        "rpt_product_velocity", MARTS, inventory.velocity_report, ("product_velocity",)
    ),
    Model("rpt_inventory_risk", MARTS, inventory.risk_report, ("stock_health",)),
)

ALL_MODELS = CORE_MODELS + EXTENDED_MODELS


def select_models(patterns: Iterable[str]) -> list[Model]:
    """Return the models matching any name or glob pattern, in dependency order.

    A leading ``+`` also selects all transitive upstream models, and a trailing ``+`` all downstream
    models. Raises ``ValueError`` if a pattern matches no model.
    """
    selected: set[str] = set()
    for pattern in patterns:
        matches = {
            model.name
            for model in ALL_MODELS
            if fnmatchcase(model.name, pattern.strip("+"))
        }
        if not matches:
            raise ValueError(f"no model matches {pattern!r}")
        selected |= _with_upstream(matches) if pattern.startswith("+") else matches
        selected |= _with_downstream(matches) if pattern.endswith("+") else matches
    return [model for model in ALL_MODELS if model.name in selected]


def _with_upstream(names: set[str]) -> set[str]:
    selected = set(names)
    for model in reversed(ALL_MODELS):
        if model.name in selected:
            selected.update(model.inputs)
    return selected


def _with_downstream(names: set[str]) -> set[str]:
    selected = set(names)
    for model in ALL_MODELS:
        if selected.intersection(model.inputs):
            selected.add(model.name)
    return selected
