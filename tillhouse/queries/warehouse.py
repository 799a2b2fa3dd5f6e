"""Warehouse jobs that run in scratch storage and return a report."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import union_by_name
from tillhouse.operators.quality import run_suite
from tillhouse.plans import ingest, suites
from tillhouse.plans.comparison import compare_warehouses
from tillhouse.plans.corrections import CorrectedRaw
from tillhouse.plans.models import CORE_MODELS, EXTENDED_MODELS
from tillhouse.plans.nightly import run_nightly_pipeline
from tillhouse.plans.warehouse import refresh
from tillhouse.queries import (
    RUN_DATE,
    dimensions,
    incremental,
    inventory,
    sales,
    staging,
    workforce,
)
from tillhouse.queries.quality import SOURCE_QUALITY_SUITE_SQL, suite_sql
from tillhouse.session import run_actions_concurrently
from tillhouse.sources.areas import TableStore
from tillhouse.sources.folder import ParquetStore
from tillhouse.sources.raw import EXTRACT_TABLES
from tillhouse.sources.scratch import create_scratch_store, create_scratch_dir

_CORE_MODEL_CTES = f"""
with stg_documents as ({staging.STG_DOCUMENTS_SQL}),
stg_document_lines as ({staging.STG_DOCUMENT_LINES_SQL}),
stg_receipt_lines as ({staging.STG_RECEIPT_LINES_SQL}),
stg_items as ({staging.STG_ITEMS_SQL}),
stg_item_types as ({staging.STG_ITEM_TYPES_SQL}),
stg_employees as ({staging.STG_EMPLOYEES_SQL}),
stg_inventory as ({staging.STG_INVENTORY_SQL}),
stg_attendance_events as ({staging.STG_ATTENDANCE_EVENTS_SQL}),
sales_line_items as ({sales.SALES_LINE_ITEMS_SQL}),
daily_product_sales as ({sales.DAILY_PRODUCT_SALES_SQL}),
daily_store_sales as ({sales.DAILY_STORE_SALES_SQL}),
workforce_shifts as ({workforce.WORKFORCE_SHIFTS_SQL}),
dim_date as ({dimensions.DIM_DATE_SQL}),
fct_sales as ({sales.FCT_SALES_SQL}),
rpt_daily_sales as ({sales.RPT_DAILY_SALES_SQL})
"""

_EXTENDED_MODEL_CTES = f"""
with current_stock as ({inventory.CURRENT_STOCK_SQL}),
product_velocity as ({inventory.PRODUCT_VELOCITY_SQL}),
stock_health as ({inventory.STOCK_HEALTH_SQL}),
sales_returns as ({sales.SALES_RETURNS_SQL}),
attendance_events_clean as ({workforce.ATTENDANCE_EVENTS_CLEAN_SQL}),
daily_employee_hours as ({workforce.DAILY_EMPLOYEE_HOURS_SQL}),
dim_product as ({dimensions.DIM_PRODUCT_SQL}),
dim_employee as ({dimensions.DIM_EMPLOYEE_SQL}),
fct_inventory_snapshot as ({incremental.FCT_INVENTORY_SNAPSHOT_SQL}),
fct_employee_shift as ({workforce.FCT_EMPLOYEE_SHIFT_SQL}),
rpt_product_velocity as ({inventory.RPT_PRODUCT_VELOCITY_SQL}),
rpt_inventory_risk as ({inventory.RPT_INVENTORY_RISK_SQL}),
rpt_employee_productivity as ({workforce.RPT_EMPLOYEE_PRODUCTIVITY_SQL})
"""

_MODEL_ROW_COUNT_SQL = "select '{0.name}' as model_name, '{0.layer}' as layer, count(*) as row_count from {0.name}"

RAW_PUBLISH_COPY_SQL = " union all ".join(
    f"select '{name}' as table_name, 'loaded' as status, true as replaced, count(*) as row_count from {name}"
    for name in EXTRACT_TABLES
)


def raw_publish_copy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the extracted tables to a new hosted store, republish over them, and return the second report."""
    raw_store = ParquetStore(spark, sf_dir)
    hosted_store = ParquetStore(spark, f"{create_scratch_dir(spark, 'publish')}/hosted")
    ingest.publish(raw_store, hosted_store, EXTRACT_TABLES)
    return ingest.publish(raw_store, hosted_store, EXTRACT_TABLES).select(
        "table_name", "status", "replaced", "row_count"
    )


WAREHOUSE_FULL_REFRESH_SQL = _CORE_MODEL_CTES + " union all ".join(
    map(_MODEL_ROW_COUNT_SQL.format, CORE_MODELS)
)


def warehouse_full_refresh(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run a full refresh of the 15 core models and return their row counts."""
    report_df = _refresh_or_raise(
        ParquetStore(spark, sf_dir), create_scratch_store(spark, "warehouse"), run_date
    )
    return report_df.select("model_name", "layer", "row_count")


WAREHOUSE_SELECTED_REFRESH_SQL = f"""
select case when layer = 'staging' then 1 when model_name in ('fct_sales', 'sales_line_items') then 2
            when model_name in ('rpt_daily_sales', 'daily_product_sales') then 3 end as run_no,
       model_name, if(model_name = 'rpt_daily_sales', 'missing_input', 'built') as status,
       if(status = 'built', row_count, null) as row_count
from ({WAREHOUSE_FULL_REFRESH_SQL})
where run_no is not null
"""

_SELECTIONS = (
    ["stg_*"],
    ["fct_sales", "sales_line_items"],
    ["rpt_daily_sales", "daily_product_sales"],
)


def warehouse_selected_refresh(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run three selective refreshes on an empty warehouse; the last selects a model with a missing dependency."""
    raw_store = ParquetStore(spark, sf_dir)
    warehouse = create_scratch_store(spark, "warehouse")
    report_dfs = [
        refresh(raw_store, warehouse, run_date, selection).withColumn(
            "run_no", F.lit(run_no)
        )
        for run_no, selection in enumerate(_SELECTIONS, start=1)
    ]
    return union_by_name(*report_dfs).select(
        "run_no", "model_name", "status", "row_count"
    )


MODEL_QUALITY_SUITE_SQL = _CORE_MODEL_CTES + suite_sql(suites.MODEL_SUITE)


def model_quality_suite(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the core models and return the results of their data quality tests."""
    warehouse = create_scratch_store(spark, "warehouse")
    _refresh_or_raise(ParquetStore(spark, sf_dir), warehouse, run_date)
    return run_suite(spark, suites.MODEL_SUITE, warehouse.read).drop("error")


EXTENDED_MODELS_REFRESH_SQL = f"""
{_EXTENDED_MODEL_CTES}
select model_name, layer, row_count, sum(failures)::bigint as null_failures
from ({" union all ".join(map(_MODEL_ROW_COUNT_SQL.format, EXTENDED_MODELS))})
join ({suite_sql(suites.EXTENDED_SUITE)}) on table_name = model_name
group by all
"""


def extended_models_refresh(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the 13 extended models from their upstream core models, and return row counts and null check failures."""
    warehouse = create_scratch_store(spark, "warehouse")
    report_df = _refresh_or_raise(
        ParquetStore(spark, sf_dir),
        warehouse,
        run_date,
        [f"+{model.name}" for model in EXTENDED_MODELS],
    )
    failures_df = (
        run_suite(spark, suites.EXTENDED_SUITE, warehouse.read)
        .groupBy(F.col("table_name").alias("model_name"))
        .agg(F.sum("failures").alias("null_failures"))
    )
    return report_df.select("model_name", "layer", "row_count").join(
        failures_df, "model_name"
    )


_TEST_TOTALS_SQL = """
select '{}', test_name, sum(failures)::bigint, if(sum(failures) > 0, 'fail', 'ok') from ({}) group by all
"""

NIGHTLY_RUN_SQL = f"""
select 'load' as stage_name, table_name as subject, row_count as quantity, 'ok' as status from ({RAW_PUBLISH_COPY_SQL})
union all {_TEST_TOTALS_SQL.format("source_tests", SOURCE_QUALITY_SUITE_SQL)}
union all select 'models', model_name, row_count, 'ok' from ({WAREHOUSE_FULL_REFRESH_SQL})
union all {_TEST_TOTALS_SQL.format("model_tests", MODEL_QUALITY_SUITE_SQL)}
union all select 'exports', 'daily_sales_summary', count(*), 'ok' from ({sales.RPT_DAILY_SALES_SQL})
union all select 'exports', 'employee_shift_hours', count(*), 'ok' from ({workforce.WORKFORCE_SHIFTS_SQL})
union all select 'exports', 'product_performance', count(*), 'ok' from pos_items
union all select 'exports', 'calendar_business_insights', count(*), 'ok' from ({dimensions.DIM_DATE_SQL})
"""


def nightly_run(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the nightly pipeline with ``sf_dir`` as its source and return the stored report."""
    raw_store = create_scratch_store(spark, "raw")
    warehouse = create_scratch_store(spark, "warehouse")
    report_df = run_nightly_pipeline(
        ParquetStore(spark, sf_dir),
        raw_store,
        warehouse,
        create_scratch_dir(spark, "exports"),
        run_date,
        only=EXTRACT_TABLES,
    )
    return report_df.select("stage_name", "subject", "quantity", "status")


_CORRECTED_RUN_DATE = RUN_DATE + timedelta(days=5)

_MODEL_DIFF_SQL = """(
with earlier as materialized ({before}), later as materialized ({after})
select '{name}' as model_name, *, rows_before - rows_kept as rows_removed, rows_after - rows_kept as rows_added,
       if(rows_removed + rows_added = 0, 'same', 'changed') as status
from (select (select count(*) from earlier) as rows_before, (select count(*) from later) as rows_after,
             (select count(*) from (from earlier intersect all from later)) as rows_kept)
)"""

WAREHOUSE_DIFF_SQL = " union all ".join(
    _MODEL_DIFF_SQL.format(
        name=model.name,
        before=f"{_CORE_MODEL_CTES} from {model.name}",
        after=f"with pos_documents as ({incremental.DOCUMENTS_UPSERT_SQL})"
        f" from ({_CORE_MODEL_CTES.replace(str(RUN_DATE), str(_CORRECTED_RUN_DATE))} from {model.name})",
    )
    for model in CORE_MODELS
)


def warehouse_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the changed rows in each core model after a rebuild five days later with corrected document headers."""
    raw_store = ParquetStore(spark, sf_dir)
    before_store = create_scratch_store(spark, "before")
    after_store = create_scratch_store(spark, "after")
    run_actions_concurrently(
        spark,
        lambda: _refresh_or_raise(raw_store, before_store, RUN_DATE),
        lambda: _refresh_or_raise(
            CorrectedRaw(raw_store), after_store, _CORRECTED_RUN_DATE
        ),
    )
    return compare_warehouses(before_store, after_store).drop("error")


def _refresh_or_raise(
    raw_store: TableStore,
    warehouse: ParquetStore,
    run_date: date,
    selection: list[str] | None = None,
) -> DataFrame:
    """Refresh the warehouse and raise on a build error, for queries whose output has no error column."""
    report_df = refresh(raw_store, warehouse, run_date, selection)
    if failure := report_df.filter("error is not null").first():
        raise RuntimeError(f"could not build {failure.model_name}: {failure.error}")
    return report_df
