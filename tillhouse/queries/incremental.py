"""Queries that run each incremental job in a scratch warehouse, starting from its initial load."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import header_feed, inventory, union_by_name
from tillhouse.plans import corrections, stock
from tillhouse.plans.quarantine import ingest_feed
from tillhouse.queries import RUN_DATE
from tillhouse.queries.inventory import NIGHTLY_STOCK_CTES, STOCK_STATUS_CASE
from tillhouse.queries.sales import (
    FCT_SALES_SQL,
    RPT_DAILY_SALES_SQL,
    SALES_LINE_ITEMS_SQL,
    daily_sales_between,
)
from tillhouse.sources.dated_table import collect_partition_values
from tillhouse.sources.raw import read_raw
from tillhouse.sources.scratch import create_scratch_store

DOCUMENT_FEED_INGEST_SQL = r"""
with judged as (
    select record_no, document_id, string_split(payload, ',') as f,
           case when document_id is null then 'missing_key'
                when len(f) is distinct from 5 then 'bad_shape'
                when f[1] < '1900' or length(f[1]) <> 19
                    or strftime(try_cast(f[1] as timestamp), '%Y-%m-%d %H:%M:%S') is distinct from f[1] then 'bad_date'
                when regexp_full_match(f[2], '|-?[0-9]{1,9}') and regexp_full_match(f[3], '|-?[0-9]{1,9}')
                    and regexp_full_match(f[4], '|-?[0-9]{1,14}(\.[0-9]{1,4})?')
                    and regexp_full_match(f[5], '|-?[0-9]{1,18}') then 'ok'
                else 'bad_number' end as status,
           if(status = 'ok', f, null) as valid
    from pos_document_feed
)
select record_no, document_id, try_cast(valid[1] as timestamp) as recordingdate, try_cast(valid[2] as int) as printtime,
       try_cast(valid[3] as int) as documenttype, try_cast(valid[4] as decimal(18,4)) as generaltotalincludevat,
       try_cast(valid[5] as bigint) as s__sequence, status
from judged
"""


def document_feed_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the header feed and return all accepted and quarantined records with their status."""
    validation_tables = ingest_feed(
        create_scratch_store(spark, "feed"),
        read_raw(spark, sf_dir, "pos_document_feed"),
    )
    return union_by_name(*validation_tables).drop("extract_date", "payload")


DOCUMENTS_UPSERT_SQL = f"""
select distinct on (document_id) *
from (
    select *, null::bigint as last_record_no from main.pos_documents
    union all
    select * exclude (record_no, status), record_no from ({DOCUMENT_FEED_INGEST_SQL}) where status = 'ok'
)
order by document_id, s__sequence desc nulls last, last_record_no desc nulls last
"""


def documents_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the header table after upserting the feed one extract date at a time and replaying the latest."""
    warehouse = create_scratch_store(spark, "headers")
    feed_df = read_raw(spark, sf_dir, "pos_document_feed")
    corrections.seed_headers(warehouse, read_raw(spark, sf_dir, "pos_documents"))
    extract_dates = _extract_dates(feed_df)
    for extract_date in extract_dates + extract_dates[-1:]:
        corrections.merge_feed(
            warehouse, feed_df.filter(F.col("extract_date") == extract_date)
        )
    return corrections.header_table(warehouse).read()


FCT_SALES_INCREMENTAL_SQL = (
    f"with pos_documents as ({DOCUMENTS_UPSERT_SQL}) {FCT_SALES_SQL}"
)


def fct_sales_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sales fact table after refreshing it with the feed's late-arriving and corrected headers."""
    warehouse = create_scratch_store(spark, "sales-fact")
    documents_df, lines_df, payments_df, feed_df = _read_receipts_and_feed(
        spark, sf_dir
    )
    corrections.store_sales_fact(warehouse, documents_df, lines_df, payments_df)
    corrections.refresh_sales_fact(
        warehouse,
        feed_df,
        header_feed.extract_versions(documents_df),
        lines_df,
        payments_df,
    )
    return corrections.sales_fact_table(warehouse).read()


CORRECTED_DAILY_SALES_SQL = (
    f"with pos_documents as ({DOCUMENTS_UPSERT_SQL}) {RPT_DAILY_SALES_SQL}"
)


def corrected_daily_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the daily sales report after propagating the feed's late-arriving and corrected headers to it."""
    warehouse = create_scratch_store(spark, "daily-sales")
    documents_df, lines_df, payments_df, feed_df = _read_receipts_and_feed(
        spark, sf_dir
    )
    corrections.store_sales_fact(warehouse, documents_df, lines_df, payments_df)
    corrections.refresh_daily_sales(warehouse)
    corrections.refresh_sales_fact(
        warehouse,
        feed_df,
        header_feed.extract_versions(documents_df),
        lines_df,
        payments_df,
    )
    corrections.refresh_daily_sales(warehouse)
    return warehouse.read("rpt_daily_sales")


FCT_INVENTORY_SNAPSHOT_SQL = f"""
with {NIGHTLY_STOCK_CTES},
judged as (
    select night, stock.item_id, stock_qty as current_inventory_qty, coalesce(sum(quantity), 0) as sold_qty_30d
    from nightly_stock stock
    left join ({SALES_LINE_ITEMS_SQL}) sold
        on sold.item_id = stock.item_id and receipt_date between night - 29 and night
    group by all
)
select night as snapshot_date, item_id, current_inventory_qty, {STOCK_STATUS_CASE} as stock_status from judged
"""


def fct_inventory_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return stock level and health snapshots after backfilling all extract dates and rerunning the latest."""
    warehouse = create_scratch_store(spark, "snapshots")
    extracts_df = read_raw(spark, sf_dir, "pos_inventory_nightly")
    extract_dates = _extract_dates(extracts_df) or [RUN_DATE]
    sales_df = daily_sales_between(
        spark, sf_dir, inventory.window_start(extract_dates[0]), extract_dates[-1]
    )
    daily_product_df = warehouse.replace(
        "daily_product_sales", sales_df.select("sale_date", "item_id", "sold_qty")
    )
    stock.store_snapshots(warehouse, extracts_df, daily_product_df)
    return stock.store_snapshots(
        warehouse, extracts_df, daily_product_df, extract_dates[-1]
    )


STOCK_HISTORY_MERGE_SQL = f"""
with {NIGHTLY_STOCK_CTES},
numbered as (
    select *, night_no - row_number() over (partition by item_id, stock_qty order by night) as run from nightly_stock
),
versions as (
    select item_id, stock_qty, run, min(night) as valid_from, max(night_no) + 1 as night_no from numbered group by all
)
select item_id, valid_from, night as valid_to, stock_qty, night is null as is_current
from versions left join nights using (night_no)
"""


def stock_history_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the SCD Type 2 stock history after loading the earlier extracts and merging in the latest."""
    warehouse = create_scratch_store(spark, "stock-history")
    extracts_df = read_raw(spark, sf_dir, "pos_inventory_nightly")
    is_latest = F.col("extract_date").isin(_extract_dates(extracts_df)[-1:])
    stock.merge_history(warehouse, extracts_df.filter(~is_latest))
    return stock.merge_history(warehouse, extracts_df.filter(is_latest))


def _read_receipts_and_feed(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    table_names = (
        "pos_documents",
        "pos_documentlines",
        "pos_receiptlines",
        "pos_document_feed",
    )
    return [read_raw(spark, sf_dir, name) for name in table_names]


def _extract_dates(df: DataFrame) -> list[date]:
    return sorted(collect_partition_values(df, F.col("extract_date")))
