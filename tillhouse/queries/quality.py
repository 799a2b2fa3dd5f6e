"""Data quality checks on the raw tables, their failing rows and values, and reconciliation queries."""

from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import quality, reconciliation, union_by_name, staging
from tillhouse.plans import suites
from tillhouse.plans.quarantine import validate_sales
from tillhouse.queries import RUN_DATE
from tillhouse.queries.sales import (
    FCT_SALES_SQL,
    PAYMENT_CONTEXT_SQL,
    SALES_LINE_ITEMS_SQL,
    fct_sales,
    sales_line_items,
)
from tillhouse.queries.staging import (
    STG_DOCUMENTS_SQL,
    STG_RECEIPT_LINES_SQL,
    stg_documents,
    stg_receipt_lines,
)
from tillhouse.sources.areas import TableReader
from tillhouse.sources.raw import REGISTER_TABLES, read_raw
from tillhouse.sources.scratch import materialize, create_scratch_store

_FAILURE_COUNT_TEMPLATES = {
    "not_null": "select count(*) from {table} where {column} is null",
    "unique": "select count({column}) from (select {column} from {table} group by all having count(*) > 1)",
    "accepted_values": "select count(distinct {column}) from {table} where {column} not in {accepted}",
    "relationships": (
        "select count({column}) from {table} child"
        " where not exists (from {parent_table} parent where parent.{parent_column} = child.{column})"
    ),
}


def suite_sql(checks: tuple[quality.Check, ...]) -> str:
    """Build the SQL for a check suite's report. The checked tables must be in scope by name."""
    counts_sql = " union all ".join(
        f"select '{check.table}' as table_name, '{check.column}' as column_name, '{check.name}' as test_name,"
        f" ({_FAILURE_COUNT_TEMPLATES[check.name].format(**vars(check))}) as failures"
        for check in checks
    )
    return f"select *, if(failures = 0, 'pass', 'fail') as status from ({counts_sql})"


SOURCE_QUALITY_SUITE_SQL = suite_sql(suites.SOURCE_SUITE)


def source_quality_suite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all checks declared on the raw tables and return their results."""
    return quality.run_suite(
        spark, suites.SOURCE_SUITE, _make_table_reader(spark, sf_dir)
    ).drop("error")


# Identifier column per table, used to locate failing rows for repair.
_ROW_ID_COLUMNS = {
    "pos_documents": "document_id",
    "pos_documentlines": "document_id",
    "pos_employeesattendance": "s__sequence",
}

DQ_NULL_ROWS_SQL = " union all ".join(
    f"select '{check.table}' as table_name, '{check.column}' as column_name,"
    f" {_ROW_ID_COLUMNS.get(check.table, 'null')}::bigint as row_ref from {check.table} where {check.column} is null"
    for check in suites.SOURCE_NOT_NULL
)


def dq_null_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one reference per raw row and failed not-null check; the failures command stores the full rows."""

    def get_failing_row_refs(check: quality.NotNull) -> DataFrame:
        row_id = (
            F.col(_ROW_ID_COLUMNS[check.table])
            if check.table in _ROW_ID_COLUMNS
            else F.lit(None)
        )
        failing_rows = check.failing_rows(_make_table_reader(spark, sf_dir))
        return failing_rows.select(
            *check.labels(), row_id.cast("bigint").alias("row_ref")
        )

    return union_by_name(*map(get_failing_row_refs, suites.SOURCE_NOT_NULL))


_UNIQUE_CHECKS = (*suites.SOURCE_KEYS, *suites.MONITORED_KEYS)

DQ_DUPLICATE_KEYS_SQL = f"with fct_sales as ({FCT_SALES_SQL}) " + " union all ".join(
    f"select '{check.table}' as table_name, '{check.column}' as column_name, {check.column}::text as key_value,"
    f" count(*) as occurrences from {check.table} group by all having count({check.column}) > 1"
    for check in _UNIQUE_CHECKS
)


def dq_duplicate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return duplicate key values, which cause join fan-out or key collisions."""
    read = _make_table_reader(spark, sf_dir)
    sales_keys = materialize(read("fct_sales").select("sales_key"), "sales-keys")
    duplicates = quality.failing_values(
        _UNIQUE_CHECKS,
        lambda name: sales_keys if name == "fct_sales" else read(name),
        "string",
    )
    return duplicates.withColumnsRenamed(
        {"value": "key_value", "row_count": "occurrences"}
    )


DQ_ORPHAN_KEYS_SQL = " union all ".join(
    f"select '{check.table}' as table_name, '{check.column}' as column_name, child.{check.column} as key_value,"
    f" count(*) as row_count from {check.table} child"
    f" anti join {check.parent_table} parent on parent.{check.parent_column} = child.{check.column}"
    f" where child.{check.column} is not null group by all"
    for check in suites.SOURCE_RELATIONSHIPS
)


def dq_orphan_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return foreign keys with no matching receipt or item."""
    orphans = quality.failing_values(
        suites.SOURCE_RELATIONSHIPS, _make_table_reader(spark, sf_dir), "bigint"
    )
    return orphans.withColumnRenamed("value", "key_value")


_ACCEPTED_VALUES_CHECKS = (*suites.MONITORED_CODES, *suites.MODEL_FLAGS)

DQ_UNACCEPTED_VALUES_SQL = (
    f"with stg_receipt_lines as ({STG_RECEIPT_LINES_SQL}), sales_line_items as ({SALES_LINE_ITEMS_SQL}) "
) + " union all ".join(
    f"select '{check.table}' as table_name, '{check.column}' as column_name, {check.column} as bad_value,"
    f" count(*) as row_count from {check.table} where {check.column} not in {check.accepted} group by all"
    for check in _ACCEPTED_VALUES_CHECKS
)


def dq_unaccepted_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return codes and flags that fail their accepted-values checks."""
    invalid_values = quality.failing_values(
        _ACCEPTED_VALUES_CHECKS, _make_table_reader(spark, sf_dir), "int"
    )
    return invalid_values.withColumnRenamed("value", "bad_value")


RECEIPT_RECONCILIATION_SQL = """
with ids as (
    select document_id as id from pos_documents
    union select document_id from pos_documentlines
    union select receipt_id from pos_receiptlines
),
facts as (
    select id as document_id,
           (select round(generaltotalincludevat, 2)::decimal(18,2) from pos_documents where document_id = id)
               as header_total,
           (select count(*) from pos_documentlines where document_id = id) as line_count,
           (select coalesce(sum(totalperline_incvat), 0) from pos_documentlines where document_id = id) as line_total,
           (select count(*) from pos_receiptlines where receipt_id = id and accountnumber_moreinfo is distinct from '2')
               as valid_payments
    from ids
    where id is not null
)
select *, case when document_id not in (select document_id from pos_documents) then 'no_header'
               when line_count = 0 then 'no_lines' when valid_payments = 0 then 'no_payment'
               when header_total is null then 'no_total' when abs(header_total - line_total) > 0.01 then 'mismatch'
               else 'ok' end as status
from facts
"""


def receipt_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each receipt's header, lines and payments to explain revenue missing from the sales tables."""
    raw_lines = read_raw(spark, sf_dir, "pos_documentlines")
    return reconciliation.receipts(
        stg_documents(spark, sf_dir), raw_lines, stg_receipt_lines(spark, sf_dir)
    )


SALES_VALIDATION_QUARANTINE_SQL = f"""
select line.*,
       case when line.document_id is null or item_id is null then 'missing_key'
            when header.document_id is null then 'no_header'
            when line.document_id not in (select document_id from ({PAYMENT_CONTEXT_SQL})) then 'unpaid'
            when (recordingdate::date <= date '{RUN_DATE}') is not true then 'invalid_date'
            when totalperline_incvat is null then 'invalid_amount'
            when totalperline_incvat > 0 or round(generaltotalincludevat, 2) < 0 then 'accepted'
            else 'invalid_amount' end as verdict
from pos_documentlines line left join pos_documents header on header.document_id = line.document_id
"""


def sales_validation_quarantine(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return every raw line with its validation result, as stored in the accepted and quarantine tables."""
    raw_dfs = (
        read_raw(spark, sf_dir, name)
        for name in ("pos_documents", "pos_documentlines", "pos_receiptlines")
    )
    return union_by_name(
        *validate_sales(create_scratch_store(spark, "validation"), *raw_dfs, run_date)
    )


PUNCH_SOURCE_RECONCILIATION_SQL = """
with clock as (
    select emplyee_id as employee_id, date_trunc('second', datesetting + to_seconds(hourtime)) as punch_time,
           movementtype as movement_type, count(*) as n
    from pos_employeesattendance
    group by all
),
fact as (
    select employee_id, date_trunc('second', attendancedatetime) as punch_time, movementtype as movement_type,
           count(*) as n
    from pos_fact_attendance_event
    group by all
)
select employee_id, punch_time, movement_type, coalesce(clock.n, 0) as clock_rows, coalesce(fact.n, 0) as fact_rows,
       case when fact.n is null then 'clock_only' when clock.n is null then 'fact_only' else 'count_differs' end
           as finding
from clock full join fact using (employee_id, punch_time, movement_type)
where employee_id is not null and punch_time is not null and movement_type is not null and clock_rows <> fact_rows
"""


def punch_source_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return mismatches between the two time-clock punch tables; one feeds staging and the other feeds shifts."""
    clock_punches = staging.clock_punches(
        read_raw(spark, sf_dir, "pos_employeesattendance")
    )
    return reconciliation.reconcile_punch_sources(
        clock_punches, read_raw(spark, sf_dir, "pos_fact_attendance_event")
    )


CASH_RECONCILIATION_SQL = f"""
with tenders as (
    select receipt_id as document_id, count(*) as payments, count(*) filter (paymenttype = 1) as in_cash
    from pos_receiptlines
    where accountnumber_moreinfo is distinct from '2'
    group by all
    having in_cash > 0
),
shares as (
    select receipt_id as document_id, count(amount) as n, sum(amount) as share
    from pos_split_payments
    where paymenttype = 1
    group by all
),
receipts as (
    select *, coalesce(total_amount_inc_vat, 0) as total,
           case when in_cash = payments then total when n = in_cash then share end as known
    from ({STG_DOCUMENTS_SQL}) join tenders using (document_id) left join shares using (document_id)
),
books as (
    select receipt_date as d, count(*) filter (in_cash = payments) as whole,
           count(*) filter (in_cash < payments) as split,
           count(*) - count(known) as uncertain, sum(coalesce(known, least(total, 0))) as low,
           sum(coalesce(known, greatest(total, 0))) as high
    from receipts
    group by all
),
closings as (select distinct on (register_id, business_date) * from pos_dailypossum order by closing_no desc),
slips as (
    select register_id, business_date, count(*) as n, sum(cash_amount) as rung from pos_cash_receipts group by all
),
tills as (
    select coalesce(c.business_date, s.business_date) as d, sum(cash_amount) as closed, sum(n) as slip_count,
           sum(rung) as slip_amount, count(n) filter (cash_amount is null) as unclosed,
           count(*) filter (abs(cash_amount - coalesce(rung, 0)) > 0.01) as differing
    from closings c
    full join slips s
        on c.register_id is not distinct from s.register_id and c.business_date is not distinct from s.business_date
    group by all
)
select coalesce(books.d, tills.d) as business_date, coalesce(whole, 0) as cash_receipts,
       coalesce(split, 0) as split_receipts, coalesce(uncertain, 0) as uncertain_receipts,
       coalesce(low, 0) as expected_min, coalesce(high, 0) as expected_max, closed as summary_amount,
       coalesce(slip_count, 0)::bigint as register_receipts, coalesce(slip_amount, 0) as register_receipts_amount,
       coalesce(unclosed, 0) as registers_unclosed, coalesce(differing, 0) as registers_differing,
       case when closed < expected_min then closed - expected_min when closed > expected_max then closed - expected_max
            when closed is not null then 0 end as variance,
       case when closed is null then 'no_summary' when unclosed > 0 then 'unclosed_register'
            when variance < -0.01 then 'short' when variance > 0.01 then 'over'
            when differing > 0 then 'receipts_differ' else 'ok' end as status
from books full join tills on books.d is not distinct from tills.d
"""


def cash_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile daily cash sales against the registers' closing totals and cash receipts."""
    cash_receipts, closings, split_payments = (
        read_raw(spark, sf_dir, name) for name in REGISTER_TABLES
    )
    cash_sales = reconciliation.cash_takings(
        stg_documents(spark, sf_dir), stg_receipt_lines(spark, sf_dir), split_payments
    )
    return reconciliation.cash(cash_sales, closings, cash_receipts)


def _make_table_reader(spark: SparkSession, sf_dir: str) -> TableReader:
    """Return a memoized reader that loads raw tables and computes the checked models on demand."""
    models = {
        "stg_receipt_lines": stg_receipt_lines,
        "sales_line_items": sales_line_items,
        "fct_sales": fct_sales,
    }
    return cache(
        lambda name: (
            models[name](spark, sf_dir)
            if name in models
            else read_raw(spark, sf_dir, name)
        )
    )
