"""The nightly pipeline: load, validate, rebuild, test, export and report."""

import logging
from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import union_by_name
from tillhouse.operators.quality import run_suite
from tillhouse.plans import exports, ingest, suites
from tillhouse.plans.warehouse import refresh, stored_tables
from tillhouse.session import summarize_error, create_report_df
from tillhouse.sources.areas import TableStore
from tillhouse.sources.dated_table import DatePartitionedTable
from tillhouse.sources.folder import ParquetStore

log = logging.getLogger(__name__)

REPORT_TABLE = "nightly_report"

_STAGE_REPORT_COLUMNS = (
    "subject string, quantity bigint, has_failures boolean, error string"
)


def run_nightly_pipeline(
    source: TableStore,
    raw: TableStore,
    warehouse: ParquetStore,
    export_folder: str,
    run_date: date,
    skip: Collection[str] = (),
    only: Collection[str] | None = None,
) -> DataFrame:
    """Run the five stages in order, each reading earlier stages' output, and return the stored report.

    The report has a ``quantity`` per stage and subject: a row count, or a failure count for tests. Its
    ``status`` is ``ok``, ``fail`` for failed data tests, or ``error`` for work that could not be completed.
    Failures and errors don't abort the run; later stages use the last complete copy of a table, if any.
    ``skip`` and ``only`` filter the source tables as in ``ingest.extract_load``.
    """
    spark = warehouse.spark
    read = stored_tables(raw, warehouse)
    stages = {
        "load": lambda: _row_counts(
            ingest.extract_load(source, raw, skip, only), "table_name"
        ),
        "source_tests": lambda: _test_totals(
            run_suite(spark, suites.SOURCE_SUITE, read)
        ),
        "models": lambda: _row_counts(refresh(raw, warehouse, run_date), "model_name"),
        "model_tests": lambda: _test_totals(run_suite(spark, suites.MODEL_SUITE, read)),
        "exports": lambda: _row_counts(
            exports.export_all(spark, read, export_folder, run_date), "deliverable"
        ),
    }
    report_df = union_by_name(
        *(_run_stage(spark, name, stage) for name, stage in stages.items())
    )
    report_table = DatePartitionedTable(warehouse, REPORT_TABLE, F.col("run_date"))
    report_table.replace_periods(
        report_df.withColumn("run_date", F.lit(run_date)), [run_date]
    )
    return report_table.read([run_date])


def _run_stage(
    spark: SparkSession, name: str, stage: Callable[[], DataFrame]
) -> DataFrame:
    """Run a stage and return its report rows, or a single error row if it raises (e.g. the source is down)."""
    log.info("starting %s", name)
    try:
        report_df = stage()
    except Exception as error:
        log.exception("could not run %s", name)
        report_df = create_report_df(
            spark, [("*", None, None, summarize_error(error))], _STAGE_REPORT_COLUMNS
        )
    status = (
        F.when(F.col("error").isNotNull(), "error")
        .when(F.col("has_failures"), "fail")
        .otherwise("ok")
    )
    return report_df.select(
        F.lit(name).alias("stage_name"),
        "subject",
        "quantity",
        status.alias("status"),
        "error",
    )


def _row_counts(report_df: DataFrame, subject_column: str) -> DataFrame:
    renamed_df = report_df.withColumnsRenamed(
        {subject_column: "subject", "row_count": "quantity"}
    )
    return renamed_df.withColumn("has_failures", F.lit(False))


def _test_totals(results_df: DataFrame) -> DataFrame:
    return results_df.groupBy(F.col("test_name").alias("subject")).agg(
        F.sum("failures").alias("quantity"),
        (F.sum("failures") > 0).alias("has_failures"),
        F.min("error").alias("error"),
    )
