"""Run the library's jobs from a shell or a scheduler.

An AREA is a table store: a folder of Parquet tables, "catalog:<schema>", or "<JDBC URL>#<schema>". The exit
status is 1 if any task fails to run. Data tests that only report failing rows leave it at 0.
"""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import union_by_name
from tillhouse.operators.quality import run_suite
from tillhouse.plans import (
    corrections,
    exports,
    ingest,
    nightly,
    quarantine,
    stock,
    suites,
    warehouse,
)
from tillhouse.plans.comparison import changed_rows, compare_warehouses
from tillhouse.plans.discovery import discover
from tillhouse.plans.models import RUN_COLUMNS, select_models
from tillhouse.queries import find_queries
from tillhouse.session import get_session, create_report_df
from tillhouse.sources.areas import TableStore, list_relations
from tillhouse.sources.catalog import CatalogSchema
from tillhouse.sources.folder import ParquetStore
from tillhouse.sources.jdbc import JdbcSchema
from tillhouse.sources.raw import RAW_SCHEMAS, filter_by_delivery_date, read_conformed
from tillhouse.streaming import (
    daily_sales,
    headers,
    line_items,
    shifts,
    stock_alerts,
    traffic,
)
from tillhouse.streaming.batches import TriggerConfig

_MAX_DISPLAY_ROWS = 200

_SUITES = {
    "source": suites.SOURCE_SUITE,
    "models": suites.MODEL_SUITE,
    "extended": suites.EXTENDED_SUITE,
}

_STREAMS = {
    "line-items": line_items.start,
    "traffic": traffic.start,
    "shifts": shifts.start,
    "headers": headers.start,
    "stock-alerts": stock_alerts.start,
}


def _nightly(args: Namespace) -> DataFrame:
    """Run the nightly pipeline: load, validate, rebuild, test and export."""
    return nightly.run_nightly_pipeline(
        args.source, args.raw, args.warehouse, args.exports, args.run_date, args.skip
    )


def _list(args: Namespace) -> DataFrame:
    """List the tables and views in a table store."""
    return list_relations(args.source)


def _profile(args: Namespace) -> DataFrame:
    """Profile every table and column in a table store and report schema drift."""
    declared_schemas = (
        json.loads(args.declared.read_text()) if args.declared else RAW_SCHEMAS
    )
    report = discover(args.source, declared_schemas).orderBy(
        F.asc_nulls_last("size_rank"), "table_name", "column_name"
    )
    if args.store_in:
        ParquetStore(args.spark, args.store_in).replace("source_profile", report)
    return report


def _load(args: Namespace) -> DataFrame:
    """Overwrite the raw copy of every source table."""
    return ingest.extract_load(args.source, args.raw, args.skip)


def _publish(args: Namespace) -> DataFrame:
    """Copy every raw table to the target store."""
    return ingest.publish(args.raw, args.target)


def _verify(args: Namespace) -> DataFrame:
    """Verify that the target store contains exactly the same rows as the raw tables."""
    return ingest.verify_copy(args.raw, args.target)


def _models(args: Namespace) -> DataFrame:
    """List all warehouse models, or the selected ones, in build order."""
    rows = [
        (m.name, m.layer, m.description, ", ".join(m.inputs))
        for m in select_models(args.select or ["*"])
    ]
    return create_report_df(
        args.spark,
        rows,
        "model_name string, layer string, description string, reads string",
    )


def _build(args: Namespace) -> DataFrame:
    """Rebuild the core models, or the selected ones."""
    return warehouse.refresh(args.raw, args.warehouse, args.run_date, args.select)


def _resume(args: Namespace) -> DataFrame:
    """Resume an interrupted build."""
    return warehouse.resume(args.raw, args.warehouse)


def _diff(args: Namespace) -> DataFrame:
    """Compare two warehouses row by row; --store-in saves each changed model's removed and added rows."""
    report = compare_warehouses(args.before, args.after, args.ignore, args.select)
    if args.store_in:
        for (name,) in (
            report.filter("status = 'changed'").select("model_name").collect()
        ):
            changes_df = changed_rows(args.before, args.after, name, args.ignore)
            ParquetStore(args.spark, args.store_in).replace(
                f"{name}_changes", changes_df
            )
    return report


def _test(args: Namespace) -> DataFrame:
    """Run a suite of data tests."""
    return run_suite(
        args.spark,
        _SUITES[args.suite],
        warehouse.stored_tables(args.raw, args.warehouse),
    )


def _failures(args: Namespace) -> DataFrame:
    """Store the rows that fail each test of a suite, for repair."""
    read_table = warehouse.stored_tables(args.raw, args.warehouse)
    return quarantine.store_failing_rows(_SUITES[args.suite], read_table, args.target)


def _export(args: Namespace) -> DataFrame:
    """Write the CSV exports from the warehouse."""
    read_table = warehouse.stored_tables(args.raw, args.warehouse)
    return exports.export_all(args.spark, read_table, args.exports, args.run_date)


def _validate(args: Namespace) -> DataFrame:
    """Validate the raw receipt lines and split them into accepted and quarantined rows."""
    raw_dfs = (
        read_conformed(args.raw, name)
        for name in ("pos_documents", "pos_documentlines", "pos_receiptlines")
    )
    return (
        union_by_name(
            *quarantine.validate_sales(args.warehouse, *raw_dfs, args.run_date)
        )
        .groupBy("verdict")
        .count()
    )


def _correct(args: Namespace) -> DataFrame:
    """Apply the header change feed to the header table, the built sold lines and sales fact, and the daily tables."""
    months = corrections.apply_feed(args.raw, args.warehouse, args.night, args.through)
    return create_report_df(args.spark, zip(months), "changed_month date").orderBy(
        "changed_month"
    )


def _snapshot(args: Namespace) -> DataFrame:
    """Store or backfill the daily stock snapshots."""
    extracts = read_conformed(args.raw, "pos_inventory_nightly")
    sales = args.warehouse.read("daily_product_sales")
    history = stock.store_snapshots(
        args.warehouse, extracts, sales, args.night, args.through
    )
    return history.groupBy("snapshot_date").count().orderBy(F.desc("snapshot_date"))


def _stock_history(args: Namespace) -> DataFrame:
    """Merge nightly stock extracts into the compact history table."""
    extracts = filter_by_delivery_date(
        read_conformed(args.raw, "pos_inventory_nightly"), args.night, args.through
    )
    return stock.merge_history(args.warehouse, extracts).groupBy("is_current").count()


def _stream(args: Namespace) -> None:
    """Run a streaming job that updates a table as raw files arrive in the inbox."""
    _STREAMS[args.job](
        args.inbox, args.warehouse, TriggerConfig(args.every, args.max_files)
    ).awaitTermination()


def _stream_sales(args: Namespace) -> None:
    """Run a streaming job that updates the daily sales report as receipt lines arrive in the inbox."""
    documents = read_conformed(args.raw, "pos_documents")
    payments = read_conformed(args.raw, "pos_receiptlines")
    trigger = TriggerConfig(args.every, args.max_files)
    daily_sales.start(
        args.inbox, documents, payments, args.warehouse, trigger
    ).awaitTermination()


def _queries(args: Namespace) -> DataFrame:
    """List the built-in queries and their descriptions."""
    rows = [
        (name, inspect.getdoc(query)) for name, query in sorted(find_queries().items())
    ]
    return create_report_df(args.spark, rows, "query string, description string")


def _query(args: Namespace) -> DataFrame:
    """Run a built-in query on a folder of raw tables."""
    query = find_queries()[args.name]
    if args.as_of and "run_date" not in inspect.signature(query).parameters:
        raise SystemExit(f"{args.name} covers all dates and takes no --as-of")
    result = query(
        args.spark, args.folder, **({"run_date": args.as_of} if args.as_of else {})
    )
    return (
        ParquetStore(args.spark, args.store_in).replace(args.name, result)
        if args.store_in
        else result
    )


_COMMANDS = {
    "nightly": (_nightly, "--source --raw --warehouse --exports --run-date --skip"),
    "list": (_list, "--source"),
    "profile": (_profile, "--source --declared --store-in"),
    "load": (_load, "--source --raw --skip"),
    "publish": (_publish, "--raw --target"),
    "verify": (_verify, "--raw --target"),
    "models": (_models, "--select"),
    "build": (_build, "--raw --warehouse --run-date --select"),
    "resume": (_resume, "--raw --warehouse"),
    "diff": (_diff, "--before --after --ignore --select --store-in"),
    "test": (_test, "suite --raw --warehouse"),
    "failures": (_failures, "suite --raw --warehouse --target"),
    "export": (_export, "--raw --warehouse --exports --run-date"),
    "validate": (_validate, "--raw --warehouse --run-date"),
    "correct": (_correct, "--raw --warehouse --night --through"),
    "snapshot": (_snapshot, "--raw --warehouse --night --through"),
    "stock-history": (_stock_history, "--raw --warehouse --night --through"),
    "stream": (_stream, "job --inbox --warehouse --every --max-files"),
    "stream-sales": (_stream_sales, "--inbox --raw --warehouse --every --max-files"),
    "queries": (_queries, ""),
    "query": (_query, "name folder --as-of --store-in"),
}

_AREA = {"required": True, "metavar": "AREA"}
_FOLDER = {"required": True, "metavar": "FOLDER"}
_DATE = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

_ARGUMENTS = {
    "--source": {**_AREA, "help": "the source system's tables"},
    "--raw": {**_AREA, "help": "the raw tables"},
    "--target": {**_AREA, "help": "the area that receives the tables"},
    "--before": {**_AREA, "help": "the warehouse to compare with"},
    "--after": {**_AREA, "help": "the warehouse whose changes are wanted"},
    "--warehouse": {**_FOLDER, "help": "the stored models and histories"},
    "--exports": {**_FOLDER, "help": "where the CSV deliverables go"},
    "--inbox": {**_FOLDER, "help": "where raw files arrive, in a subfolder per table"},
    "--run-date": {**_DATE, "required": True, "help": "the business day to report on"},
    "--night": {**_DATE, "help": "the night to process (default: all)"},
    "--through": {**_DATE, "help": "the last night of a range"},
    "--as-of": {**_DATE, "help": "the run date, for queries that have one"},
    "--skip": {
        "nargs": "+",
        "default": (),
        "metavar": "TABLE",
        "help": "source tables to leave out",
    },
    "--select": {
        "nargs": "+",
        "metavar": "MODEL",
        "help": "names or * patterns; +x adds inputs, x+ dependants",
    },
    "--ignore": {
        "nargs": "*",
        "default": RUN_COLUMNS,
        "metavar": "COLUMN",
        "help": "default: the audit columns",
    },
    "--declared": {
        "type": Path,
        "metavar": "FILE",
        "help": "JSON of schemas by table (default: the raw tables')",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": 'keep running, e.g. "1 minute" (default: catch up and stop)',
    },
    "--max-files": {"type": int, "help": "the most files of a table in one batch"},
    "--store-in": {
        "metavar": "FOLDER",
        "help": "store the result as a table in this folder",
    },
    "suite": {"choices": _SUITES},
    "job": {"choices": _STREAMS},
    "name": {
        "choices": find_queries(),
        "metavar": "QUERY",
        "help": "a name that the queries command lists",
    },
    "folder": {"metavar": "FOLDER", "help": "the raw tables"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its report and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)

    args.spark = SparkSession.getActiveSession() or get_session()
    jdbc_options_by_area = (
        json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
    )
    for option in {"source", "raw", "target", "before", "after"}.intersection(
        vars(args)
    ):
        setattr(
            args,
            option,
            open_area(
                args.spark, getattr(args, option), jdbc_options_by_area.get(option)
            ),
        )
    if "warehouse" in args:
        args.warehouse = ParquetStore(args.spark, args.warehouse)

    report = args.run(args)
    if report is None:
        return 0
    report.show(_MAX_DISPLAY_ROWS, truncate=False)
    return int(
        "error" in report.columns and not report.filter("error is not null").isEmpty()
    )


def open_area(
    spark: SparkSession, location: str, jdbc_options: dict[str, str] | None = None
) -> TableStore:
    """Resolve a command-line location to a catalog, JDBC or Parquet table store."""
    if location.startswith("catalog:"):
        return CatalogSchema(spark, location.removeprefix("catalog:"))
    if location.startswith("jdbc:"):
        url, separator, schema = location.rpartition("#")
        if not separator:
            raise ValueError("a JDBC location must end in #<schema>")
        return JdbcSchema(spark, url, schema, jdbc_options)
    return ParquetStore(spark, location)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--jdbc-options",
        type=Path,
        metavar="FILE",
        help='JSON with the JDBC options, such as logins, under the name of an area, such as "source"',
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
