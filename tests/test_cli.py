"""Tests for the CLI, covering the full nightly run and its downstream jobs."""

import csv
import re
import shutil
from pathlib import Path

import pytest

from tests.helpers import assert_matches_sql, texts
from tillhouse.cli import main
from tillhouse.queries import find_queries, incremental
from tillhouse.queries.sales import RPT_DAILY_SALES_SQL, SALES_RETURNS_SQL
from tillhouse.sources.folder import ParquetStore


def night(source, base_dir, run_date="2025-06-30"):
    path_args = [
        "--source",
        source,
        "--raw",
        base_dir / "raw",
        "--warehouse",
        base_dir / "warehouse",
        "--exports",
        base_dir / "out",
    ]
    return main(["nightly", *map(str, path_args), "--run-date", run_date])


@pytest.fixture(scope="module")
def home(spark, dirty_folder, tmp_path_factory):
    path = tmp_path_factory.mktemp("shop")
    assert night(dirty_folder, path) == 0
    return path


def test_nightly_run_writes_report_and_valid_csv_exports(spark, home):
    report_df = ParquetStore(spark, str(home / "warehouse")).read("nightly_report")
    assert texts(report_df.select("status").distinct()) == [("fail",), ("ok",)]
    for name, row_count in texts(
        report_df.filter("stage_name = 'exports'"), "subject", "quantity"
    ):
        rows = []
        for part_path in (home / "out" / f"{name}.csv").glob("*.csv"):
            with part_path.open(encoding="utf-8", newline="") as csv_file:
                rows += csv.DictReader(csv_file, strict=True)
        assert len(rows) == row_count > 0


LATER_JOBS = {
    "correct": {
        "fct_sales": incremental.FCT_SALES_INCREMENTAL_SQL,
        "rpt_daily_sales": incremental.CORRECTED_DAILY_SALES_SQL,
    },
    "snapshot": {"fct_inventory_snapshot": incremental.FCT_INVENTORY_SNAPSHOT_SQL},
    "stock-history": {"stock_history": incremental.STOCK_HISTORY_MERGE_SQL},
    "stream-sales --inbox {raw}": {"live_daily_sales": RPT_DAILY_SALES_SQL},
}


@pytest.mark.parametrize("command", LATER_JOBS)
def test_downstream_jobs_run_on_nightly_output(
    spark, dirty_folder, home, folder, command
):
    shutil.copytree(home / "warehouse", folder.root)
    raw_dir = str(home / "raw")
    assert (
        main(
            [
                *command.format(raw=raw_dir).split(),
                "--raw",
                raw_dir,
                "--warehouse",
                folder.root,
            ]
        )
        == 0
    )
    for table, sql in LATER_JOBS[command].items():
        assert_matches_sql(folder.read(table), sql, dirty_folder)


def test_corrections_persist_after_rebuild_and_appear_in_diff(
    spark, dirty_folder, home, tmp_path
):
    corrected_store, diff_store = (
        ParquetStore(spark, str(tmp_path / name)) for name in ("corrected", "changes")
    )
    shutil.copytree(home / "warehouse", corrected_store.root)
    path_args = ["--raw", str(home / "raw"), "--warehouse", corrected_store.root]
    build_args = ["build", *path_args, "--run-date", "2025-06-30", "--select"]
    assert (
        main([*build_args, "sales_returns"])
        == main(["correct", *path_args])
        == main([*build_args, "fct_sales"])
        == 0
    )
    assert_matches_sql(
        corrected_store.read("fct_sales"),
        incremental.FCT_SALES_INCREMENTAL_SQL,
        dirty_folder,
    )
    corrected_returns_sql = f"with pos_documents as ({incremental.DOCUMENTS_UPSERT_SQL}) {SALES_RETURNS_SQL}"
    assert_matches_sql(
        corrected_store.read("sales_returns"), corrected_returns_sql, dirty_folder
    )

    diff_args = [
        "--before",
        str(home / "warehouse"),
        "--after",
        corrected_store.root,
        "--select",
        "fct_sales",
        "stg_items",
    ]
    assert main(["diff", *diff_args, "--store-in", diff_store.root]) == 0
    assert diff_store.table_names() == ["fct_sales_changes"]


def test_nightly_run_builds_models_from_last_good_copy_when_file_is_corrupt(
    spark, home, tmp_path
):
    shutil.copytree(home / "raw", tmp_path / "raw")
    corrupt_dir = shutil.copytree(
        home / "raw" / "pos_documents.parquet",
        tmp_path / "source" / "pos_documents.parquet",
    )
    # Deliberately corrupted for the test.
    Path(corrupt_dir, "part-z.parquet").write_text("not Parquet")
    assert night(tmp_path / "source", tmp_path) == 1
    baseline_df, failed_df = (
        ParquetStore(spark, str(base_dir / "warehouse")).read("nightly_report")
        for base_dir in (home, tmp_path)
    )
    assert texts(failed_df.filter("status = 'error'"), "stage_name", "subject") == [
        ("load", "pos_documents")
    ]
    assert texts(failed_df.filter("stage_name = 'models'")) == texts(
        baseline_df.filter("stage_name = 'models'")
    )


def test_profile_reports_undeclared_table(spark, folder, capsys):
    folder.replace("loyalty_cards", spark.range(3))
    assert main(["profile", "--source", folder.root]) == 0
    assert re.search("loyalty_cards.*new_table", capsys.readouterr().out)


def test_failed_nightly_run_writes_errors_once_per_run_date(spark, tmp_path):
    (tmp_path / "source").mkdir()
    # Deliberately corrupted for the test.
    Path(tmp_path / "source" / "pos_documents.parquet").write_text("not Parquet")
    for run_date in ("2025-06-29", "2025-06-30", "2025-06-30"):
        assert night(tmp_path / "source", tmp_path, run_date) == 1
    report_df = (
        ParquetStore(spark, str(tmp_path / "warehouse"))
        .read("nightly_report")
        .filter("error is not null")
    )
    error_counts = texts(report_df.groupBy("run_date", "status").count())
    assert error_counts == [("2025-06-29", "error", 26), ("2025-06-30", "error", 26)]


def test_nightly_run_writes_report_when_source_is_unreachable(spark, tmp_path):
    # A fake JDBC URL with no matching driver.
    assert night("jdbc:nothing://shop.invalid#dbo", tmp_path) == 1
    report_df = ParquetStore(spark, str(tmp_path / "warehouse")).read("nightly_report")
    assert texts(report_df.filter("stage_name = 'load'"), "subject", "status") == [
        ("*", "error")
    ]
    assert report_df.select("stage_name").distinct().count() == 5


def test_query_uses_as_of_date_and_stores_result(spark, dirty_folder, folder, capsys):
    assert (
        main(
            [
                "query",
                "dim_date",
                dirty_folder,
                "--as-of",
                "2024-02-29",
                "--store-in",
                folder.root,
            ]
        )
        == 0
    )
    assert texts(folder.read("dim_date"), "date_actual")[-1] == ("2024-02-29",)
    assert "year_week" in capsys.readouterr().out


def test_query_without_date_parameter_rejects_as_of(spark, dirty_folder):
    with pytest.raises(SystemExit, match="no --as-of"):
        main(["query", "peak_hours", dirty_folder, "--as-of", "2024-02-29"])


def test_models_and_queries_commands_print_descriptions(spark, capsys):
    assert main(["models", "--select", "+rpt_daily_sales"]) == main(["queries"]) == 0
    output = capsys.readouterr().out
    assert "The shop's daily sales with the average ticket." in output
    assert all(query.__doc__ in output for query in find_queries().values())
