"""Tests for loading, publishing and verifying table copies between storage areas."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from tests.helpers import assert_dataframes_equal, list_data_files, create_df, texts
from tillhouse.plans import ingest
from tillhouse.sources import files
from tillhouse.sources.folder import ParquetStore


@pytest.fixture
def source(spark, tmp_path):
    return ParquetStore(spark, str(tmp_path / "source"))


@pytest.fixture
def items(spark):
    return create_df(
        spark,
        "Item_ID bigint, NAME string",
        [(1, " Tea "), (1, " Tea "), (None, ""), (None, None)],
    )


def test_extract_load_lowercases_names_and_continues_after_corrupt_table(
    source, folder, items
):
    source.replace("ITEMS", items)
    source.replace("Skipped", items)
    items.limit(0).write.parquet(f"{source.root}/NoSuffix")
    # Deliberately corrupted for the test.
    Path(source.path("BROKEN")).write_text("not Parquet")
    folder.replace("broken", items)

    report = ingest.extract_load(source, folder, skip=["Skipped", "items"])
    assert texts(report.drop("error")) == [
        ("broken", "failed", True, None, None),
        ("items", "loaded", False, 4, "item_id,name"),
        ("nosuffix", "loaded", False, 0, "item_id,name"),
    ]
    assert texts(report.filter("error is not null"), "table_name") == [("broken",)]
    assert_dataframes_equal(folder.read("items"), items.toDF("item_id", "name"))
    assert_dataframes_equal(folder.read("broken"), items)


@pytest.mark.parametrize("copy", [ingest.extract_load, ingest.publish])
def test_corrupt_file_leaves_target_unchanged_until_next_successful_run(
    spark, source, folder, copy
):
    source.replace("items", spark.range(100))
    copy(source, folder)
    source.replace("items", spark.range(200))
    # Deliberately corrupted for the test.
    Path(source.path("items"), "part-z.parquet").write_text("not Parquet")
    assert texts(copy(source, folder), "status") == [("failed",)]
    assert_dataframes_equal(folder.read("items"), spark.range(100))

    source.replace("items", spark.range(300))
    assert texts(copy(source, folder), "status", "row_count") == [("loaded", 300)]


def test_overwrite_writes_once_and_leaves_no_temporary_files(spark, source, folder):
    folder.replace("items", spark.range(5))
    source.replace("items", spark.range(100))
    original_write = DataFrameWriter.parquet
    written_files = set()

    def write_and_record_files(writer, path):
        original_write(writer, path)
        written_files.update(list_data_files(path))

    with mock.patch.object(DataFrameWriter, "parquet", write_and_record_files):
        assert texts(ingest.publish(source, folder), "status") == [("loaded",)]
    assert written_files == list_data_files(folder.path("items"))
    assert [entry.name for entry in Path(folder.root).iterdir()] == ["items.parquet"]
    assert_dataframes_equal(folder.read("items"), spark.range(100))


def test_table_is_treated_as_missing_after_interrupted_file_move(spark, source, folder):
    folder.replace("items", spark.range(5))
    source.replace("items", spark.range(100))
    original_move = files.move_files

    def move_then_fail(*args):
        original_move(*args)
        raise OSError("made-up failure")

    with mock.patch.object(files, "move_files", move_then_fail):
        assert texts(ingest.publish(source, folder), "status") == [("failed",)]
    assert not folder.has("items")
    assert texts(ingest.publish(source, folder), "status", "row_count") == [
        ("loaded", 100)
    ]


def test_extract_load_reports_missing_tables_and_name_collisions(source, folder, items):
    for name in ("ITEMS", "Items", "unwanted"):
        source.replace(name, items)
    report = ingest.extract_load(source, folder, only=["items", "absent"])
    assert texts(report, "table_name", "status") == [
        ("absent", "failed"),
        ("items", "failed"),
        ("items", "failed"),
    ]


def test_publish_rerun_overwrites_only_published_tables(source, folder, items):
    source.replace("Items", items)
    folder.replace("theirs", items)
    unrelated_files = list_data_files(folder.path("theirs"))
    assert texts(
        ingest.publish(source, folder), "table_name", "replaced", "row_count"
    ) == [("Items", False, 4)]
    assert texts(
        ingest.publish(source, folder), "table_name", "replaced", "row_count"
    ) == [("Items", True, 4)]
    assert_dataframes_equal(folder.read("Items"), items)
    assert list_data_files(folder.path("theirs")) == unrelated_files


def test_publish_rejects_same_source_and_target(spark, source):
    with pytest.raises(ValueError, match="same place"):
        ingest.publish(source, ParquetStore(spark, f"file://{source.root}/"))


def test_verify_copy_ignores_row_order_and_type_widening_but_detects_changed_rows(
    spark, source, folder
):
    rows = [(1, None), (1, None), (2, 2)]
    copies = {
        "same": rows[::-1],
        "shifted": [(None, 1), *rows[1:]],
        "other_twin": [*rows[1:], (2, 2)],
        "cut": rows[1:],
    }
    for name, copied_rows in copies.items():
        source.replace(name, create_df(spark, "a int, b int", rows))
        folder.replace(name, create_df(spark, "a bigint, b int", copied_rows))
    source.replace("lost", create_df(spark, "a int, b int", rows))

    report = ingest.verify_copy(source, folder)
    assert texts(report.filter("error is null")) == [("same", 3, 3, None)]
    failures = texts(report.filter("error is not null"), "table_name", "copied_rows")
    assert failures == [("cut", 2), ("lost", None), ("other_twin", 3), ("shifted", 3)]
