"""Tests for Parquet stores, date-partitioned tables, catalog schemas, CSV files and scratch space."""

import random
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_dataframes_equal, list_data_files, create_df, texts
from tillhouse.sources import files, scratch
from tillhouse.sources.areas import TableNotFoundError, list_relations
from tillhouse.sources.catalog import CatalogSchema
from tillhouse.sources.csv_files import write_csv
from tillhouse.sources.dated_table import DatePartitionedTable
from tillhouse.sources.raw import read_conformed, read_raw

FIRST, SECOND = date(2025, 1, 1), date(2025, 1, 2)


def create_dated_df(spark, *rows):
    return create_df(spark, "id int, day date", rows)


@pytest.mark.parametrize("name", ["", "..", "../other", "a/b", "_run", "*"])
def test_rejects_unsafe_table_names(folder, name):
    with pytest.raises(ValueError, match="table name"):
        folder.path(name)


def test_reading_failed_or_incomplete_write_raises_table_not_found(spark, folder):
    with pytest.raises(Exception, match="made-up failure"):
        folder.replace(
            "failed",
            spark.range(2).filter(
                F.assert_true(F.col("id") < 0, "made-up failure").isNull()
            ),
        )
    folder.replace("unfinished", spark.range(2))
    Path(folder.path("unfinished"), "_temporary").mkdir()
    for name in ("failed", "unfinished", "absent"):
        with pytest.raises(TableNotFoundError):
            folder.read(name)


def test_empty_partitioned_table_preserves_schema(spark, folder):
    DatePartitionedTable(folder, "t", F.col("day")).replace(create_dated_df(spark))
    assert_dataframes_equal(folder.read("t"), create_dated_df(spark))


def test_raw_tables_are_cast_to_schema_and_missing_column_raises(spark, folder):
    folder.replace(
        "pos_itemtypes",
        create_df(
            spark, "extra int, typedesc string, type_id smallint", [(0, "Tea", 1)]
        ),
    )
    assert read_conformed(folder, "pos_itemtypes").dtypes == [
        ("type_id", "bigint"),
        ("typedesc", "string"),
    ]
    folder.replace("pos_itemtypes", create_df(spark, "type_id bigint", [(1,)]))
    with pytest.raises(Exception, match="typedesc"):
        read_conformed(folder, "pos_itemtypes")
    with pytest.raises(ValueError, match="lacks typedesc"):
        read_raw(spark, folder.root, "pos_itemtypes")


def test_read_raw_includes_partition_columns(spark, folder):
    df = create_df(spark, "type_id bigint, typedesc string", [(1, "Tea")])
    folder.replace_partitioned("pos_itemtypes", df, "type_id")
    assert texts(
        read_raw(spark, folder.root, "pos_itemtypes"), "type_id", "typedesc"
    ) == [(1, "Tea")]


def test_replace_periods_with_no_rows_clears_only_target_partitions(spark, folder):
    table = DatePartitionedTable(folder, "t", F.col("day"))
    table.replace(create_dated_df(spark, (1, FIRST), (2, SECOND), (3, None)))
    first_day_files = {
        file for file in list_data_files(folder.root) if str(FIRST) in file
    }
    table.replace_periods(create_dated_df(spark), [SECOND, None])
    assert texts(folder.read("t")) == [(1, "2025-01-01")]
    assert first_day_files and first_day_files <= list_data_files(folder.root)


def test_interrupted_revision_recovers_without_data_loss(spark, folder):
    table = DatePartitionedTable(folder, "t", F.col("day"))
    table.replace(create_dated_df(spark, (1, FIRST), (2, FIRST), (3, SECOND)))
    original_empty = table._empty

    def fail_after_clearing(schema, partitions):
        original_empty(schema, partitions[:1])
        raise OSError("made-up failure")

    with mock.patch.object(table, "_empty", fail_after_clearing), pytest.raises(
        OSError
    ):
        table.revise(table.read().withColumn("id", F.col("id") * 10), [FIRST, SECOND])

    reopened = DatePartitionedTable(folder, "t", F.col("day"))
    with pytest.raises(RuntimeError, match="recover"):
        reopened.revise(reopened.read(), [FIRST])
    reopened.recover()
    assert texts(reopened.read()) == [
        (10, "2025-01-01"),
        (20, "2025-01-01"),
        (30, "2025-01-02"),
    ]


def test_interrupted_append_keeps_existing_files_and_adds_rows_exactly_once(
    spark, folder
):
    table = DatePartitionedTable(folder, "t", F.col("day"))
    table.replace(create_dated_df(spark, (1, FIRST), (2, SECOND)))
    first_day_files = {
        file for file in list_data_files(folder.root) if str(FIRST) in file
    }
    original_move_files = files.move_files

    def fail_after_first_partition(*args):
        original_move_files(*args)
        raise OSError("made-up failure")

    with mock.patch.object(
        files, "move_files", fail_after_first_partition
    ), pytest.raises(OSError):
        table.revise(
            create_dated_df(spark, (2, FIRST), (3, SECOND), (4, None)), [SECOND]
        )
    table.recover()

    assert texts(table.read()) == [
        (1, "2025-01-01"),
        (2, "2025-01-01"),
        (3, "2025-01-02"),
        (4, None),
    ]
    assert first_day_files and first_day_files < list_data_files(folder.root)
    assert table.backlog() == table.periods() == {FIRST, SECOND, None}


def test_revised_files_are_written_once_and_survive_interrupted_move(spark, folder):
    table = DatePartitionedTable(folder, "t", F.col("day"))
    table.replace(create_dated_df(spark, (1, FIRST), (2, SECOND)))
    staged_files = set()
    original_move_files = files.move_files

    def fail_after_first_partition(*args):
        staged_files.update(list_data_files(f"{folder.path('t')}/_revision/rows"))
        original_move_files(*args)
        raise OSError("made-up failure")

    with mock.patch.object(
        files, "move_files", fail_after_first_partition
    ), pytest.raises(OSError):
        table.revise(
            table.read().withColumn("id", F.col("id") * 10),
            [FIRST, SECOND],
            remark="tenfold",
        )
    table.recover()
    assert (texts(table.read(), "id"), table.remark()) == ([(10,), (20,)], "tenfold")
    assert len(staged_files) == 2 and staged_files <= list_data_files(folder.path("t"))
    assert list_data_files(f"{folder.path('t')}/_revision/rows") == set()


def test_csv_export_round_trips_arbitrary_text(spark, tmp_path):
    # Generate names with characters that commonly break CSV parsing.
    rng, alphabet = (
        random.Random(7),
        "a ,\"\\\n\r\t#'\u05d0e\u0301\U0001f375\ufeff\u2028\x00",
    )
    names = [None, "", " ", '""', '"', "\\N", "null", "a\r\nb", "x" * 50_000]
    names += ["".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(2_000)]
    schema = "name string, day date, amount decimal(38,2), share double, last string"
    df = create_df(
        spark,
        schema,
        [(name, "2025-01-31", "-0.50", 1e-7 / 3, name) for name in names]
        + [[None] * 5],
    )
    write_csv(df.limit(3), str(tmp_path / "export"))
    assert_dataframes_equal(write_csv(df, str(tmp_path / "export")), df)


def test_catalog_schema_stores_tables_and_lists_only_its_own(spark, tmp_path):
    spark.sql(f"CREATE SCHEMA shop LOCATION '{tmp_path / 'shop'}'")
    schema = CatalogSchema(spark, "shop")
    schema.replace("sales", spark.range(5))
    assert schema.replace("sales", spark.range(2)).count() == 2
    spark.sql("CREATE VIEW shop.cash AS SELECT * FROM shop.sales")
    spark.range(1).createOrReplaceTempView("unrelated")
    assert list_relations(schema).collect() == [
        ("sales", "BASE TABLE", 1),
        ("cash", "VIEW", 2),
    ]
    assert schema.table_names() == ["sales"]
    assert CatalogSchema(spark, "absent").table_names() == []


def test_scratch_tables_use_checkpoint_dir_and_cleanup_keeps_other_entries(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_DIR_KEY))
    existing_paths = set(checkpoint_dir.iterdir())
    with scratch.materialize_temporarily(spark.range(3), "test") as df:
        assert df.count() == 3
        assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert set(checkpoint_dir.iterdir()) == existing_paths


def test_workspace_removes_its_tables_and_restores_session_conf(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_DIR_KEY))
    original_setting = spark.conf.get(scratch._SHUFFLE_CLEANUP_KEY)
    existing_paths = set(checkpoint_dir.iterdir())
    with scratch.Workspace(spark, "test") as workspace:
        assert workspace.store(spark.range(9).repartition(3)).count() == 9
    assert (
        set(checkpoint_dir.iterdir()),
        spark.conf.get(scratch._SHUFFLE_CLEANUP_KEY),
    ) == (existing_paths, original_setting)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_dir(session, "test")
