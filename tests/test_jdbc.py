"""Tests for the options passed to Spark's JDBC source. No database is required; the URL and credentials are fake."""

from unittest import mock

import pytest

from tests.helpers import create_df
from tillhouse.cli import open_area

URL = "jdbc:postgresql://db.invalid/shop"


@pytest.fixture
def session():
    return mock.Mock()


def mock_jdbc_reads(session, *dfs):
    """Stub the session's JDBC reads to return the DataFrames in order, and return the mock that records the options."""
    read_options = session.read.format.return_value.options
    read_options.return_value.load.side_effect = dfs
    return read_options


def test_table_discovery_filters_by_schema_and_excludes_views(spark, session):
    catalog_rows = [
        ("dbo", "Items", "BASE TABLE"),
        ("dbo", "Cash", "VIEW"),
        ("other", "Logs", "BASE TABLE"),
    ]
    mock_jdbc_reads(
        session,
        create_df(
            spark,
            "TABLE_SCHEMA string, TABLE_NAME string, TABLE_TYPE string",
            catalog_rows,
        ),
    )
    assert open_area(session, f"{URL}#dbo").table_names() == ["Items"]


def test_read_partitions_on_first_integer_column(spark, session):
    table_df = create_df(spark, "name string, Item_ID bigint", [])
    read_options = mock_jdbc_reads(
        session,
        table_df,
        create_df(spark, "low bigint, high bigint", [(5, 900)]),
        table_df,
    )
    open_area(session, f"{URL}#dbo", {"user": "made-up"}).read('Odd "name"')
    expected = {
        "url": URL,
        "user": "made-up",
        "dbtable": '"dbo"."Odd ""name"""',
        "partitionColumn": "Item_ID",
        "lowerBound": "5",
        "upperBound": "900",
        "numPartitions": "16",
    }
    assert expected.items() <= read_options.call_args.kwargs.items()


@pytest.mark.parametrize(
    ("kind", "bounds", "expected"),
    [
        ("decimal(38,2)", ("-5.50", "1e30"), ("key", "-5", str(2**62 - 1))),
        (
            "timestamp_ntz",
            ("2024-01-01 08:00", "2025-06-30"),
            ("tillhouse_split_day", "2024-01-01", "2025-06-30"),
        ),
    ],
)
def test_read_partitions_on_decimal_or_timestamp_column(
    spark, session, kind, bounds, expected
):
    table_df = create_df(spark, f"name string, key {kind}", [])
    read_options = mock_jdbc_reads(
        session,
        table_df,
        create_df(spark, f"low {kind}, high {kind}", [bounds]),
        table_df,
    )
    open_area(session, f"{URL}#dbo").read("receipts")
    assert (
        tuple(
            map(
                read_options.call_args.kwargs.get,
                ("partitionColumn", "lowerBound", "upperBound"),
            )
        )
        == expected
    )


def test_read_skips_partitioning_for_empty_table(spark, session):
    table_df = create_df(spark, "id int", [])
    mock_jdbc_reads(
        session, table_df, create_df(spark, "low int, high int", [(None, None)])
    )
    assert open_area(session, f"{URL}#dbo").read("empty") is table_df


@pytest.mark.parametrize(
    ("schemas", "statements"),
    [([("raw",)], []), ([("public",)], ['CREATE SCHEMA "raw"'])],
)
def test_replace_creates_missing_schema_and_overwrites_in_batches(
    spark, session, schemas, statements
):
    read_options = mock_jdbc_reads(
        session, *[create_df(spark, "schema_name string", schemas)] * 3
    )
    mock_df = mock.Mock()
    open_area(session, f"{URL}#raw").replace("items", mock_df)
    write_options = mock_df.write.format.return_value.options
    assert {
        "dbtable": '"raw"."items"',
        "batchsize": "5000",
    }.items() <= write_options.call_args.kwargs.items()
    write_options.return_value.mode.assert_called_once_with("overwrite")
    assert (
        list(
            filter(
                None,
                (
                    call.kwargs.get("sessionInitStatement")
                    for call in read_options.call_args_list
                ),
            )
        )
        == statements
    )
