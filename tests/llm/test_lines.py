"""Tests for line-level deduplication."""

import duckdb

from tests.helpers import assert_rows_equal, sample_data_dir, texts
from tests.llm.inputs import documents
from tillhouse.llm import queries
from tillhouse.llm.lines import dedup_lines, drop_common_lines

COMMON_LINE = "twenty characters é."


def test_query_matches_reference_sql(spark):
    data_dir = sample_data_dir("sf0.01")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.DEDUPLICATED_LINES_SQL).fetchall()
    assert sum(row[2] for row in expected) > 0
    assert_rows_equal(queries.deduplicated_lines(spark, data_dir).collect(), expected)


def test_thresholds_count_code_points_and_distinct_ids_and_only_ascii_is_normalised(
    spark,
):
    short_line = COMMON_LINE[1:]
    rare_line = "a line that only two documents have"
    rows = [
        (1, f" {COMMON_LINE.title().replace('É', 'é')}\r\n{short_line}\n{rare_line}\n")
    ]
    rows += [(2, f"{COMMON_LINE}\n{COMMON_LINE.upper()}\n{short_line}")]
    rows += [
        (3, f"{COMMON_LINE}\n{short_line}\n{COMMON_LINE}"),
        (None, COMMON_LINE),
        (4, rare_line),
        (4, rare_line),
        (2, ""),
        (5, None),
    ]
    assert_rows_equal(
        dedup_lines(documents(spark, rows)).collect(),
        [
            (1, 4, 1, f"{short_line}\n{rare_line}\n"),
            (2, 3, 1, f"{COMMON_LINE.upper()}\n{short_line}"),
            (3, 3, 0, rows[2][1]),
        ]
        + [
            (None, 1, 1, ""),
            (4, 1, 0, rare_line),
            (4, 1, 0, rare_line),
            (2, 1, 0, ""),
            (5, 1, 0, ""),
        ],
    )


def test_preserves_line_order_and_schema_for_long_text(spark):
    long_text = "\n".join(f"{COMMON_LINE}\n{i}" for i in range(50_000))
    docs_df = documents(
        spark, [(1, long_text), (2, COMMON_LINE), (3, COMMON_LINE), (4, None)]
    )
    deduped_df = drop_common_lines(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert texts(deduped_df, "doc_id", "text") == [
        (1, "\n".join(map(str, range(50_000)))),
        (2, ""),
        (3, COMMON_LINE),
        (4, None),
    ]


def test_empty_input_returns_no_rows(no_documents):
    assert dedup_lines(no_documents).collect() == []
