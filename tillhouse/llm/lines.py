"""Removal of boilerplate lines that are repeated across many documents."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import (
    ROW_KEY_TYPE,
    join_without_broadcast,
    transform_preserving_columns,
    row_key,
    text_or_empty,
)
from tillhouse.llm.tasks import map_chunks
from tillhouse.llm.words import owners, positions_within_runs
from tillhouse.sources.scratch import Workspace


def dedup_lines(
    documents: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_lines``, ``n_dropped`` and ``text`` with boilerplate lines removed.

    Lines are split on line feeds and compared by 128-bit hash after trimming ASCII whitespace and lowercasing
    A-Z. A line of at least ``min_chars`` code points that occurs in at least ``min_documents`` documents is
    kept only in the one with the largest id, which retains all its occurrences.

    A null or empty text is one empty line. Rows with the same id count as one document. Rows with a null id
    are not counted, but still have boilerplate removed. Empty input returns no rows; other columns are ignored.
    """
    return _with_kept_lines(
        documents.select("doc_id", "text"), min_chars, min_documents
    ).select("doc_id", "n_lines", "n_dropped", text_or_empty())


def drop_common_lines(
    documents: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Remove boilerplate from ``text`` as in ``dedup_lines``, preserving all rows, columns and null texts."""
    return transform_preserving_columns(
        documents, lambda df: _with_kept_lines(df, min_chars, min_documents)
    )


def _with_kept_lines(
    documents: DataFrame, min_chars: int, min_documents: int
) -> DataFrame:
    keyed = documents.withColumn("row", row_key())
    joined = join_without_broadcast(
        keyed, _lines_to_drop(keyed, min_chars, min_documents), "row"
    )
    joined = joined.withColumn("lines", F.split(text_or_empty(), "\n"))
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped")
    )
    cleaned_text = F.array_join(
        F.transform(kept_positions, lambda position: F.get("lines", position)), "\n"
    )
    return joined.withColumns(
        {
            "n_lines": F.size("lines").cast("long"),
            "n_dropped": F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long"),
            "text": F.when(F.col("dropped").isNull(), F.col("text")).otherwise(
                cleaned_text
            ),
        }
    )


def _lines_to_drop(keyed: DataFrame, min_chars: int, min_documents: int) -> DataFrame:
    """Return the ``dropped`` line positions for each affected ``row``. Shuffles line hashes rather than text."""
    spark = keyed.sparkSession
    with Workspace(spark, "lines") as workspace:
        schema = f"row {ROW_KEY_TYPE}, position int, hash binary"
        lines = workspace.store(
            map_chunks(
                keyed.select("row", "text"), partial(_hash_lines, min_chars), schema
            )
        )
        line_stats = lines.groupBy("hash").agg(
            F.count_distinct("row.doc_id").alias("documents"),
            F.max("row.doc_id").alias("keeper"),
        )
        # Materialise this so Spark can broadcast it if small, or otherwise split partitions skewed by frequent lines.
        common_lines = workspace.store(
            line_stats.filter(F.col("documents") >= min_documents).select(
                "hash", "keeper"
            )
        )
        to_drop = lines.join(common_lines, "hash").filter(
            ~F.col("keeper").eqNullSafe(F.col("row.doc_id"))
        )
        return Workspace(spark, "dropped").store(
            to_drop.groupBy("row").agg(F.collect_set("position").alias("dropped"))
        )


def _hash_lines(min_chars: int, chunk: pa.RecordBatch) -> Iterator[dict]:
    lines = pc.split_pattern(chunk["text"].fill_null(""), "\n")
    line_counts = pc.list_value_length(lines).to_numpy()
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
    eligible = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    yield {
        "row": chunk["row"].take(owners(line_counts)[eligible]),
        "position": positions_within_runs(line_counts)[eligible],
        "hash": list(
            map(
                xxhash.xxh3_128_digest,
                keys.take(eligible).cast(pa.binary()).to_numpy(zero_copy_only=False),
            )
        ),
    }
