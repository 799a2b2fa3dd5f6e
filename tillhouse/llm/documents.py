"""Shared helpers for document DataFrames: row keys, joins, sampling and column-preserving transforms."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def row_key() -> Column:
    """Build a join key that matches results to their rows, even if ids are null or shared by different texts."""
    # Without the cast, nullability differs from that of a stored key and Spark adds an extra shuffle before the join.
    return F.struct("doc_id", F.xxhash64(text_or_empty())).cast(ROW_KEY_TYPE)


def join_without_broadcast(
    documents: DataFrame, results: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Force a sort-merge join, since ``results`` grows with the corpus even if its compressed files look small."""
    return documents.join(results.hint("merge"), key, how)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def transform_preserving_columns(
    documents: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, which may drop rows or rewrite ``text``, and return exactly the input columns.

    Columns other than ``doc_id`` and ``text`` are temporarily aliased to avoid collisions with any it adds.
    """
    aliases = [
        name if name in ("doc_id", "text") else f"carried_{i}"
        for i, name in enumerate(documents.columns)
    ]
    return transform(documents.toDF(*aliases)).select(*aliases).toDF(*documents.columns)


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled ids and return their documents' ``doc_id``, ``text`` and 0/1 ``label``.

    The ids with the lowest hash (``draw``) are selected, so the sample is independent of row order.
    Sampling uses only ids and labels, and the sample is broadcast, so no text is shuffled. Labels other than 0
    and 1, and ids with conflicting labels, are excluded.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).filter("label in (0, 1)")
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    eligible_ids = label_ranges.filter("label = highest").join(
        documents.select("doc_id").distinct(), "doc_id"
    )
    hashed_ids = eligible_ids.select(
        "doc_id", "label", (F.xxhash64("doc_id") / 2.0**64 + 0.5).alias("draw")
    )
    # Pre-filter hashes too high to make the sample, to keep the final sort small.
    candidate_ids = hashed_ids.filter(
        F.col("draw") <= (2 * max_examples + 100) / max(hashed_ids.count(), 1)
    )
    sampled_ids = candidate_ids.orderBy("draw", "doc_id").limit(max_examples)
    return documents.select("doc_id", text_or_empty()).join(
        F.broadcast(sampled_ids), "doc_id"
    )
