"""Detect and remove benchmark passages in training documents.

The benchmark's word n-grams are broadcast as a hash set. Documents are scanned within their partitions, and each
hash match is verified against the actual words, so the result is exact and the scan needs no shuffle.

Text is split into words on non-alphanumeric ASCII characters, with A-Z lowercased. A *window* is an n-gram of
``window_words`` consecutive words of a benchmark item, or all the words of a shorter item. In all functions here:

- A null or empty text has no words: such a document is clean, and such an item matches nothing.
- Each document row is evaluated independently, so ids may be null or duplicated.
- Benchmark rows with the same id count as one item. Items with a null id still match, but aren't listed.
- An empty benchmark leaves every document clean, and an empty corpus returns no rows. Other columns are ignored.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import (
    join_without_broadcast,
    transform_preserving_columns,
    row_key,
)
from tillhouse.llm.spans import SPANS_TYPE, merge_spans, remove_spans
from tillhouse.llm.tasks import arrow_schema, make_text_udf
from tillhouse.llm.words import (
    NOT_ALPHANUMERIC,
    HashSet,
    TextBuffer,
    Words,
    positions_within_runs,
)
from tillhouse.sources.scratch import Workspace

# Maximum bytes of benchmark text per hash set. The set uses about seven times this much memory.
MAX_BROADCAST_BYTES = 16 << 20

_FINDING_COLUMNS = f"n_words long, n_hit long, items array<string>, spans {SPANS_TYPE}"
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEPARATORS_TO_SPACES = bytes.maketrans(NOT_ALPHANUMERIC, b" " * len(NOT_ALPHANUMERIC))


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_share: float = 0.05,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Measure each document's n-gram overlap with a benchmark of ``item_id`` and ``text`` rows.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered by matching windows), ``items`` (the
    matched item ids, sorted as strings), the byte ``spans`` of the matches, and ``contaminated``, which is true
    if there are matches and they cover at least ``min_share`` of the words.
    """
    scanned = _with_contamination(
        documents.select("doc_id", "text"), benchmark, window_words, max_broadcast_bytes
    )
    return scanned.select(
        "doc_id", "found.*", _is_contaminated(min_share).alias("contaminated")
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_share: float = 0.05,
) -> DataFrame:
    """Filter out contaminated documents, leaving the remaining rows unchanged."""

    def filter_clean(df: DataFrame) -> DataFrame:
        return _with_contamination(
            df, benchmark, window_words, MAX_BROADCAST_BYTES
        ).filter(~_is_contaminated(min_share))

    return transform_preserving_columns(documents, filter_clean)


def remove_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 13
) -> DataFrame:
    """Remove every matching window from ``text``, from its first word through its last. No rows are dropped."""

    def remove_matches(df: DataFrame) -> DataFrame:
        cleaned_text = remove_spans(
            F.col("text").cast("binary"), F.col("found.spans")
        ).cast("string")
        scanned = _with_contamination(df, benchmark, window_words, MAX_BROADCAST_BYTES)
        return scanned.withColumn(
            "text",
            F.when(F.col("found.n_hit") > 0, cleaned_text).otherwise(F.col("text")),
        )

    return transform_preserving_columns(documents, remove_matches)


def _is_contaminated(min_share: float) -> Column:
    numerator, denominator = (
        Fraction(min_share).limit_denominator(1_000_000).as_integer_ratio()
    )
    return (F.col("found.n_hit") > 0) & (
        F.col("found.n_hit") * denominator >= F.col("found.n_words") * numerator
    )


def _with_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int, max_bytes: int
) -> DataFrame:
    """Add the ``found`` struct column. A benchmark larger than ``max_bytes`` is chunked, with one scan per chunk."""
    if window_words < 1:
        raise ValueError("a window needs a word")
    spark = documents.sparkSession
    result_type = pa.struct(arrow_schema(_FINDING_COLUMNS))
    no_matches = F.lit(None).cast(f"struct<items: array<string>, spans: {SPANS_TYPE}>")

    def scan(items: list[tuple], earlier: Column) -> tuple[Column, Broadcast]:
        windows = spark.sparkContext.broadcast(_WindowIndex(items, window_words))
        udf = make_text_udf(
            spark,
            partial(_scan_for_contamination, windows, result_type),
            f"struct<{_FINDING_COLUMNS}>",
        )
        return udf("text", earlier), windows

    chunk, chunk_bytes, match_dfs = [], 0, []
    for item in (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .filter("text != ''")
        .toLocalIterator()
    ):
        item_bytes = len(item.text.encode())
        if chunk and chunk_bytes + item_bytes > max_bytes:
            result_col, windows = scan(chunk, no_matches)
            matches_df = documents.select(
                row_key().alias("row"), result_col.alias("found")
            ).filter("found.n_hit > 0")
            match_dfs.append(Workspace(spark, "hits").store(matches_df.distinct()))
            windows.destroy()
            chunk, chunk_bytes = [], 0
        chunk.append(tuple(item))
        chunk_bytes += item_bytes
    if not match_dfs:
        return documents.withColumn("found", scan(chunk, no_matches)[0])
    agg_exprs = [
        F.flatten(F.collect_list(f"found.{name}")).alias(name)
        for name in ("items", "spans")
    ]
    earlier = (
        reduce(DataFrame.union, match_dfs)
        .groupBy("row")
        .agg(F.struct(*agg_exprs).alias("earlier"))
    )
    documents = join_without_broadcast(
        documents.withColumn("row", row_key()), earlier, "row"
    )
    return documents.withColumn("found", scan(chunk, F.col("earlier"))[0])


class _WindowIndex:
    """Hash index of benchmark windows, with each window's item and byte offsets."""

    def __init__(self, items: list[tuple[str | None, str]], window_words: int):
        self._item_ids = [item_id for item_id, _ in items]
        words = _words(pa.array([text for _, text in items], pa.string()))
        item_sizes = words.counts[words.owners]
        sizes = np.minimum(item_sizes, window_words)
        first_idx = np.flatnonzero(
            positions_within_runs(words.counts) + sizes <= item_sizes
        )
        sizes = sizes[first_idx]
        self._sizes = set(np.unique(sizes).tolist())

        hashes = np.zeros(len(first_idx), np.uint64)
        for size, hashes_by_start in _window_hashes(words, self._sizes):
            hashes[sizes == size] = hashes_by_start[first_idx[sizes == size]]
        order = np.argsort(hashes)
        self._set = HashSet(hashes[order])
        self._content = words.texts.content
        locations = [
            words.owners[first_idx],
            words.starts[first_idx],
            words.ends[first_idx + sizes - 1],
        ]
        self._located = np.column_stack(locations).astype(np.int32)[order]

    def occurrences(self, words: Words) -> Iterator[tuple[int, int, int, frozenset]]:
        """Yield (text index, start byte, end byte, item ids) for every verified window match."""
        items_by_slot: dict[int, dict[tuple, frozenset]] = {}
        for size, hashes in _window_hashes(words, self._sizes):
            first_idx, slots = self._set.find(hashes)
            last_idx = first_idx + size - 1
            matches = np.column_stack(
                [
                    words.owners[first_idx],
                    words.starts[first_idx],
                    words.ends[last_idx],
                    slots,
                ]
            )
            for text_idx, start, end, slot in matches[
                words.owners[first_idx] == words.owners[last_idx]
            ].tolist():
                if slot not in items_by_slot:
                    items_by_slot[slot] = self._items_by_wording(slot)
                if item_ids := items_by_slot[slot].get(
                    _tokenize_passage(words.texts.content[start:end])
                ):
                    yield text_idx, start, end, item_ids

    def _items_by_wording(self, slot: int) -> dict[tuple, frozenset]:
        hash_bucket = self._located[
            slot : np.searchsorted(self._set.hashes, self._set.hashes[slot], "right")
        ]
        ids_by_ngram: dict[tuple, set] = {}
        for item_idx, start, end in hash_bucket.tolist():
            ids_by_ngram.setdefault(
                _tokenize_passage(self._content[start:end]), set()
            ).add(self._item_ids[item_idx])
        return {ngram: frozenset(ids) for ngram, ids in ids_by_ngram.items()}


def _words(texts: pa.Array) -> Words:
    return TextBuffer(texts, lower=True).split(NOT_ALPHANUMERIC)


def _tokenize_passage(passage: bytes) -> tuple[bytes, ...]:
    return tuple(passage.translate(_SEPARATORS_TO_SPACES).split())


def _window_hashes(words: Words, sizes: set[int]) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window size with the hashes of the n-grams of that size starting at each word."""
    hashes = word_hashes = words.hashes()
    for size in range(1, max(sizes, default=0) + 1):
        if size in sizes:
            yield size, hashes
        hashes = hashes[:-1] * _MULTIPLIER + word_hashes[size:]


def _scan_for_contamination(
    windows: Broadcast, kind: pa.StructType, texts: pa.Array, earlier: pa.Array
) -> pa.Array:
    words = _words(texts)
    doc_matches = [
        matches or {"items": [], "spans": []} for matches in earlier.to_pylist()
    ]
    item_sets = [{frozenset(matches["items"])} for matches in doc_matches]
    for text_idx, start, end, items in windows.value.occurrences(words):
        offset = int(words.texts.offsets[text_idx])
        doc_matches[text_idx]["spans"].append(
            {"start": start - offset, "end": end - offset}
        )
        item_sets[text_idx].add(items)

    results = []
    for n_words, offset, matches, items in zip(
        words.counts.tolist(), words.texts.offsets, doc_matches, item_sets
    ):
        spans = merge_spans((span["start"], span["end"]) for span in matches["spans"])
        n_hit = (
            int(np.diff(np.searchsorted(words.starts, np.add(spans, offset))).sum())
            if spans
            else 0
        )
        results.append((n_words, n_hit, sorted(set().union(*items) - {None}), spans))
    return pa.array(results, kind)
