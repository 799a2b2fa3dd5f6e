"""Exact substring deduplication, using suffix arrays partitioned by content.

A *window* is ``min_length`` consecutive bytes of a text, and its *anchor* (minimizer) is its fixed-size
substring with the lowest hash. Consecutive windows usually share an anchor, and together form a *segment*
(or *stretch*). Identical windows have the same anchor at the same offset, so all occurrences of a repeat are
in the segments of one anchor, and an enhanced suffix array can be built independently for each anchor.

Only hashes are shuffled to find duplicate anchors. Text is fetched only for those anchors, once per distinct
segment. When an anchor has too many distinct segments, for example at the boundary of a passage shared by
much of the corpus, they are split again with longer anchors, and ultimately into single windows.

Texts are processed as UTF-8 bytes, null is treated as empty, and a repeat never crosses a text boundary.
Each row is a separate text, so a duplicate row is repeated in full, and ids may be null or non-unique.
Empty input produces no rows, and columns other than ``doc_id`` and ``text`` are ignored.
"""

from collections.abc import Callable, Iterator
from functools import cache, partial
from itertools import groupby, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.documents import join_without_broadcast, row_key, text_or_empty
from tillhouse.llm.spans import (
    SPANS_TYPE,
    merge_spans,
    slice_bytes,
    span_bytes,
    remove_spans,
)
from tillhouse.llm.suffix_array import EnhancedSuffixArray, common_prefix_length
from tillhouse.llm.tasks import map_batches, map_chunks
from tillhouse.operators.skew import adaptive_skew_join
from tillhouse.sources.scratch import Workspace

# Anchors with more segments are split again, unless all are identical. Limits suffix array size, not the result.
MAX_STRETCHES = 128

# Windows are hashed in blocks of at most 2 ** _PLACE_BITS bytes; a hash's low bits are replaced by its position.
_PLACE_BITS = 18
_MULTIPLIER = 0x9E3779B97F4A7C15
_ROWS_PER_BATCH = 10_000


class _Segment(NamedTuple):
    """A distinct segment: its ``text`` has ``lead`` bytes before the anchor and occurs ``copies`` times."""

    anchor: int
    digest: bytes
    lead: int
    copies: int
    text: bytes


# Segment digest, start and end offsets of a repeat within the segment, and optionally the repeat's digest.
_Match = tuple[bytes, int, int, bytes | None]
_FINDING_COLUMNS = "digest binary, start int, end int, repeat binary"
_MatchReporter = Callable[[list[_Segment], EnhancedSuffixArray, int], Iterator[_Match]]


def remove_repeats(documents: DataFrame, min_length: int = 400) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within the same text. Returns one row per
    input row: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` and the ``kept`` bytes, which
    are binary because a span may end inside a multi-byte character.
    """
    spark = documents.sparkSession
    texts = _prepare_texts(documents)
    with Workspace(spark, "repeats") as workspace:
        matches = _find_repeats(
            texts, min_length, _anchor_sizes(min_length), _report_coverage, workspace
        )
        # Ranges that start in the same bucket overlap. Merging them keeps the list small even for very repetitive texts.
        buckets = matches.groupBy("source", F.floor(F.col("start") / min_length))
        ranges = buckets.agg(F.min("start").alias("start"), F.max("end").alias("end"))
        spans = ranges.groupBy("source").agg(
            F.collect_list(F.struct("start", "end")).alias("spans")
        )
        merge_udf = F.arrow_udf(_merge_spans_per_row, SPANS_TYPE)
        spans = Workspace(spark, "spans").store(
            spans.select("source", merge_udf("spans").alias("spans"))
        )
    joined = join_without_broadcast(texts, spans, "source").withColumn(
        "spans", F.coalesce("spans", F.array().cast(SPANS_TYPE))
    )
    return joined.select(
        "source.doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        span_bytes(F.col("spans")).alias("n_removed"),
        "spans",
        remove_spans(F.col("text"), F.col("spans")).alias("kept"),
    )


def repeat_groups(documents: DataFrame, min_length: int = 400) -> DataFrame:
    """Return one row per occurrence of each repeat of at least ``min_length`` bytes.

    Rows sharing a ``group_id`` give the ``doc_id``, byte ``start`` and ``length`` of the same substring. Groups
    split by segment boundaries are merged when they have the same occurrences. A group is therefore maximal,
    except that it may end at a passage with additional occurrences, which forms a separate group.
    Together the groups cover exactly the bytes that ``remove_repeats`` removes.
    """
    spark = documents.sparkSession
    with Workspace(spark, "repeats") as workspace:
        fragments = _find_repeats(
            _prepare_texts(documents),
            min_length,
            _anchor_sizes(min_length),
            _report_occurrences,
            workspace,
        )
        fragments = workspace.store(fragments.distinct())
        first_occurrences = fragments.groupBy("repeat").agg(
            F.min(F.struct("source", "start")).alias("first")
        )
        # Fragments of a longer repeat occur in the same texts, at the same offsets from their first occurrence.
        shifted = fragments.join(
            workspace.store(first_occurrences), "repeat"
        ).withColumn("shift", F.expr("start - first.start"))
        signatures = shifted.groupBy("repeat").agg(
            F.bit_xor(F.xxhash64("source", "shift")).alias("shape")
        )
        annotated = shifted.join(workspace.store(signatures), "repeat")

        window_spec = Window.partitionBy("source", "shape", "shift").orderBy(
            "start", "end"
        )
        prev_max_end = F.max("end").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        annotated = annotated.withColumn(
            "begins", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        annotated = annotated.withColumn("link", F.count_if("begins").over(window_spec))
        contiguous = annotated.groupBy("source", "shape", "shift", "link")
        groups = contiguous.agg(
            F.min("start").alias("start"), F.max("end").alias("end")
        ).select(
            F.xxhash64("shape", F.col("start") - F.col("shift")).alias("group_id"),
            "source.doc_id",
            "start",
            (F.col("end") - F.col("start")).alias("length"),
        )
        return Workspace(spark, "groups").store(groups)


def _prepare_texts(documents: DataFrame) -> DataFrame:
    text = text_or_empty().cast("binary").alias("text")
    return documents.select(
        row_key().alias("source"), text, F.lit(1).cast("long").alias("copies")
    )


def _anchor_sizes(min_length: int) -> list[int]:
    if not 1 <= min_length <= 1 << (_PLACE_BITS - 1):
        raise ValueError(f"min_length must be from 1 to {1 << (_PLACE_BITS - 1)}")
    return sorted({max(1, min_length // 4), min_length - min_length // 16, min_length})


def _find_repeats(
    texts: DataFrame,
    min_length: int,
    anchor_sizes: list[int],
    report: _MatchReporter,
    workspace: Workspace,
) -> DataFrame:
    """Return matches from ``report`` as ``source, start, end, repeat``, counting each text ``copies`` times."""
    source_type = texts.schema["source"].dataType.simpleString()
    schema = f"source {source_type}, offset int, size int, anchor long, lead int, digest binary, copies long"
    segments = workspace.store(
        map_chunks(texts, partial(_segment_texts, min_length, anchor_sizes[0]), schema)
    )
    digests_differ = F.min(F.xxhash64("digest")) != F.max(F.xxhash64("digest"))
    is_skewed = (
        (F.count("*") > MAX_STRETCHES) & digests_differ & F.lit(len(anchor_sizes) > 1)
    )
    anchors = segments.groupBy("anchor").agg(
        F.sum("copies").alias("total"), is_skewed.alias("crowded")
    )
    distinct_segments = (
        adaptive_skew_join(segments, anchors.filter("total > 1"), "anchor")
        .groupBy("anchor", "digest", "lead", "size", "crowded")
        .agg(
            F.sum("copies").alias("copies"),
            F.min(F.struct("source", "offset")).alias("example"),
        )
    )
    distinct_segments = workspace.store(
        _with_text(distinct_segments.select("*", "example.*"), texts)
    )

    non_skewed = (
        distinct_segments.filter("not crowded")
        .select(*_Segment._fields)
        .repartition("anchor")
    )
    scan = partial(_scan_anchors, min_length, report)
    matches = map_batches(
        non_skewed.sortWithinPartitions("anchor"), scan, _FINDING_COLUMNS
    )
    skewed = distinct_segments.filter("crowded").select(
        F.col("digest").alias("source"), "text", "copies"
    )
    if not skewed.isEmpty():
        matches = matches.union(
            _merge_ranges_per_segment(
                _find_repeats(skewed, min_length, anchor_sizes[1:], report, workspace)
            )
        )
    source_matches = segments.select("digest", "source", "offset").join(
        matches, "digest"
    )
    return source_matches.selectExpr(
        "source", "offset + start as start", "offset + end as end", "repeat"
    )


def _merge_ranges_per_segment(matches: DataFrame) -> DataFrame:
    """Merge each segment's covered ranges into one, before the join back to every text containing the segment.

    A segment is shorter than two windows, so all its ranges overlap. Occurrences with a repeat digest stay separate.
    """
    occurrence_key = F.when(F.col("repeat").isNotNull(), F.col("start"))
    ranges = matches.groupBy("source", "repeat", occurrence_key).agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return ranges.select(*matches.columns)


def _with_text(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Slice each segment from its representative source text. Each text is joined once for all its segments."""
    segment_struct = F.expr(
        "struct(offset, offset + size as end, anchor, digest, lead, copies, crowded)"
    )
    segments_by_source = segments.groupBy("source").agg(
        F.collect_list(segment_struct).alias("wanted")
    )
    sources = texts.select("source", "text").dropDuplicates(["source"])
    slices = slice_bytes(
        F.col("text"), F.col("wanted.offset"), F.col("wanted.end")
    ).alias("text")
    joined = join_without_broadcast(sources, segments_by_source, "source", "inner")
    return (
        joined.select(F.inline(F.arrays_zip("wanted", slices)))
        .select("wanted.*", "text")
        .drop("offset", "end")
    )


def _segment_texts(
    min_length: int, anchor_size: int, chunk: pa.RecordBatch
) -> Iterator[dict]:
    row_indices, digests, block_segments = [], [], []
    step = (1 << _PLACE_BITS) - min_length + 1
    for row_idx, text in enumerate(chunk["text"].to_pylist()):
        for block_start in range(0, len(text) - min_length + 1, step):
            block = text[block_start : block_start + (1 << _PLACE_BITS)]
            starts, ends, anchors, anchor_offsets = _segment_text(
                block, min_length, anchor_size
            )
            digests += [
                xxhash.xxh3_128_digest(block[start:end])
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
            row_indices += [row_idx] * len(starts)
            block_segments.append(
                (starts + block_start, ends - starts, anchors, anchor_offsets)
            )
    if row_indices:
        columns = dict(
            zip(
                ("offset", "size", "anchor", "lead"),
                map(np.concatenate, zip(*block_segments)),
            )
        )
        yield {
            **columns,
            "digest": digests,
            "source": chunk["source"].take(row_indices),
            "copies": chunk["copies"].take(row_indices),
        }


def _segment_text(
    text: bytes, min_length: int, anchor_size: int
) -> tuple[np.ndarray, ...]:
    """Return the start, end, anchor hash and relative anchor offset of each segment of a text."""
    powers, inverse_powers, positions = _rolling_hash_tables()
    prefix_sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(np.frombuffer(text, np.uint8) * powers[: len(text)], out=prefix_sums[1:])
    num_hashes = len(text) - anchor_size + 1
    hashes = (prefix_sums[anchor_size:] - prefix_sums[:num_hashes]) * inverse_powers[
        :num_hashes
    ]

    # Compute the sliding-window minimum by doubling the width. Ties go to the leftmost hash.
    position_mask = np.uint64((1 << _PLACE_BITS) - 1)
    minima = hashes & ~position_mask | positions[:num_hashes]
    width = 1
    target_width = min_length - anchor_size + 1
    while width < target_width:
        step = min(width, target_width - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step

    boundaries = np.concatenate(
        [[0], np.flatnonzero(minima[1:] != minima[:-1]) + 1, [len(minima)]]
    )
    starts = boundaries[:-1]
    anchor_positions = (minima[starts] & position_mask).view(np.int64)
    return (
        starts,
        boundaries[1:] + min_length - 1,
        hashes[anchor_positions].view(np.int64),
        anchor_positions - starts,
    )


@cache
def _rolling_hash_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Precompute polynomial hash tables modulo 2 ** 64: multiplier powers from exponent 2, inverse powers, positions."""
    size = 1 << _PLACE_BITS
    powers = np.cumprod(np.full(size + 1, _MULTIPLIER, np.uint64))[1:]
    return (
        powers,
        np.cumprod(np.full(size, pow(_MULTIPLIER, -1, 1 << 64), np.uint64)),
        np.arange(size, dtype=np.uint64),
    )


def _scan_anchors(
    min_length: int, report: _MatchReporter, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    def iter_matches() -> Iterator[_Match]:
        rows = (
            row
            for batch in batches
            for row in map(_Segment, *batch.to_pydict().values())
        )
        for _, group in groupby(rows, key=lambda segment: segment.anchor):
            # Two copies are enough to detect that a segment is duplicated.
            segments = [
                segment for segment in group for _ in range(min(segment.copies, 2))
            ]
            index = EnhancedSuffixArray(
                [segment.text for segment in segments],
                _candidate_suffixes(segments, min_length),
            )
            yield from dict.fromkeys(report(segments, index, min_length))

    matches = iter_matches()
    while batch := list(islice(matches, _ROWS_PER_BATCH)):
        yield dict(zip(("digest", "start", "end", "repeat"), zip(*batch)))


def _candidate_suffixes(
    stretches: list[_Segment], min_length: int
) -> Iterator[tuple[int, int]]:
    """Yield the suffixes that can start a maximal repeat: where two segments stop matching to the left of the anchor."""
    reversed_prefixes = sorted(
        segment.text[: segment.lead][::-1] for segment in stretches
    )
    distances = {common_prefix_length(*pair) for pair in pairwise(reversed_prefixes)}
    for segment_idx, segment in enumerate(stretches):
        max_start = len(segment.text) - min_length
        yield from (
            (segment_idx, segment.lead - distance)
            for distance in distances
            if 0 <= segment.lead - distance <= max_start
        )


def _report_coverage(
    stretches: list[_Segment], index: EnhancedSuffixArray, min_length: int
) -> Iterator[_Match]:
    """Yield the merged byte ranges covered by occurrences of maximal repeats."""
    max_lengths = [0] * len(index.suffixes)
    for length, first, end in reversed(list(index.maximal_repeats(min_length))):
        max_lengths[first:end] = [length] * (end - first)
    ranges = sorted(
        (idx, offset, offset + length)
        for (idx, offset), length in zip(index.suffixes, max_lengths)
        if length
    )
    for segment_idx, segment_ranges in groupby(ranges, key=lambda entry: entry[0]):
        for start, end in merge_spans(entry[1:] for entry in segment_ranges):
            yield stretches[segment_idx].digest, start, end, None


def _report_occurrences(
    stretches: list[_Segment], index: EnhancedSuffixArray, min_length: int
) -> Iterator[_Match]:
    """Yield every occurrence of each maximal repeat."""
    for length, first, end in index.maximal_repeats(min_length):
        segment_idx, offset = index.suffixes[first]
        repeat_digest = xxhash.xxh3_128_digest(
            stretches[segment_idx].text[offset : offset + length]
        )
        yield from (
            (stretches[idx].digest, offset, offset + length, repeat_digest)
            for idx, offset in index.suffixes[first:end]
        )


def _merge_spans_per_row(spans: pa.Array) -> pa.Array:
    merged = [
        merge_spans((span["start"], span["end"]) for span in row_spans.as_py())
        for row_spans in spans
    ]
    return pa.array(merged, spans.type)
