"""Helpers for merging, slicing and removing half-open byte ranges ``[start, end)`` of a text."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: int, end: int>>"


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them in ascending order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = merged[-1][0], end
    return merged


def span_bytes(spans: Column) -> Column:
    """Return the total number of bytes in already merged spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def slice_bytes(content: Column, starts: Column, ends: Column) -> Column:
    """Return an array of slices of binary ``content``, one per pair of offsets in ``starts`` and ``ends``."""

    def extract_slices(data: Column) -> Column:
        return F.zip_with(
            starts, ends, lambda start, end: F.substring(data, start + 1, end - start)
        )

    # Spark copies a binary column each time it is read from a row. Passing it as a lambda argument reads it once.
    return F.transform(F.array(content), extract_slices)[0]


def remove_spans(content: Column, spans: Column) -> Column:
    """Return binary ``content`` with the given spans removed. The spans must already be merged."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(content)))
    # Only strings can be concatenated in linear time. The casts preserve the bytes, even if they are invalid UTF-8.
    return F.array_join(
        slice_bytes(content, starts, ends).cast("array<string>"), ""
    ).cast("binary")
