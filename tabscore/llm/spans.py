"""Column expressions for text spans, represented as structs of ``kind``, ``start`` and ``end``.

Offsets are zero-based code point positions, and ``end`` is exclusive. Every expression runs in near-linear time in
the text length, regardless of the number of spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    concat_ws,
    floor,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tabscore.functions.arrays import bind


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as running sums or maxima, in O(log n) passes."""

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return transform(
            acc,
            lambda value, i: when(
                i >= stride, combine(get(acc, i - stride), value)
            ).otherwise(value),
        )

    return bind(
        values,
        lambda arr: aggregate(
            sequence(lit(0), floor(log2(F.size(arr) + 1))), arr, scan_step
        ),
    )


def running_sums(values: Column) -> Column:
    return prefix_scan(values, lambda acc, value: acc + value)


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``start``, ``end``, ``value`` and ``before``.

    ``before`` holds the text since the previous match.
    """

    def with_span(match: Column, end: Column) -> Column:
        return match.withField("start", end - F.length(match["value"])).withField(
            "end", end
        )

    def with_offsets(match_structs: Column) -> Column:
        lengths = transform(
            match_structs,
            lambda match: F.length(match["before"]) + F.length(match["value"]),
        )
        return zip_with(match_structs, running_sums(lengths), with_span)

    def with_gaps(values: Column) -> Column:
        gaps = when(
            F.size(values) > 0, F.slice(split(text, pattern), 1, F.size(values))
        ).otherwise(values)
        return zip_with(
            values,
            gaps,
            lambda value, gap: struct(value.alias("value"), gap.alias("before")),
        )

    return bind(
        bind(regexp_extract_all(text, lit(pattern), 0), with_gaps), with_offsets
    )


def span(kind: str, location: Column) -> Column:
    """Build a span of the given kind from the ``start`` and ``end`` fields of ``location``."""
    return struct(
        lit(kind).alias("kind"),
        location["start"].alias("start"),
        location["end"].alias("end"),
    )


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def listed(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into sorted intervals, returned as structs of ``start`` and ``end``."""

    def merge_intervals(starts: Column, ends: Column) -> Column:
        new_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        new_ends = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(
            new_starts,
            new_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    endpoints = bind(
        spans, lambda arr: array(sort_array(arr["start"]), sort_array(arr["end"]))
    )
    return bind(endpoints, lambda pair: merge_intervals(pair[0], pair[1]))


def total_length(intervals: Column) -> Column:
    return aggregate(
        intervals, lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )


def between(
    intervals: Column, length: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Extract the gaps before, between and after merged intervals using ``slice_fn(one-based position, length)``."""
    starts = array_prepend(intervals["end"], 0)
    ends = array_append(intervals["start"], length)
    return zip_with(
        starts,
        ends,
        lambda start, end: slice_fn(start + 1, greatest(end - start, lit(0))),
    )


def redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Merge the spans and replace each resulting interval with ``placeholder``. Null text stays null."""

    def replace_intervals(chars: Column, intervals: Column) -> Column:
        gaps = between(
            intervals,
            F.size(chars),
            lambda pos, size: array_join(F.slice(chars, pos, size), ""),
        )
        return concat_ws(placeholder, gaps)

    def redact(intervals: Column) -> Column:
        redacted = bind(
            split(text, ""), lambda chars: replace_intervals(chars, intervals)
        )
        return when(F.size(intervals) > 0, redacted).otherwise(text)

    return bind(merge_spans(spans), redact)
