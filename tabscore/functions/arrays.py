"""Array column functions for vote counting and interpolation of short time series."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    ceil,
    coalesce,
    flatten,
    get,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

# Scanning once per label is fastest for short arrays, but can take quadratic time on long ones.
_MAX_VOTES_FOR_RESCAN = 256


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of once per element when used inside a lambda."""
    return transform(array(value), func)[0]


def count_votes(votes: Column) -> Column:
    """Return each non-null label with its ``votes`` count, most frequent first, breaking ties by first occurrence."""

    def count_label(label: Column, first_seen: Column) -> Column:
        return _vote_count_struct(
            label, size(votes) - size(array_remove(votes, label)), first_seen
        )

    counts_by_rescan = transform(array_compact(array_distinct(votes)), count_label)
    counts = when(
        size(votes) > _MAX_VOTES_FOR_RESCAN, _count_votes_by_sorting(votes)
    ).otherwise(counts_by_rescan)
    return sort_array(counts, asc=False)


def majority_label(votes: Column) -> Column:
    """Return the top label from ``count_votes``, or null if the array has no non-null labels."""
    return get(count_votes(votes), 0)["label"]


def interpolate_pairs(pairs: Column, start_time: int, end_time: int) -> Column:
    """Interpolate unordered ``[time, value]`` pairs at each integer time from ``start_time`` through ``end_time``.

    Interpolation is linear; times outside the observed range take the nearest observed value. Pairs containing
    a null are ignored, and for duplicate times the last pair is used. Returns null if there are no
    observations. Each gap between observations is filled once, so the cost is linear in the output size.
    """

    def fill_gaps(points: Column) -> Column:
        count = size(points)

        def fill_gap(i: Column) -> Column:
            before = get(points, greatest(i - 1, lit(0)))
            after = get(points, least(i, count - 1))
            start = greatest(when(i > 0, ceil(before["time"])), lit(start_time))
            end = least(when(i < count, ceil(after["time"] - 1)), lit(end_time))
            slope = try_divide(
                after["value"] - before["value"], after["time"] - before["time"]
            )
            line = struct(
                before.alias("origin"), coalesce(slope, lit(0.0)).alias("slope")
            )
            values = bind(
                line,
                lambda line: transform(
                    sequence(start, end), lambda time: _evaluate_line(line, time)
                ),
            )
            return when(start <= end, values).otherwise(array())

        return when(count > 0, flatten(transform(sequence(lit(0), count), fill_gap)))

    return bind(_sorted_observations(pairs), fill_gaps)


def _vote_count_struct(label: Column, count: Column, first_seen: Column) -> Column:
    return struct(
        count.alias("votes"), (-first_seen).alias("earliness"), label.alias("label")
    )


def _count_votes_by_sorting(votes: Column) -> Column:
    """Count votes by sorting and run-length encoding. Each label's run starts with its first occurrence."""

    def count_runs(sorted_votes: Column) -> Column:
        def mark_run_start(vote: Column, i: Column) -> Column:
            return when(~vote["label"].eqNullSafe(get(sorted_votes, i - 1)["label"]), i)

        def count_run(start: Column, next_start: Column) -> Column:
            run_length = coalesce(next_start, size(sorted_votes)) - start
            return _vote_count_struct(
                sorted_votes[start]["label"], run_length, sorted_votes[start]["listed"]
            )

        run_starts = array_compact(transform(sorted_votes, mark_run_start))
        return bind(
            run_starts,
            lambda starts: zip_with(
                starts, F.slice(starts, 2, size(starts)), count_run
            ),
        )

    indexed_votes = transform(
        votes, lambda label, i: struct(label.alias("label"), i.alias("listed"))
    )
    return bind(sort_array(indexed_votes), count_runs)


def _evaluate_line(line: Column, time: Column) -> Column:
    return line["origin"]["value"] + line["slope"] * (time - line["origin"]["time"])


def _sorted_observations(pairs: Column) -> Column:
    """Return the pairs without nulls as structs sorted by time, keeping the last occurrence of each time."""

    def to_point(pair: Column, i: Column) -> Column:
        return struct(
            get(pair, 0).alias("time"), i.alias("listed"), get(pair, 1).alias("value")
        )

    def deduplicate_by_time(sorted_points: Column) -> Column:
        return F.filter(
            sorted_points,
            lambda point, i: ~point["time"].eqNullSafe(
                get(sorted_points, i + 1)["time"]
            ),
        )

    points = transform(pairs, to_point)
    valid_points = F.filter(
        points, lambda point: point["time"].isNotNull() & point["value"].isNotNull()
    )
    return bind(sort_array(valid_points), deduplicate_by_time)
