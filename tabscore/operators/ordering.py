"""Row numbers, ranks and running sums that avoid moving a whole table or group into a single partition.

A plain window function has that bottleneck. Here rows are range-partitioned, each range is processed by its own task,
and only one total per range is propagated to later ranges. The rows are shuffled once. Computing the range
boundaries scans the input beforehand, so an expensive input should be materialized first.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    collect_list,
    from_json,
    get,
    inline,
    isnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    rank,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from tabscore.functions.literals import nested_literal
from tabscore.operators.lookups import attach
from tabscore.storage import materialize

# monotonically_increasing_id stores the row index within a partition in its low 33 bits.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1
_FEWEST_RANGE_ROWS = 5_000
_SAMPLE_PER_RANGE = 200
_MAX_SAMPLE_ROWS = 1_000_000


def top_n_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    count: int = 1,
    place: str | None = None,
) -> DataFrame:
    """Return the first ``count`` rows of each group, optionally with a 1-based row number in the column ``place``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles only ``count`` rows per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    top_rows = rows.withColumn(place or "_place", row_number).filter(
        F.col(place or "_place") <= count
    )
    return top_rows if place else top_rows.drop("_place")


def add_row_numbers(
    rows: DataFrame, order: Sequence[Column | str], name: str = "position"
) -> tuple[DataFrame, int]:
    """Add a global 1-based row number in the given order. Return the rows, materialized for reuse, and their count."""
    local_index = monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK)
    partitioned = materialize(
        _range_partition(rows, order)
        .sortWithinPartitions(*order)
        .withColumn(name, local_index)
    )
    sizes = dict(partitioned.groupBy("_range").count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
        )
    )
    offset = nested_literal(offsets, "array<bigint>")[F.col("_range")]
    return partitioned.withColumn(name, offset + F.col(name)).drop("_range"), sum(
        sizes.values()
    )


def rank_rows(rows: DataFrame, value: Column, by: Sequence[str] = ()) -> DataFrame:
    """Rank each group's rows by ascending value, with nulls tied for last.

    Adds ``rank`` (1 + the number of lower rows), ``tied`` (rows with the same value) and ``out_of`` (the group size).
    """
    levels = {"_tie": [*by, "_value"]} | ({"_group": by} if by else {})
    nulls_last = [expr for key in levels["_tie"] for expr in (isnull(key), F.col(key))]
    partitioned = _partition_by_range_id(rows.withColumn("_value", value), nulls_last)
    bounds = materialize(
        partitioned.withColumns(
            {col: _local_rank_bounds(keys) for col, keys in levels.items()}
        )
    )
    ends = (
        bounds.groupBy("_range")
        .agg(*[array(F.min(col), F.max(col)).alias(col) for col in levels])
        .collect()
    )
    tie_start, tie_end = _global_rank_bounds("_tie", ends)
    total_rows = lit(sum(row["_tie"][-1].through for row in ends)).cast("bigint")
    group_start, group_end = (
        _global_rank_bounds("_group", ends) if by else (0, total_rows)
    )
    ranks = {
        "rank": tie_start - group_start + 1,
        "tied": tie_end - tie_start,
        "out_of": group_end - group_start,
    }
    return bounds.withColumns(ranks).drop("_value", "_range", *levels)


def with_running_sums(
    rows: DataFrame,
    order: Sequence[str],
    terms: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a running sum per group for each of ``terms``, in ascending order and including the current row.

    Terms must not be null. Rows that tie in ``order`` are accumulated one at a time, as in a ROWS frame.
    """
    window = (
        Window.partitionBy("_range", *by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partitioned = _partition_by_range_id(rows, [F.col(key) for key in [*by, *order]])
    summed = partitioned.withColumns(
        {name: F.sum(term).over(window) for name, term in terms.items()}
    )
    local_sums = materialize(summed.withColumn("_row", monotonically_increasing_id()))
    # Only the last group of a range contributes to later ranges, and only the first group needs an offset.
    first = min_by(struct(*by, *[lit(None).alias(name) for name in terms]), "_row")
    ends = local_sums.groupBy("_range").agg(
        array(first, max_by(struct(*by, *terms), "_row")).alias("ends")
    )
    preceding_ranges = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = {name: f"_carried_{name}" for name in terms}
    offsets = (
        ends.select("_range", inline("ends"))
        .groupBy(*by, "_range")
        .agg(*[F.sum(name).alias(name) for name in terms])
        .select(
            *by,
            "_range",
            *[
                F.sum(name).over(preceding_ranges).alias(offset_cols[name])
                for name in terms
            ],
        )
        .dropna(how="all", subset=list(offset_cols.values()))
    )
    # Safe to broadcast: there are at most two offset rows per partition.
    joined = attach(local_sums, broadcast(offsets), [*by, "_range"])
    totals = {name: F.col(name) + coalesce(offset_cols[name], lit(0)) for name in terms}
    return joined.withColumns(totals).drop("_range", "_row", *offset_cols.values())


def _partition_by_range_id(rows: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Assign a ``_range`` ID by ascending keys and use it as the partition ID, as a window over ``_range`` requires.

    IDs come from a binary search over sampled boundaries. The input partition ID breaks ties to split skewed keys.
    """
    row_count = rows.count()
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_ranges = max(min(num_partitions, row_count // _FEWEST_RANGE_ROWS), 2)
    sort_key = struct(
        *[
            key.alias(f"key_{index}")
            for index, key in enumerate([*keys, spark_partition_id()])
        ]
    )
    keyed = rows.withColumns({"_key": sort_key, "_range": lit(0)})
    range_id = F.col("_range")
    fraction = min(n_ranges * _SAMPLE_PER_RANGE, _MAX_SAMPLE_ROWS, row_count) / max(
        row_count, 1
    )
    sample = (
        keyed.select("_key")
        .sample(fraction, 0)
        .agg(sort_array(collect_list("_key")).alias("keys"))
    )
    splits = F.expr(
        f"transform(sequence(1L, {n_ranges - 1}), at -> get(keys, int(at * size(keys) div {n_ranges})))"
    )
    bounds = sort_array(
        from_json(
            lit(sample.select(to_json(splits)).first()[0]), sample.schema[0].dataType
        )
    )
    for step in (1 << power for power in reversed(range((n_ranges - 1).bit_length()))):
        is_above = get(bounds, range_id + step - 1) < F.col("_key")
        keyed = keyed.withColumn(
            "_range", when(is_above, range_id + step).otherwise(range_id)
        )
    return keyed.drop("_key").repartitionById(n_ranges, "_range")


def _range_partition(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows and add the partition ID as ``_range``. The input partition ID splits skewed keys."""
    tagged = rows.withColumn("_origin", spark_partition_id())
    return (
        tagged.repartitionByRange(*order, "_origin")
        .drop("_origin")
        .withColumn("_range", spark_partition_id())
    )


def _local_rank_bounds(keys: Sequence[str]) -> Column:
    """Count the rows of a range ``before`` and ``through`` the current row's peer group (rows with equal ``keys``)."""
    window = Window.partitionBy("_range").orderBy(*map(asc_nulls_last, keys))
    start = rank().over(window) - 1
    end = F.count("*").over(window)
    return struct(
        start.alias("before"), end.alias("through"), struct(*keys).alias("keys")
    )


def _global_rank_bounds(column: str, ends: Sequence[Row]) -> tuple[Column, Column]:
    """Convert the ``_local_rank_bounds`` counts in ``column`` to counts over all ranges.

    Only a range's first and last peer groups, given in ``ends``, can span a range boundary.
    """
    offset, bounds_by_key, ranges = 0, {}, {}
    for row in sorted(ends, key=lambda row: row["_range"]):
        edge_bounds = []
        for start, end, keys in row[column]:
            normalized_key = tuple(key if key == key else "NaN" for key in keys)
            edge_bounds.append(
                bounds_by_key.setdefault(normalized_key, {"before": offset + start})
            )
            bounds_by_key[normalized_key]["through"] = offset + end
        ranges[row["_range"]] = {"start": offset, "size": end, "ends": edge_bounds}
        offset += end
    range_list = [ranges.get(index) for index in range(max(ranges, default=0) + 1)]
    data_type = "array<struct<start bigint, size bigint, ends array<struct<before bigint, through bigint>>>>"
    meta = nested_literal(range_list, data_type)[F.col("_range")]
    start = F.col(column).before
    end = F.col(column).through
    return (
        when(start == 0, meta["ends"][0]["before"]).otherwise(meta["start"] + start),
        when(end == meta["size"], meta["ends"][1]["through"]).otherwise(
            meta["start"] + end
        ),
    )
