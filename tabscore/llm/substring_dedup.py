"""Exact substring deduplication for a corpus, using a depth-limited radix sort of its suffixes.

Suffixes are sorted on their first ``window`` bytes only, most significant digit first. A suffix in a singleton
bucket needs no further sorting, and the groups remaining at full depth are exactly the duplicate windows.

The leading digit of a window is its *anchor*, a hash shared by identical windows and by long runs of consecutive
windows. Each run is therefore shuffled as a single row instead of one row per suffix:

1. Count runs by anchor, without shuffling their bytes. In typical text, most fall in singleton buckets.
2. Partition the remaining runs by anchor as text segments and sort on the raw bytes within each task. A hash match
   alone never marks a window as a duplicate.
3. For skewed buckets, such as those from licence boilerplate, deduplicate the segments and repartition by a longer
   anchor. The last anchor covers the whole window, so every bucket eventually becomes small.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    lit,
    make_valid_utf8,
    octet_length,
    size,
    stack,
    when,
)

from tabscore.functions.arrays import bind
from tabscore.llm.documents import (
    KEY,
    null_safe_left_join,
    key_columns,
    text_or_empty,
    with_findings,
    with_text,
)
from tabscore.llm.scratch import Scratch, stored
from tabscore.llm.spans import between, merge_spans
from tabscore.llm.texts import Texts
from tabscore.llm.window_sort import find_anchor_runs, find_unique_windows
from tabscore.operators.lookups import Lookup

WINDOW_BYTES = 200
BUCKET_RUNS = 1000

# A text segment is identified by its document key and its start offset within that document.
_LOCATION_COLUMNS = (*KEY, "origin")
_LOCATION_SCHEMA = "doc_id long, text_hash long, origin long"


def find_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_BYTES, bucket_runs: int = BUCKET_RUNS
) -> DataFrame:
    """Return each row's size (``n_bytes``), duplicate byte ranges (``removed``) and remaining UTF-8 bytes (``kept``).

    A byte is removed if it lies in a ``window``-byte substring that also occurs elsewhere in the input, including at
    an overlapping position in the same document. All occurrences are removed, and windows never span documents.
    ``bucket_runs`` is the maximum number of runs sorted per bucket; it does not affect the result.

    Null text is treated as empty, and texts shorter than the window are kept. Long texts are never truncated. Each
    row is a separate document regardless of its id, so identical rows count as duplicates of each other. Empty input
    produces an empty result.
    """
    annotated_df = _with_removed_ranges(
        docs.select("doc_id", "text"), window, bucket_runs
    )
    n_bytes = coalesce(octet_length("document.text"), lit(0)).cast("long")
    return annotated_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        "removed",
        _remaining_text().cast("binary").alias("kept"),
    )


def drop_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_BYTES, bucket_runs: int = BUCKET_RUNS
) -> DataFrame:
    """Remove the byte ranges reported by ``find_duplicate_substrings`` from each row's text.

    Nulls are preserved, and partial UTF-8 characters left by the removal are replaced with U+FFFD.
    """
    text = when(size("removed") > 0, make_valid_utf8(_remaining_text())).otherwise(
        col("document.text")
    )
    return with_text(_with_removed_ranges(docs, window, bucket_runs), text)


def _with_removed_ranges(docs: DataFrame, window: int, bucket_runs: int) -> DataFrame:
    if window < 3 or bucket_runs < 1:
        raise ValueError("a window has at least 3 bytes, and a bucket at least one run")
    texts_df = docs.select(
        *key_columns(),
        lit(0).cast("long").alias("origin"),
        lit(1).cast("long").alias("copies"),
        text_or_empty().cast("binary").alias("bytes"),
    )
    anchor_lengths = sorted({window // 3, window - window // 12, window})
    with Scratch(docs.sparkSession, "suffix-sort") as scratch:
        deltas_df = reduce(
            DataFrame.unionByName,
            _duplicate_window_deltas(
                texts_df, window, anchor_lengths, bucket_runs, scratch
            ),
        )
        removed_ranges_df = stored(
            _deltas_to_byte_ranges(deltas_df, window), "repeated-passages"
        )
    return with_findings(docs, removed_ranges_df).withColumn(
        "removed", coalesce("removed", array())
    )


def _duplicate_window_deltas(
    texts_df: DataFrame,
    window: int,
    anchor_lengths: Sequence[int],
    bucket_runs: int,
    scratch: Scratch,
) -> Iterator[DataFrame]:
    """Yield +1/-1 deltas by document offset, whose cumulative sum is positive exactly at duplicate windows.

    Windows that share a bucket are provisionally marked as duplicates, then retracted if a later digit shows they
    are unique. Only unique windows are retracted, so identical segments can be deduplicated without tracking all of
    their locations.
    """
    run_kwargs = {"window": window, "anchor_bytes": anchor_lengths[0]}
    runs_df = texts_df.mapInArrow(
        partial(_emit_anchor_runs, **run_kwargs),
        f"{_LOCATION_SCHEMA}, start long, anchor long, runs long",
    )
    location_aggs = [F.min(name).alias(name) for name in _LOCATION_COLUMNS]
    buckets_df = runs_df.groupBy("anchor").agg(
        F.sum("runs").alias("runs"), *location_aggs, F.min("start").alias("start")
    )
    is_skewed = col("runs") > bucket_runs
    buckets_df = scratch.store(
        buckets_df.filter((col("runs") == 1) | is_skewed).withColumn(
            "anchor", when(is_skewed, col("anchor"))
        )
    )
    singleton_runs_df = (
        buckets_df.filter(~is_skewed)
        .groupBy(*_LOCATION_COLUMNS)
        .agg(collect_list("start").alias("finished"))
    )
    segments_df = scratch.store(
        null_safe_left_join(texts_df, singleton_runs_df, _LOCATION_COLUMNS).mapInArrow(
            partial(_emit_pending_runs, **run_kwargs),
            f"{_LOCATION_SCHEMA}, windows long, anchor long, copies long, bytes binary",
        )
    )
    yield _ranges_to_deltas(segments_df.filter("copies = 1"), 1)

    skewed_anchors = Lookup.store(
        buckets_df.filter(is_skewed).select("anchor", lit(True).alias("full"))
    )
    if skewed_anchors.size:
        flagged_df = skewed_anchors.join(segments_df, ["anchor"])
        distinct_segments = flagged_df.filter("full").groupBy(
            "anchor", "windows", "bytes"
        )
        distinct_segments = scratch.store(
            distinct_segments.agg(F.sum("copies").alias("copies"), *location_aggs)
        )
        segments_df = flagged_df.filter("full is null").drop("full")
        if anchor_lengths[1:]:
            yield _ranges_to_deltas(distinct_segments.filter("copies = 1"), -1)
            yield from _duplicate_window_deltas(
                distinct_segments, window, anchor_lengths[1:], bucket_runs, scratch
            )
        else:
            segments_df = segments_df.unionByName(distinct_segments)
    partitioned_df = (
        segments_df.drop("windows").repartition("anchor").sortWithinPartitions("anchor")
    )
    yield _ranges_to_deltas(
        partitioned_df.mapInArrow(
            partial(_emit_unique_ranges, window=window),
            f"{_LOCATION_SCHEMA}, windows long",
        ),
        -1,
    )


def _ranges_to_deltas(ranges_df: DataFrame, delta: int) -> DataFrame:
    start = col("origin")
    end = col("origin") + col("windows")
    return ranges_df.select(
        *KEY, stack(lit(2), start, lit(delta), end, lit(-delta)).alias("at", "step")
    )


def _deltas_to_byte_ranges(steps: DataFrame, window: int) -> DataFrame:
    """Aggregate the deltas in ``steps`` into the byte ranges to remove from each document.

    Deltas of adjacent ranges cancel out, mostly before the shuffle, leaving only the boundaries of duplicate ranges.
    """
    boundaries_df = (
        steps.groupBy(*KEY, "at").agg(F.sum("step").alias("step")).filter("step != 0")
    )
    offset = col("at").cast("int")
    ranges_df = boundaries_df.groupBy(*KEY).agg(
        collect_list(when(col("step") > 0, offset)).alias("start"),
        collect_list(when(col("step") < 0, offset + window - 1)).alias("end"),
    )
    return ranges_df.select(
        *KEY, merge_spans(arrays_zip("start", "end")).alias("removed")
    )


def _remaining_text() -> Column:
    def extract_kept_segments(data: Column) -> Column:
        return between(
            col("removed"),
            F.length(data),
            lambda pos, length: data.substr(pos, length).cast("string"),
        )

    return concat_ws(
        "", bind(col("document.text").cast("binary"), extract_kept_segments)
    )


def _emit_anchor_runs(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per anchor run. Runs that may match themselves (periodic or merged from copies) count twice."""
    for batch in batches:
        for rows, texts in Texts.of(batch["bytes"]).blocks():
            runs = find_anchor_runs(texts, window, anchor_bytes)
            source_rows = (
                batch[rows].select([*_LOCATION_COLUMNS, "copies"]).take(runs.text)
            )
            weights = 1 + (runs.periodic | (source_rows["copies"].to_numpy() > 1))
            location_columns = {name: source_rows[name] for name in _LOCATION_COLUMNS}
            yield pa.record_batch(
                location_columns
                | {"start": runs.start, "anchor": runs.anchor, "runs": weights}
            )


def _emit_pending_runs(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Emit the runs not listed in ``finished``, along with the bytes their windows cover."""
    for batch in batches:
        for rows, texts in Texts.of(batch["bytes"]).blocks():
            runs = find_anchor_runs(texts, window, anchor_bytes)
            finished_starts = batch["finished"][rows]
            run_offsets = texts.bounds[runs.text] + runs.start
            text_offsets = np.repeat(
                texts.bounds[:-1],
                finished_starts.value_lengths().fill_null(0).to_numpy(),
            )
            is_pending = ~np.isin(
                run_offsets, text_offsets + finished_starts.flatten().to_numpy()
            )
            source_rows = (
                batch[rows]
                .select([*_LOCATION_COLUMNS, "copies"])
                .take(runs.text[is_pending])
            )
            window_counts = (runs.end - runs.start)[is_pending]
            columns = {
                "origin": source_rows["origin"].to_numpy() + runs.start[is_pending],
                "windows": window_counts,
                "anchor": runs.anchor[is_pending],
                "copies": source_rows["copies"],
                "bytes": texts.excerpts(
                    run_offsets[is_pending], window_counts + window - 1
                )
                .arrow()
                .cast(batch["bytes"].type),
            }
            yield pa.record_batch({name: source_rows[name] for name in KEY} | columns)


def _emit_unique_ranges(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Radix sort each bucket and emit the ranges of windows that occur exactly once."""
    for batch in _rebatch_by_bucket(batches):
        segments = Texts.of(batch["bytes"])
        anchors = batch["anchor"].to_numpy()
        copies = batch["copies"].to_numpy()
        rows, starts, ends = find_unique_windows(segments, anchors, copies, window)
        columns = {
            "origin": batch["origin"].to_numpy()[rows] + starts,
            "windows": ends - starts,
        }
        yield pa.record_batch({name: batch[name].take(rows) for name in KEY} | columns)


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by anchor so that no bucket is split across batches."""
    buffered = []
    for batch in batches:
        for rows, _ in Texts.of(batch["bytes"]).blocks():
            block = pa.concat_batches([*buffered, batch[rows]])
            anchors = block["anchor"].to_numpy()
            if last_bucket_start := int(np.searchsorted(anchors, anchors[-1])):
                yield block[:last_bucket_start]
            buffered = [block[last_bucket_start:]]
    yield from buffered
