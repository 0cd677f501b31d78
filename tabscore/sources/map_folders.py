"""Read downloaded JSON files of any name and size, laid out as ``KIND/NAME``, as the ``map_files`` table.

A file too large for one row is split into *chunks*. Each is a small document with the same schema, and its record
offset in the file is stored in ``records_before``. JSON Lines files are split across tasks by byte range. Any other
large file has to be streamed by a single task, after which its chunks are repartitioned.
"""

import io
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when, xxhash64

from tabscore.session import task_count
from tabscore.sources.files import qualify_path
from tabscore.sources.json_records import iter_lines_in_range, iter_json_records
from tabscore.sources.raw_files import (
    RawFolder,
    repartition_by_size,
    read_file_text,
    list_files,
    path_segment,
    batch_by_size,
)
from tabscore.storage import materialize

# The JSON key that holds the record array for each kind. Indicator files are a top-level array.
RECORD_ARRAY_KEYS = {"indicators": None, "regions": "features", "airports": "features"}
JSON_LINES_SUFFIX_PATTERN = r"(?i)\.(jsonl|ndjson|geojsonl|geojsons)\z"
SPLIT_BYTES = 16 << 20

_CHUNK_SCHEMA = "file_id long, kind string, body string, records_before long"
_CHUNKS_PER_SPLIT = 32

type Pieces = Iterator[tuple[str, int]]


def read_map_folder(
    spark: SparkSession, folder: str, *kinds: str, other_kind: str | None = None
) -> DataFrame:
    """Read files of the given ``kinds`` (all by default). ``other_kind`` is the fallback for unknown folder names.

    Files ending in .jsonl, .ndjson, .geojsonl or .geojsons are read as one record per line, so a malformed line
    does not invalidate the rest of the file.
    """
    root = qualify_path(spark, folder)
    parent_name = path_segment(-2)
    kind = when(parent_name.isin(*RECORD_ARRAY_KEYS), parent_name).otherwise(
        other_kind or parent_name
    )
    files_df = list_files(spark, root).select(
        "path", "size", xxhash64("path").alias("file_id"), kind.alias("kind")
    )
    files_df = files_df.filter(col("kind").isin(*kinds)) if kinds else files_df
    strategy = when(col("path").rlike(JSON_LINES_SUFFIX_PATTERN), "lines").when(
        col("size") > SPLIT_BYTES, "large"
    )
    sizes = dict(files_df.groupBy(strategy).sum("size").collect())

    small_df = repartition_by_size(files_df.filter(strategy.isNull())).withColumn(
        "body", read_file_text(root, col("path"))
    )
    chunks_df = small_df.selectExpr("file_id", "kind", "body", "0L as records_before")
    if "lines" in sizes:
        chunks_df = chunks_df.union(
            _read_json_lines(files_df.filter(strategy == "lines"), root, sizes["lines"])
        )
    if "large" in sizes:
        chunk_fn = partial(
            _iter_document_chunks, piece_chars=SPLIT_BYTES // _CHUNKS_PER_SPLIT
        )
        large_df = _read_chunks(
            repartition_by_size(files_df.filter(strategy == "large")), root, chunk_fn
        )
        chunks_df = chunks_df.union(
            large_df.repartition(
                _read_task_count(spark, sizes["large"]), "file_id", "records_before"
            )
        )
    return chunks_df


def _read_json_lines(files_df: DataFrame, root: str, size: int) -> DataFrame:
    """Read JSON Lines files, counting lines per split first so that tasks can number them without shuffling them."""

    def add_line_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = RawFolder(root)
        for batch in batches:
            counts = [
                sum(1 for _ in _iter_split_lines(folder, split))
                for split in batch.to_pylist()
            ]
            yield batch.append_column("lines", pa.array(counts, pa.int64()))

    start_offsets = explode(sequence(lit(0), col("size"), lit(SPLIT_BYTES)))
    splits_df = files_df.withColumn("start", start_offsets).withColumn(
        "size", lit(SPLIT_BYTES)
    )
    num_tasks = _read_task_count(files_df.sparkSession, size)
    schema = f"{splits_df.schema.toDDL()}, lines long"
    counts_df = materialize(
        splits_df.repartition(num_tasks).mapInArrow(add_line_counts, schema)
    )
    offset = F.sum("lines").over(Window.partitionBy("path").orderBy("start")) - col(
        "lines"
    )
    return _read_chunks(
        counts_df.withColumn("lines_before", offset).repartition(num_tasks),
        root,
        _iter_line_chunks,
    )


def _read_chunks(
    splits_df: DataFrame, root: str, chunk_fn: Callable[[RawFolder, dict], Pieces]
) -> DataFrame:
    """Apply ``chunk_fn`` to each file or split, passing the chunks to Spark in size-bounded Arrow batches."""

    def build_record_batch(
        split: dict, chunks: list[tuple[str, int]]
    ) -> pa.RecordBatch:
        file_cols = {
            name: pa.repeat(split[name], len(chunks)) for name in ("file_id", "kind")
        }
        return pa.record_batch(
            file_cols | dict(zip(["body", "records_before"], zip(*chunks)))
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = RawFolder(root)
        for split in (split for batch in batches for split in batch.to_pylist()):
            for chunks in batch_by_size(
                chunk_fn(folder, split), lambda chunk: len(chunk[0]), SPLIT_BYTES
            ):
                yield build_record_batch(split, chunks)

    return splits_df.mapInArrow(read_partition, _CHUNK_SCHEMA)


def _iter_split_lines(folder: RawFolder, split: dict) -> Iterator[bytes]:
    with io.BufferedReader(folder.open(split["path"]), 1 << 20) as file:
        yield from iter_lines_in_range(file, split["start"], split["size"])


def _iter_line_chunks(folder: RawFolder, split: dict) -> Pieces:
    for records_before, line in enumerate(
        _iter_split_lines(folder, split), split["lines_before"]
    ):
        yield _build_document(
            split["kind"], [line.decode(errors="replace")]
        ), records_before


def _iter_document_chunks(folder: RawFolder, file: dict, piece_chars: int) -> Pieces:
    """Chunk a file after a full validation pass. An error anywhere rejects the whole file, yielding one empty chunk."""

    def iter_records() -> Iterator[str]:
        with io.TextIOWrapper(
            folder.open(file["path"]), "utf-8", "replace", newline=""
        ) as stream:
            yield from iter_json_records(stream, RECORD_ARRAY_KEYS.get(file["kind"]))

    try:
        is_empty = not sum(1 for _ in iter_records())
    except (ValueError, RecursionError):
        yield "", 0
        return
    records_before = 0
    for records in (
        [[]] if is_empty else batch_by_size(iter_records(), len, piece_chars)
    ):
        yield _build_document(file["kind"], records), records_before
        records_before += len(records)


def _build_document(kind: str, records: list[str]) -> str:
    json_array = f"[{','.join(records)}]"
    array_key = RECORD_ARRAY_KEYS.get(kind)
    return f'{{"{array_key}":{json_array}}}' if array_key else json_array


def _read_task_count(spark: SparkSession, size: int) -> int:
    return task_count(spark, size, SPLIT_BYTES, 4 * SPLIT_BYTES)
