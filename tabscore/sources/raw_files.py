"""List and read raw files on the executors.

Spark's built-in readers list folders on the driver, and skip empty files and names that start with a dot or an
underscore. This module includes every file. Tasks access files through PyArrow, which supports shared local
paths, HDFS, S3, Google Cloud Storage and Azure.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    element_at,
    lit,
    make_valid_utf8,
    split,
    timestamp_millis,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tabscore.session import task_count
from tabscore.sources.files import qualify_path
from tabscore.storage import materialize

_LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "size": pa.int64(),
        "changed": pa.int64(),
        "is_folder": pa.bool_(),
    }
)
_FOLDERS_PER_TASK = 1, 1000
_BYTES_PER_TASK = 1 << 20, 64 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 16 << 10
_BATCH_FILES, _BATCH_BYTES = 10_000, 8 << 20


class RawFolder:
    """Executor-side access to all files under ``root``. Paths use Spark's fully qualified form."""

    def __init__(self, root: str):
        scheme, host, path = re.fullmatch(
            r"([^:]+):(?://([^/]*))?(.*)", root, re.DOTALL
        ).groups("")
        self._system, self._base = FileSystem.from_uri(
            f"{re.sub('^s3[an]$', 's3', scheme)}://{host}{quote(path)}"
        )
        self._root = root

    def entries(self, path: str) -> Iterator[dict]:
        """Yield metadata for a folder's direct children, or for ``path`` itself if it is a file."""
        info = self._system.get_file_info(self._inner(path))
        for entry in (
            [info]
            if info.is_file
            else self._system.get_file_info(FileSelector(info.path))
        ):
            full_path = self._root + entry.path.removeprefix(self._base)
            mtime_ms = (entry.mtime_ns or 0) // 1_000_000
            if entry.type in (FileType.File, FileType.Directory):
                yield {
                    "path": full_path,
                    "size": entry.size,
                    "changed": mtime_ms,
                    "is_folder": not entry.is_file,
                }

    def open(self, path: str) -> pa.NativeFile:
        return self._system.open_input_file(self._inner(path))

    def read(self, path: str) -> bytes:
        with self.open(path) as file:
            return file.read()

    def _inner(self, path: str) -> str:
        return self._base + path.removeprefix(self._root)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list each file's ``path``, ``size`` and mtime (``changed``) under the fully qualified ``root``.

    Each directory level is listed in parallel. The listing is materialized, so all reads see the same files.
    """

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = RawFolder(root)
        entries = (
            entry
            for batch in batches
            for path in batch["path"].to_pylist()
            for entry in folder.entries(path)
        )
        return (
            pa.RecordBatch.from_pylist(list(rows), _LISTING_SCHEMA)
            for rows in batched(entries, _BATCH_FILES)
        )

    level_dfs = []
    folders_df = spark.range(1, numPartitions=1).select(lit(root).alias("path"))
    pending_count = 1
    while pending_count:
        partitioned_df = folders_df.repartition(
            task_count(spark, pending_count, *_FOLDERS_PER_TASK), "path"
        )
        level_dfs.append(
            materialize(
                partitioned_df.mapInArrow(
                    list_children, from_arrow_schema(_LISTING_SCHEMA)
                )
            )
        )
        folders_df = level_dfs[-1].where("is_folder")
        pending_count = folders_df.count()
    files_df = reduce(DataFrame.union, level_dfs).where("not is_folder")
    return files_df.select("path", "size", timestamp_millis("changed").alias("changed"))


def repartition_by_size(files_df: DataFrame) -> DataFrame:
    """Repartition a listing of files or splits, deriving the partition count from their total ``size``."""
    total_bytes = (
        files_df.agg(F.sum(col("size") + _FILE_OPEN_COST_BYTES)).first()[0] or 0
    )
    return files_df.repartition(
        task_count(files_df.sparkSession, total_bytes, *_BYTES_PER_TASK)
    )


def read_file_text(root: str, path: Column) -> Column:
    """Return a column of file contents as text, replacing invalid UTF-8. No file is opened if the column is unused."""

    @arrow_udf("binary")
    def read_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        folder = RawFolder(root)
        for paths in batches:
            for contents in batch_by_size(
                map(folder.read, paths.to_pylist()), len, _BATCH_BYTES
            ):
                yield pa.array(contents, pa.binary())

    return make_valid_utf8(read_contents(path).cast("string"))


def batch_by_size(
    items: Iterable, size_fn: Callable[..., int], target_size: int
) -> Iterator[list]:
    """Group consecutive items into batches, yielding each as soon as its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        if (batch_size := batch_size + size_fn(item)) >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def path_segment(index: int) -> Column:
    return element_at(split("path", "/"), index)


def read_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a submission folder as the ``uploads`` table. A modified file counts as a new upload."""
    root = qualify_path(spark, folder)
    return repartition_by_size(list_files(spark, root)).select(
        xxhash64("path", "changed").alias("upload_id"),
        path_segment(-1).alias("file_name"),
        col("changed").alias("uploaded_at"),
        read_file_text(root, col("path")).alias("body"),
    )
