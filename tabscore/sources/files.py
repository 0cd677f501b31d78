"""Helpers for small files and versioned folders on any file system that Spark supports.

Nothing here deletes or overwrites data. A result is replaced by publishing a new version, so readers never
see a partial write, and a failed run leaves the last good version in place.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

_COMPLETE = "_COMPLETE"
_VERSION_DIGITS = 8


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(child.getPath().getName() for child in fs.listStatus(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, as it appears in file listings."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


@dataclass(frozen=True)
class VersionedFolder:
    """Manages the version folders ``v00000001``, ``v00000002``, ... under ``root``. Not safe for concurrent writers."""

    spark: SparkSession
    root: str

    def publish(self, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` with the next unused version folder, then mark that folder complete and return it."""
        last_version = max(
            (int(name[1 : 1 + _VERSION_DIGITS]) for name in self._names()), default=0
        )
        folder = f"{self.root}/v{last_version + 1:0{_VERSION_DIGITS}d}"
        write_fn(folder)
        write_text(self.spark, f"{folder}/{_COMPLETE}", "")
        return folder

    def complete(self) -> list[str]:
        """Return the published folders, oldest first, excluding incomplete writes."""
        return list(self.newest_first())[::-1]

    def newest_first(self) -> Iterator[str]:
        """Iterate over the published folders, newest first, checking completion markers lazily."""
        folders = (f"{self.root}/{name}" for name in reversed(self._names()))
        return (
            folder for folder in folders if exists(self.spark, f"{folder}/{_COMPLETE}")
        )

    def newest(self) -> str | None:
        return next(self.newest_first(), None)

    def current(self) -> str:
        """Return the latest published folder, or raise ``FileNotFoundError`` if there is none."""
        if (folder := self.newest()) is None:
            raise FileNotFoundError(f"nothing has been published in {self.root}")
        return folder

    def _names(self) -> list[str]:
        names = list_child_names(self.spark, self.root)
        return [
            name
            for name in names
            if name[0] == "v" and name[1 : 1 + _VERSION_DIGITS].isdigit()
        ]


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
