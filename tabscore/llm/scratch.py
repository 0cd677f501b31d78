"""Temporary storage for the intermediate tables of multi-pass jobs."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tabscore.storage import scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Compressed Parquet tables in a new folder inside ``spark.checkpoint.dir``, where they outlive any executor.

    Unlike a checkpoint, a table can be read by column and has a known size. Used in a ``with`` block, the folder is
    removed at the end; results that are needed for longer must be stored elsewhere by then.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = scratch_folder(spark, purpose)
        self._numbers = count()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and clean up its shuffle files, which will not be read again."""
        path = f"{self._folder}/{next(self._numbers)}"
        with _temporarily_enable(self._spark, _SHUFFLE_CLEANUP_CONF):
            df.write.option("parquet.block.size", 16 << 20).parquet(
                path, compression="zstd"
            )
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as a table in the shared checkpoint directory, without deleting it afterwards."""
    return Scratch(df.sparkSession, purpose).store(df)


@contextmanager
def _temporarily_enable(spark: SparkSession, setting: str) -> Iterator[None]:
    original_value = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, original_value)
