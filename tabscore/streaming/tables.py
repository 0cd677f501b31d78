"""Append-only and stateful streaming tables, with commits and state managed by Spark.

Append-only tables use Spark's file sink, whose metadata log exposes each batch to readers exactly once. Mutable rows
are keyed state in Spark's state store, so a batch's cost depends only on the keys it touches. No watermark is set,
because late data must never be dropped. A table's checkpoint is stored next to its directory as ``FOLDER_progress``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, expr, lit, row_number, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tabscore.sources.files import list_child_names, exists, make_folder
from tabscore.sources.tables import literal_table
from tabscore.streaming.inbox import read_folder_stream, read_folder


@dataclass(frozen=True)
class AppendOnlyTable:
    """A Parquet table that a stream appends to. Columns in ``partition_by`` must come last in ``schema``."""

    spark: SparkSession
    folder: str
    schema: str
    partition_by: Sequence[str] = ()

    def writer(self, df: DataFrame) -> DataStreamWriter:
        writer = df.select(
            *StructType.fromDDL(self.schema).names
        ).writeStream.partitionBy(*self.partition_by)
        return writer.format("parquet").options(
            path=self.folder, checkpointLocation=f"{self.folder}_progress"
        )

    def read(self) -> DataFrame:
        return read_folder(self.spark, self.folder, self.schema)

    def follow(self) -> DataFrame:
        """Read existing and new rows as a stream. Only committed batches are visible."""
        return read_folder_stream(self.spark, self.folder, self.schema)


@dataclass(frozen=True)
class LiveAggregate:
    """A streaming ``groupBy`` of counts, sums and maxima whose result is read directly from the state store.

    ``schema`` lists the grouping keys followed by the aggregates, which must be distinct and non-constant. ``present``
    is an optional row-wise transform that derives output columns from them.

    For non-Spark consumers, each micro-batch also appends its updated rows to a Parquet changelog in ``folder``, with
    its ID in ``batch``. The row with the highest batch ID per key is current. Retrying a failed batch
    can only duplicate that batch's own rows in the changelog.
    """

    spark: SparkSession
    folder: str
    schema: str
    present: Callable[[DataFrame], DataFrame] = lambda df: df

    def writer(self, aggregated_df: DataFrame) -> DataStreamWriter:
        writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
            self.record_changes
        )
        return writer.option("checkpointLocation", self.checkpoint)

    def record_changes(self, batch_df: DataFrame, batch_id: int) -> None:
        self.present(batch_df).withColumn("batch", expr(f"{batch_id}L")).write.parquet(
            self.folder, mode="append"
        )

    def read(self) -> DataFrame:
        """Read the state as of the last committed batch. The cost is independent of the number of batches."""
        if not any(
            map(str.isdigit, list_child_names(self.spark, f"{self.checkpoint}/commits"))
        ):
            return self.present(literal_table(self.spark, [], self.schema))
        state_df = self.spark.read.format("statestore").load(self.checkpoint)
        schema = StructType.fromDDL(self.schema)
        # The state store names aggregates after their functions, so they must be matched by position.
        num_keys = len(state_df.schema["key"].dataType)
        renamed_df = state_df.select(
            col("key").cast(schema[:num_keys]), col("value").cast(schema[num_keys:])
        )
        return self.present(renamed_df.select("key.*", "value.*"))

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}_progress"


class UpsertTable:
    """Keeps the latest row per key, ordered by ``newest_by`` descending with nulls last. Other columns form the key.

    The result is unaffected by arrival order or duplicate delivery.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, newest_by: Sequence[str]
    ):
        types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(schema)
        }
        self.schema = schema
        self.newest_by = newest_by
        self.keys = [name for name in types if name not in newest_by]
        key_ddl, value_ddl = (
            ", ".join(f"{name} {types[name]}" for name in names)
            for names in (self.keys, newest_by)
        )
        columns = [f"newest.{name}" if name in newest_by else name for name in types]
        self.state = LiveAggregate(
            spark,
            folder,
            f"{key_ddl}, newest struct<{value_ddl}>",
            lambda df: df.select(columns),
        )

    def writer(self, df: DataFrame) -> DataStreamWriter:
        return self.state.writer(
            df.groupBy(*self.keys).agg(F.max(struct(*self.newest_by)).alias("newest"))
        )

    def upsert(self, batch_df: DataFrame) -> None:
        """Upsert a static DataFrame. Write to a table with either this method or ``writer``, never both.

        Starting a stream per batch would restore the full state each time. Instead, the batch is compared with the
        table's Parquet changelog, and new or updated rows are appended with the next ``batch`` ID.
        """
        changelog_df = self._changes()
        batch_id = lit(
            changelog_df.selectExpr("coalesce(max(batch) + 1, 0)").first()[0]
        ).cast("long")
        incoming_df = batch_df.withColumn("batch", batch_id).to(changelog_df.schema)
        make_folder(self.state.spark, self._upsert_mark)
        changed_df = self._greatest(changelog_df.union(incoming_df)).filter(
            col("batch") == batch_id
        )
        changed_df.write.parquet(self.state.folder, mode="append")

    def read(self) -> DataFrame:
        if exists(self.state.spark, self._upsert_mark):
            return self._greatest(self._changes()).drop("batch")
        return self.state.read()

    @property
    def _upsert_mark(self) -> str:
        return f"{self.state.folder}_upserted"

    def _changes(self) -> DataFrame:
        return read_folder(
            self.state.spark, self.state.folder, f"{self.schema}, batch long"
        )

    def _greatest(self, df: DataFrame) -> DataFrame:
        """Return the latest row per key, breaking ties by the earliest batch.

        Each task keeps only one row per key before the shuffle.
        """
        # Put string keys last: sorting is fastest when a numeric key decides most comparisons.
        keys = sorted(self.keys, key=lambda name: dict(df.dtypes)[name] == "string")
        window = Window.partitionBy(*keys).orderBy(
            *map(desc_nulls_last, self.newest_by), "batch"
        )
        return (
            df.withColumn("_place", row_number().over(window))
            .filter("_place = 1")
            .drop("_place")
        )
