"""A persistent table of each entrant's latest prediction per id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tabscore.functions.numeric import finite
from tabscore.session import run_concurrently
from tabscore.sources.tables import SCHEMAS
from tabscore.streaming.tables import UpsertTable

_COLUMNS = ["student_id", "id", "salary_average", "submitted_at"]


class LatestPredictions:
    """Upserts batches of submissions. Merges are idempotent and independent of batch order.

    Keeps the latest row per key, treating null timestamps as oldest and breaking ties by the highest prediction.
    The quarantine stores each row's maximum ``copies`` in any one batch, so replays do not inflate the count.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = SCHEMAS["submissions"]
        self.table = UpsertTable(
            spark,
            f"{folder}/latest_predictions",
            schema,
            ["submitted_at", "salary_average"],
        )
        self.quarantine = UpsertTable(
            spark, f"{folder}/rows_without_id", f"{schema}, copies long", ["copies"]
        )

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch. Non-finite predictions are stored as null; rows with a null id are quarantined."""
        df = batch.select(*_COLUMNS)
        valid_df = df.filter("id is not null").withColumn(
            "salary_average", finite(col("salary_average"))
        )
        null_id_df = (
            df.filter("id is null").groupBy(*_COLUMNS).agg(count("*").alias("copies"))
        )
        run_concurrently(
            batch.sparkSession,
            lambda: self.table.upsert(valid_df),
            lambda: self.quarantine.upsert(null_id_df),
        )
