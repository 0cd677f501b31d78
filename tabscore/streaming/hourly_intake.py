"""Hourly submission counts over a stream that may contain duplicates and arbitrarily late data."""

from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull
from pyspark.sql.streaming import DataStreamWriter

from tabscore.functions.numeric import finite
from tabscore.functions.times import is_after, truncate_to_utc_hour
from tabscore.streaming.tables import LiveAggregate

_HOURLY_COUNTS_SCHEMA = "hour_start timestamp, predictions bigint, missing_predictions bigint, after_deadline bigint"


class HourlySubmissionCounts:
    """Counts distinct submissions per UTC hour.

    There is no watermark, so every distinct row stays in the state store. Each micro-batch looks up only its own rows.
    """

    def __init__(self, spark: SparkSession, folder: str, deadline: datetime | None):
        self.deadline = deadline or datetime.max
        self.counts = LiveAggregate(
            spark, f"{folder}/hourly_intake", _HOURLY_COUNTS_SCHEMA
        )

    def writer(self, submissions: DataFrame) -> DataStreamWriter:
        event_time = col("submitted_at")
        # The state store compares bytes, so add 0.0 to normalise -0.0 to 0.0.
        prediction = (finite(col("salary_average")) + 0.0).alias("salary_average")
        df = submissions.filter(event_time.isNotNull()).select(
            "student_id", "id", prediction, event_time
        )
        deduplicated_df = df.mapInArrow(
            _deduplicate_locally, df.schema
        ).dropDuplicates()
        counts = deduplicated_df.groupBy(
            truncate_to_utc_hour(event_time).alias("hour_start")
        ).agg(
            count("*").alias("predictions"),
            count_if(isnull("salary_average")).alias("missing_predictions"),
            count_if(is_after(event_time, self.deadline)).alias("after_deadline"),
        )
        return self.counts.writer(counts)

    def read(self) -> DataFrame:
        return self.counts.read()


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle to reduce skew.

    Streaming ``dropDuplicates`` has no map-side deduplication, so a heavily duplicated row would overload one task.
    """
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()
