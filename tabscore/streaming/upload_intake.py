"""Streaming ingestion that validates prediction files and tracks each student's latest predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tabscore.sources.uploads import (
    UPLOAD_RECORDS_SCHEMA,
    ParsedUploads,
    upload_records,
)
from tabscore.streaming.tables import AppendOnlyTable, UpsertTable

_FILES_SCHEMA = (
    "student_id string, model string, upload_id bigint, uploaded_at timestamp"
)


class UploadArchive:
    """Parses every uploaded prediction file once and stores its status, predictions and quarantined lines."""

    def __init__(self, spark: SparkSession, folder: str):
        self.records = AppendOnlyTable(spark, folder, UPLOAD_RECORDS_SCHEMA, ["record"])

    def writer(self, uploads: DataFrame) -> DataStreamWriter:
        """Return the archive writer, which deduplicates uploads by ``upload_id`` across files and batches."""
        return self.records.writer(
            upload_records(uploads.dropDuplicates(["upload_id"]))
        )

    def read(self) -> ParsedUploads:
        return ParsedUploads(self.records.read())


class UploadIngestion:
    """Tracks the valid lines of the latest valid file per student and model, regardless of arrival order.

    The state records which upload is current, so replacing a file updates one row, even if the new file has no
    valid lines.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.archive = UploadArchive(spark, f"{folder}/received_uploads")
        self.current = UpsertTable(
            spark,
            f"{folder}/current_uploads",
            _FILES_SCHEMA,
            ["uploaded_at", "upload_id"],
        )

    def writers(self, uploads: DataFrame) -> list[DataStreamWriter]:
        """Return the archive and current-upload writers, both of which must be started.

        The second reads what the first commits, so an upload cannot become current before its lines are stored.
        """
        return [
            self.archive.writer(uploads),
            self.current.writer(ParsedUploads(self.archive.records.follow()).files()),
        ]

    def read(self) -> DataFrame:
        current_uploads = self.current.read()
        lines = (
            self.archive.read()
            .good_lines()
            .join(current_uploads.select("upload_id"), "upload_id", "left_semi")
        )
        return lines.select(
            "student_id", "model", "line_no", "upload_id", "id", "salary_average"
        )
