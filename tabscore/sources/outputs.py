"""Versioned storage for job outputs."""

import csv
import io
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tabscore.sources.csv_files import write_csv
from tabscore.sources.files import VersionedFolder, write_text
from tabscore.sources.model_files import Fitted, load_model, save_model
from tabscore.storage import scratch_folder

logger = logging.getLogger(__name__)


class Outputs:
    """Stores named outputs under one folder. Each write publishes a new version that supersedes the previous one.

    If no folder is given, outputs go to a new one under the session's shared checkpoint directory.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder) if folder else scratch_folder(spark, "outputs")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the output has a published version."""
        return VersionedFolder(self.spark, self.path(name)).newest() is not None

    def current(self, name: str) -> str:
        """Return the folder containing the latest version of an output."""
        return VersionedFolder(self.spark, self.path(name)).current()

    def write_csv(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        quote_empty: bool = False,
    ) -> str:
        return self.publish(
            name, lambda folder: write_csv(df, folder, partition_by, quote_empty)
        )

    def write_report(self, name: str, rows: Sequence[Mapping[str, Any]]) -> str:
        """Log a small set of metrics, such as validation errors, and save them as a single CSV file with a header."""
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer, list(rows[0]) if rows else [], lineterminator="\n"
        )
        writer.writeheader()
        writer.writerows(rows)
        logger.info("%s\n%s", name, buffer.getvalue())
        return self.publish(
            name,
            lambda folder: write_text(
                self.spark, f"{folder}/report.csv", buffer.getvalue()
            ),
        )

    def write_model(self, name: str, model: Any) -> str:
        return self.publish(name, lambda folder: save_model(self.spark, model, folder))

    def read_model(self, name: str, model_type: type[Fitted]) -> Fitted:
        return load_model(self.spark, model_type, self.current(name))

    def publish(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Publish a new version of an output using ``write_fn``, and return its folder."""
        folder = VersionedFolder(self.spark, self.path(name)).publish(write_fn)
        logger.info("wrote %s", folder)
        return folder
