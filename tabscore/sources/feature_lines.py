"""Read and write newline-delimited GeoJSON, which, unlike a FeatureCollection, is splittable across tasks.

Each line is a Feature that also carries the ``file_id`` of its source collection and its ``feature_no`` within it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, parse_json, struct, when

from tabscore.sources.map_files import (
    FEATURE_SCHEMA,
    FEATURE_COLLECTION_SCHEMA,
    explode_features,
    parse_strict_json,
)

# The variant type preserves arbitrary JSON content and full numeric precision.
_FULL_FEATURES_SCHEMA = "struct<features: array<struct<id: variant, bbox: variant, properties: variant, geometry: variant>>>"


def parse_full_features(files_df: DataFrame) -> DataFrame:
    """Parse feature collections as strictly as ``parse_files``, but preserve all properties and full geometries."""
    body = col("body")
    document = when(
        parse_strict_json(body, FEATURE_COLLECTION_SCHEMA).isNotNull(),
        parse_strict_json(body, _FULL_FEATURES_SCHEMA),
    )
    return files_df.withColumns(
        {"has_body": body.isNotNull(), "document": document}
    ).drop("body")


def write_feature_lines(parsed: DataFrame, folder: str) -> None:
    """Write the features from ``parse_full_features`` to a new folder, including ``id`` and ``bbox`` if present."""
    json_null = parse_json(lit("null"))
    required_cols = [
        coalesce(f"feature.{name}", json_null).alias(name)
        for name in ("properties", "geometry")
    ]
    columns = [
        lit("Feature").alias("type"),
        "file_id",
        "feature_no",
        "feature.id",
        "feature.bbox",
        *required_cols,
    ]
    explode_features(parsed).select(*columns).write.json(
        folder, encoding="UTF-8", lineSep="\n", ignoreNullFields=True
    )


def read_feature_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a newline-delimited GeoJSON file or folder into the ``explode_features`` schema. Fail on malformed lines."""
    lines_df = spark.read.schema(
        f"file_id bigint, feature_no int, {FEATURE_SCHEMA}"
    ).json(path, mode="FAILFAST")
    return lines_df.select(
        "file_id", "feature_no", struct("properties", "geometry").alias("feature")
    )
