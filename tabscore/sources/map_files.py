"""Read and parse downloaded JSON files: GeoJSON feature collections and indicator time series."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    regexp_count,
    repeat,
    when,
)

from tabscore.functions.arrays import bind
from tabscore.functions.literals import nested_literal
from tabscore.session import spread
from tabscore.sources.map_folders import read_map_folder
from tabscore.sources.tables import has_table, read_table, table_path

INDICATORS = ("income", "lifeExpectancy", "population")
INDICATOR_RECORDS_SCHEMA = f"array<struct<name: string, {', '.join(f'{name}: array<array<double>>' for name in INDICATORS)}>>"

# The nesting depth of coordinates varies by geometry type, so they are kept as JSON strings.
FEATURE_SCHEMA = "properties struct<name: string, state: string>, geometry struct<type: string, coordinates: string>"
FEATURE_COLLECTION_SCHEMA = f"struct<features: array<struct<{FEATURE_SCHEMA}>>>"
# Array levels to add to each geometry type to match MultiPolygon nesting (polygons, rings, positions).
MISSING_NESTING_LEVELS = {
    "Point": 3,
    "MultiPoint": 2,
    "LineString": 2,
    "MultiLineString": 1,
    "Polygon": 1,
    "MultiPolygon": 0,
}

SCHEMAS_BY_KIND = {
    "indicators": INDICATOR_RECORDS_SCHEMA,
    "regions": FEATURE_COLLECTION_SCHEMA,
    "airports": FEATURE_COLLECTION_SCHEMA,
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_POSITION_START_PATTERN = r"\[\s*-?[0-9]"


def read_map_files(
    spark: SparkSession, data_dir: str, *kinds: str, other_kind: str | None = None
) -> DataFrame:
    """Read ``map_files`` of the given kinds, one row per file or chunk, with its record offset in ``records_before``.

    If ``other_kind`` is set, raw files need not be in a folder named after their kind, or even under ``map_files``.
    """
    use_data_dir = other_kind and not has_table(spark, data_dir, "map_files")
    path = data_dir if use_data_dir else table_path(spark, data_dir, "map_files")
    if not path.endswith((".parquet", ".csv")):
        return read_map_folder(spark, path, *kinds, other_kind=other_kind)
    files_df = spread(read_table(spark, data_dir, "map_files"), "file_id")
    return files_df.filter(col("kind").isin(*kinds)).withColumn(
        "records_before", lit(0)
    )


def parse_strict_json(json_col: Column, data_type: str) -> Column:
    """Parse a JSON string as ``data_type``, returning null unless the entire string is valid.

    On its own, ``from_json`` returns partial results for truncated input and ignores anything after the first
    value. Wrapping the input in an outer object detects both cases.
    """
    wrapped = concat(lit('{"document":'), json_col, lit(',"closed":true}'))
    parsed = from_json(
        wrapped,
        f"document {data_type}, closed boolean, damage string",
        _STRICT_JSON_OPTIONS,
    )
    return bind(
        parsed,
        lambda wrapper: when(
            wrapper["closed"] & wrapper["damage"].isNull(), wrapper["document"]
        ),
    )


def parse_files(files_df: DataFrame, *kinds: str) -> DataFrame:
    """Parse files of the given kinds into ``document`` and add a ``has_body`` flag. The kinds must share a schema."""
    (schema,), body = {SCHEMAS_BY_KIND[kind] for kind in kinds}, col("body")
    parsed_cols = [
        body.isNotNull().alias("has_body"),
        parse_strict_json(body, schema).alias("document"),
    ]
    return files_df.filter(col("kind").isin(*kinds)).select(
        "file_id", "kind", "records_before", *parsed_cols
    )


def unreadable_files(parsed_df: DataFrame) -> DataFrame:
    """Return the files or lines that failed to parse, with a ``reason`` of no_body or invalid_json."""
    reason = when(col("has_body"), "invalid_json").otherwise("no_body")
    return parsed_df.filter("document is null").select(
        "file_id", "kind", reason.alias("reason")
    )


def explode_indicator_records(parsed_df: DataFrame) -> DataFrame:
    """Return one row per record: ``file_id``, 1-based ``record_no``, ``name`` and [year, value] pairs per indicator."""
    return _numbered(parsed_df, "document", "record").select(
        "file_id", "record_no", "record.*"
    )


def explode_features(parsed_df: DataFrame) -> DataFrame:
    """Return one row per GeoJSON ``feature``, with its ``file_id`` and 1-based ``feature_no``."""
    return _numbered(parsed_df, "document.features", "feature")


def extract_map_features(parsed_df: DataFrame) -> DataFrame:
    return describe_features(explode_features(parsed_df))


def describe_features(features_df: DataFrame) -> DataFrame:
    """Return each feature's name, state, geometry type and vertex count, plus longitude and latitude for points."""
    geometry_type = col("feature.geometry.type")
    coordinates = col("feature.geometry.coordinates")
    position = when(geometry_type == "Point", from_json(coordinates, "array<double>"))
    return features_df.withColumn("position", position).select(
        "file_id",
        "feature_no",
        "feature.properties.name",
        "feature.properties.state",
        geometry_type.alias("geometry_type"),
        coalesce(regexp_count(coordinates, lit(_POSITION_START_PATTERN)), lit(0)).alias(
            "vertex_count"
        ),
        get("position", 0).alias("longitude"),
        get("position", 1).alias("latitude"),
    )


def explode_feature_positions(features_df: DataFrame) -> DataFrame:
    """Return one row per feature position, with 1-based polygon, ring and vertex indices. A line counts as a ring.

    A feature without positions produces one row with all three indices set to 0.
    """
    geometry_type = col("feature.geometry.type")
    coordinates = col("feature.geometry.coordinates")
    missing_levels = nested_literal(MISSING_NESTING_LEVELS, "map<string, int>")[
        geometry_type
    ]
    normalized = concat(
        repeat(lit("["), missing_levels), coordinates, repeat(lit("]"), missing_levels)
    )
    polygons = when(
        coordinates.rlike(_POSITION_START_PATTERN),
        from_json(normalized, "array<array<array<array<double>>>>"),
    )
    feature_cols = [
        "file_id",
        "feature_no",
        "feature.properties.*",
        geometry_type.alias("geometry_type"),
    ]
    df = features_df.select(*feature_cols, polygons.alias("part")).withColumn(
        "first", isnotnull("part").cast("int")
    )
    df = df.withColumn("part", coalesce("part", array(array(array(lit(None))))))
    index_names = ["polygon_no", "ring_no", "vertex_no"]
    for index_name in index_names:
        df = df.select(
            *df.drop("part").columns, posexplode("part").alias(index_name, "part")
        )
    index_cols = [
        (col(index_name) + col("first")).alias(index_name) for index_name in index_names
    ]
    position_cols = [
        get("part", 0).alias("longitude"),
        get("part", 1).alias("latitude"),
    ]
    return df.select(
        "file_id",
        "feature_no",
        *index_cols,
        "name",
        "state",
        "geometry_type",
        *position_cols,
    )


def _numbered(parsed_df: DataFrame, array_col: str, name: str) -> DataFrame:
    # With a non-outer explode, Spark would add an empty-array filter that parses every file a second time.
    exploded_df = parsed_df.select(
        "file_id", "records_before", posexplode_outer(array_col).alias("place", name)
    )
    record_no = (col("records_before") + col("place") + 1).cast("int")
    return exploded_df.dropna(subset="place").select(
        "file_id", record_no.alias(f"{name}_no"), name
    )
