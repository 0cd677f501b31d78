"""Jobs over ``map_files``. Files containing malformed JSON are skipped entirely."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from tabscore.operators.spatial import box_join, closest_pairs
from tabscore.plans.maps import series
from tabscore.sources.feature_lines import (
    parse_full_features,
    read_feature_lines,
    write_feature_lines,
)
from tabscore.sources.map_files import (
    explode_feature_positions,
    explode_indicator_records,
    extract_map_features,
    parse_files,
    read_map_files,
    unreadable_files,
)
from tabscore.sources.outputs import Outputs
from tabscore.storage import materialize


def indicator_yearly_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resample income, life expectancy and population to yearly values for each record with enough observations.

    Writes the ``unreadable_files`` report.
    """
    return series.resample_yearly(
        explode_indicator_records(
            _parse_and_report(spark, data_dir, output_dir, "indicators")
        )
    )


def map_income_series(
    spark: SparkSession, data_dir: str, indicator: str = "income"
) -> DataFrame:
    """Join every map region, by name, to its yearly series of income, population or lifeExpectancy."""
    regions = _read_and_parse(spark, data_dir, "regions")
    records = _read_and_parse(spark, data_dir, "indicators")
    return series.region_series(
        extract_map_features(regions), explode_indicator_records(records), indicator
    )


def scan_map_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read GeoJSON files of any geometry type into one row per feature. Writes the ``unreadable_files`` report."""
    return extract_map_features(
        _parse_and_report(spark, data_dir, output_dir, "regions", "airports")
    )


def convert_map_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert feature collections to newline-delimited GeoJSON, then read the output back and return every position.

    ``data_dir`` may also be a plain directory of GeoJSON files of any name and size. Writes ``feature_lines`` and
    the ``unreadable_files`` report.
    """
    files = read_map_files(spark, data_dir, "regions", "airports", other_kind="regions")
    parsed = materialize(parse_full_features(files))
    outputs = Outputs(spark, output_dir)
    outputs.write_csv("unreadable_files", unreadable_files(parsed))
    export_path = outputs.publish("feature_lines", partial(write_feature_lines, parsed))
    return explode_feature_positions(read_feature_lines(spark, export_path))


def airport_state_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the airports in each state and compute their centroid."""
    centroid = [avg("x").alias("longitude"), avg("y").alias("latitude")]
    return (
        _read_airports(spark, data_dir)
        .groupBy("state")
        .agg(count("*").alias("airports"), *centroid)
    )


def airports_in_box(
    spark: SparkSession, data_dir: str, half_width: float = 0.08
) -> DataFrame:
    """For each airport, find all other airports within ``half_width`` degrees in both longitude and latitude."""
    if not half_width >= 0:
        raise ValueError("the half-width must not be negative")
    airports = materialize(_read_airports(spark, data_dir).drop("state"))
    pairs = box_join(airports, airports, lit(float(half_width))).filter(
        "key != other_key"
    )
    return pairs.select(
        *_key_columns("key", ""), *_key_columns("other_key", "other_"), "distance"
    )


def closest_airport_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the two closest airports in each state."""
    pairs = closest_pairs(_read_airports(spark, data_dir), "state")
    return pairs.select(
        "state",
        *_key_columns("key", "first_"),
        *_key_columns("other_key", "second_"),
        "distance",
    )


def _read_and_parse(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    return parse_files(read_map_files(spark, data_dir, *kinds), *kinds)


def _parse_and_report(
    spark: SparkSession, data_dir: str, output_dir: str | None, *kinds: str
) -> DataFrame:
    parsed = materialize(_read_and_parse(spark, data_dir, *kinds))
    Outputs(spark, output_dir).write_csv("unreadable_files", unreadable_files(parsed))
    return parsed


def _read_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    points = extract_map_features(_read_and_parse(spark, data_dir, "airports")).filter(
        "geometry_type = 'Point'"
    )
    return points.selectExpr(
        "state", "struct(file_id, feature_no) as key", "longitude as x", "latitude as y"
    )


def _key_columns(key: str, prefix: str) -> list[Column]:
    return [
        col(f"{key}.{field}").alias(f"{prefix}{field}")
        for field in ("file_id", "feature_no")
    ]
