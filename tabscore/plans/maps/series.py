"""Resample irregular indicator observations to yearly series, interpolating within each record's array columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    lit,
    make_date,
    posexplode,
)

from tabscore.functions.arrays import interpolate_pairs
from tabscore.operators.lookups import Lookup
from tabscore.operators.ordering import top_n_per_group
from tabscore.sources.map_files import INDICATORS

FIRST_YEAR, LAST_YEAR = 1800, 2008
MIN_OBSERVATIONS = 5
_COLUMN_NAMES = {"lifeExpectancy": "life_expectancy"}


def filter_by_min_observations(records: DataFrame) -> DataFrame:
    """Return the records with at least ``MIN_OBSERVATIONS`` (year, value) pairs for every indicator."""
    return records.filter(
        " and ".join(f"size({name}) >= {MIN_OBSERVATIONS}" for name in INDICATORS)
    )


def resample_yearly(
    records: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Resample each record with enough observations to one row per year, dated 31 December, with all indicators."""
    series = [
        _filled(name, first_year, last_year).alias(_COLUMN_NAMES.get(name, name))
        for name in INDICATORS
    ]
    exploded = filter_by_min_observations(records).select(
        "file_id",
        "record_no",
        "name",
        posexplode(arrays_zip(*series)).alias("place", "values"),
    )
    year_end = make_date(col("place") + first_year, lit(12), lit(31))
    return exploded.select(
        "file_id", "record_no", year_end.alias("year_end"), "name", "values.*"
    )


def region_series(
    regions: DataFrame,
    records: DataFrame,
    indicator: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Return ``indicator`` per region and year, joining on name to the first record with enough observations."""
    if indicator not in INDICATORS:
        raise ValueError(
            f"the indicator must be one of {', '.join(INDICATORS)}, not {indicator!r}"
        )
    deduped = top_n_per_group(
        filter_by_min_observations(records).filter("name is not null"),
        ["name"],
        ["file_id", "record_no"],
    )
    # Join the sparse observations before exploding to one row per year, to keep the join small.
    lookup = Lookup.store(deduped.select("name", indicator))
    joined = lookup.join(
        regions.select("file_id", "feature_no", "name"), ["name"], "inner"
    )
    values = posexplode(_filled(indicator, first_year, last_year)).alias(
        "place", "value"
    )
    return joined.select("file_id", "feature_no", "name", values).select(
        "file_id",
        "feature_no",
        (col("place") + first_year).alias("year"),
        "name",
        "value",
    )


def _filled(indicator: str, first_year: int, last_year: int) -> Column:
    null_series = array_repeat(lit(None).cast("double"), last_year - first_year + 1)
    return coalesce(
        interpolate_pairs(col(indicator), first_year, last_year), null_series
    )
