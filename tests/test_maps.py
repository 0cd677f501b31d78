import json
from datetime import date

import pytest

from tabscore.plans.maps import jobs, sql
from tests.comparison import assert_matches_sql, assert_rows, delivered

CONSTANT_SERIES = [[year, 1] for year in range(1900, 1905)]
RING = [[0, 0], [1e-7, -1], [-1, 1], [0, 0]]


def record(name, income=CONSTANT_SERIES, **overrides) -> dict:
    return {
        "name": name,
        "income": income,
        "lifeExpectancy": CONSTANT_SERIES,
        "population": CONSTANT_SERIES,
    } | overrides


def feature(name, geometry_type=None, coordinates=None, **properties) -> dict:
    geometry = (
        {"coordinates": coordinates, "type": geometry_type} if geometry_type else None
    )
    return {"properties": {"name": name, **properties}, "geometry": geometry}


def collection(*features, **json_options) -> str:
    return json.dumps(
        {"type": "FeatureCollection", "features": features}, **json_options
    )


RECORDS = [
    record("Åland", CONSTANT_SERIES[:4]),
    record("Åland", [[1810, 0], [1790, 100], [1805, None], [None, 7], [1810, 300]]),
    record("Åland"),
    record(None, [[None, None]] * 5),
    record("Thin", population=None),
]
REGIONS = collection(
    feature("Åland", "Polygon", [RING, RING]),
    feature("Åland"),
    feature("Thin", "MultiPolygon", [[RING], [RING]]),
    indent=2,
)
AIRPORTS = collection(
    feature("a", "Point", [0, 0], state="S"),
    feature("gone", state="S"),
    feature("b", "Point", [0.08, -0.08], state="S"),
    feature("b", "Point", [0.08, -0.08], state="S"),
    feature(None, "Point", [0.1601, 0]),
)
# These malformed documents are synthetic test data.
MALFORMED_DOCUMENTS = [
    None,
    "",
    AIRPORTS[:-1],
    AIRPORTS[:-2],
    AIRPORTS.replace('"', "'"),
]
MALFORMED_DOCUMENTS += [AIRPORTS + suffix for suffix in ("}", " x", AIRPORTS)]


@pytest.fixture
def data(data_folder):
    files = [
        ("indicators", json.dumps(RECORDS)),
        ("regions", REGIONS),
        ("airports", f"\n {AIRPORTS}\r\n"),
    ]
    files += [
        ("airports", collection()),
        ("indicators", "[]"),
        ("indicators", json.dumps(RECORDS)[:-1]),
    ]
    files += [("airports", body) for body in MALFORMED_DOCUMENTS]
    return data_folder(
        map_files=[(file_id, *file) for file_id, file in enumerate(files, start=1)]
    )


def test_series_are_interpolated_from_valid_pairs(spark, data, output_dir):
    series_df = jobs.indicator_yearly_series(spark, data, output_dir)
    assert_matches_sql(series_df, data, sql.YEARLY_SERIES)
    first_year_df = series_df.filter(series_df.year_end == date(1800, 12, 31)).select(
        "record_no", "name", "income"
    )
    assert_rows(first_year_df, [(2, "Åland", 200), (3, "Åland", 1), (4, None, None)])
    assert [row["file_id"] for row in delivered(output_dir, "unreadable_files")] == [
        "6"
    ]


def test_regions_join_first_valid_record_by_name(spark, data):
    assert_rows(
        jobs.map_income_series(spark, data).filter("year = 1805"),
        [(2, n, 1805, "Åland", 250) for n in (1, 2)],
    )
    assert {
        row.value
        for row in jobs.map_income_series(spark, data, "lifeExpectancy").collect()
    } == {1}
    with pytest.raises(ValueError, match="indicator"):
        jobs.map_income_series(spark, data, "happiness")


def test_feature_scan_skips_malformed_files(spark, data, output_dir):
    features_df = jobs.scan_map_features(spark, data, output_dir)
    assert_matches_sql(features_df, data, sql.MAP_FEATURES)
    assert [row.vertex_count for row in sorted(features_df.collect())] == [
        8,
        0,
        8,
        1,
        0,
        1,
        1,
        1,
    ]
    assert len(delivered(output_dir, "unreadable_files")) == len(MALFORMED_DOCUMENTS)


def test_airport_spatial_queries(spark, data):
    pairs_df = jobs.airports_in_box(spark, data).select(
        "feature_no", "other_feature_no"
    )
    assert_rows(pairs_df, [(1, 3), (1, 4), (3, 1), (3, 4), (4, 1), (4, 3)])
    assert jobs.airports_in_box(spark, data, half_width=0.2).count() == 12
    assert_rows(jobs.closest_airport_pair(spark, data), [("S", 3, 3, 3, 4, 0)])
    assert_matches_sql(
        jobs.airport_state_centroids(spark, data), data, sql.STATE_CENTROIDS
    )
