import math
from datetime import UTC, date, datetime, timedelta

import pytest

from tabscore.functions.times import epoch_micros, column_epoch_micros
from tabscore.plans.trends import measures
from tests.comparison import assert_rows


def test_selected_mean_is_weighted_by_row_count(table):
    days = [
        datetime(2000, 3, 31, 23),
        datetime(2001, 3, 1),
        datetime(2000, 8, 1),
        datetime(2000, 9, 1),
    ]
    rows = list(zip(days, [1, 3, 8, 50]))
    df = table(
        "day timestamp_ntz, value double",
        [*rows, (None, 9), (datetime(2000, 1, 1), math.nan)],
    )
    expected = [(3, 2, 2, True, 4), (8, 1, 8, True, 4), (9, 1, 50, False, 4)]
    assert_rows(measures.monthly_means(df, "day", "value", 3, 8), expected)
    assert (
        measures.monthly_means(df, "day", "value", 1, 2).first().selected_mean is None
    )


def test_cumulative_series_keeps_duplicates_and_sorts_null_timestamps_first(table):
    noon = datetime(2024, 1, 1, 12, tzinfo=UTC)
    rows = [
        (1, noon, 5, 2),
        (1, noon, 5, 2),
        (1, None, 9, math.inf),
        (1, noon, 5, -1),
        (None, noon, 1, None),
    ]
    series_df = measures.cumulative_series(
        table("user_id bigint, ts timestamp, event_id bigint, value double", rows), 100
    )
    expected = [
        (1, 1, 9, 0, 100),
        (1, 2, 5, -1, 99),
        (1, 3, 5, 2, 101),
        (1, 4, 5, 2, 103),
        (None, 1, 1, 0, 100),
    ]
    assert_rows(series_df, expected)


def test_angles_skip_zero_prefixes_and_truncate_to_shorter_vector(table):
    vectors = [
        [1, 0, 0, 5],
        [None, 1],
        [0, 1, 0],
        None,
        [0, 0, 2],
        [math.nan, 1],
        [0, 0, -1],
        [9, 9, 9],
    ]
    pairs_df = measures.consecutive_pairs(
        table("id bigint, v array<float>", list(enumerate(vectors))), "id", "v"
    )
    assert_rows(
        measures.angles_by_dimension(pairs_df),
        [(2, 1, 90, 2**0.5), (3, 2, 135, (2**0.5 + 3) / 2)],
    )


@pytest.mark.parametrize(
    ("kind", "zone"), [("timestamp_ntz", None), ("timestamp", UTC)]
)
def test_resampling_interpolates_from_stored_timestamps(spark, kind, zone):
    midnight = datetime(2024, 3, 1, tzinfo=zone)
    rows = [
        (1, midnight + timedelta(minutes=minutes), 7, value)
        for minutes, value in [(-20, 0.0), (20, 8.0)]
    ]
    events_df = spark.createDataFrame(
        rows, f"event_id bigint, ts {kind}, user_id bigint, value double"
    )
    resampled_df = measures.resample_events(
        events_df,
        "user_id",
        datetime(2024, 2, 29, 23, 30),
        datetime(2024, 3, 1, 0, 45),
        15,
    )
    expected = [(7, date(2024, 2, 29), 1410, 0), (7, date(2024, 2, 29), 1425, 1)]
    assert_rows(
        resampled_df,
        expected
        + [(7, date(2024, 3, 1), *point) for point in [(0, 4), (15, 7), (30, 8)]],
    )


def test_timestamp_ntz_is_preserved_in_session_dst_gap(spark):
    session = spark.newSession()
    timestamps = [
        datetime(2024, 3, 31, 2, 30, 0, 1),
        datetime(1960, 5, 1, 0, 0, 0, 999_999),
    ]
    session.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    df = session.createDataFrame([(ts,) for ts in timestamps], "ts timestamp_ntz")
    assert [
        row[0] for row in df.select(column_epoch_micros(df, "ts")).collect()
    ] == list(map(epoch_micros, timestamps))
