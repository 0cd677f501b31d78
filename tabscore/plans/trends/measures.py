"""Seasonal means, cumulative and resampled time series, and vector angles by dimension."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    lit,
    month,
    posexplode,
    sqrt,
    timestamp_micros,
    when,
)

from tabscore.functions.numeric import finite
from tabscore.functions.times import (
    MINUTE_MICROS,
    epoch_micros,
    column_epoch_micros,
    utc_day,
    utc_minute_of_day,
)
from tabscore.functions.vectors import angle_from_products, is_complete
from tabscore.operators.ordering import add_row_numbers, with_running_sums
from tabscore.operators.resampling import TimeGrid, resample


def monthly_means(
    df: DataFrame, date_col: str, value_col: str, first_month: int, last_month: int
) -> DataFrame:
    """Average the finite values per calendar month across all years, and over the selected month range."""
    valid_df = df.select(
        month(date_col).alias("month"), finite(col(value_col)).alias("value")
    ).dropna()
    monthly_df = valid_df.groupBy("month").agg(
        F.count("*").alias("row_count"), F.sum("value").alias("total")
    )
    is_selected = col("month").between(first_month, last_month)
    total, count = (
        F.sum(when(is_selected, col(name))) for name in ("total", "row_count")
    )
    return monthly_df.select(
        "month",
        "row_count",
        (col("total") / col("row_count")).alias("mean_value"),
        is_selected.alias("is_selected"),
        monthly_df.agg(total / count).scalar().alias("selected_mean"),
    )


def cumulative_series(events_df: DataFrame, offset: float) -> DataFrame:
    """Compute ``position`` and ``running_total`` per user in time order. Null and non-finite values count as 0."""
    increment = coalesce(finite(col("value")), lit(0.0))
    increments_df = events_df.select(
        "user_id", "ts", "event_id", increment.alias("step")
    )
    sum_exprs = {"position": lit(1), "gained": col("step")}
    cumulative_df = with_running_sums(
        increments_df, ["ts", "event_id", "step"], sum_exprs, by=["user_id"]
    )
    return cumulative_df.select(
        "user_id",
        "position",
        "event_id",
        "step",
        (offset + col("gained")).alias("running_total"),
    )


def resample_events(
    events_df: DataFrame,
    series_col: str,
    start: datetime,
    end: datetime,
    step_minutes: int,
) -> DataFrame:
    """Resample each series at a fixed interval over ``[start, end)``. Timestamp ties use the highest ``event_id``."""
    grid = TimeGrid(
        epoch_micros(start), epoch_micros(end), step_minutes * MINUTE_MICROS
    )
    resampled_df = resample(
        events_df,
        [series_col],
        column_epoch_micros(events_df, "ts"),
        col("value"),
        grid,
        ["event_id"],
    )
    timestamp = timestamp_micros("time")
    return resampled_df.select(
        series_col,
        utc_day(timestamp).alias("day"),
        utc_minute_of_day(timestamp).alias("minute_of_day"),
        "value",
    )


def consecutive_pairs(df: DataFrame, key_col: str, vector_col: str) -> DataFrame:
    """Group valid vectors into non-overlapping pairs in key order, as ``pair``, ``left`` and ``right``."""
    valid_df = df.select(key_col, col(vector_col).alias("vector")).filter(
        is_complete(col("vector"))
    )
    numbered_df, _ = add_row_numbers(valid_df, [key_col])
    left_df, right_df = (
        numbered_df.filter(f"position % 2 = {parity}").selectExpr(
            "(position + 1) div 2 as pair", f"vector as {side}"
        )
        for side, parity in (("left", 1), ("right", 0))
    )
    return left_df.join(right_df, "pair")


def angles_by_dimension(pairs_df: DataFrame) -> DataFrame:
    """Compute the mean angle and distance between paired vectors truncated to D elements, for each D >= 2.

    Running sums within each pair give the dot products for every D in a single pass. Zero vectors are skipped
    because their angle is undefined.
    """
    elements_df = pairs_df.select(
        "pair", posexplode(arrays_zip("left", "right")).alias("place", "both")
    )
    left = col("both.left").cast("double")
    right = col("both.right").cast("double")
    cumulative_window = (
        Window.partitionBy("pair")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    dot, left_norm_sq, right_norm_sq, distance_sq = (
        F.sum(term).over(cumulative_window)
        for term in (
            left * right,
            left * left,
            right * right,
            (left - right) * (left - right),
        )
    )
    prefixes_df = elements_df.filter(left.isNotNull() & right.isNotNull()).select(
        (col("place") + 1).alias("dimension"),
        angle_from_products(dot, left_norm_sq, right_norm_sq).alias("angle"),
        sqrt(distance_sq).alias("distance"),
    )
    return (
        prefixes_df.filter("dimension >= 2 and angle is not null")
        .groupBy("dimension")
        .agg(
            F.count("*").alias("pairs"),
            avg("angle").alias("mean_angle"),
            avg("distance").alias("mean_distance"),
        )
    )
