"""Trend jobs for the ``orders``, ``events`` and ``embeddings`` tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tabscore.plans.trends import measures
from tabscore.sources.outputs import Outputs
from tabscore.sources.tables import read_table
from tabscore.storage import materialize


def month_of_year_means(
    spark: SparkSession, data_dir: str, first_month: int = 3, last_month: int = 8
) -> DataFrame:
    """Average the order totals by month of the year, and over a selected range of months."""
    orders_df = read_table(spark, data_dir, "orders")
    return measures.monthly_means(
        orders_df, "o_orderdate", "o_totalprice", first_month, last_month
    )


def running_totals(
    spark: SparkSession, data_dir: str, offset: float = 100.0
) -> DataFrame:
    """Compute the running total of each user's event values, starting from ``offset``."""
    return measures.cumulative_series(read_table(spark, data_dir, "events"), offset)


def resample_event_series(
    spark: SparkSession,
    data_dir: str,
    series: str = "event_type",
    start: datetime = datetime(2024, 1, 1),
    end: datetime = datetime(2024, 2, 1),
    step_minutes: int = 1,
) -> DataFrame:
    """Resample each irregular event series at a fixed interval over ``[start, end)``."""
    return measures.resample_events(
        read_table(spark, data_dir, "events"), series, start, end, step_minutes
    )


def mean_angle_by_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the mean angle between paired vectors as a function of their dimension. Writes ``mean_angles``."""
    pairs_df = measures.consecutive_pairs(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    angles_df = materialize(measures.angles_by_dimension(pairs_df).orderBy("dimension"))
    Outputs(spark, output_dir).write_csv("mean_angles", angles_df)
    return angles_df
