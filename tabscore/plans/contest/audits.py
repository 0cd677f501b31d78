"""Submission audits: coverage, errors by segment and scores over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from tabscore.functions.metrics import rmspe
from tabscore.functions.numeric import finite
from tabscore.functions.times import utc_day
from tabscore.operators.lookups import Lookup
from tabscore.session import task_count

# 2**14 HyperLogLog registers give a standard error of 0.8%, so estimates are almost certainly within 5%.
_SKETCH_LOG_SIZE = 14
_TASK_ROWS = 50_000, 1_000_000


def compute_coverage(submissions: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Count each entrant's rows with null, unknown and matched ids, and flag whether the entrant can be scored."""
    # Pre-aggregate resubmissions to one row per entrant and id before the join.
    id_counts = submissions.groupBy("student_id", "id").agg(
        count("*").alias("copies"),
        count_if(finite(col("salary_average")).isNull()).alias("missing"),
    )
    actuals = Lookup.measure(
        ground_truth.select("id", col("salary_average").alias("actual"))
    )
    joined = actuals.join(id_counts, ["id"], history=submissions)
    has_id = col("id").isNotNull()
    is_matched = col("actual").isNotNull()

    def sum_if(condition: Column, count_col: str = "copies") -> Column:
        return F.sum(when(condition, col(count_col)).otherwise(0))

    return (
        joined.groupBy("student_id")
        .agg(
            F.sum("copies").alias("total_rows"),
            sum_if(~has_id).alias("null_id_rows"),
            sum_if(has_id & ~is_matched).alias("unknown_id_rows"),
            sum_if(is_matched).alias("matched_rows"),
            count_if(is_matched).alias("matched_ids"),
            count_if(has_id & (col("copies") > 1)).alias("repeated_ids"),
            sum_if(is_matched, "missing").alias("missing_predictions"),
            sum_if(col("actual") == 0).alias("zero_truth_rows"),
        )
        .withColumn("scorable", expr("matched_rows > 0 and missing_predictions = 0"))
    )


def segment_errors(
    submissions: DataFrame, ground_truth: DataFrame, segment_cols: list[str]
) -> DataFrame:
    """Compute the relative error per segment across all entrants, using finite predictions with non-zero actuals.

    ``ground_truth`` has one row per id, with its ``actual`` value and the ``segment_cols``.
    """
    scorable = ground_truth.filter("actual != 0")
    # Use each segment's lowest id as a surrogate key to keep the lookup and the shuffled rows narrow.
    segments = Lookup.store(
        scorable.groupBy(*segment_cols).agg(F.min("id").alias("segment_no"))
    )
    lookup = Lookup.store(
        segments.attach(scorable, segment_cols).select("id", "actual", "segment_no")
    )
    predicted = col("salary_average")
    actual = col("actual")
    valid_submissions = submissions.filter(finite(predicted).isNotNull())
    # Entrants rarely repeat within a segment, so map-side aggregation would hold most of the scanned rows in memory.
    num_partitions = task_count(
        submissions.sparkSession, submissions.count(), *_TASK_ROWS
    )

    # Two distinct counts in one aggregation would triple every row, so test rows are counted separately.
    errors = (
        lookup.join(valid_submissions, ["id"], "inner")
        .repartition(num_partitions, "segment_no", "student_id")
        .groupBy("segment_no")
        .agg(
            count("*").alias("predictions"),
            count_distinct("student_id").alias("entrants"),
            rmspe(actual, predicted).alias("rmspe"),
            (100 * avg((predicted - actual) / actual)).alias("mean_pct_error"),
        )
    )
    test_row_counts = (
        lookup.rows.join(valid_submissions.select("id").distinct(), "id")
        .groupBy("segment_no")
        .count()
    )
    return (
        segments.rows.join(errors, "segment_no")
        .join(test_row_counts.withColumnRenamed("count", "test_rows"), "segment_no")
        .select(
            *segment_cols,
            "predictions",
            "entrants",
            "test_rows",
            "rmspe",
            "mean_pct_error",
        )
    )


def cumulative_daily_scores(matched: DataFrame) -> DataFrame:
    """Compute each entrant's cumulative RMSPE as of the end of each UTC day on which they submitted."""
    relative_error = try_divide(col("actual") - col("predicted"), col("actual"))
    daily = (
        matched.filter("submitted_at is not null")
        .groupBy("student_id", utc_day(col("submitted_at")).alias("day"))
        .agg(
            count("*").alias("day_predictions"),
            F.sum(relative_error * relative_error).alias("squares"),
            count(relative_error).alias("terms"),
            count_if(finite(col("predicted")).isNull()).alias("missing"),
        )
    )
    # The window processes one row per day, regardless of an entrant's submission volume.
    window = (
        Window.partitionBy("student_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    num_predictions, sum_squares, num_terms, num_missing = (
        F.sum(name).over(window)
        for name in ("day_predictions", "squares", "terms", "missing")
    )
    score = when(
        num_missing == 0,
        100 * sqrt(coalesce(try_divide(sum_squares, num_terms), lit(0.0))),
    )
    return daily.select(
        "student_id",
        "day",
        "day_predictions",
        num_predictions.alias("total_predictions"),
        score.alias("rmspe_to_date"),
    )


def approx_distinct_counts(submissions: DataFrame, by: str) -> DataFrame:
    """Return each group's exact prediction count and HyperLogLog estimates of its distinct entrants and ids."""

    def hll_count(column: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(column), _SKETCH_LOG_SIZE))

    return submissions.groupBy(by).agg(
        count("*").alias("predictions"),
        hll_count("student_id").alias("entrants"),
        hll_count("id").alias("test_rows"),
    )
