"""K-nearest-neighbour classification by majority vote."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, get, sort_array, struct

from tabscore.functions.arrays import count_votes


def predict_by_majority_vote(
    neighbours_df: DataFrame, query_col: str, label_col: str
) -> DataFrame:
    """Return each query's most frequent label as ``prediction``, with its ``votes``. Ties go to the nearer neighbour.

    ``neighbours_df`` comes from ``nearest_neighbours``, so at most k rows are collected per query.
    """
    sorted_labels = sort_array(collect_list(struct("neighbour_rank", label_col)))[
        label_col
    ]
    labels_df = neighbours_df.groupBy(query_col).agg(sorted_labels.alias("labels"))
    top_label_df = labels_df.select(
        query_col, get(count_votes(col("labels")), 0).alias("winner")
    )
    return top_label_df.select(
        query_col, col("winner.label").alias("prediction"), "winner.votes"
    )
