"""Jobs over ``movies``. Movies with a genre form the training set used to classify the unlabelled movies."""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    sort_array,
    struct,
    try_divide,
)

from tabscore.functions.arrays import majority_label
from tabscore.functions.numeric import threshold_class
from tabscore.functions.vectors import is_complete
from tabscore.models.logistic import LogisticModel
from tabscore.models.naive_bayes import GaussianNaiveBayes
from tabscore.models.neighbour_vote import predict_by_majority_vote
from tabscore.models.sigmoid_network import SigmoidNetwork
from tabscore.models.validation import ordered_fold
from tabscore.operators.grids import Axis, count_on_grid, with_gradient
from tabscore.operators.neighbours import nearest_neighbours
from tabscore.session import run_concurrently
from tabscore.sources.outputs import Outputs
from tabscore.sources.tables import literal_table, numbered, read_table
from tabscore.storage import materialize

SCORES = ["humor_score", "action_score"]
TRAITS = numbered("trait_", 1, 2, 3, 4, 5)
NUM_NEIGHBOURS = 7
CANDIDATE_K_VALUES = (3, 5, 7, 15)
HUMOR_AXIS = Axis(cells=51, per_unit=5)
ACTION_AXIS = Axis(cells=41, per_unit=4)
COSINE_NETWORK = SigmoidNetwork.from_rule(
    (5, 2, 3, 1), lambda layer, source, unit: math.cos(layer + source * unit)
)


def nearest_movies(
    spark: SparkSession, data_dir: str, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Find the exact ``k`` nearest labelled neighbours of each unlabelled movie by humour and action score."""
    neighbours = _find_neighbours(
        read_table(spark, data_dir, "movies").dropna(subset=SCORES), array(*SCORES), k
    )
    return neighbours.select(
        "movie_id", "neighbour_rank", "neighbour_id", "neighbour_genre", "distance"
    )


def knn_genre(spark: SparkSession, data_dir: str, k: int = NUM_NEIGHBOURS) -> DataFrame:
    """Classify movies by the majority genre of their nearest labelled neighbours."""
    predictions = predict_by_majority_vote(
        nearest_movies(spark, data_dir, k), "movie_id", "neighbour_genre"
    )
    return predictions.withColumnRenamed("prediction", "predicted_genre")


def approx_nearest_traits(
    spark: SparkSession, data_dir: str, k: int = NUM_NEIGHBOURS, slack: float = 0.25
) -> DataFrame:
    """Find approximate nearest labelled neighbours by traits, at most ``1 + slack`` times as far as the exact ones."""
    neighbours = _find_neighbours(
        _read_movies_with_traits(spark, data_dir), col("traits"), k, slack
    )
    return neighbours.select("movie_id", "neighbour_rank", "neighbour_id", "distance")


def naive_bayes_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify movies from their traits with Gaussian naive Bayes."""
    movies = _read_movies_with_traits(spark, data_dir)
    model = GaussianNaiveBayes.fit(movies.filter("genre is not null"), TRAITS, "genre")
    predictions = model.transform(movies.filter("genre is null"))
    return predictions.select(
        "movie_id", col("prediction").alias("predicted_genre"), "log_score"
    )


def compare_genre_classifiers(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Cross-validate k-NN (k = 3, 5, 7, 15) and naive Bayes with folds assigned in ID order, and flag the best model.

    Each fold runs one neighbour search with the largest k and reuses the result for the smaller values.
    """
    movies = materialize(
        _read_movies_with_traits(spark, data_dir).dropna(subset=["genre", *SCORES])
    )
    fold = ordered_fold(movies, "movie_id", folds)
    total = movies.count()

    def count_correct(fold_id: int) -> list[int]:
        train_df = movies.filter(fold != fold_id)
        test_df = movies.filter(fold == fold_id)
        queries = test_df.select("movie_id", "genre", array(*SCORES).alias("point"))
        neighbours = nearest_neighbours(
            queries,
            _select_candidates(train_df, array(*SCORES)),
            max(CANDIDATE_K_VALUES),
        )
        ranked_genres = sort_array(
            collect_list(struct("neighbour_rank", "neighbour_genre"))
        )["neighbour_genre"]
        votes = neighbours.groupBy("movie_id", "genre").agg(
            ranked_genres.alias("votes")
        )
        knn_correct = [
            count_if(majority_label(F.slice("votes", 1, k)) == col("genre"))
            for k in CANDIDATE_K_VALUES
        ]
        nb_predictions = GaussianNaiveBayes.fit(train_df, TRAITS, "genre").transform(
            test_df
        )
        return [
            *votes.agg(*knn_correct).first(),
            nb_predictions.filter("prediction = genre").count(),
        ]

    fold_results = run_concurrently(
        spark, *[partial(count_correct, fold_id) for fold_id in range(1, folds + 1)]
    )
    correct = dict(
        zip(
            [*(f"knn_{k}" for k in CANDIDATE_K_VALUES), "naive_bayes"],
            map(sum, zip(*fold_results)),
        )
    )
    best_model = max(correct, key=correct.get)
    rows = [
        {
            "model": name,
            "total": total,
            "correct": correct[name],
            "is_best": name == best_model,
        }
        for name in correct
    ]
    comparison = literal_table(
        spark,
        rows,
        "model string, total long, correct long, accuracy double, is_best boolean",
    )
    return comparison.withColumn("accuracy", try_divide("correct", "total"))


def logistic_descent(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rate: float = 0.1,
    epochs: int = 1000,
    genre: str = "Comedy",
) -> DataFrame:
    """Score movies with one-vs-rest logistic regression, trained by full-batch gradient descent. Writes ``weights``."""
    movies = _read_movies_with_traits(spark, data_dir)
    labelled = movies.filter("genre is not null").withColumn(
        "label", (col("genre") == genre).cast("double")
    )
    model = LogisticModel.fit(labelled, TRAITS, "label", rate, epochs)
    Outputs(spark, output_dir).write_model("weights", model)
    scored = movies.select("movie_id", model.probability().alias("probability"))
    return scored.withColumn("predicted_class", threshold_class(col("probability")))


def network_forward_pass(
    spark: SparkSession, data_dir: str, network: SigmoidNetwork = COSINE_NETWORK
) -> DataFrame:
    """Apply a small sigmoid network with given weights and biases to every movie's traits."""
    hidden_units = range(1, len(network.layers[0][0]) + 1)
    error = col("rating") - col("prediction")
    return network.transform(_read_movies_with_traits(spark, data_dir), TRAITS).select(
        "movie_id",
        *[col(f"layer_1_unit_{unit}").alias(f"hidden_{unit}") for unit in hidden_units],
        "prediction",
        (error * error).alias("squared_error"),
    )


def network_backprop(
    spark: SparkSession,
    data_dir: str,
    start: SigmoidNetwork = COSINE_NETWORK,
    rate: float = 0.1,
    epochs: int = 200,
) -> DataFrame:
    """Train a small sigmoid network on the ratings by full-batch backpropagation, and return its parameters."""
    model = _train_network(spark, data_dir, start, rate, epochs)
    return literal_table(
        spark, model.parameters(), "layer int, from_unit int, to_unit int, value double"
    )


def network_trained_ratings(
    spark: SparkSession, data_dir: str, rate: float = 0.1, epochs: int = 200
) -> DataFrame:
    """Train the sigmoid network by backpropagation, and predict every movie's rating."""
    return network_forward_pass(
        spark, data_dir, _train_network(spark, data_dir, COSINE_NETWORK, rate, epochs)
    )


def movie_density_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of humour and action scores, and its gradient along each axis."""
    density = count_on_grid(
        read_table(spark, data_dir, "movies"), *SCORES, HUMOR_AXIS, ACTION_AXIS
    )
    return with_gradient(density, HUMOR_AXIS, ACTION_AXIS)


def _read_movies_with_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the movies that have all five traits, and add one column per trait."""
    movies = read_table(spark, data_dir, "movies").filter(
        is_complete(col("traits"), len(TRAITS))
    )
    return movies.selectExpr(
        "*", *[f"get(traits, {index}) as {name}" for index, name in enumerate(TRAITS)]
    )


def _train_network(
    spark: SparkSession, data_dir: str, start: SigmoidNetwork, rate: float, epochs: int
) -> SigmoidNetwork:
    return start.train(
        _read_movies_with_traits(spark, data_dir).filter("rating is not null"),
        TRAITS,
        "rating",
        rate,
        epochs,
    )


def _find_neighbours(
    movies: DataFrame, point: Column, k: int, slack: float = 0.0
) -> DataFrame:
    queries = movies.filter("genre is null").select("movie_id", point.alias("point"))
    return nearest_neighbours(
        queries, _select_candidates(movies.filter("genre is not null"), point), k, slack
    )


def _select_candidates(labelled: DataFrame, point: Column) -> DataFrame:
    return labelled.select("movie_id", "genre", point).toDF(
        "neighbour_id", "neighbour_genre", "point"
    )
