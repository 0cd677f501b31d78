import numpy as np
import pytest

from tabscore.models import naive_bayes
from tabscore.models.logistic import LogisticModel
from tabscore.models.matrices import MatrixBlocks
from tabscore.models.sigmoid_network import SigmoidNetwork
from tabscore.plans.movies import jobs, sql
from tabscore.sources.outputs import Outputs
from tests import plain_models as plain
from tests.comparison import assert_matches_sql, assert_rows

EDGE_CASE_MOVIES = [
    (1, 5, 5, [0.1, 0.2, 0.3, 0.4, 0.5], "Comedy", 1),
    (2, 5, 5, [0.1, 0.3, 0.2, 0.5, 0.4], "comedy", None),
    (3, 5, 5, [0.1, 0.2, 0.3, 0.4, 0.5], "Comedy", 1),
    (4, 10, 10, [0.1, 1, 2, 3, 4], "comedy", -2),
    (5, None, 1, [1, 2, None, 4, 5], "Action", 0),
    (6, 10.3, -0.1, [1, 2], None, 0),
    (7, 5, 5, [0, 0, 0, 0, 0], None, None),
    (8, 0, None, None, None, 3),
]


def read_complete_movies(data_dir: str):
    movies = plain.read(data_dir, "movies").dropna(subset="traits")
    movies = movies[
        [len(traits) == 5 and not np.isnan(traits).any() for traits in movies.traits]
    ]
    return movies, np.stack(movies.traits.to_list())


@pytest.fixture(params=["stored", "odd"])
def data(request, medium_data, data_folder):
    return (
        medium_data
        if request.param == "stored"
        else data_folder(movies=EDGE_CASE_MOVIES)
    )


@pytest.fixture
def passes(monkeypatch) -> list:
    """Spy on ``MatrixBlocks.sum`` and return a list with one entry per pass over the cached rows."""
    calls, original_sum = [], MatrixBlocks.sum

    def spy_sum(blocks, block_fn):
        calls.append(blocks)
        return original_sum(blocks, block_fn)

    monkeypatch.setattr(MatrixBlocks, "sum", spy_sum)
    return calls


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.knn_genre, sql.NEIGHBOUR_VOTES),
        (jobs.naive_bayes_genre, sql.NAIVE_BAYES_GENRES),
        (jobs.network_forward_pass, sql.FORWARD_PASS),
        (jobs.movie_density_gradient, sql.DENSITY_GRADIENT),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_movie_jobs_match_sql_on_edge_cases(spark, data_folder, job, statement):
    data_dir = data_folder(movies=EDGE_CASE_MOVIES)
    assert_matches_sql(job(spark, data_dir), data_dir, statement)


def test_naive_bayes_processes_classes_in_multiple_passes(
    spark, small_data, monkeypatch
):
    monkeypatch.setattr(naive_bayes, "CLASSES_PER_PASS", 2)
    assert_matches_sql(
        jobs.naive_bayes_genre(spark, small_data), small_data, sql.NAIVE_BAYES_GENRES
    )


def test_variance_floor_allows_predicting_zero_variance_class(table):
    train_df = table(
        "x double, label string", [(1, "still"), (1, "still"), (0, "wide"), (9, "wide")]
    )
    for variance_floor, expected_label in [(0.0, "wide"), (0.01, "still")]:
        model = naive_bayes.GaussianNaiveBayes.fit(
            train_df, ["x"], "label", variance_floor
        )
        assert (
            model.transform(table("x double", [(1,)])).first().prediction
            == expected_label
        )


def test_approx_nearest_neighbours_have_high_recall(spark, data):
    movies, traits = read_complete_movies(data)
    traits_by_id = dict(zip(movies.movie_id, traits))
    labelled_traits = traits[movies.genre.notna()]
    actual = (
        jobs.approx_nearest_traits(spark, data)
        .toPandas()
        .sort_values(["movie_id", "distance", "neighbour_id"])
    )
    k = min(7, len(labelled_traits))
    assert (
        actual.neighbour_rank.tolist()
        == list(range(1, k + 1)) * movies.genre.isna().sum()
    )
    assert not actual.duplicated(["movie_id", "neighbour_id"]).any()
    pairs = zip(actual.movie_id, actual.neighbour_id)
    distances = [
        np.linalg.norm(traits_by_id[query_id] - traits_by_id[neighbour_id])
        for query_id, neighbour_id in pairs
    ]
    np.testing.assert_allclose(actual.distance, distances)
    kth_distances = [
        np.sort(np.linalg.norm(labelled_traits - traits_by_id[query_id], axis=1))[k - 1]
        for query_id in actual.movie_id
    ]
    assert np.mean(actual.distance <= np.array(kth_distances) + 1e-12) > 0.97


def test_logistic_descent_matches_reference_in_few_passes(
    spark, data, output_dir, passes
):
    movies, traits = read_complete_movies(data)
    is_labelled = movies.genre.notna().to_numpy()
    weights = plain.fit_logistic_weights(
        traits[is_labelled],
        (movies.genre == "Comedy").to_numpy()[is_labelled],
        0.1,
        1000,
    )
    probabilities = plain.sigmoid(traits @ weights)
    expected = zip(movies.movie_id, probabilities, probabilities >= 0.5)
    assert_rows(jobs.logistic_descent(spark, data, output_dir), expected)
    saved_model = Outputs(spark, output_dir).read_model("weights", LogisticModel)
    np.testing.assert_allclose(list(saved_model.weights.values()), weights, atol=1e-10)
    assert len(passes) < 30


@pytest.mark.parametrize(("scale", "epochs"), [(1, 0), (1, 1), (30, 12)])
def test_logistic_descent_with_few_epochs_or_overshooting_steps(table, scale, epochs):
    rng = np.random.default_rng(1)
    features = scale * rng.normal(size=(50, 2))
    labels = rng.integers(2, size=50)
    train_df = table(
        "a double, b double, y double", np.column_stack([features, labels]).tolist()
    )
    actual = list(
        LogisticModel.fit(train_df, ["a", "b"], "y", 0.3, epochs).weights.values()
    )
    np.testing.assert_allclose(
        actual, plain.fit_logistic_weights(features, labels, 0.3, epochs), atol=1e-8
    )


def test_backpropagation_matches_reference_in_few_passes(spark, data, passes):
    movies, activations = read_complete_movies(data)
    has_rating = movies.rating.notna().to_numpy()
    layers = plain.train_reference_network(
        jobs.COSINE_NETWORK.layers,
        activations[has_rating],
        movies.rating.to_numpy()[has_rating],
        0.1,
        200,
    )
    expected = [
        (n, i, j + 1, value)
        for n, layer in enumerate(layers, 1)
        for (i, j), value in np.ndenumerate(layer)
    ]
    assert_rows(jobs.network_backprop(spark, data), expected)
    assert len(passes) < 30

    for layer in layers:
        pre_activations = activations @ layer[1:] + layer[0]
        activations = plain.sigmoid(pre_activations)
    predictions_df = jobs.network_trained_ratings(spark, data).select(
        "movie_id", "prediction"
    )
    assert_rows(predictions_df, zip(movies.movie_id, pre_activations[:, 0]))


def test_backpropagation_returns_initial_weights_without_training_data(
    spark, data_folder
):
    weights_df = jobs.network_backprop(spark, data_folder(movies=EDGE_CASE_MOVIES[4:]))
    assert [
        row.asDict() for row in weights_df.collect()
    ] == jobs.COSINE_NETWORK.parameters()


def test_forward_pass_accepts_custom_weights_and_biases(spark, data_folder):
    network = SigmoidNetwork([[[0.0]] * 6, [[3.0], [4.0]]])
    assert_rows(
        jobs.network_forward_pass(
            spark, data_folder(movies=EDGE_CASE_MOVIES[:1]), network
        ),
        [(1, 0.5, 5, 16)],
    )
    with pytest.raises(ValueError, match="one output"):
        SigmoidNetwork([[[0.0]] * 6, [[1.0]] * 3])


@pytest.mark.parametrize(
    "rows", [None, EDGE_CASE_MOVIES, []], ids=["stored", "odd", "empty"]
)
def test_classifier_comparison_matches_brute_force(
    spark, small_data, data_folder, rows
):
    data_dir = small_data if rows is None else data_folder(movies=rows)
    movies = (
        plain.read(data_dir, "movies")
        .dropna(subset=["traits", "genre", *jobs.SCORES])
        .sort_values("movie_id")
    )
    movies = movies.loc[
        [len(traits) == 5 and not np.isnan(traits).any() for traits in movies.traits]
    ]
    points = movies[jobs.SCORES].to_numpy()
    genres = movies.genre.to_numpy()
    traits = np.array(movies.traits.to_list())
    folds, correct_counts = plain.ordered_folds(len(movies)), np.zeros(5, int)
    for i, fold in enumerate(folds):
        train_mask, scores = folds != fold, {None: -np.inf}
        nearest_genres = genres[train_mask][
            np.argsort(
                np.linalg.norm(points[train_mask] - points[i], axis=1), stable=True
            )
        ].tolist()
        for genre in sorted(set(genres[train_mask])):
            if np.ptp(
                class_traits := traits[train_mask & (genres == genre)], axis=0
            ).all():
                deviance_terms = np.log(class_traits.var(axis=0)) + (
                    traits[i] - class_traits.mean(axis=0)
                ) ** 2 / class_traits.var(axis=0)
                scores[genre] = np.log(len(class_traits)) - deviance_terms.sum() / 2
        knn_predictions = [
            max(nearest_genres[:k], key=nearest_genres[:k].count) for k in (3, 5, 7, 15)
        ]
        correct_counts += [
            prediction == genres[i]
            for prediction in [*knn_predictions, max(scores, key=scores.get)]
        ]
    model_names = ["knn_3", "knn_5", "knn_7", "knn_15", "naive_bayes"]
    total = len(movies)
    expected = [
        (
            name,
            total,
            num_correct,
            num_correct / total if total else None,
            name == model_names[correct_counts.argmax()],
        )
        for name, num_correct in zip(model_names, correct_counts.tolist())
    ]
    assert_rows(jobs.compare_genre_classifiers(spark, data_dir), expected)
