"""Score document quality with a Bradley-Terry model trained on preference pairs.

A text's strength is linear in its features, and the probability that one text is preferred to another is the logistic
function of their strength difference. The weights minimise the logistic loss on the pairwise feature differences.
Strengths only rank the documents, so the filtering threshold is set at a quantile of the corpus.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
    zip_with,
)

from tabscore.functions.numeric import sigmoid
from tabscore.llm.documents import doc_id
from tabscore.llm.text_features import FEATURE_COUNT, extract_text_features
from tabscore.llm.texts import Texts, to_list_array, make_text_udf
from tabscore.operators.quantiles import Quantile, exact_quantiles
from tabscore.storage import materialize

MAX_PAIRS = 10_000
PASS_THRESHOLD = 0.3
_MIN_GAIN = 1e-12


def sample_preference_pairs(labels: DataFrame, num_rounds: int = 16) -> DataFrame:
    """Sample pairs of ``winner_id`` (``quality`` 1) and ``loser_id`` (0), ignoring other labels and null ids.

    Each round hashes the documents into as many buckets as the minority class has documents, then picks one document
    of each class per bucket. The number of pairs therefore grows linearly with the number of labels.
    """
    labels = _filter_valid_labels(labels)
    num_buckets = labels.agg(least(count_if("good"), count_if(~col("good")))).first()[0]
    exploded = labels.withColumn("draw", explode(sequence(lit(1), lit(num_rounds))))
    sample_hash = xxhash64("draw", "doc_id")
    pairs = exploded.groupBy("draw", pmod(sample_hash, lit(max(num_buckets, 1)))).agg(
        min_by("doc_id", when(col("good"), sample_hash)).alias("winner_id"),
        min_by("doc_id", when(~col("good"), sample_hash)).alias("loser_id"),
    )
    return pairs.select("winner_id", "loser_id").dropna()


@dataclass(frozen=True)
class QualityRanker:
    """A linear Bradley-Terry model with one weight per text feature."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        pairs: DataFrame,
        max_pairs: int = MAX_PAIRS,
        penalty: float = 1e-3,
    ) -> Self:
        """Fit the model on a hash-based sample of at most ``max_pairs`` pairs, with an L2 ``penalty``.

        Pairs that reference a missing document are ignored. With no pairs, all texts get the same strength. Duplicate
        ids are resolved by taking the greatest feature vector.
        """
        if penalty <= 0:
            raise ValueError(
                "pairs are often separable, so the penalty must be positive"
            )
        sample = materialize(
            pairs.orderBy(xxhash64("winner_id", "loser_id")).limit(max_pairs)
        )
        ids = sample.select(explode(array("winner_id", "loser_id")).alias("doc_id"))
        training_docs = docs.select(doc_id(), "text").join(
            broadcast(ids), "doc_id", "left_semi"
        )
        doc_features = training_docs.select(
            "doc_id",
            make_text_udf(_feature_lists, "array<double>")(col("text")).alias(
                "features"
            ),
        )
        features = materialize(
            doc_features.groupBy("doc_id").agg(F.max("features").alias("features"))
        )
        for side in ("winner", "loser"):
            sample = sample.join(features.toDF(f"{side}_id", side), f"{side}_id")
        difference = zip_with(
            "winner",
            "loser",
            lambda winner_value, loser_value: winner_value - loser_value,
        )
        differences = sample.select(
            "winner_id", "loser_id", difference.alias("difference")
        ).toArrow()
        differences = differences.sort_by(
            [("winner_id", "ascending"), ("loser_id", "ascending")]
        )["difference"]
        matrix = (
            differences.combine_chunks().flatten().to_numpy().reshape(-1, FEATURE_COUNT)
        )
        return cls(_fit_weights(matrix, penalty))

    def strengths(self, docs: DataFrame) -> DataFrame:
        """Compute and materialize each row's ``strength``. Null text counts as empty, and texts are never truncated."""
        weights = self.weights
        # Sum row by row so identical texts get exactly the same strength regardless of their position in a batch.
        strength_udf = make_text_udf(
            lambda texts: pa.array(
                (extract_text_features(texts) * weights).sum(axis=1)
            ),
            "double",
        )
        return materialize(
            docs.select(doc_id(), strength_udf(col("text")).alias("strength"))
        )


def estimate_low_quality_fraction(strengths: DataFrame, labels: DataFrame) -> float:
    """Return the fraction of documents below a label-calibrated threshold, or 0 if none is labelled low quality.

    The threshold has as many labelled documents below it as there are low-quality labels. Applying it to the whole
    corpus is far more stable than using the label proportion, and works even if the labels are not a random sample.
    """
    labelled = materialize(strengths.join(_filter_valid_labels(labels), "doc_id"))
    if not (
        negative_fraction := labelled.agg(avg((~col("good")).cast("double"))).first()[0]
    ):
        return 0.0
    return strengths.agg(
        avg((col("strength") < _quantile(labelled, negative_fraction)).cast("double"))
    ).first()[0]


def score_quality(
    strengths: DataFrame, drop_fraction: float, threshold: float = PASS_THRESHOLD
) -> DataFrame:
    """Add a ``score`` from 0 to 1 that equals ``threshold`` at the exact ``drop_fraction`` quantile of all strengths.

    The score is the probability of being preferred to a fixed reference, and ``kept`` flags rows that meet the
    threshold, including ties with the quantile. Duplicate rows and rows with a null id each count. Empty input gives
    empty output.
    """
    margin = col("strength") - lit(_quantile(strengths, drop_fraction)).cast("double")
    probability = sigmoid(margin + math.log(threshold / (1 - threshold)))
    # Clamp the score so floating-point rounding cannot move a document across the threshold.
    pass_score = greatest(probability, lit(threshold))
    fail_score = least(probability, lit(math.nextafter(threshold, 0)))
    return strengths.withColumns(
        {
            "score": when(margin >= 0, pass_score).otherwise(fail_score),
            "kept": margin >= 0,
        }
    )


def _fit_weights(differences: np.ndarray, penalty: float) -> np.ndarray:
    """Minimise the regularised mean pairwise logistic loss using Newton's method with backtracking line search."""
    weights = np.zeros(FEATURE_COUNT)
    num_pairs = max(len(differences), 1)

    def loss(coefs: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ coefs).sum() / num_pairs
            + penalty * (coefs @ coefs) / 2
        )

    while True:
        error_probs = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = penalty * weights - error_probs @ differences / num_pairs
        hessian = (
            differences.T * (error_probs * (1 - error_probs))
        ) @ differences / num_pairs + penalty * np.eye(FEATURE_COUNT)
        step = np.linalg.solve(hessian, gradient)
        if step @ gradient < _MIN_GAIN:
            return weights
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step


def _filter_valid_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.filter(col("quality").isin(0, 1))
        .select(doc_id(), (col("quality") == 1).alias("good"))
        .dropna()
    )


def _quantile(strengths: DataFrame, fraction: float) -> float | None:
    return exact_quantiles(
        strengths, {"quantile": Quantile("strength", fraction)}
    ).first()["quantile"]


def _feature_lists(texts: Texts) -> pa.Array:
    return to_list_array(
        np.arange(texts.size + 1) * FEATURE_COUNT, extract_text_features(texts).ravel()
    )
