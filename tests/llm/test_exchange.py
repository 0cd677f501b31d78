"""Compare one exchange clustering pass with a brute-force search that recomputes the likelihood for every class."""

import math

import numpy as np
import pytest

from tabscore.llm import exchange

CLASSES, WORDS = 5, 40


def class_totals(contexts: np.ndarray, assignments) -> np.ndarray:
    return np.array(
        [
            contexts[np.equal(assignments, class_id)].sum(axis=0)
            for class_id in range(CLASSES)
        ],
        float,
    )


def best_class(contexts: np.ndarray, assignments: list[int], word: int) -> int:
    def log_likelihood(class_id: int) -> float:
        totals = class_totals(
            contexts, [*assignments[:word], class_id, *assignments[word + 1 :]]
        )
        return math.fsum(
            count * math.log(2 * count / sum(row))
            for row in totals
            for count in row
            if count
        )

    return max(range(1, CLASSES), key=log_likelihood)


def run_batch_exchange(contexts: np.ndarray, assignments: np.ndarray) -> list[int]:
    cells = np.flatnonzero(contexts[1:])
    totals = class_totals(contexts, assignments)
    counts = contexts[1:].ravel()[cells]
    return exchange._reassign_shard_words(
        assignments[1:], cells, counts, np.arange(CLASSES), totals
    ).tolist()


@pytest.fixture(params=range(3))
def counted(request) -> tuple[np.ndarray, np.ndarray]:
    """Return per-word context counts and class assignments for a random text. Word 0 is the boundary token."""
    rng = np.random.default_rng(request.param)
    assignments = np.append(0, rng.integers(1, CLASSES, WORDS - 1))
    text = rng.permutation(np.repeat(np.arange(WORDS), rng.integers(1, 40, WORDS)))
    contexts = np.zeros((WORDS, 2 * CLASSES), np.int64)
    for prev_word, word in zip(np.roll(text, 1), text):
        contexts[prev_word, assignments[word]] += 1
        contexts[word, CLASSES + assignments[prev_word]] += 1
    return contexts, assignments


def test_hub_words_are_reassigned_sequentially_to_best_class(counted):
    contexts, assignments = counted
    expected = assignments.tolist()
    for word in range(1, WORDS):
        expected[word] = best_class(contexts, expected, word)
    new_assignments, totals = exchange._reassign_hubs(
        contexts, assignments, class_totals(contexts, assignments)
    )
    assert new_assignments.tolist() == expected != assignments.tolist()
    assert (totals == class_totals(contexts, expected)).all()


def test_non_hub_words_are_reassigned_independently_to_best_class(counted):
    contexts, assignments = counted
    expected = [
        best_class(contexts, assignments.tolist(), word) for word in range(1, WORDS)
    ]
    assert run_batch_exchange(contexts, assignments) == expected


def test_ties_resolve_to_lowest_class_id():
    contexts = np.tile(4 * np.eye(3, CLASSES, dtype=np.int64), 2)
    assignments = np.array([0, 1, 1])
    assert run_batch_exchange(contexts, assignments) == [2, 2]
    assert (
        exchange._reassign_hubs(
            contexts, assignments, class_totals(contexts, assignments)
        )[0][1]
        == 2
    )
