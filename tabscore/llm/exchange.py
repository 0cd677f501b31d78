"""Exchange clustering of a vocabulary for a class-based bigram model (Brown et al., 1992; Kneser and Ney, 1993).

Bigram counts and class assignments stay distributed. Each pass counts how often every word precedes and follows every
class, then reassigns each word to the class with the largest likelihood gain. Moving one of the most frequent words
(the hubs) changes the class totals significantly, so hubs are reassigned sequentially. All other words are then
reassigned in parallel on the executors, using the resulting totals.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabscore.llm.parcels import groups, tree_sum
from tabscore.llm.scratch import Scratch
from tabscore.llm.texts import lengths_to_offsets
from tabscore.llm.word_graph import OWN, SHARED, WordGraph, numbered, reassign_classes

# Convergence threshold: stop once a pass improves the per-token log likelihood by at most this many nats.
_TOLERANCE = 5e-3
_CELLS_PER_BATCH = 2048


def exchange_classes(
    graph: WordGraph, classes: int, scratch: Scratch
) -> tuple[DataFrame, np.ndarray]:
    """Return the ``word_class`` of every ``key`` (readable while ``scratch`` is open) and the class bigram counts.

    Key 0 is the text boundary token and the only member of class 0; other keys get a class from 1 to ``classes``.
    Initially the most frequent words each get their own class, and all other words share the last one.
    """
    hub_classes = np.minimum(np.arange(graph.layout.hubs), classes)
    shard_classes = scratch.store(graph.in_one_class(classes))
    best_state, best_likelihood = None, -np.inf
    while True:
        with Scratch(shard_classes.sparkSession, "contexts") as pass_scratch:
            contexts = pass_scratch.store(
                graph.contexts(hub_classes, shard_classes, classes + 1)
            )
            hub_contexts, totals = _aggregate_contexts(contexts, graph, classes + 1)
            np.add.at(totals, hub_classes, hub_contexts)
            transitions = totals[:, : classes + 1]
            likelihood = (
                _x_log_x(transitions).sum()
                - 2 * _x_log_x(transitions.sum(axis=1)).sum()
            )
            gain = likelihood - best_likelihood
            if gain > 0:
                best_state, best_likelihood = (
                    hub_classes,
                    shard_classes,
                    transitions,
                ), likelihood
            if gain <= _TOLERANCE * transitions.sum():
                hub_classes, shard_classes, transitions = best_state
                return graph.table(hub_classes, shard_classes), transitions
            class_mapping, hub_classes, totals = _merge_and_reseed_class(
                hub_contexts, hub_classes, totals
            )
            hub_classes, totals = _reassign_hubs(hub_contexts, hub_classes, totals)
            reassign_shard = partial(
                _reassign_shard_words, renamed=class_mapping, totals=totals
            )
            shard_classes = scratch.store(
                reassign_classes(contexts.filter(col("label") == OWN), reassign_shard)
            )


def _aggregate_contexts(
    contexts: DataFrame, graph: WordGraph, classes: int
) -> list[np.ndarray]:
    """Return the context counts of each hub and the per-class context totals of all other words."""
    n_hubs = graph.layout.hubs
    n_shards = graph.layout.shards
    sums = tree_sum(
        contexts.filter(col("label") == SHARED),
        n_shards,
        (n_hubs + classes) * 2 * classes,
    )
    return np.split(sums.reshape(-1, 2 * classes), [n_hubs])


def _merge_and_reseed_class(
    contexts: np.ndarray, assigned: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge the two most similar classes and reseed the freed one with the worst-fitting hub, if likelihood improves.

    Single-word moves cannot do this, so two classes of the same kind of word would otherwise never merge.
    Return the old-to-new class mapping, the hub assignments and the class totals.
    """
    class_mapping = np.arange(len(totals))
    left, right = np.array(np.triu_indices(len(totals) - 1, 1)) + 1
    merge_losses = (
        _class_log_likelihood(totals[left])
        + _class_log_likelihood(totals[right])
        - _class_log_likelihood(totals[left] + totals[right])
    )
    split_gains = (
        _class_log_likelihood(totals[assigned] - contexts)
        + _class_log_likelihood(contexts)
        - _class_log_likelihood(totals)[assigned]
    )
    if split_gains.max() <= merge_losses.min(initial=np.inf) or not (
        seed_hub := split_gains.argmax()
    ):
        return class_mapping, assigned, totals
    merged_class = left[merge_losses.argmin()]
    freed_class = right[merge_losses.argmin()]
    class_mapping[freed_class] = merged_class
    assigned = class_mapping[assigned]
    totals = totals.copy()
    totals[merged_class] += totals[freed_class]
    totals[assigned[seed_hub]] -= contexts[seed_hub]
    assigned[seed_hub], totals[freed_class] = freed_class, contexts[seed_hub]
    return class_mapping, assigned, totals


def _reassign_hubs(
    contexts: np.ndarray, assigned: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reassign each hub to its best class, most frequent first. Neighbour classes stay fixed until the next pass."""
    assigned = assigned.copy()
    totals = totals.copy()
    frequencies = contexts.sum(axis=1) / 2
    masses = totals.sum(axis=1) / 2
    for hub in range(1, len(assigned)):
        nonzero = np.flatnonzero(contexts[hub])
        totals[assigned[hub]] -= contexts[hub]
        masses[assigned[hub]] -= frequencies[hub]
        gains = _x_log_x_delta(totals[1:, nonzero], contexts[hub, nonzero]).sum(
            axis=1
        ) - 2 * _x_log_x_delta(masses[1:], frequencies[hub])
        assigned[hub] = 1 + np.argmax(gains)
        totals[assigned[hub]] += contexts[hub]
        masses[assigned[hub]] += frequencies[hub]
    return assigned, totals


def _reassign_shard_words(
    assigned: np.ndarray,
    cells: np.ndarray,
    counts: np.ndarray,
    renamed: np.ndarray,
    totals: np.ndarray,
) -> np.ndarray:
    """Reassign each word in a shard to its best class, holding all other assignments fixed."""
    assigned = renamed[assigned]
    masses = totals.sum(axis=1) / 2
    width = totals.shape[1]
    words, columns = np.divmod(cells, width)
    sizes = np.bincount(words)
    frequencies = np.bincount(words, counts) / 2
    current_gains = np.bincount(
        words, _x_log_x_delta(totals[assigned[words], columns] - counts, counts)
    )
    current_gains = current_gains - 2 * _x_log_x_delta(
        masses[assigned] - frequencies, frequencies
    )
    # Most counts are small, so there are few distinct terms. Compute each one once for all classes.
    terms, term_ids = numbered(counts * width + columns)
    term_gains = _x_log_x_delta(totals.T[terms % width], (terms // width)[:, None])
    unique_freqs, freq_ids = numbered(frequencies)
    costs = 2 * _x_log_x_delta(masses, unique_freqs[:, None])
    offsets = lengths_to_offsets(sizes)
    for size, word_ids in groups(sizes):
        for batch in np.array_split(
            word_ids, -(-len(word_ids) * size // _CELLS_PER_BATCH)
        ):
            gains = (
                term_gains[term_ids[offsets[batch] + np.arange(size)[:, None]]].sum(
                    axis=0
                )
                - costs[freq_ids[batch]]
            )
            gains[np.arange(len(batch)), assigned[batch]] = current_gains[batch]
            assigned[batch] = 1 + gains[:, 1:].argmax(axis=1)
    return assigned


def _class_log_likelihood(contexts: np.ndarray) -> np.ndarray:
    """Return the log likelihood contribution of each row of context counts, treating each row as a class."""
    return _x_log_x(contexts).sum(axis=1) - 2 * _x_log_x(contexts.sum(axis=1) / 2)


def _x_log_x_delta(totals: np.ndarray, added: np.ndarray) -> np.ndarray:
    return _x_log_x(totals + added) - _x_log_x(totals)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
