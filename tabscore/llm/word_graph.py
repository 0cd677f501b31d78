"""Word bigram counts, hash-partitioned into shards that tasks process as NumPy arrays.

Words are identified by integer *keys*. Key 0 marks a text boundary, and the next keys are the most frequent words, the
*hubs*. Every other word belongs to one shard, which holds all its bigrams. To avoid skew, a hub's bigrams are stored
with the other word, and its counts are aggregated across shards.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabscore.llm.parcels import (
    FAN_OUT,
    MESSAGE_SCHEMA,
    Delivery,
    Parcel,
    ShardRouter,
    split_high_low_bits,
    joined,
    unpack_messages,
    packed,
    to_message_batch,
    map_shards,
    sort_with_indices,
    unpacked,
)
from tabscore.llm.scratch import Scratch
from tabscore.llm.texts import run_start_mask, mix64, segment_sums

# Message labels for context counts: a shard's local words, and its partial sums for the cross-shard totals.
OWN, SHARED = range(2)
_KEYS, _PAIRS, _ROUTES, _CLASSES = range(-4, 0)


class ShardLayout(NamedTuple):
    """Hash-partitions keys across ``shards``. Keys below ``hubs`` are not assigned to a shard."""

    hubs: int
    shards: int
    fan_out: int = FAN_OUT

    @property
    def routing(self) -> ShardRouter:
        return ShardRouter(self.shards, self.fan_out)

    def owners(self, keys: np.ndarray) -> np.ndarray:
        return np.where(keys < self.hubs, -1, self._dealt(keys))

    def bigram_parcels(
        self, keys: np.ndarray, sequence: np.ndarray
    ) -> Iterator[Parcel]:
        """Count bigrams and route them to shards. ``sequence`` indexes ``keys``, with a boundary after each text."""
        keys, inverse = np.unique(keys, return_inverse=True)
        sequence = inverse[sequence]
        owners = self.owners(keys)
        pairs, counts = np.unique(
            np.roll(sequence, 1) << 32 | sequence, return_counts=True
        )
        first, second = split_high_low_bits(pairs)
        lower = np.minimum(owners[first], owners[second])
        upper = np.maximum(owners[first], owners[second])
        cross_shard = np.flatnonzero((lower >= 0) & (lower != upper))
        rows = np.concatenate([np.arange(len(pairs)), cross_shard])
        shards = np.concatenate(
            [np.where(upper < 0, self._dealt(pairs), upper), lower[cross_shard]]
        )
        batch_hash = int(mix64(pairs.astype(np.uint64)).sum())
        return self.routing.addressed(
            batch_hash, shards, keys[first[rows]], keys[second[rows]], counts[rows]
        )

    def _dealt(self, values: np.ndarray) -> np.ndarray:
        return (mix64(values.astype(np.uint64)) % self.shards).astype(np.int32)


@dataclass(frozen=True)
class WordGraph:
    """A sharded bigram graph. Each shard indexes hubs first, then local words, then remote neighbours by shard.

    ``routes`` records which local class assignments each shard must send to the other shards.
    """

    layout: ShardLayout
    keys: DataFrame
    pairs: DataFrame
    routes: DataFrame

    @classmethod
    def store(cls, bigrams: DataFrame, layout: ShardLayout, scratch: Scratch) -> Self:
        """Aggregate the messages from ``ShardLayout.bigram_parcels`` and materialise the graph."""
        deliver = layout.routing.delivered
        label = col("label")
        shards = scratch.store(
            map_shards(deliver(bigrams), partial(_assemble_shard, layout=layout))
        )
        keys = scratch.store(shards.filter(label == _KEYS))
        requests = shards.filter(~label.isin(_KEYS, _PAIRS))
        routes = scratch.store(map_shards(keys.union(deliver(requests)), _build_routes))
        return cls(layout, keys, shards.filter(label == _PAIRS), routes)

    def in_one_class(self, class_id: int) -> DataFrame:
        """Assign every shard's words to the class ``class_id``."""
        return reassign_classes(self.keys, lambda keys: np.full(len(keys), class_id))

    def contexts(
        self, hub_classes: np.ndarray, shard_classes: DataFrame, classes: int
    ) -> DataFrame:
        """Count how often each word precedes and follows each class, in matrix rows of ``2 * classes`` cells.

        An ``OWN`` message holds the classes of a shard's words, their non-zero cell indices and those cells' counts.
        A ``SHARED`` message holds the hub rows, followed by one row per class with totals over the shard's words.
        """
        routing = self.layout.routing
        updates = routing.delivered(
            map_shards(
                self.routes.union(shard_classes),
                partial(_send_class_assignments, routing=routing),
            )
        )
        count_contexts = partial(
            _count_contexts, hub_classes=hub_classes, classes=classes
        )
        return map_shards(
            self.pairs.union(shard_classes).union(updates), count_contexts
        )

    def table(self, hub_classes: np.ndarray, shard_classes: DataFrame) -> DataFrame:
        """Return a DataFrame mapping each ``key`` to its ``word_class``."""

        def unpack_assignments(messages: pa.Table) -> pa.Table:
            (keys,), (assignments,) = unpack_messages(messages)
            return pa.table({"key": keys, "word_class": assignments})

        hubs = pa.table({"key": np.arange(len(hub_classes)), "word_class": hub_classes})
        non_hubs = (
            self.keys.union(shard_classes)
            .groupBy("shard")
            .applyInArrow(unpack_assignments, "key long, word_class long")
        )
        return non_hubs.union(non_hubs.sparkSession.createDataFrame(hubs))


def reassign_classes(
    messages: DataFrame, choose: Callable[..., np.ndarray]
) -> DataFrame:
    """Compute word classes by applying ``choose`` to the arrays in each message. Expects one message per shard."""

    def assign_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, data in zip(batch["shard"].to_pylist(), batch["data"]):
                yield to_message_batch(
                    [(shard, _CLASSES, packed(choose(*unpacked(data.as_py()))))]
                )

    return messages.mapInArrow(assign_classes, MESSAGE_SCHEMA)


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``, returning the distinct values and each element's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _assemble_shard(
    shard: int, delivery: Delivery, layout: ShardLayout
) -> Iterator[Parcel]:
    """Yield a shard's keys, its requests for the classes of remote words, and its aggregated bigram counts."""
    keys, codes = numbered(
        np.concatenate([arrays[side] for side in (0, 1) for arrays in delivery])
    )
    owners = layout.owners(keys)
    vertex_ids = keys.copy()
    words = np.flatnonzero(owners >= 0)
    words = words[np.argsort(keys[words])]
    words = words[
        sort_with_indices(np.where(owners[words] == shard, 0, owners[words] + 1))[1]
    ]
    vertex_ids[words] = layout.hubs + np.arange(len(words))
    local, remote = np.split(words, [np.count_nonzero(owners == shard)])
    yield shard, _KEYS, packed(keys[local])
    yield from layout.routing.addressed(
        shard, owners[remote], np.full(len(remote), shard), keys[remote]
    )
    first, second = vertex_ids[codes].reshape(2, -1)
    order = np.argsort(pairs := first << 32 | second)
    starts = np.flatnonzero(run_start_mask(pairs[order]))
    counts = np.add.reduceat(
        np.concatenate([arrays[2] for arrays in delivery])[order], starts
    )
    yield shard, _PAIRS, packed(
        np.bincount(first[order[starts]]), second[order[starts]], counts
    )


def _build_routes(shard: int, delivery: Delivery) -> Iterator[Parcel]:
    """Build the routing table. Word indices are delta-encoded modulo the key count, as small values pack better."""
    (keys,), *requests = delivery
    requesters, requested_keys = joined(requests, 2)
    requesters, order = sort_with_indices(requesters)
    deltas = np.diff(np.searchsorted(keys, requested_keys[order]), prepend=0) % max(
        len(keys), 1
    )
    yield shard, _ROUTES, packed(requesters, deltas)


def _send_class_assignments(
    shard: int, delivery: Delivery, routing: ShardRouter
) -> Iterator[Parcel]:
    (requesters, deltas), (assignments,) = delivery
    requested_classes = assignments[np.cumsum(deltas) % max(len(assignments), 1)]
    return routing.addressed(
        shard, requesters, np.full(len(requesters), shard), requested_classes
    )


def _count_contexts(
    shard: int, delivery: Delivery, hub_classes: np.ndarray, classes: int
) -> Iterator[Parcel]:
    (degrees, second, counts), (local_classes,), *updates = delivery
    senders, remote_classes = joined(updates, 2)
    assignments = np.concatenate(
        [hub_classes, local_classes, remote_classes[sort_with_indices(senders)[1]]]
    ).astype(np.int32)
    first = np.repeat(np.arange(len(degrees)), degrees)
    width = 2 * classes
    n_hub_cells = len(hub_classes) * width
    local_cells = []
    local_counts = []
    hub_counts = np.zeros(n_hub_cells)
    for cells in (
        first * width + assignments[second],
        second * width + (classes + assignments[first]),
    ):
        hub_counts += np.bincount(np.minimum(cells, n_hub_cells), counts, n_hub_cells)[
            :n_hub_cells
        ]
        local_idx = np.flatnonzero(
            (cells >= n_hub_cells) & (cells < n_hub_cells + len(local_classes) * width)
        )
        local_cells.append(cells[local_idx] - n_hub_cells)
        local_counts.append(counts[local_idx])
    cells, order = sort_with_indices(np.concatenate(local_cells))
    starts = np.flatnonzero(run_start_mask(cells))
    cells = cells[starts]
    counts = segment_sums(
        np.concatenate(local_counts)[order], np.append(starts, len(order))
    )
    class_totals = np.bincount(
        local_classes[cells // width] * width + cells % width, counts, classes * width
    )
    yield shard, OWN, packed(local_classes, cells, counts)
    yield shard, SHARED, packed(hub_counts, class_totals)
