"""Shuffle integer columns between shards, batched into a few large rows regardless of the shard count.

A message (``Parcel``) is a row with a destination ``shard``, a ``label``, and serialized arrays in ``data``.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabscore.llm.texts import run_start_mask

MESSAGE_SCHEMA = "shard int, label int, data binary"
FAN_OUT = 256
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int32(), "label": pa.int32(), "data": pa.binary()}
)
# Label for routed messages. Messages holding a shard's local state use lower labels, so they are unpacked first.
_ROUTED_LABEL = 0
_SUM_FAN_IN = 16

type Parcel = tuple[int, int, bytes]
type Delivery = list[list[np.ndarray]]


class ShardRouter(NamedTuple):
    """Routes records to any of ``shards`` destinations, with at most ``fan_out`` messages per sender.

    When ``shards`` exceeds ``fan_out``, each message holds the records for a range of shards. It goes to a relay shard
    in that range, selected by the sender's key, which merges its incoming messages and repartitions them into narrower
    ranges. Each shard therefore forwards about as much data as is addressed to it, and each additional shuffle supports
    ``fan_out`` times as many shards.
    """

    shards: int
    fan_out: int = FAN_OUT

    def addressed(
        self, sender_key: int, destinations: np.ndarray, *columns: np.ndarray
    ) -> Iterator[Parcel]:
        """Batch records into messages. Records with the same destination stay together and keep their order."""
        return self._divided(self._widths()[0], sender_key, destinations, columns)

    def delivered(self, messages: DataFrame) -> DataFrame:
        """Forward the messages from ``addressed`` until every record reaches its destination shard."""
        for width in self._widths()[1:]:
            messages = map_shards(messages, partial(self._passed_on, width=width))
        return messages

    def _widths(self) -> list[int]:
        if self.fan_out < 2:
            raise ValueError("the fan-out must be at least 2")
        widths = [1]
        while widths[0] * self.fan_out < self.shards:
            widths.insert(0, widths[0] * self.fan_out)
        return widths

    def _passed_on(
        self, shard: int, payloads: Delivery, width: int
    ) -> Iterator[Parcel]:
        *columns, destinations = joined(payloads, len(payloads[0]))
        return self._divided(width, shard, destinations, columns)

    def _divided(
        self,
        width: int,
        sender_key: int,
        destinations: np.ndarray,
        columns: Sequence[np.ndarray],
    ) -> Iterator[Parcel]:
        payload_columns = [*columns, destinations] if width > 1 else columns
        for range_start, indices in groups(destinations // width * width):
            relay_shard = range_start + sender_key % min(
                width, self.shards - range_start
            )
            yield relay_shard, _ROUTED_LABEL, packed(
                *[column[indices] for column in payload_columns]
            )


def map_shards(
    messages: DataFrame, func: Callable[[int, Delivery], Iterator[Parcel]]
) -> DataFrame:
    """Apply ``func`` to each shard's incoming payloads and return the messages it emits."""

    def process_shard(group: pa.Table) -> pa.Table:
        return pa.table(
            to_message_batch(func(group["shard"][0].as_py(), unpack_messages(group)))
        )

    return messages.groupBy("shard").applyInArrow(process_shard, MESSAGE_SCHEMA)


def tree_sum(messages: DataFrame, shards: int, size: int) -> np.ndarray:
    """Sum one vector of length ``size`` per shard. Tree aggregation bounds the fan-in of each task and the driver."""

    def sum_payloads(payloads: Iterable[bytes]) -> np.ndarray:
        return sum(
            (np.concatenate(unpacked(data)) for data in payloads), np.zeros(size)
        )

    def sum_group(group: pa.Table) -> pa.Table:
        data = packed(sum_payloads(data.as_py() for data in group["data"]))
        return pa.table(
            to_message_batch([(group["shard"][0].as_py(), _ROUTED_LABEL, data)])
        )

    while shards > _SUM_FAN_IN:
        resharded = messages.withColumn("shard", expr(f"int(shard div {_SUM_FAN_IN})"))
        messages, shards = resharded.groupBy("shard").applyInArrow(
            sum_group, MESSAGE_SCHEMA
        ), -(-shards // _SUM_FAN_IN)
    return sum_payloads(row.data for row in messages.collect())


def unpack_messages(messages: pa.Table) -> Delivery:
    """Deserialize the message payloads in label order."""
    return [
        unpacked(messages["data"][int(i)].as_py())
        for i in np.argsort(messages["label"].to_numpy())
    ]


def joined(payloads: Delivery, num_columns: int) -> list[np.ndarray]:
    """Concatenate zero or more payloads into one array per column."""
    return [
        np.concatenate([np.arange(0), *(arrays[i] for arrays in payloads)])
        for i in range(num_columns)
    ]


def to_message_batch(messages: Iterable[Parcel]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip(_MESSAGE_ARROW_SCHEMA.names, message)) for message in messages],
        _MESSAGE_ARROW_SCHEMA,
    )


def packed(*arrays: np.ndarray) -> bytes:
    """Serialize arrays of non-negative integers, splitting them into byte planes for better compression."""
    encoded_arrays = []
    for values in arrays:
        width = np.min_scalar_type(int(values.max(initial=0))).itemsize
        planes = (
            values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.tobytes()
        )
        encoded_arrays.append(
            (len(values), width, pa.compress(planes, "zstd", asbytes=True))
        )
    return pickle.dumps(encoded_arrays)


def unpacked(data: bytes) -> list[np.ndarray]:
    arrays = []
    for size, width, compressed in pickle.loads(data):
        planes = np.frombuffer(
            pa.decompress(compressed, size * width, "zstd"), np.uint8
        ).reshape(width, size)
        arrays.append(
            np.stack(list(planes), axis=1).ravel().view(f"<u{width}").astype(np.int64)
        )
    return arrays


def groups(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct value with the indices where it occurs. Values must be in [0, 2 ** 31)."""
    values, order = sort_with_indices(values)
    starts = np.flatnonzero(run_start_mask(values))
    return zip(values[starts].tolist(), np.split(order, starts[1:]))


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort small integers and return them with their original indices. Several times faster than ``argsort``."""
    return split_high_low_bits(
        np.sort(values.astype(np.int64) << 32 | np.arange(len(values)))
    )


def split_high_low_bits(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return values >> 32, values & 0xFFFFFFFF
