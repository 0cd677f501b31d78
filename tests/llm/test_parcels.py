from collections import Counter

import numpy as np
import pytest

from tabscore.llm.parcels import MESSAGE_SCHEMA, ShardRouter, packed, tree_sum, unpacked
from tabscore.llm.word_graph import ShardLayout


@pytest.mark.parametrize(
    "routing",
    [
        ShardRouter(1),
        ShardRouter(11),
        ShardRouter(11, fan_out=3),
        ShardRouter(9, fan_out=3),
    ],
)
def test_records_reach_target_shard_exactly_once_and_in_order(table, routing):
    rng = np.random.default_rng(0)
    destinations = [rng.integers(routing.shards, size=size) for size in (0, 1, 40, 200)]
    messages_by_sender = [
        list(
            routing.addressed(
                sender,
                shard_ids,
                np.full(len(shard_ids), sender),
                np.arange(len(shard_ids)),
            )
        )
        for sender, shard_ids in enumerate(destinations)
    ]
    assert max(map(len, messages_by_sender)) <= routing.fan_out
    messages = routing.delivered(
        table(
            MESSAGE_SCHEMA,
            [message for batch in messages_by_sender for message in batch],
        )
    ).collect()
    received = [
        (message.shard, *record)
        for message in messages
        for record in zip(*unpacked(message.data))
    ]
    expected = [
        (shard, sender, position)
        for sender, shard_ids in enumerate(destinations)
        for position, shard in enumerate(shard_ids)
    ]
    assert sorted(received, key=lambda record: record[:2]) == sorted(expected)


def test_relay_load_is_balanced_across_shards_in_range():
    router = ShardRouter(50, fan_out=4)
    loads = Counter()
    all_shards = np.arange(50)
    for sender in range(160):
        for relay, _, payload in router.addressed(sender, all_shards, all_shards):
            loads[relay] += len(unpacked(payload)[0])
    assert loads == dict.fromkeys(range(50), 160)


@pytest.mark.parametrize("shards", [80, 4600, 150_000, 15_000_000])
def test_messages_per_text_block_are_bounded_by_fan_out(shards):
    layout = ShardLayout(10, shards)
    sequence = np.random.default_rng(0).integers(20_000, size=50_000)
    assert (
        len(list(layout.bigram_parcels(np.arange(20_000), sequence))) <= layout.fan_out
    )


def test_tree_sum_aggregates_messages_over_multiple_levels(table):
    messages_df = table(
        MESSAGE_SCHEMA,
        [
            (shard, 0, packed(np.array([1, shard]), np.array([2])))
            for shard in range(300)
        ],
    )
    assert tree_sum(messages_df, 300, 3).tolist() == [300, sum(range(300)), 600]
    assert tree_sum(messages_df.limit(0), 300, 3).tolist() == [0, 0, 0]


def test_rejects_fan_out_of_one():
    with pytest.raises(ValueError, match="fan-out"):
        ShardRouter(5, fan_out=1).addressed(0, np.arange(5))
