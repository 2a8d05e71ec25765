"""Test that packed records are delivered intact, both directly and through relays."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from erario.llm.parcels import MESSAGE_SCHEMA, Inbox, Post
from erario.llm.repeats import PairMinAggregator


@pytest.mark.parametrize("fan_out", [3, 1024])
def test_delivers_every_record_with_its_sender(spark, fan_out):
    router = Post(22, fan_out)
    rng = np.random.default_rng(0)
    sent, messages = [], []
    for sender in range(router.n):
        destinations = rng.integers(router.n, size=10 * sender)
        values = rng.integers(-(2**63), 2**63, size=len(destinations))
        sent += zip(destinations, [sender] * len(destinations), values, np.sort(values))
        messages.append(
            router.pack("news", sender, destinations, values, np.sort(values))
        )
        assert len(messages[-1]) <= fan_out
        messages.append(router.pack("other", sender, sender, values))

    messages_df = spark.createDataFrame(pa.concat_tables(messages).combine_chunks())
    delivered = router.deliver(messages_df).toArrow()
    received = []
    for destination in range(router.n):
        inbox = Inbox(
            destination, delivered.filter(delivered["stop"].to_numpy() == destination)
        )
        received += [(destination, *record) for record in zip(*inbox.read("news", 2))]
        assert len(inbox.read("other", 1)[1]) == 10 * destination
    assert sorted(received) == sorted(sent)


def split_by_destination(delivered: DataFrame, n_destinations: int) -> list[Inbox]:
    messages = delivered.toArrow()
    return [
        Inbox(i, messages.filter(messages["stop"].to_numpy() == i))
        for i in range(n_destinations)
    ]


@pytest.mark.parametrize("n", [4, 14, 64])
def test_hot_key_records_per_task_are_bounded_by_fan_out(spark, n):
    router = Post(n, fan_out=4)
    messages = [
        router.pack("votes", sender, 2, np.array([sender])) for sender in range(n)
    ]
    messages_df = spark.createDataFrame(pa.concat_tables(messages).combine_chunks())

    def sum_counts(destinations, counts):
        return destinations[:1], counts.sum(keepdims=True)

    def reply_with_total_and_max_load(inbox):
        senders, counts = inbox.read("votes", 1)
        _, totals, loads = inbox.read("total", 2)
        stats = totals.max(initial=counts.sum()), loads.max(initial=len(senders))
        return [
            inbox.reply("total", senders, *(np.full(len(senders), x) for x in stats))
        ]

    for inbox in split_by_destination(
        router.ask(messages_df, ["votes"], sum_counts, reply_with_total_and_max_load), n
    ):
        _, (total,), (load,) = inbox.read("total", 2)
        assert total == sum(range(n)) and load <= router.fan_out

    _, counts = split_by_destination(router.deliver(messages_df, sum_counts), n)[
        2
    ].read("votes", 1)
    assert counts.sum() == sum(range(n)) and len(counts) <= router.fan_out


def test_relays_find_min_values_without_recomputing_requests(spark):
    aggregator = PairMinAggregator(Post(20, fan_out=3))
    calls = spark.sparkContext.accumulator(0)
    first_keys, second_keys = np.random.default_rng(0).integers(
        -12, 12, size=(2, 20, 30)
    )
    values = np.arange(600).reshape(20, 30)

    def submit(key, _):
        calls.add(1)
        i = key[0].as_py()
        return pa.concat_tables(
            aggregator.submit(
                i, np.arange(30), first_keys[i], second_keys[i], values[i]
            )
        )

    requests = spark.range(20).groupBy("id").applyInArrow(submit, MESSAGE_SCHEMA)
    for i, inbox in enumerate(split_by_destination(aggregator.answer(requests), 20)):
        groups = [
            values[(first_keys == a) & (second_keys == b)]
            for a, b in zip(first_keys[i], second_keys[i])
        ]
        min_values, has_duplicates = aggregator.outcome(inbox, values[i])
        assert list(zip(min_values, has_duplicates)) == [
            (group.min(), len(group) > 1) for group in groups
        ]
    assert calls.value == 20
