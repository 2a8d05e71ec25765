"""Shuffling records of a few integers, packed thousands to a row.

An operator that shuffles something for every word or byte of a corpus cannot afford a Spark row for
each. It packs all records for one destination into a compressed *parcel*, and groups those rows.
Destinations are the numbers below ``Post.n``. A parcel that a task addresses to itself carries
state to its next step.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from erario.llm import arrays

MESSAGE_SCHEMA = "stop long, topic string, payload binary"
MESSAGE_ARROW_SCHEMA = pa.schema(
    {"stop": pa.int64(), "topic": pa.string(), "payload": pa.binary()}
)
FAN_OUT = 1024

# Makes the parcels that an address sends, from those that it received.
Handler = Callable[["Inbox"], list[pa.Table]]
# Takes the destinations and the columns of some records, and returns those of one record per key.
Combiner = Callable[..., Sequence[np.ndarray]]


@dataclass(frozen=True)
class Post:
    """Sends records between ``n`` addresses.

    With more than ``fan_out`` addresses, direct parcels would hold too few records to pay. They
    then go through relays, each of which settles one digit of the address. A relay hears from at
    most ``fan_out`` senders and passes each key on once. So no task receives more records of a key
    than that many senders have, even if every address sends it.
    """

    n: int
    fan_out: int = FAN_OUT

    @property
    def _spans(self) -> list[int]:
        """How many destinations still share a parcel after each hop."""
        n_hops = 1
        while self.fan_out**n_hops < self.n:
            n_hops += 1
        digit = math.ceil(self.n ** (1 / n_hops))
        return [digit**hop for hop in reversed(range(n_hops))]

    def pack(
        self, topic: str, sender: int, to: np.ndarray | int, *columns: np.ndarray
    ) -> pa.Table:
        """The parcels that take each record, a row of 64-bit columns, to its address."""
        return _encode_messages(
            topic, _prepend_routing_column(sender, to, *columns), self._spans[0]
        )

    def deliver(self, parcels: DataFrame, combine: Combiner | None = None) -> DataFrame:
        """The parcels after all relays, so that each ``stop`` is a destination.

        Records keep their senders only if they are not combined on the way.
        """
        return self._hops(parcels, combine)[-1]

    def ask(
        self,
        parcels: DataFrame,
        topics: Sequence[str],
        combine: Combiner,
        reply: Handler,
        answer: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """The replies to the questions of some topics, delivered to those who asked.

        Replies go back the way that the questions came. Each relay calls ``reply`` with the
        questions that it received and the replies to those that it passed on. A destination does
        the same, unless ``answer`` makes its replies from the delivered questions.
        """

        def pass_back(key, asked, answered):
            both = [
                side.select(MESSAGE_ARROW_SCHEMA.names).cast(MESSAGE_ARROW_SCHEMA)
                for side in (asked, answered)
            ]
            return pa.concat_tables(
                reply(Inbox(key[0].as_py(), pa.concat_tables(both)))
            )

        *relayed, delivered = self._hops(parcels, combine, topics)
        replies = answer(delivered) if answer else process_messages(delivered, reply)
        for questions in reversed(relayed):
            at_relays = questions.groupBy("stop").cogroup(replies.groupBy("stop"))
            replies = at_relays.applyInArrow(pass_back, MESSAGE_SCHEMA)
        return replies

    def _hops(
        self,
        parcels: DataFrame,
        combine: Combiner | None,
        topics: Sequence[str] | None = None,
    ) -> list[DataFrame]:
        """The parcels of each leg of the way."""
        hops = [parcels]
        for span in self._spans[1:]:
            hops.append(
                process_messages(hops[-1], _make_relay_handler(span, combine, topics))
            )
        return hops


def process_messages(parcels: DataFrame, handle: Handler) -> DataFrame:
    """The parcels that ``handle`` sends from each stop at which any arrive."""

    def run(key, arrived):
        return pa.concat_tables(
            handle(Inbox(key[0].as_py(), arrived))
            or [MESSAGE_ARROW_SCHEMA.empty_table()]
        )

    run.__name__ = handle.__name__
    return parcels.groupBy("stop").applyInArrow(run, MESSAGE_SCHEMA)


@dataclass(frozen=True)
class Inbox:
    """The parcels that arrived at an address."""

    address: int
    parcels: pa.Table

    def about(self, *topics: str) -> pa.Table:
        """The parcels of some topics, unopened."""
        wanted = pc.is_in(self.parcels["topic"], pa.array(topics, pa.string()))
        return (
            self.parcels.filter(wanted)
            .select(MESSAGE_ARROW_SCHEMA.names)
            .cast(MESSAGE_ARROW_SCHEMA)
        )

    def read(self, topic: str, n_columns: int) -> list[np.ndarray]:
        """The senders of a topic's records, and then their columns, as signed integers."""
        routes, *columns = _decode_messages(self.about(topic), n_columns + 1)
        return [routes & 0xFFFFFFFF, *columns]

    def reply(self, topic: str, senders: np.ndarray, *columns: np.ndarray) -> pa.Table:
        """The parcels that take records straight back to senders of this inbox."""
        return _encode_messages(
            topic, _prepend_routing_column(self.address, senders, *columns), 1
        )


def _make_relay_handler(
    span: int, combine: Combiner | None, topics: Sequence[str] | None
) -> Handler:
    def pass_on(inbox, topic):
        records = _decode_messages(inbox.about(topic), 0)
        if combine:
            records = _prepend_routing_column(
                inbox.address, *combine(records[0] >> 32, *records[1:])
            )
        return _encode_messages(topic, records, span)

    def relay(inbox):
        arrived = inbox.parcels["topic"].unique().to_pylist()
        return [
            pass_on(inbox, topic)
            for topic in arrived
            if topics is None or topic in topics
        ]

    return relay


def _prepend_routing_column(
    sender: int, to: np.ndarray | int, *columns: np.ndarray
) -> np.ndarray:
    """The columns behind a first one that holds both the destination and the sender."""
    routes = np.broadcast_to(to, len(columns[0])).astype(np.int64) << 32 | sender
    return np.stack([routes, *(column.view(np.int64) for column in columns)])


def _encode_messages(topic: str, records: np.ndarray, span: int) -> pa.Table:
    """Columns that mostly ascend are stored as differences, and like bytes are put together."""
    stops = records[0] >> 32
    if span > 1:
        stops += (records[0] & 0xFFFFFFFF) % span - stops % span
    if np.any(stops[1:] < stops[:-1]):
        # The stops of one sender differ in one digit, and NumPy sorts 16 bits in linear time.
        order = np.argsort((stops // span).astype(np.uint16), kind="stable")
        stops, records = stops[order], records.take(order, axis=1)
    runs = arrays.run_offsets(stops)
    ascends = [
        4 * np.count_nonzero(column[1:] < column[:-1]) < len(column)
        for column in records
    ]
    for column in (column for column, flag in zip(records, ascends) if flag):
        firsts = column[runs[:-1]]
        column[1:] = np.diff(column)
        column[runs[:-1]] = firsts
    planes = records.view(np.uint8).reshape(*records.shape, 8).transpose(0, 2, 1)
    header = bytes([len(records), *map(int, ascends)])
    edges = runs.tolist()
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        header + compress(planes[..., a:b].copy()) for a, b in zip(edges, edges[1:])
    ]
    return pa.table(
        [stops[runs[:-1]], [topic] * len(payloads), payloads],
        schema=MESSAGE_ARROW_SCHEMA,
    )


def _decode_messages(parcels: pa.Table, width_if_none: int) -> np.ndarray:
    payloads = parcels["payload"].to_pylist()
    width = payloads[0][0] if payloads else width_if_none
    frames = [memoryview(payload)[width + 1 :] for payload in payloads]
    sizes = [zstandard.frame_content_size(frame) // (8 * width) for frame in frames]
    records = np.empty((width, sum(sizes)), np.int64)
    planes = records.view(np.uint8).reshape(*records.shape, 8)
    decompress = zstandard.ZstdDecompressor().decompress
    start = 0
    for payload, frame, size in zip(payloads, frames, sizes):
        rows = slice(start, start := start + size)
        content = np.frombuffer(decompress(frame), np.uint8).reshape(width, 8, size)
        for byte in range(8):
            planes[:, rows, byte] = content[:, byte]
        for column, ascends in zip(records[:, rows], payload[1 : width + 1]):
            if ascends:
                column.cumsum(out=column)
    return records
