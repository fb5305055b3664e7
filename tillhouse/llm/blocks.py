"""Shuffle large numbers of small records, such as n-grams, as compressed Arrow tables.

One Spark row per record would cost ten times as much as the record itself. Instead, the corpus is
split into blocks of a few megabytes, each task pre-aggregates its block, and all records going from
one block to one bucket are shuffled as a single row (a packet). Blocks are partitioned by size rather
than by key and emit each key only once, so a hot key cannot skew a block or a bucket.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm import arrays
from tillhouse.llm.tasks import Columns, arrow_schema, as_table, rebatch_by_size, store

BLOCK_BYTES = 4 << 20

# Maximum number of packets a block is split into per shuffle. Higher bucket counts use a multi-stage
# shuffle, so that packets do not shrink as the corpus grows.
FAN_OUT = 1021

_PACKET_SCHEMA = "block bigint, sender bigint, payload binary"
_BLOCKS_PER_TASK = 1 << 24


@dataclass(frozen=True)
class Blocks:
    """A table split into up to `count` numbered blocks, each serialised as one or more packets in `parcels`.

    `schema` is used for blocks that received no records. `gathered` is true if each block is a single packet.
    """

    parcels: DataFrame
    count: int
    schema: pa.Schema | None = None
    gathered: bool = True

    def stored(self, parent_dir: str | None = None) -> "Blocks":
        """Materialise the blocks in the shared checkpoint directory so they are computed only once."""
        return replace(self, parcels=store(self.parcels, parent_dir))


def partition_by_size(
    df: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    preprocess: Callable[[pa.Table], pa.Table] = lambda table: table,
    parent_dir: str | None = None,
) -> Blocks:
    """Materialise rows as blocks of about `block_bytes`, so that every later pass sees the same blocks."""
    schema = arrow_schema(_PACKET_SCHEMA)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() * _BLOCKS_PER_TASK
        for block_id, table in enumerate(
            rebatch_by_size(batches, block_bytes), first_block_id
        ):
            yield from as_table(
                _make_packet(block_id, preprocess(table)), schema
            ).to_batches()

    packets = store(df.mapInArrow(pack_partition, _PACKET_SCHEMA), parent_dir)
    return Blocks(packets, max(packets.count(), 1))


def pack_rows(df: DataFrame, count: int) -> Blocks:
    """Group rows by their `block` column and pack each group into a block."""
    schema = arrow_schema(_PACKET_SCHEMA)

    def pack_group(key: tuple, table: pa.Table) -> pa.Table:
        return as_table(_make_packet(key[0].as_py(), table), schema)

    return Blocks(
        df.groupBy("block").applyInArrow(pack_group, _PACKET_SCHEMA),
        count,
        arrow_schema(df.schema),
    )


def to_rows(
    func: Callable[..., Columns], schema: str | StructType, *inputs: Blocks
) -> DataFrame:
    """Build a DataFrame by applying `func` to each block of the first input, cogrouped by ID with the others."""
    return _apply_per_block(lambda _, *tables: func(*tables), schema, inputs)


def transform(func: Callable[..., Columns], schema: str, *inputs: Blocks) -> Blocks:
    """Apply `func` as in `to_rows`, but keep each result as a block."""
    record_schema = arrow_schema(schema)

    def transform_block(block_id: int, *tables: pa.Table) -> Columns:
        return _make_packet(block_id, as_table(func(*tables), record_schema))

    return Blocks(
        _apply_per_block(transform_block, _PACKET_SCHEMA, inputs),
        inputs[0].count,
        record_schema,
    )


def scatter(
    func: Callable[..., tuple[Columns, np.ndarray]],
    schema: str,
    count: int,
    *inputs: Blocks
) -> Blocks:
    """Shuffle records into `count` blocks. `func` returns the records and the destination block ID of each.

    Output records have a `sender` column and are sorted by it, preserving send order within each sender.
    """
    record_schema = arrow_schema(schema)
    packet_schema = arrow_schema(_PACKET_SCHEMA)
    relay_counts = []
    while FAN_OUT ** (len(relay_counts) + 1) < count:
        relay_counts.append(FAN_OUT ** (len(relay_counts) + 1))
    first_relay_count, *next_relay_counts = *relay_counts, None

    def send(block_id: int, *tables: pa.Table) -> Columns:
        columns, receivers = func(*tables)
        table = as_table(columns, record_schema).append_column(
            "sender", pa.repeat(block_id, len(receivers))
        )
        return _split_by_receiver(block_id, table, receivers, first_relay_count)

    def make_relay(relay_count: int | None) -> Callable:
        def relay(key: tuple, parcels: pa.Table) -> pa.Table:
            table = _deserialize_packets(parcels)
            receivers = table["receiver"].to_numpy()
            forwarded = _split_by_receiver(
                key[1].as_py(), table.drop_columns("receiver"), receivers, relay_count
            )
            return as_table(forwarded, packet_schema)

        return relay

    packets = _apply_per_block(send, _PACKET_SCHEMA, inputs)
    for relay_count, next_relay_count in zip(relay_counts, next_relay_counts):
        salted_packets = packets.withColumn(
            "sender",
            F.pmod(F.xxhash64("sender"), F.lit(inputs[0].count // relay_count + 1)),
        )
        packets = salted_packets.groupBy("block", "sender").applyInArrow(
            make_relay(next_relay_count), _PACKET_SCHEMA
        )
    return Blocks(
        packets,
        count,
        record_schema.append(pa.field("sender", pa.int64())),
        gathered=False,
    )


def reply(
    func: Callable[..., Columns],
    schema: str,
    count: int,
    requests: Blocks,
    *inputs: Blocks
) -> Blocks:
    """Compute one reply per scattered request and route the replies back to the `count` sender blocks."""

    def route_to_senders(
        request_table: pa.Table, *tables: pa.Table
    ) -> tuple[Columns, np.ndarray]:
        return func(request_table, *tables), request_table["sender"].to_numpy()

    return scatter(route_to_senders, schema, count, requests, *inputs)


def align_replies(replies: pa.Table, receivers: np.ndarray) -> dict[str, np.ndarray]:
    """Return a block's reply columns, reordered to match the requests it sent to `receivers`."""
    reply_indices = np.empty(len(receivers), np.int64)
    reply_indices[_stable_argsort(receivers)] = np.arange(len(receivers))
    return {
        name: replies[name].to_numpy()[reply_indices]
        for name in replies.column_names
        if name != "sender"
    }


def assign_buckets(hashes: np.ndarray, count: int) -> np.ndarray:
    """Map 64-bit hashes to `count` buckets using their upper 32 bits."""
    return ((hashes >> 32) * np.uint64(count) >> 32).astype(np.int64)


def _apply_per_block(
    func: Callable[..., Columns], schema: str | StructType, inputs: tuple[Blocks, ...]
) -> DataFrame:
    output_schema = arrow_schema(schema)
    input_schemas = [blocks.schema for blocks in inputs]

    def apply_to_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, payload in zip(batch["block"], batch["payload"]):
                yield from as_table(
                    func(block_id.as_py(), _deserialize_table(payload)), output_schema
                ).to_batches()

    def apply_to_group(key: tuple, parcels: pa.Table) -> pa.Table:
        packets_by_input = [
            parcels.filter(parcels["side"].to_numpy() == side)
            for side in range(len(input_schemas))
        ]
        if not len(packets_by_input[0]):
            return output_schema.empty_table()
        tables = [
            (
                _deserialize_packets(packets)
                if len(packets)
                else input_schema.empty_table()
            )
            for packets, input_schema in zip(packets_by_input, input_schemas)
        ]
        return as_table(func(key[0].as_py(), *tables), output_schema)

    if len(inputs) == 1 and inputs[0].gathered:
        return inputs[0].parcels.mapInArrow(apply_to_partition, schema)
    tagged_inputs = (
        blocks.parcels.withColumn("side", F.lit(side))
        for side, blocks in enumerate(inputs)
    )
    return (
        reduce(DataFrame.unionByName, tagged_inputs)
        .groupBy("block")
        .applyInArrow(apply_to_group, schema)
    )


def _make_packet(block_id: int, table: pa.Table) -> Columns:
    return [block_id], [block_id], [_serialize_table(table)]


def _split_by_receiver(
    sender: int, table: pa.Table, receivers: np.ndarray, relay_count: int | None
) -> Columns:
    """Build one packet per receiver, or one per intermediate relay block if `relay_count` is set."""
    if relay_count:
        table, receivers = (
            table.append_column("receiver", pa.array(receivers)),
            receivers % relay_count,
        )
    order = _stable_argsort(receivers)
    table, receivers = table.take(order), receivers[order]
    starts = np.flatnonzero(arrays.changes(receivers))
    payloads = [
        _serialize_table(table[start:end])
        for start, end in zip(starts, [*starts[1:], len(table)])
    ]
    return receivers[starts], [sender] * len(starts), payloads


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    data = np.frombuffer(sink.getvalue(), np.uint8)
    # Byte shuffle: numeric data compresses far better when bytes of the same significance are stored together.
    num_byte_planes = (
        8 if all(pa.types.is_primitive(dtype) for dtype in table.schema.types) else 1
    )
    header = np.array([len(data), num_byte_planes], "<i8").tobytes()
    return header + pa.compress(
        data.reshape(-1, num_byte_planes).T.ravel(), "zstd", asbytes=True
    )


def _deserialize_table(payload: pa.BinaryScalar) -> pa.Table:
    buffer = payload.as_buffer()
    header = np.frombuffer(buffer, "<i8", 2)
    uncompressed_size, num_byte_planes = header.tolist()
    data = np.frombuffer(
        pa.decompress(buffer[header.nbytes :], uncompressed_size, "zstd"), np.uint8
    )
    return pa.ipc.open_stream(
        pa.py_buffer(np.stack(data.reshape(num_byte_planes, -1), axis=1))
    ).read_all()


def _deserialize_packets(parcels: pa.Table) -> pa.Table:
    payloads = parcels["payload"]
    table = pa.concat_tables(
        _deserialize_table(payloads[index])
        for index in np.argsort(parcels["sender"]).tolist()
    )
    if "sender" in table.column_names and np.any(np.diff(table["sender"]) < 0):
        return table.sort_by("sender")
    return table
