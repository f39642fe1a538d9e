"""Balanced sharding using consistent hashing with virtual nodes and bounded loads.

A row is assigned to the shard that owns the next node clockwise from its key's hash. Once a shard
is full, its overflow moves clockwise to the next shard with spare capacity (Mirrokni, Thorup and
Zadimoghaddam, 2018). This guarantees balance while keeping most assignments stable when rows or
shards are added.

Rows are sorted by ring position once. The rows that map to a node then form a contiguous range,
and overflow is computed from the range sizes alone. The number of ranges depends on the ring and
the partitions, not on the data, so even a hot key that fills hundreds of shards needs no extra pass.
"""

import hashlib
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from marketvane.llm.expressions import (
    INPUT_ROW_COL,
    constant_array,
    count_below,
    pack_input_columns,
    unpack_input_columns,
)
from marketvane.operators.ordering import RANGE_ID_COL, assign_range_partitions
from marketvane.runtime import checkpoint_to_shared_dir


class _RowRange(NamedTuple):
    """A range of `rows` consecutive positions starting at `first`, assigned to a ring `node`."""

    first: int
    rows: int
    node: int


def assign_shards(
    rows: DataFrame,
    shards: int,
    key: str = "doc_id",
    *,
    slack: float = 0.0,
    virtual_nodes: int = 256,
) -> DataFrame:
    """Add each row's `shard` and its `slot`, a contiguous zero-based index within the shard.

    No shard gets more than `1 + slack` times the mean row count, rounded up. With zero slack,
    shard sizes differ by at most one. Slots follow a hash of the key, so the order within a shard
    is pseudorandom.

    Every row is assigned, including duplicates. Rows that share a key, including null, hash to the
    same ring point and overflow like any other rows. The result is independent of input order.
    """
    if shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "Need at least one shard and virtual node, and no negative slack"
        )
    node_hashes, node_shards = zip(*_build_hash_ring(shards, virtual_nodes))
    positioned_df = checkpoint_to_shared_dir(
        _assign_ring_positions(rows, key, node_hashes)
    )
    range_stats = (
        positioned_df.groupBy(RANGE_ID_COL, "node")
        .agg(F.min("place"), F.count("*"))
        .collect()
    )
    initial_ranges = sorted(
        _RowRange(start, count, node) for _, node, start, count in range_stats
    )
    capacities = _compute_shard_capacities(
        sum(row_range.rows for row_range in initial_ranges), shards, slack
    )
    assigned_ranges = _redistribute_overflow(initial_ranges, node_shards, capacities)
    return unpack_input_columns(
        _with_shard_slots(positioned_df, assigned_ranges, node_shards), "shard", "slot"
    )


def write_shards(
    sharded_df: DataFrame, output_dir: str, rows_per_part: int = 100_000
) -> None:
    """Write `assign_shards` output to a new directory, as `shard=S/part=P` sorted by slot."""
    parts_df = sharded_df.withColumn("part", expr(f"slot div {rows_per_part}"))
    sorted_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.parquet(output_dir, partitionBy=["shard", "part"])


def _build_hash_ring(num_shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return the (hash, shard) pair of every virtual node, in ring order."""

    def hash_node(shard: int, node: int) -> int:
        digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
        return int.from_bytes(digest, signed=True)

    return sorted(
        (hash_node(s, node), s)
        for s in range(num_shards)
        for node in range(virtual_nodes)
    )


def _compute_shard_capacities(rows: int, num_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * rows / num_shards)] * num_shards
    return [
        rows // num_shards + (shard < rows % num_shards) for shard in range(num_shards)
    ]


def _assign_ring_positions(
    rows: DataFrame, key: str, node_hashes: Sequence[int]
) -> DataFrame:
    """Add each row's initial `node` and its position in ring order (`place`).

    Positions are consecutive within a range partition. Identical rows are interchangeable, so
    breaking ties on the source partition (`origin`) lets many duplicates span range partitions.
    """
    sort_cols = ["point", "content", "origin"]
    keyed_df = pack_input_columns(
        rows, point=xxhash64(key), origin=spark_partition_id()
    )
    keyed_df = keyed_df.withColumn(
        "content", xxhash64(col(INPUT_ROW_COL).cast("string"))
    )
    node = count_below(
        constant_array(node_hashes, "long"), len(node_hashes), col("point")
    ) % len(node_hashes)
    return (
        assign_range_partitions(keyed_df, sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(
            INPUT_ROW_COL,
            RANGE_ID_COL,
            node.alias("node"),
            monotonically_increasing_id().alias("place"),
        )
    )


def _redistribute_overflow(
    pending_ranges: Sequence[_RowRange],
    node_shards: Sequence[int],
    capacities: Sequence[int],
) -> list[_RowRange]:
    """Return the row ranges with their final node assignments, sorted by position.

    Overflow is reassigned in rounds so that it never displaces a row from its initial shard. A
    range is split only when it fills a shard.
    """
    remaining_capacity = list(capacities)
    assigned_ranges = []

    def find_available_node(node: int) -> int:
        while not remaining_capacity[node_shards[node]]:
            node = (node + 1) % len(node_shards)
        return node

    while pending_ranges:
        overflow = []
        for start, row_count, node in pending_ranges:
            assigned_count = min(row_count, remaining_capacity[node_shards[node]])
            remaining_capacity[node_shards[node]] -= assigned_count
            if assigned_count:
                assigned_ranges.append(_RowRange(start, assigned_count, node))
            if assigned_count < row_count:
                overflow.append(
                    _RowRange(start + assigned_count, row_count - assigned_count, node)
                )
        pending_ranges = [
            row_range._replace(node=find_available_node(row_range.node))
            for row_range in overflow
        ]
    return sorted(assigned_ranges)


def _with_shard_slots(
    positioned_df: DataFrame,
    assigned_ranges: Sequence[_RowRange],
    node_shards: Sequence[int],
) -> DataFrame:
    """Add the `shard` of each row's range and a `slot` that follows that shard's earlier ranges."""
    shard_sizes = dict.fromkeys(node_shards, 0)
    range_shards = []
    slot_offsets = []
    for start, row_count, node in assigned_ranges:
        range_shards.append(node_shards[node])
        slot_offsets.append(shard_sizes[node_shards[node]] - start)
        shard_sizes[node_shards[node]] += row_count

    range_ends = constant_array(
        [row_range.first + row_range.rows - 1 for row_range in assigned_ranges], "long"
    )
    indexed_df = positioned_df.withColumn(
        "stretch", count_below(range_ends, len(assigned_ranges), col("place"))
    )
    return indexed_df.withColumns(
        {
            "shard": get(constant_array(range_shards, "int"), col("stretch")),
            "slot": col("place")
            + get(constant_array(slot_offsets, "long"), col("stretch")),
        }
    )
