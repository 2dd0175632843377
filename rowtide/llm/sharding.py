"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam).

Each shard owns many virtual nodes on a hash ring. A key maps to the first virtual node at or after
its hash, and probes clockwise until it reaches a shard with spare capacity.

All keys in one arc of the ring share the same probe sequence. It is therefore enough to count the
keys per arc, allocate slot ranges from those few counts, and then assign slots by each key's rank
within its arc. All row-level processing uses built-in DataFrame functions.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterator, Mapping, Sequence
from enum import IntEnum
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.operators.frames import create_literal_df
from rowtide.operators.joins import lookup_join
from rowtide.sinks.scratch import materialized

_MIN_SALT_BUCKETS = 64
_ROWS_PER_SALT_BUCKET = 2**20
_ALLOCATION_COLUMNS = {
    "tier": "int",
    "arc": "int",
    "first_rank": "bigint",
    "end_rank": "bigint",
    "shard": "int",
    "first_slot": "bigint",
    "hops": "int",
}


class _PriorityTier(IntEnum):
    """Allocation order. Duplicate keys go first, so that unique keys are the ones to overflow."""

    GROUP = 0
    OVERSIZED_GROUP = 1
    SINGLE = 2


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    key_col: str = "text",
    slack: float = 0.0,
    virtual_nodes: int = 128,
) -> DataFrame:
    """Assign each document to a shard by hashing `key_col`.

    Each shard is capped at `1 + slack` times the mean row count, rounded up; with no slack, shard
    sizes differ by at most one. More slack moves fewer rows when shards or rows are added. Rows
    with the same key are co-located unless such groups alone exceed a shard's capacity.

    Returns `doc_id`, `shard`, `slot` (contiguous from 0 within each shard) and `hops`, the number
    of virtual nodes skipped because their shard was full. The result is independent of input order.

    Null keys are treated like any other key. Rows with a null id are dropped, rows are deduplicated
    by id, and other columns are ignored. Empty input returns no rows.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "There must be a shard with a virtual node, and no negative slack."
        )
    node_hashes, node_shards = zip(*build_hash_ring(num_shards, virtual_nodes))
    keys_df = materialized(
        documents.select(
            F.col("doc_id").cast("long"), F.xxhash64(key_col).alias("point")
        )
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("point").alias("point"))
    )
    capacities = _compute_shard_capacities(keys_df.count(), num_shards, slack)
    tier = (
        F.when(F.count("*") > min(capacities), _PriorityTier.OVERSIZED_GROUP.value)
        .otherwise(_PriorityTier.GROUP.value)
        .alias("tier")
    )
    duplicate_keys_df = (
        keys_df.groupBy("point").agg(tier, F.count("*").alias("rows")).where("rows > 1")
    )
    keys_df = materialized(
        lookup_join(keys_df, duplicate_keys_df, "point").select(
            "doc_id",
            F.coalesce("tier", F.lit(_PriorityTier.SINGLE.value)).alias("tier"),
            _find_virtual_node(F.col("point"), node_hashes).alias("arc"),
        )
    )

    # Safe to collect: at most three rows per virtual node, and as many allocations plus one per shard.
    key_counts = {
        (tier, arc): n
        for tier, arc, n in keys_df.groupBy("tier", "arc").count().collect()
    }
    allocations_df = create_literal_df(
        keys_df.sparkSession,
        _allocate_slots(key_counts, node_shards, capacities),
        _ALLOCATION_COLUMNS,
    )
    num_salt_buckets = max(
        _MIN_SALT_BUCKETS, max(key_counts.values(), default=0) // _ROWS_PER_SALT_BUCKET
    )
    return (
        _rank_keys(keys_df, num_salt_buckets)
        .join(F.broadcast(allocations_df), ["tier", "arc"])
        .where("rank >= first_rank AND rank < end_rank")
        .selectExpr("doc_id", "shard", "first_slot + rank - first_rank AS slot", "hops")
    )


def build_hash_ring(num_shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return each virtual node's (hash, shard) in ring order. New shards move no existing nodes."""

    def hash_node(shard: int, node: int) -> int:
        digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
        return int.from_bytes(digest, signed=True)

    nodes = (
        (shard, node) for shard in range(num_shards) for node in range(virtual_nodes)
    )
    return sorted((hash_node(shard, node), shard) for shard, node in nodes)


def _compute_shard_capacities(
    num_rows: int, num_shards: int, slack: float
) -> list[int]:
    if slack:
        return [math.ceil(num_rows * (1 + slack) / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def _find_virtual_node(key_hash: Column, node_hashes: Sequence[int]) -> Column:
    """Binary search for the index of the first virtual node at or after `key_hash`."""
    ring = F.from_json(F.lit(json.dumps(node_hashes)), "array<bigint>")
    steps = F.lit(
        [2**power for power in reversed(range(len(node_hashes).bit_length()))]
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(F.get(ring, index + step - 1) < key_hash, index + step).otherwise(
            index
        )

    return F.aggregate(steps, F.lit(0), advance) % len(node_hashes)


def _allocate_slots(
    key_counts: Mapping[tuple[int, int], int],
    node_shards: Sequence[int],
    capacities: Sequence[int],
) -> Iterator[tuple[int, ...]]:
    """Allocate slot ranges per tier and arc. All arcs try their own node before any probes further."""
    loads = [0] * len(capacities)
    for tier in map(int, _PriorityTier):
        allocated = {arc: 0 for arc_tier, arc in sorted(key_counts) if arc_tier == tier}
        for hops in count():
            for arc, next_rank in allocated.items():
                shard = node_shards[(arc + hops) % len(node_shards)]
                if num_slots := min(
                    key_counts[tier, arc] - next_rank, capacities[shard] - loads[shard]
                ):
                    yield tier, arc, next_rank, next_rank + num_slots, shard, loads[
                        shard
                    ], hops
                    allocated[arc] += num_slots
                    loads[shard] += num_slots
            allocated = {
                arc: next_rank
                for arc, next_rank in allocated.items()
                if next_rank < key_counts[tier, arc]
            }
            if not allocated:
                break


def _rank_keys(keys_df: DataFrame, num_salt_buckets: int) -> DataFrame:
    """Rank keys from 0 within each tier and arc, salting to spread hot keys across tasks."""
    bucket_cols = ["tier", "arc", "lane"]
    keys_df = keys_df.withColumn(
        "lane", F.pmod(F.xxhash64("doc_id"), F.lit(num_salt_buckets))
    )
    running_total = F.sum("count").over(
        Window.partitionBy("tier", "arc").orderBy("lane")
    )
    offsets_df = (
        keys_df.groupBy(bucket_cols)
        .count()
        .select(*bucket_cols, (running_total - F.col("count")).alias("before"))
    )
    row_number = F.row_number().over(Window.partitionBy(bucket_cols).orderBy("doc_id"))
    return keys_df.join(offsets_df, bucket_cols).withColumn(
        "rank", F.col("before") + row_number - 1
    )
