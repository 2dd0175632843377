"""Test shard balance, hash ring traversal, and key reassignment when a shard is added."""

from bisect import bisect_left
from collections import Counter

from rowtide.llm.sharding import assign_shards, build_hash_ring
from tests.llm.support import EDGE_CASE_TEXTS, make_df, with_edge_case_rows
from tests.support import get_executed_plan, collect_sorted_rows


def test_balances_shards_with_hot_key_and_colocates_small_groups(cluster_like):
    texts = [*map(str, range(600)), *EDGE_CASE_TEXTS * 3, *["hot"] * 300]
    sharded_df = assign_shards(make_df(cluster_like, with_edge_case_rows(texts)), 16)
    assert "Python" not in get_executed_plan(sharded_df)
    rows = collect_sorted_rows(sharded_df, "doc_id", "shard", "slot")
    shard_sizes = Counter(shard for _, shard, _ in rows)
    assert len(rows) == len(texts) and set(shard_sizes.values()) == {57, 58}
    assert {row[1:] for row in rows} == {
        (shard, slot) for shard in shard_sizes for slot in range(shard_sizes[shard])
    }
    text_shard_pairs = {
        (texts[doc_id], shard)
        for doc_id, shard, _ in rows
        if texts[doc_id] in EDGE_CASE_TEXTS
    }
    assert len(text_shard_pairs) == len(EDGE_CASE_TEXTS)


def test_keys_skip_only_full_shards_and_adding_a_shard_reassigns_few_keys(spark):
    docs_df = spark.range(4000).selectExpr("id AS doc_id", "string(id) AS text")
    hashes = dict(collect_sorted_rows(docs_df.selectExpr("doc_id", "xxhash64(text)")))
    ring_positions, ring_shards = zip(*build_hash_ring(8, 128))
    rows = collect_sorted_rows(
        assign_shards(docs_df, 8, slack=0.03125), "doc_id", "shard", "hops"
    )
    shard_sizes = Counter(shard for _, shard, _ in rows)
    assert max(shard_sizes.values()) == 516
    for doc_id, shard, hops in rows:
        start_idx = bisect_left(ring_positions, hashes[doc_id])
        *skipped_shards, final_shard = (
            ring_shards[(start_idx + hop) % len(ring_shards)] for hop in range(hops + 1)
        )
        assert final_shard == shard and all(
            shard_sizes[skipped] == 516 for skipped in skipped_shards
        )
    new_assignments = dict(
        collect_sorted_rows(assign_shards(docs_df, 9, slack=0.03125), "doc_id", "shard")
    )
    assert (
        sum(new_assignments[doc_id] != shard for doc_id, shard, _ in rows)
        < 2 * 4000 / 9
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_df(spark, []), 4).isEmpty()
