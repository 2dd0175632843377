"""Test substring and near-duplicate removal against brute-force reference implementations."""

import random
from itertools import combinations

from rowtide.llm import de_bruijn, definitions, jobs, tasks
from rowtide.llm.components import find_component_roots
from rowtide.llm.near_duplicates import find_near_duplicate_groups
from rowtide.llm.substrings import remove_duplicate_substrings
from rowtide.llm.tasks import prepare_workers, workspace
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    with_edge_case_rows,
)
from tests.support import assert_tables_equal, records, run_sql, collect_sorted_rows


def compute_expected_words(texts, window):
    seen_ngrams, expected_words = set(), []
    for text in texts:
        words = (text or "").encode().split()
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        duplicate_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for offset in range(window)
        }
        expected_words.append(
            [word for i, word in enumerate(words) if i not in duplicate_positions]
        )
        seen_ngrams.update(ngrams)
    return expected_words


def compute_expected_components(texts, shingle_size, threshold_percent):
    tokenized_texts = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        - {()}
        for words in tokenized_texts
    ]
    roots = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(
            shingles[a] & shingles[b]
        ) >= threshold_percent * len(shingles[a] | shingles[b]):
            min_root, max_root = sorted([roots[a], roots[b]])
            roots = [min_root if root == max_root else root for root in roots]
    return {doc_id: (len(shingles[doc_id]), root) for doc_id, root in enumerate(roots)}


def test_repeated_passages_match_sql_definition(spark, sample_dir):
    expected = run_sql(definitions.REPEATED_PASSAGES_SQL, sample_dir)
    assert_tables_equal(jobs.repeated_passages(spark, sample_dir), expected)


def test_substring_dedup_handles_graph_branches_and_cycles(cluster_like):
    rng = random.Random(0)
    long_text = generate_text(rng, 200_000)
    branching_texts = [
        generate_text(rng, rng.randrange(60), vocabulary=4) for _ in range(60)
    ]
    cyclic_texts = [
        "a " * 4,
        "a " * 50,
        "b " + "a " * 23 + "c",
        "p q p q p",
        "q p " * 20,
        "p q " * 9,
    ]
    texts = [
        *branching_texts,
        *cyclic_texts,
        *EDGE_CASE_TEXTS * 2,
        long_text,
        long_text[999:],
    ]
    result = records(
        remove_duplicate_substrings(
            make_df(cluster_like, with_edge_case_rows(texts)), window=5
        )
    )
    result.sort(key=lambda row: row["doc_id"])
    assert [
        (row["text"] or "").encode().split() for row in result
    ] == compute_expected_words(texts, 5)
    for row, text in zip(result, texts):
        assert row["n_removed"] or row["text"] == text
        for span in row["spans"]:
            span_words = text.split()[span["start"] : span["end"]]
            source_words = texts[span["source_id"]].split()[span["source_start"] :]
            assert (
                span["source_id"] < row["doc_id"]
                and source_words[: len(span_words)] == span_words
            )


def test_substring_dedup_matches_brute_force_on_periodic_text(spark):
    rng = random.Random(2)

    def generate_periodic_words():
        return (generate_text(rng, rng.randint(1, 7), 3).split() * 80)[
            : rng.choice([13, 14, 41, 80])
        ]

    texts = [
        " ".join(generate_periodic_words() + generate_periodic_words())
        for _ in range(450)
    ]
    result = sorted(
        collect_sorted_rows(
            remove_duplicate_substrings(make_df(spark, enumerate(texts))),
            "doc_id",
            "text",
        )
    )
    assert [text.encode().split() for _, text in result] == compute_expected_words(
        texts, 13
    )


def test_substring_dedup_ignores_walks_that_differ_from_source(spark, monkeypatch):
    schema = "doc_id long, start int, edges int, source_id long, source_start int"
    candidate_walks_df = spark.createDataFrame(
        [(1, 0, 2, 0, 0), (2, 1, 2, 0, 0)], schema
    )
    monkeypatch.setattr(de_bruijn, "repeated_walks", lambda *_: candidate_walks_df)
    result_df = remove_duplicate_substrings(
        make_df(spark, enumerate(["a b c", "a x c", "y\na b c z"])), window=2
    )
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        (0, "a b c"),
        (1, "a x c"),
        (2, "y\nz"),
    ]


def test_near_duplicates_match_sql_definition(spark, sample_dir):
    expected = run_sql(definitions.NEAR_DUPLICATES_SQL, sample_dir)
    assert_tables_equal(jobs.near_duplicates(spark, sample_dir), expected)


def test_near_dedup_finds_dense_clusters_and_chains_across_blocks(spark):
    rng = random.Random(1)

    def replace_random_words(text, num_edits):
        words = text.split()
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = generate_text(rng, 1)
        return " ".join(words)

    base_text = generate_text(rng, 120)
    chain = [generate_text(rng, 100)]
    threshold_words = generate_text(rng, 24).split()
    for _ in range(30):
        chain.append(replace_random_words(chain[-1], 2))
    dense_cluster = [
        replace_random_words(base_text, rng.randrange(6)) for _ in range(120)
    ]
    threshold_texts = [" ".join(threshold_words[:length]) for length in (24, 20, 16)]
    texts = [
        *dense_cluster,
        *chain,
        *threshold_texts,
        *EDGE_CASE_TEXTS * 2,
        *[generate_text(rng, 30_000)] * 2,
    ]
    rng.shuffle(texts)
    groups_df = find_near_duplicate_groups(
        make_df(spark, with_edge_case_rows(texts)), leaf_size=4, block_size=16
    )
    actual = {
        doc_id: (num_shingles, root)
        for doc_id, num_shingles, root, _ in collect_sorted_rows(groups_df)
    }
    assert actual == compute_expected_components(
        texts, 5, 80
    ) and groups_df.count() == len(texts)


def test_connected_components_merge_across_partitions(spark):
    prepare_workers(spark)
    edges_df = spark.range(12).where("id != 5").selectExpr("id", "id + 1")
    with workspace(spark) as stage:
        roots = dict(
            collect_sorted_rows(find_component_roots(edges_df, stage, links_per_part=4))
        )
    assert roots == {
        node: 0 if node < 6 else 6 for node in range(13) if node not in (0, 6)
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_df(spark, [])).isEmpty()
    assert find_near_duplicate_groups(make_df(spark, [])).isEmpty()


def test_near_dedup_does_not_auto_broadcast_based_on_compressed_size(
    spark, monkeypatch
):
    plans, original_staged = [], tasks.staged

    def record_plan_and_stage(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_staged(df)

    monkeypatch.setattr(tasks, "staged", record_plan_and_stage)
    original_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    text = generate_text(random.Random(0), 200)
    groups_df = find_near_duplicate_groups(
        make_df(spark, [(n, f"{text} w{n}") for n in range(3)])
    )
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 0),
    ]
    assert plans and not any("Broadcast" in plan for plan in plans)
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == original_threshold
