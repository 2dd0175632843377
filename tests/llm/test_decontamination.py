"""Tests for greedy string tiling and for detecting synthetic benchmark items injected into documents."""

import random
from itertools import product

import numpy as np

from rowtide.llm.arrays import mix64
from rowtide.llm.decontamination import (
    find_benchmark_matches,
    build_contamination_report,
)
from rowtide.llm.tiling import find_greedy_tiles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    with_edge_case_rows,
)
from tests.support import collect_sorted_rows

ITEM_SCHEMA = "item_id long, text string"


def find_tiles_brute_force(item, text, min_match):
    def get_match_length(starts):
        token_matches = [a == b for a, b in zip(item[starts[0] :], text[starts[1] :])]
        return [*token_matches, False].index(False)

    tiles = []
    while True:
        item_start, text_start = best = max(
            product(range(len(item)), range(len(text))), key=get_match_length
        )
        if (length := get_match_length(best)) < min_match:
            return tiles
        tiles.append((item_start, text_start, length))
        (
            item[item_start : item_start + length],
            text[text_start : text_start + length],
        ) = [-1] * length, [-2] * length


def test_greedy_tiles_match_brute_force():
    rng = random.Random(0)
    for _ in range(100):
        item = rng.choices(range(1, 4), k=rng.randint(1, 35))
        text = rng.choices(range(1, 5), k=15) + item[rng.randrange(12) :] + item[:9]
        token_hashes = (mix64(np.array(tokens, np.uint64)) for tokens in (item, text))
        assert find_greedy_tiles(*token_hashes, 3) == find_tiles_brute_force(
            item, text, 3
        )


def test_detects_reordered_and_reformatted_items_and_ignores_short_overlaps(spark):
    rng = random.Random(0)
    items = [generate_text(rng, 30) for _ in range(5)]
    words = items[1].split()
    shuffled = [*words[20:], "and", *words[:10], "then", *words[10:20]]
    texts = [
        f"{generate_text(rng, 100_000)} {items[0]}",
        " ".join(shuffled),
        "“" + items[2].upper().replace(" ", ",\n") + "”",
        " ".join(items[3].split()[:15]),
        " ".join(items[3].split()[:14] * 3),
        f"{items[4]} {items[2]}",
        *EDGE_CASE_TEXTS,
    ]
    documents = make_df(spark, with_edge_case_rows(texts))
    benchmark = make_df(
        spark, with_edge_case_rows([*items, *EDGE_CASE_TEXTS]), ITEM_SCHEMA
    )
    matches = find_benchmark_matches(documents, benchmark, broadcast_bytes=500)
    report = build_contamination_report(documents, matches)
    assert report.count() == len(texts)
    assert collect_sorted_rows(
        report.where("contaminated"), "doc_id", "n_items", "item_id", "coverage"
    ) == [
        (0, 1, 0, 1.0),
        (1, 1, 1, 1.0),
        (2, 1, 2, 1.0),
        (3, 1, 3, 0.5),
        (5, 2, 2, 1.0),
    ]


def test_empty_inputs_produce_no_matches(spark):
    rows = [(0, "a b c d e f")]
    assert find_benchmark_matches(
        make_df(spark, rows), make_df(spark, [], ITEM_SCHEMA)
    ).isEmpty()
    assert find_benchmark_matches(
        make_df(spark, []), make_df(spark, rows, ITEM_SCHEMA)
    ).isEmpty()
