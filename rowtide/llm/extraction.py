"""Extract the main text of web pages.

Each page is split into flat text blocks. A decision tree classifies each as content or boilerplate
from its word count and link density and those of its neighbours, as in Kohlschütter et al.,
"Boilerplate detection using shallow text features" (2010), plus any hints in the enclosing markup.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from importlib import resources
from itertools import compress, groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.decision_tree import DecisionTree
from rowtide.llm.html_blocks import Block, Zone, extract_text_blocks
from rowtide.llm.tasks import prepare_workers, chunk_texts

# A zone with a smaller share of the page's non-link words is a teaser rather than main content.
_MIN_ZONE_SHARE = 0.2
_BOUNDARY_BLOCK = Block("", 0, 1.0, False, True, Zone.UNMARKED, -1)


class LabelledBlock(NamedTuple):
    """A training example. Concatenating the markup of a page's rows in order gives its HTML."""

    page: str
    is_main: bool
    markup: str


class BlockFeatures(NamedTuple):
    """Decision tree input features for one block.

    `placement` is 1 in the page's content zone, -1 in boilerplate or outside that zone, and 0 when
    the markup gives no hints. The share features are only informative when it is 0:
    `container_share` is the fraction of the page's non-link words in the block's container, and
    `rival_share` is the fraction in the largest other container.
    """

    placement: int
    zone: int
    words: int
    link_density: float
    previous_words: int
    previous_link_density: float
    next_words: int
    next_link_density: float
    is_heading: bool
    container_share: float
    rival_share: float


def load_bundled_examples() -> list[LabelledBlock]:
    """Load a small, hand-labelled training set of synthetic pages in common layouts."""
    tsv_text = (
        resources.files(__package__).joinpath("labelled_blocks.tsv").read_text("utf-8")
    )
    rows = (line.split("\t") for line in tsv_text.splitlines()[1:])
    return [
        LabelledBlock(page, is_main == "1", markup) for page, is_main, markup in rows
    ]


def train(
    examples: Iterable[LabelledBlock], max_depth: int = 6, min_samples_leaf: int = 3
) -> DecisionTree:
    """Train the block classifier on a small dataset with exactly one block per row.

    Each page is augmented with variants that drop markup hints, drop headings, or reduce the main
    text to one block at a time, so that the tree does not overfit to any of these signals.
    """
    features, labels = [], []
    for page, rows in groupby(examples, lambda row: row.page):
        rows = list(rows)
        blocks = extract_text_blocks("".join(row.markup for row in rows))
        if len(blocks) != len(rows):
            raise ValueError(
                f"Page {page} has {len(rows)} rows but {len(blocks)} blocks."
            )
        for variant in _augment_page(
            [(block, row.is_main) for block, row in zip(blocks, rows)]
        ):
            features += _extract_features([block for block, _ in variant])
            labels += [is_main for _, is_main in variant]
    features, labels = _to_feature_matrix(features), np.array(labels, bool)
    # Split on placement first, because the meaning of the other features depends on it.
    placement_idx = BlockFeatures._fields.index("placement")
    outside_tree, unmarked_tree, inside_tree = (
        DecisionTree.fit(features[mask], labels[mask], max_depth, min_samples_leaf)
        for mask in (features[:, placement_idx] == value for value in (-1, 0, 1))
    )
    right_subtree = DecisionTree(True, placement_idx, 0, unmarked_tree, inside_tree)
    return DecisionTree(False, placement_idx, -1, outside_tree, right_subtree)


def extract_main_text(
    spark: SparkSession, html: Column | str, tree: DecisionTree | None = None
) -> Column:
    """Return a column of each page's content blocks, in document order and one per line.

    Null or empty HTML and pages without main text give an empty string. Malformed markup is parsed
    on a best-effort basis. Rows are processed independently, so duplicate rows and other columns
    do not affect the result.
    """
    prepare_workers(spark)
    tree = tree or train(load_bundled_examples())

    @F.arrow_udf("string")
    def extracted_text(pages: pa.Array) -> pa.Array:
        chunks = (chunk for _, chunk in chunk_texts(pages))
        texts = (
            extract_page_texts([page.decode(errors="replace") for page in chunk], tree)
            for chunk in chunks
        )
        return pa.chunked_array(list(texts), pa.string()).combine_chunks()

    return extracted_text(html)


def extract_page_texts(pages: Sequence[str], tree: DecisionTree) -> list[str]:
    blocks_by_page = [extract_text_blocks(page) for page in pages]
    predictions = iter(
        tree.predict(
            _to_feature_matrix(
                [row for blocks in blocks_by_page for row in _extract_features(blocks)]
            )
        ).tolist()
    )
    return [
        "\n".join(
            compress(
                [block.text for block in blocks], list(islice(predictions, len(blocks)))
            )
        )
        for blocks in blocks_by_page
    ]


def _augment_page(page: list[tuple[Block, bool]]) -> Iterator[list[tuple[Block, bool]]]:
    without_hints = [
        (block._replace(is_furniture=False, zone=Zone.UNMARKED), is_main)
        for block, is_main in page
    ]
    for variant in (page, without_hints):
        yield variant
        yield [(block, is_main) for block, is_main in variant if not block.is_heading]
    for main_block in (
        block for block, is_main in page if is_main and block.zone == Zone.ARTICLE
    ):
        yield [
            (block, is_main)
            for block, is_main in page
            if block is main_block or block.is_furniture
        ]


def _to_feature_matrix(features: Sequence[BlockFeatures]) -> np.ndarray:
    return np.array(features, float).reshape(-1, len(BlockFeatures._fields))


def _extract_features(blocks: Sequence[Block]) -> Iterator[BlockFeatures]:
    words_by_container = Counter()
    words_by_zone = Counter()
    heading_zones = set()
    for block in blocks:
        if not block.is_furniture:
            non_link_words = block.words * (1 - block.link_density)
            words_by_container[block.container] += non_link_words
            words_by_zone[block.zone] += non_link_words
            if block.is_heading and non_link_words:
                heading_zones.add(block.zone)
    total_words = words_by_zone.total() or 1
    large_zones = {
        zone
        for zone, n_words in words_by_zone.items()
        if n_words >= _MIN_ZONE_SHARE * total_words
    }
    content_zone = max(large_zones | heading_zones, default=Zone.UNMARKED)
    top_containers = words_by_container.most_common(2)

    for prev_block, block, next_block in zip(
        [_BOUNDARY_BLOCK, *blocks], blocks, [*blocks[1:], _BOUNDARY_BLOCK]
    ):
        is_outside = block.is_furniture or block.zone < content_zone
        max_other_words = next(
            (
                n_words
                for container, n_words in top_containers
                if container != block.container
            ),
            0,
        )
        shares = (
            words_by_container[block.container] / total_words,
            max_other_words / total_words,
        )
        yield BlockFeatures(
            -1 if is_outside else int(content_zone > Zone.UNMARKED),
            block.zone,
            block.words,
            block.link_density,
            prev_block.words,
            prev_block.link_density,
            next_block.words,
            next_block.link_density,
            block.is_heading,
            *((0, 1) if is_outside else (1, 0) if content_zone else shares),
        )
