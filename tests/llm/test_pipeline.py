"""Test that each corpus pipeline stage removes exactly the test data it should filter out."""

import random

import pytest

import corpus_pipeline
from rowtide.llm import packing
from rowtide.llm.inputs import default_tokenizer_path
from rowtide.sinks.scratch import materialized
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    with_edge_case_rows,
    write_table,
)
from tests.support import collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, n_chars long"
BENCHMARK_TEXT = generate_text(random.Random(1), 25)


@pytest.fixture
def side_tables(tmp_path) -> str:
    write_table(tmp_path, "benchmark", item_id=[0], text=[BENCHMARK_TEXT])
    return write_table(
        tmp_path, "labels", doc_id=range(80), quality=[1] * 60 + [0] * 20
    )


def test_each_stage_removes_only_expected_content(spark, side_tables):
    rng = random.Random(0)
    clean_texts = [*(generate_text(rng, 200) for _ in range(52)), *[None, ""] * 4]
    low_quality_texts = [
        generate_text(rng, 50).replace(" ", "$$$ ### ") for _ in range(20)
    ]
    unique_text = generate_text(rng, 150)
    duplicate_passage = " ".join(clean_texts[2].split()[40:100])
    texts = [
        *clean_texts,
        *low_quality_texts,
        clean_texts[0],
        clean_texts[1] + " w1",
        f"{unique_text}\n{duplicate_passage}",
        f"w1 {BENCHMARK_TEXT} w2",
    ]
    docs_df = make_df(
        spark, [(*row, None, -1) for row in with_edge_case_rows(texts)], DOCUMENT_SCHEMA
    )
    columns = docs_df.columns
    removed_ids_by_stage = []
    remaining_ids = set(range(len(texts)))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialized(stage(spark, docs_df, side_tables))
        assert docs_df.columns == columns
        removed_ids_by_stage.append(
            remaining_ids
            - {doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")}
        )
        remaining_ids -= removed_ids_by_stage[-1]
    assert removed_ids_by_stage == [set(range(60, 80)), {80, 81}, set(), {83}]
    assert dict(collect_sorted_rows(docs_df, "doc_id", "text")) == {
        **dict(enumerate(clean_texts)),
        82: unique_text,
    }
    assert docs_df.where("n_chars != length(text)").isEmpty()
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, side_tables)
    assert collect_sorted_rows(packed_df, "doc_id") == collect_sorted_rows(
        docs_df, "doc_id"
    )


@pytest.mark.parametrize("name", ["near_dedup", "substring_dedup", "decontamination"])
def test_downstream_stage_handles_edge_case_rows_in_isolation(spark, side_tables, name):
    rng = random.Random(2)
    texts = [
        "z " + generate_text(rng, 40),
        generate_text(rng, 100_000),
        *EDGE_CASE_TEXTS[:4],
        *EDGE_CASE_TEXTS[5:],
    ]
    invalid_id_rows = [(0, BENCHMARK_TEXT), (None, BENCHMARK_TEXT)]
    docs_df = make_df(
        spark,
        [(*row, None, None) for row in with_edge_case_rows(texts) + invalid_id_rows],
        DOCUMENT_SCHEMA,
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, side_tables)
    assert result_df.dtypes == docs_df.dtypes
    expected = [(doc_id, text, None, -1) for doc_id, text in enumerate(texts)]
    assert collect_sorted_rows(result_df, "doc_id", "text", "lang", "kept") == expected


def test_pipeline_handles_empty_input(spark, side_tables):
    make_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        f"{side_tables}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, side_tables).isEmpty()


def test_token_ids_are_losslessly_compressed_during_packing(spark, monkeypatch):
    compressed_ids, original_pack = [], packing.pack

    def capture_ids_and_pack(pieces_df):
        compressed_ids.extend(
            ids for (ids,) in collect_sorted_rows(pieces_df, "token_ids")
        )
        return original_pack(pieces_df)

    monkeypatch.setattr(packing, "pack", capture_ids_and_pack)
    docs_df = make_df(
        spark, enumerate([generate_text(random.Random(3), 5000), *EDGE_CASE_TEXTS])
    )
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, "")
    uncompressed_df = original_pack(
        packing.tokenize_into_pieces(docs_df, default_tokenizer_path())
    )
    uncompressed_df = uncompressed_df.selectExpr("*", "crc32(token_ids) AS ids_crc32")
    assert collect_sorted_rows(
        packed_df, *uncompressed_df.columns
    ) == collect_sorted_rows(uncompressed_df)
    assert (
        sum(map(len, compressed_ids))
        < sum(len(ids) for (ids,) in collect_sorted_rows(uncompressed_df, "token_ids"))
        / 2
    )
