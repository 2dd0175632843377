"""Tests for the quality classifier and language identifier on held-out data and edge cases."""

import random

import numpy as np

from rowtide.llm import jobs
from rowtide.llm.classifier import SubwordClassifier, _build_feature_bags
from rowtide.llm.inputs import in_fold, quality_score
from rowtide.llm.language import LanguageModel
from rowtide.llm.suffix_automaton import CrossParser
from tests.llm.support import EDGE_CASE_TEXTS, make_df, with_edge_case_rows
from tests.support import collect_sorted_rows


def test_predicts_quality_of_held_out_documents(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scored = (
        jobs.quality_scores(spark, sample_dir).where("held_out").join(labels, "doc_id")
    )
    acceptance_rates = dict(
        collect_sorted_rows(scored.groupBy("quality").avg("predicted"))
    )
    assert acceptance_rates[1] > 0.98 and acceptance_rates[0] < 0.15


def test_ignores_held_out_labels_and_scores_edge_case_texts(spark):
    texts = [
        *(f"{'fine words' if n % 2 else '$$$'} {n}" for n in range(40)),
        *EDGE_CASE_TEXTS,
    ]
    documents = make_df(
        spark, with_edge_case_rows([*texts, "fine " * 99 + "$$$ " * 300_000])
    )
    labels = spark.range(40).selectExpr(
        "id AS doc_id", "nullif(int(id % 2), int(id)) AS quality"
    )
    scores, scores_without_holdout = (
        collect_sorted_rows(
            documents.select("doc_id", quality_score(documents, known_labels))
        )
        for known_labels in (labels, labels.where(~in_fold(1, of=3)))
    )
    assert scores == scores_without_holdout and len(scores) == len(texts) + 3
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[len(texts)] < 0.5 < dict(scores)[3]


def test_models_abstain_without_training_data(spark):
    documents = make_df(spark, [(0, "word")])
    empty_df = make_df(spark, [])
    probability = SubwordClassifier.train(empty_df, empty_df).probability(
        spark, "text", 1
    )
    prediction = LanguageModel.train(
        empty_df.selectExpr("text", "'en' AS lang")
    ).identify(spark, "text")
    assert collect_sorted_rows(
        documents.select(probability, prediction["language"])
    ) == [(0.5, "und")]


def test_suffix_automaton_phrase_count_matches_brute_force():
    rng = random.Random(0)
    for _ in range(200):
        reference, text = bytes(rng.choices(b"abc", k=50)), bytes(
            rng.choices(b"aabbccd", k=40)
        )
        phrase_count = start = 0
        while start < len(text):
            ends = [
                end
                for end in range(start, len(text) + 1)
                if text[start:end] in reference
            ]
            phrase_count, start = phrase_count + 1, max(*ends, start + 1)
        padded_batch = np.frombuffer(text + bytes(3), np.uint8)[:, None]
        assert CrossParser(reference).phrases(padded_batch).tolist() == [phrase_count]


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    ground_truth = spark.read.parquet(f"{sample_dir}/documents.parquet")
    predictions = (
        jobs.document_languages(spark, sample_dir)
        .where("held_out")
        .join(ground_truth, "doc_id")
    )
    assert predictions.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97


def test_language_id_uses_full_text_and_is_undetermined_without_letters(spark):
    english = "the quick brown fox "
    greek = "η γρήγορη καφέ αλεπού "
    examples = [
        ("en", english),
        ("el", greek),
        ("el", greek),
        (None, "x"),
        ("fr", None),
    ]
    model = LanguageModel.train(make_df(spark, examples, "lang string, text string"))
    texts = [None, "", "12 — 3!", "QUICK FOX", english * 500 + greek * 50_000]
    prediction = model.identify(spark, "text").alias("guess")
    actual = collect_sorted_rows(
        make_df(spark, enumerate(texts)).select("doc_id", prediction),
        "doc_id",
        "guess.*",
    )
    assert [language for _, language, _ in actual] == ["und", "und", "und", "en", "el"]
    assert all(0 <= score <= 1 for *_, score in actual)
    assert make_df(spark, []).select(prediction).collect() == []


def test_feature_bags_share_underlying_buffers():
    bags = _build_feature_bags([b"one one two", b"", b"three"])
    assert all(
        (np.diff(indices) > 0).all() and np.isclose(weights.sum(), 1)
        for indices, weights in bags
    )
    for first, *others in zip(*bags):
        assert first.base is not None and all(
            other.base is first.base for other in others
        )
