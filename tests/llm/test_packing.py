"""Test tokenizer parity, best-fit packing against brute force, and the packing round trip."""

import random
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from rowtide.llm import packing
from rowtide.llm.inputs import default_tokenizer_path
from rowtide.llm.tokens import TOKEN_ID_DTYPE, Encoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    with_edge_case_rows,
)
from tests.support import collect_sorted_rows


def test_encoder_ids_match_reference_tokenizer():
    rng = random.Random(0)
    tokenizer_json = Path(default_tokenizer_path()).read_text("utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    random_texts = [
        "".join(rng.choices("   \n\t\x1c\xa0　as'1é漢!", k=14)) for _ in range(2000)
    ]
    for text in [
        *random_texts,
        *EDGE_CASE_TEXTS[1:],
        "a <|endoftext|>b",
        " " * 20_000,
        "ab" * 20_000,
    ]:
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert (
            np.frombuffer(encoder.encode(text.encode()), TOKEN_ID_DTYPE).tolist()
            == expected
        )


def test_best_fit_assigns_each_piece_to_fullest_bin_that_fits():
    lengths = random.Random(0).choices(range(1, 65), k=2000)
    bin_usage = {}
    for length, bin_id, offset in zip(lengths, *packing.pack_best_fit(lengths, 64)):
        expected_offset = max(
            (used for used in bin_usage.values() if used + length <= 64), default=0
        )
        assert offset == bin_usage.get(bin_id, 0) == expected_offset
        bin_usage[bin_id] = offset + length


def test_documents_round_trip_through_packed_sequences(cluster_like):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    texts = [
        *(generate_text(rng, rng.randrange(30)) for _ in range(300)),
        *EDGE_CASE_TEXTS,
        generate_text(rng, 3000),
    ]
    docs_df = make_df(cluster_like, with_edge_case_rows(texts))
    packed_df = packing.pack(
        packing.tokenize_into_pieces(docs_df, default_tokenizer_path(), 64), 64, 200
    )
    sequences = dict(
        collect_sorted_rows(
            packing.assemble_sequences(packed_df), "sequence_id", "token_ids"
        )
    )
    unpacked_ids = [[] for _ in texts]
    columns = ("doc_id", "piece", "start", "length", "sequence_id", "offset")
    for doc_id, piece, start, length, sequence_id, offset in sorted(
        collect_sorted_rows(packed_df, *columns)
    ):
        assert (
            start == len(unpacked_ids[doc_id])
            and (piece == 0 or length == 64)
            and offset + length <= 64
        )
        unpacked_ids[doc_id] += np.frombuffer(sequences[sequence_id], TOKEN_ID_DTYPE)[
            offset:
        ][:length].tolist()
    assert unpacked_ids == [[*tokenizer.encode(text or "").ids, 0] for text in texts]
    assert len(sequences) < 1.03 * sum(map(len, unpacked_ids)) / 64


def test_empty_input_returns_no_pieces(spark):
    assert packing.pack(
        packing.tokenize_into_pieces(make_df(spark, []), default_tokenizer_path())
    ).isEmpty()
