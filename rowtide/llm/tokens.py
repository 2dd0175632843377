"""Encoding of texts as token ids, using a tokenizer definition from the `tokenizers` library."""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import pairwise

import numpy as np
import tiktoken
from tokenizers import Tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")

# The standard byte-level pre-tokenization pattern. The rule that attaches the last character of a
# whitespace run to the next word is applied beforehand, to avoid lookahead and backtracking.
_SPLIT_PATTERN = r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WHITESPACE_RUN_END = re.compile(f"[{_SPACES}][{_SPACES}][^{_SPACES}]")

# Bytes that a byte-level vocabulary maps to their own code points.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_MAX_FAST_RUN_LENGTH = 2**12
_IS_SPACE = bytes(bytes([byte]).isspace() for byte in range(256))


class Encoder:
    """Encodes text as token ids without adding special tokens.

    Plain byte-level vocabularies are also loaded into `tiktoken`, which applies the same merges
    several times faster. Encoding falls back to the original tokenizer for texts that contain an
    added token, or a very long word or whitespace run, which `tiktoken` handles poorly.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        self._added = [token["content"] for token in config["added_tokens"]]
        self._fast = (
            _to_tiktoken_encoding(config) if _is_rank_ordered_bpe(config) else None
        )

    def encode(self, text: bytes) -> bytes:
        """Return the token ids of a UTF-8 text, packed as `TOKEN_ID_DTYPE` values."""
        decoded = text.decode(errors="replace")
        if (
            self._fast is None
            or _has_long_run(text)
            or any(tok in decoded for tok in self._added)
        ):
            ids = self._tokenizer.encode(decoded, add_special_tokens=False).ids
        else:
            offsets = [
                0,
                *(match.start() + 1 for match in _WHITESPACE_RUN_END.finditer(decoded)),
                None,
            ]
            parts = (decoded[start:end] for start, end in pairwise(offsets))
            ids = np.concatenate([self._fast.encode_to_numpy(part) for part in parts])
        return np.asarray(ids, TOKEN_ID_DTYPE).tobytes()


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return the worker's cached encoder, as loading a vocabulary is slower than many tasks."""
    return Encoder(definition)


def _is_rank_ordered_bpe(config: dict) -> bool:
    """Return whether this is plain byte-level BPE on unmodified text, with ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain = (
        config["normalizer"] is None
        and (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
    )
    if not is_plain:
        return False
    merged_ids = [model["vocab"]["".join(pair)] for pair in model["merges"]]
    return merged_ids == sorted(set(merged_ids))


def _to_tiktoken_encoding(config: dict) -> tiktoken.Encoding:
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    byte_decoder = {256 + index: byte for index, byte in enumerate(non_printable)}
    added_tokens = {token["content"] for token in config["added_tokens"]}
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in config["model"]["vocab"].items()
        if token not in added_tokens
    }
    return tiktoken.Encoding(
        "", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _has_long_run(text: bytes) -> bool:
    """Return whether any fixed-size block of the text is all whitespace or all non-whitespace."""
    starts = range(0, len(text) - _MAX_FAST_RUN_LENGTH + 1, _MAX_FAST_RUN_LENGTH)
    blocks = (
        text[start : start + _MAX_FAST_RUN_LENGTH].translate(_IS_SPACE)
        for start in starts
    )
    return any(0 not in block or 1 not in block for block in blocks)
