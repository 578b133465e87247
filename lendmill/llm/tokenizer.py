"""Tokenization with the ``tokenizers`` library, cached per distinct word.

A byte-level BPE tokenizer pre-tokenizes its input with a fixed regex and encodes each part independently. Splitting
texts at guaranteed pre-token boundaries therefore preserves the token ids and turns most work into cache lookups.
"""

from __future__ import annotations

import json
import os
import string
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lendmill.llm.arrays import is_space
from lendmill.llm.tasks import PieceCache

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Non-ASCII characters that the pre-tokenizer treats as whitespace.
UNICODE_SPACES = "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, defaulting to the byte-level BPE tokenizer in ``$TOKENIZER_DIR``.

    The file only needs to exist on the driver.
    """
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def is_plain_byte_bpe(tokenizer_json: str) -> bool:
    """Return whether a tokenizer applies only added-token matching, byte-level pre-tokenization and BPE merges."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        not config["normalizer"]
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in ("lstrip", "rstrip", "single_word")
        )
        and not any(
            character.isspace()
            for token in config["added_tokens"]
            for character in token["content"]
        )
    )


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


class Encoder:
    """Encodes text without truncating, padding or adding special tokens. Texts are pre-split only for plain BPE."""

    def __init__(self, tokenizer_json: str) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self._may_cut = is_plain_byte_bpe(tokenizer_json)
        self._letters = _byte_mask(string.ascii_letters.encode())
        self._marks = _byte_mask(string.punctuation.encode()) & ~_byte_mask(
            "".join(self.added_tokens).encode()
        )
        self._inside_wide_space = _byte_mask(
            bytes(space.encode()[-2] for space in UNICODE_SPACES)
        )
        self._memo = PieceCache()

    def begins_piece(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of piece starts: whitespace after non-whitespace, and punctuation after an ASCII letter."""
        is_start = np.zeros(len(data), bool)
        if self._may_cut:
            space_mask = is_space(data)
            is_start[1:] = (space_mask[1:] & ~space_mask[:-1]) | (
                self._marks.take(data[1:]) & self._letters.take(data[:-1])
            )
            multibyte_indices = np.flatnonzero(is_start[2:] & (data[1:-1] >= 0x80))
            is_start[multibyte_indices + 2] = ~self._inside_wide_space[
                data[multibyte_indices]
            ]
        return is_start

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets. ``texts`` must not contain nulls."""
        data, offsets = self._memo.convert(
            texts, self.begins_piece, self._encode_pieces
        )
        return data.view(np.uint32), offsets // 4

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        encodings = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]
