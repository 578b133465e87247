"""Compute the exact token count of every prefix of a text using dynamic programming.

Truncating a text changes how its end is encoded, so prefix counts cannot be derived from the full text's tokens. In
byte-pair encoding, however, the text before any token is merged exactly as it would be on its own. A prefix's last
token therefore follows from those of shorter prefixes: start with the last byte and extend it for as long as it merges
with the end of the preceding prefix. The count is then the preceding prefix's count plus one.

Once the counts are stored, any token budget can be applied with array lookups, without tokenizing again.
"""

from __future__ import annotations

import json
import operator
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmill.llm.arrays import to_flat_bytes, to_list_array
from lendmill.llm.corpus import sanitize_text
from lendmill.llm.tasks import PieceCache, apply_text_udf, cache_per_worker
from lendmill.llm.tokenizer import (
    UNICODE_SPACES,
    Encoder,
    is_plain_byte_bpe,
    read_tokenizer,
)

MAX_CACHED_PAIRS = 300_000

# The pre-tokenizer keeps these whole, but splits after the apostrophe when the last letter is missing.
LONG_CONTRACTIONS = ("'re", "'ve", "'ll")

# The pre-tokenizer never splits these words, so they can skip pre-tokenization.
LATIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

# The pre-tokenizer attaches a run's last space to the next word, but keeps the run whole at the end of a text.
SPACE_RUN_PATTERN = re.compile(f"[\\t-\\r {UNICODE_SPACES}]{{2,}}")


def with_prefix_counts(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add or replace ``prefix_tokens``, where element ``i`` (0-based) is the token count of the first ``i`` characters.

    The tokenizer must be plain byte-level BPE. No BOS or EOS token is added, and a special token in the text counts as
    one token. Rows are counted independently; null or empty text yields ``[0]``.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)
    if not is_plain_byte_bpe(tokenizer_json):
        raise ValueError(
            "Prefix counts need a byte-level BPE tokenizer without normalization"
        )
    get_counter = cache_per_worker(docs.sparkSession, PrefixCounter, tokenizer_json)
    return docs.withColumn(
        "prefix_tokens",
        apply_text_udf(lambda texts: get_counter().count(texts), "array<int>"),
    )


def token_count() -> Column:
    """Return the token count of the full text, read from ``prefix_tokens``."""
    return F.element_at("prefix_tokens", -1).cast("long")


def max_prefix_length(max_tokens: int | Column) -> Column:
    """Return the length of the longest prefix with at most ``max_tokens`` tokens, using ``prefix_tokens``.

    Adding a character can lower the count, so this is not always the first position that reaches the limit.
    """
    valid_lengths = F.transform(
        "prefix_tokens",
        lambda count, length: F.when(count <= max_tokens, length).otherwise(0),
    )
    return F.when(token_count() <= max_tokens, F.size("prefix_tokens") - 1).otherwise(
        F.array_max(valid_lengths)
    )


def truncate(df: DataFrame, max_tokens: int | Column) -> DataFrame:
    """Truncate ``text`` and ``prefix_tokens`` to the longest prefix within ``max_tokens``. Null text becomes empty."""
    truncated = df.withColumn(
        "prefix_tokens", F.slice("prefix_tokens", 1, max_prefix_length(max_tokens) + 1)
    )
    return truncated.withColumn(
        "text", F.left(sanitize_text(), F.size("prefix_tokens") - 1)
    )


class _MergeCache(dict):
    """Maps (last token of a prefix, next token) to the token that the latter merges into, or 0 if there is no merge.

    Tokens are identified by rank: the 256 bytes first, then one token per merge, in merge order.
    """

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__()
        # A byte-level vocabulary maps printable bytes to themselves and the rest to code points starting at 256.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        remapped = (byte for byte in range(256) if byte not in printable)
        ranks = {chr(byte): byte for byte in printable} | {
            chr(code): byte for code, byte in enumerate(remapped, 256)
        }
        self.lengths = [1] * 256
        self._right_halves = [None] * 256
        self._merged = {}
        for merge in json.loads(tokenizer_json)["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left + right in ranks or left not in ranks or right not in ranks:
                raise ValueError(
                    "Prefix counts need every token to come from one merge of two earlier ones"
                )
            ranks[left + right] = self._merged[ranks[left], ranks[right]] = len(
                self.lengths
            )
            self.lengths.append(len(left + right))
            self._right_halves.append(ranks[right])

    def __missing__(self, pair: tuple[int, int]) -> int:
        """Find the lowest-ranked valid merge, also trying the nested right halves that ended the prefix earlier."""
        (left, right), rank_limit, best_merge = pair, len(self.lengths), 0
        while left is not None:
            merged = self._merged.get((left, right), rank_limit)
            best_merge = merged if merged < rank_limit else best_merge
            left, rank_limit = self._right_halves[left], left
        if len(self) > MAX_CACHED_PAIRS:
            self.clear()
        self[pair] = best_merge
        return best_merge


class PrefixCounter:
    """Counts the tokens of every prefix. Internal count lists hold one entry per byte, for the prefix ending there."""

    def __init__(self, tokenizer_json: str) -> None:
        self._encoder = Encoder(tokenizer_json)
        self._split = self._encoder.tokenizer.pre_tokenizer.pre_tokenize_str
        self._merges = _MergeCache(tokenizer_json)
        added_tokens = sorted(self._encoder.added_tokens, key=len, reverse=True)
        self._added_token = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
        self._memo = PieceCache()

    def count(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's prefix token counts, indexed by prefix length in characters, starting at 0."""
        deltas, _ = self._memo.convert(texts, self._encoder.begins_piece, self._steps)
        totals = np.zeros(len(deltas) + 1, np.int32)
        np.cumsum(deltas.view(np.int8), dtype=np.int32, out=totals[1:])

        data, offsets = to_flat_bytes(texts)
        character_starts = np.flatnonzero(data & 0xC0 != 0x80)
        character_offsets = np.searchsorted(character_starts, offsets)
        counts = np.insert(
            totals[character_starts], character_offsets[1:], totals[offsets[1:]]
        )
        counts -= np.repeat(totals[offsets[:-1]], np.diff(character_offsets) + 1)
        return to_list_array(counts, character_offsets + np.arange(len(offsets)))

    def _steps(self, pieces: list[str]) -> list[bytes]:
        """Delta-encode each piece's prefix counts as one signed byte per input byte."""
        piece_counts = map(self._count_piece, pieces)
        return [
            array("b", map(operator.sub, counts, [0, *counts])).tobytes()
            for counts in piece_counts
        ]

    def _count_piece(self, piece: str) -> list[int]:
        """Return a piece's prefix counts. An added token is ordinary text until complete, then splits off as one token."""
        if LATIN_WORD_PATTERN.fullmatch(piece) and not self._added_token.search(piece):
            return self._count_part(piece.encode(), 0)
        counts, start, total = [], 0, 0
        for match in self._added_token.finditer(piece):
            span_counts = [0, *self._count_ordinary(piece[start : match.end()])]
            span_counts[-1] = span_counts[-1 - len(match[0].encode())] + 1
            counts += [total + count for count in span_counts[1:]]
            start, total = match.end(), counts[-1]
        return counts + self._count_ordinary(piece[start:], total)

    def _count_ordinary(self, text: str, base_count: int = 0) -> list[int]:
        counts, data = [base_count], text.encode()
        for pre_token, _ in self._split(text):
            offset = len(counts) - 1
            counts += self._count_part(
                data[offset : offset + len(pre_token)], counts[-1]
            )
            if pre_token in LONG_CONTRACTIONS:
                counts[-2] = counts[-3] + 1
        char_pos = byte_pos = 0
        for run in SPACE_RUN_PATTERN.finditer(text):
            char_pos, byte_pos, spaces = (
                run.start(),
                byte_pos + len(text[char_pos : run.start()].encode()),
                run[0].encode(),
            )
            counts[byte_pos + 1 : byte_pos + 1 + len(spaces)] = self._count_part(
                spaces, counts[byte_pos]
            )
        return counts[1:]

    def _count_part(self, pre_token: bytes, base_count: int) -> list[int]:
        """Run the dynamic programming recurrence over a single pre-token."""
        merges = self._merges
        lengths = self._merges.lengths
        last_tokens, counts = [None], [base_count]
        for end, token in enumerate(pre_token, 1):
            start = end - 1
            while start and (merged := merges[last_tokens[start], token]):
                token, start = merged, end - lengths[merged]
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        return counts[1:]
