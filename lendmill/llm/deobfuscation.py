"""Text deobfuscation with a noisy channel model, to recover words that were disguised to evade filters.

The channel substitutes look-alike characters for the intended letters, spaces them out or repeats them. Each observed
character therefore has a few candidate decodings, each with a cost, which together form a lattice. The Viterbi
algorithm finds the path with the lowest combined cost under the channel model and a character language model of the
corpus. Costs are negative log probabilities (natural logarithm).
"""

from __future__ import annotations

import re
import statistics
import string
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmill.llm.arrays import is_run_start, to_binary_array, is_space, map_characters
from lendmill.llm.corpus import sanitize_text
from lendmill.llm.tasks import (
    PieceCache,
    chunks,
    map_batches,
    apply_text_udf,
    cache_per_worker,
)

# The language model uses 4-grams over 32 symbols: a word boundary, a to z, and five buckets for other letters.
ORDER, SYMBOLS = 4, 32
NUM_CONTEXTS = SYMBOLS ** (ORDER - 1)

# Pseudo-count weight of the next lower-order distribution in each estimate.
SMOOTHING = 10

# The letters that each digit or special character can replace. An asterisk masks a vowel.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
    "*": "aeiou",
}

# Cyrillic and Greek letters that resemble Latin ones in either upper or lower case.
HOMOGLYPHS = {
    "a": "аα",
    "b": "вβ",
    "c": "с",
    "d": "ԁ",
    "e": "еε",
    "h": "нһη",
    "i": "іι",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "пην",
    "o": "оο",
    "p": "рρ",
    "r": "г",
    "s": "ѕ",
    "t": "тτ",
    "u": "иυ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}

# Punctuation expected between words, and the characters that never start or end an obfuscated word.
PUNCTUATION = ".,;:!?'\"()[]*-_/"
INVALID_START_CHARS = ".,;:?'\")[]*-_/#%&" + string.whitespace
INVALID_END_CHARS = INVALID_START_CHARS + "!("

# Channel costs for a look-alike substitution, an unexpected non-letter between words, a non-letter or a space
# inserted into a word, a doubled character, and each repeat in a longer run.
LOOK_ALIKE = 2.0
STRAY_SIGN = 6.0
FILLER = 2.5
SPACING = 1.0
DOUBLING = 5.0
STRETCHING = 0.5

# When gaps between spaced-out letters vary, atypical widths mark word boundaries. This penalizes decoding otherwise.
MISREAD_GAP_COST = 12.0

# This many look-alikes with no letter between them count as a number or divider and split the surrounding words.
MIN_CODE_SYMBOLS = 9

_LOOK_ALIKE_CHARS = re.escape("".join(LOOK_ALIKES))
_CODE_PATTERN = re.compile(
    rf"(?:[{_LOOK_ALIKE_CHARS}](?:_|[^\w{_LOOK_ALIKE_CHARS}])*+){{{MIN_CODE_SYMBOLS},}}+"
)
_REPEATED_CHAR_PATTERN = re.compile(r"(\S)\1{3,}")
_AMBIGUOUS_PATTERN = re.compile(rf"(.)\1|[{''.join(HOMOGLYPHS.values())}]")
_WHITESPACE_PATTERN = re.compile(r"\s+")
_BREAK, _USUAL_GAP, _ODD_GAP = " ", "\v", "\t"


def symbol_of(character: str) -> int:
    """Return the language model's symbol id for a character, ignoring case and accents."""
    if not character.isalpha():
        return 0
    base = unicodedata.normalize("NFKD", character).lower()[0]
    return 1 + ord(base) - ord("a") if "a" <= base <= "z" else 27 + ord(base) % 5


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit a character n-gram model on the words of all texts and return the cost of each symbol given each context.

    Each task pre-aggregates its counts into at most ``SYMBOLS ** ORDER`` rows. If there is no text, all symbols have
    the same cost.
    """
    partial_counts = map_batches(
        docs.select(sanitize_text().alias("text")),
        _count_ngrams,
        "sequence long, count long",
    )
    observed = (
        partial_counts.groupBy("sequence").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(SYMBOLS**ORDER)
    counts[observed["sequence"].to_numpy()] = observed["count"].to_numpy()
    counts = counts.reshape([SYMBOLS] * ORDER)

    probs = np.full(SYMBOLS, 1 / SYMBOLS)
    for num_summed_axes in reversed(range(ORDER)):
        ngram_counts = counts.sum(axis=tuple(range(num_summed_axes)))
        probs = (ngram_counts + SMOOTHING * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + SMOOTHING
        )
    return -np.log(probs).astype(np.float32).ravel()


def with_restored_text(docs: DataFrame, character_model: np.ndarray) -> DataFrame:
    """Add or replace ``restored``: the most likely deobfuscated words, lowercased and each followed by a space.

    Numbers are left unchanged. A null or empty text yields no words.
    """
    get_decoder = cache_per_worker(docs.sparkSession, Decoder, character_model)
    return docs.withColumn(
        "restored", apply_text_udf(lambda texts: get_decoder().restore(texts), "string")
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SYMBOLS**ORDER, np.int64)
    for batch in batches:
        for chunk in chunks(batch["text"]):
            texts = batch["text"][chunk].cast(pa.string())
            symbols, _ = map_characters(
                pc.binary_join_element_wise(texts, _BREAK, ""), symbol_of
            )
            ngram_ids = symbols.copy()
            lagged_symbols = np.ones_like(symbols)
            for lag in range(1, ORDER):
                lagged_symbols = np.roll(symbols, lag) * (lagged_symbols != 0)
                ngram_ids += lagged_symbols * SYMBOLS**lag
            counts += np.bincount(ngram_ids, minlength=len(counts))
    # Skip n-gram 0: it represents consecutive word boundaries, which are not part of any word.
    observed_ids = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch({"sequence": observed_ids, "count": counts[observed_ids]})


class Decoder:
    """Deobfuscates texts with a character model, decoding each whitespace-delimited token as a separate lattice."""

    def __init__(self, character_model: np.ndarray) -> None:
        self._costs = memoryview(np.ascontiguousarray(character_model))
        self._arcs: dict[
            tuple[str, bool, float | None], list[tuple[str, int, float]]
        ] = {}
        self._memo = PieceCache()

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the deobfuscated words of each text, each followed by a space."""
        delimited_texts = pc.binary_join_element_wise(
            pc.ascii_lower(texts).cast(pa.string()), _BREAK, ""
        )
        restored = self._memo.convert(
            delimited_texts, _is_lattice_start, self._restore_pieces
        )
        return to_binary_array(*restored).cast(pa.string())

    def _restore_pieces(self, pieces: list[str]) -> list[bytes]:
        restored = []
        for piece in pieces:
            token = (
                unicodedata.normalize("NFKC", piece)
                .lower()
                .lstrip(INVALID_START_CHARS)
                .rstrip(INVALID_END_CHARS)
            )
            is_plain = (
                not _AMBIGUOUS_PATTERN.search(token)
                if token.isalpha()
                else not any(map(str.isalpha, token))
            )
            decoded = (
                token
                if is_plain
                else _BREAK.join(
                    filter(None, map(self.decode, _split_candidate_words(token)))
                )
            )
            restored.append(f"{decoded}{_BREAK}".encode() if decoded else b"")
        return restored

    def decode(self, written: str) -> str:
        """Return the lowest-cost decoding. Viterbi search keeps the best path per context as a backpointer chain."""
        lm_costs, paths = self._costs, {0: (0.0, None)}
        for arcs in self.lattice(written):
            next_paths = {}
            for context, (path_cost, backpointer) in paths.items():
                for letter, symbol, channel_cost in arcs:
                    if letter and (symbol or context):
                        ngram_id = context * SYMBOLS + symbol
                        next_context = ngram_id % NUM_CONTEXTS if symbol else 0
                        path = (
                            path_cost + channel_cost + lm_costs[ngram_id],
                            (backpointer, letter),
                        )
                    else:
                        next_context = context
                        path = (path_cost + channel_cost, backpointer)
                    if (
                        next_context not in next_paths
                        or path[0] < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = path
            paths = next_paths
        letters, (_, backpointer) = [], paths[0]
        while backpointer:
            backpointer, letter = backpointer
            letters.append(letter)
        return "".join(reversed(letters)).strip()

    def lattice(self, written: str) -> Iterator[list[tuple[str, int, float]]]:
        """Yield the arcs for each character and the end of input, as (letter or "", symbol id, channel cost)."""
        for i, character in enumerate(written):
            repeat_cost = None
            if i and written[i - 1] == character:
                repeat_cost = (
                    STRETCHING
                    if character * 3 in written[max(i - 2, 0) : i + 2]
                    else DOUBLING
                )
            key = (character, 0 < i < len(written) - 1, repeat_cost)
            if key not in self._arcs:
                self._arcs[key] = [
                    (letter, symbol_of(letter), cost)
                    for letter, cost in _get_candidate_decodings(*key)
                ]
            yield self._arcs[key]
        yield [(_BREAK, 0, 0.0)]


def _get_candidate_decodings(
    character: str, is_interior: bool, repeat_cost: float | None
) -> list[tuple[str, float]]:
    if character.isalpha():
        candidates = [
            (character, 0.0),
            *(
                (latin, LOOK_ALIKE)
                for latin, glyphs in HOMOGLYPHS.items()
                if character in glyphs
            ),
        ]
    elif character.isspace():
        costs = {
            _USUAL_GAP: (MISREAD_GAP_COST, 0.0),
            _ODD_GAP: (0.0, MISREAD_GAP_COST),
        }.get(character, (0.0, SPACING))
        candidates = list(zip((_BREAK, ""), costs))
    else:
        candidates = [
            (_BREAK, 0.0 if character in PUNCTUATION else STRAY_SIGN),
            *[("", FILLER)] * is_interior,
        ]
        candidates += [
            (letter, LOOK_ALIKE) for letter in LOOK_ALIKES.get(character, "")
        ]
    return candidates if repeat_cost is None else [*candidates, ("", repeat_cost)]


def _split_candidate_words(written: str) -> list[str]:
    """Split on long numbers and dividers. Repeats are capped at three, as no word has a letter four times in a row."""
    return _CODE_PATTERN.split(
        _normalize_whitespace(_REPEATED_CHAR_PATTERN.sub(r"\1\1\1", written))
    )


def _normalize_whitespace(written: str) -> str:
    """Collapse each whitespace run to a space if all have equal width, otherwise to ``_USUAL_GAP`` or ``_ODD_GAP``."""
    widths = sorted(map(len, _WHITESPACE_PATTERN.findall(written)))
    if len(set(widths)) < 2:
        return _WHITESPACE_PATTERN.sub(_BREAK, written)
    modal_width = statistics.mode(widths)
    return _WHITESPACE_PATTERN.sub(
        lambda match: _USUAL_GAP if len(match[0]) == modal_width else _ODD_GAP, written
    )


def _is_lattice_start(written: np.ndarray) -> np.ndarray:
    """Mark split points at whitespace and at a period or comma preceding it, keeping s p a c e d characters together.

    Only the first byte of each character and of each whitespace run is considered.
    """
    space = is_space(written)
    is_first_byte = (~space | is_run_start(space)) & (written & 0xC0 != 0x80)
    data = written[is_first_byte]
    space = np.pad(space[is_first_byte], 2, constant_values=True)
    in_word = np.pad(((data >= ord("a")) & (data <= ord("z"))) | (data >= 0x80), 2)
    is_isolated = ~space[1:-1] & ~in_word[:-2] & ~in_word[2:]
    is_trailing_punct = (
        ((data == ord(".")) | (data == ord(",")))
        & space[3:-1]
        & in_word[:-4]
        & in_word[1:-3]
    )
    is_start = np.zeros(len(written), bool)
    is_start[is_first_byte] = (
        space[2:-2] & ~(is_isolated[:-2] & is_isolated[2:])
    ) | is_trailing_punct
    return is_start
