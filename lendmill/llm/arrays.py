"""Whole-array steps over many texts at once, for use inside tasks.

Sequences are kept *flat*: one array of all their values, and ``offsets`` such that sequence ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa


def to_flat_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of strings or binaries without nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Flat sequences as an Arrow column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Columns of equal length as one Arrow column."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """The offsets of sequences with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spans(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of every span, one span after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return begins


def is_space(data: np.ndarray) -> np.ndarray:
    """Whether each byte is ASCII white space."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def map_characters(
    texts: pa.Array, number: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """The ``number`` of every character, flat. It is called once for each distinct character."""
    strings = texts.to_pylist()
    points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    table = np.bincount(points).astype(np.uint32)
    present = np.flatnonzero(table)
    table[present] = [number(chr(point)) for point in present]
    return table.take(points), lengths_to_offsets([len(string) for string in strings])


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers in which every bit depends on all others (the finalizer of SplitMix64)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def generate_odd_multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Pseudo-random odd 64-bit integers, the same on every machine."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 40)
    ) | np.uint64(1)


def hash_words(
    symbols: np.ndarray,
    in_word: np.ndarray,
    offsets: np.ndarray,
    alone: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every run of symbols that are ``in_word``, flat by text. One that stands ``alone`` is a run."""
    begins = (
        is_run_start(in_word)
        if alone is None
        else is_run_start(in_word) | is_run_start(alone) | alone
    )
    begins[offsets[offsets < len(symbols)]] = True
    begins &= in_word
    letters = symbols[in_word]
    starts = np.flatnonzero(begins[in_word])
    lengths = np.diff(starts, append=len(letters))
    terms = generate_odd_multipliers(lengths.max(initial=0)).take(spans(0, lengths))
    terms *= letters + 1
    return mix64(np.add.reduceat(terms, starts)), np.searchsorted(
        np.flatnonzero(begins), offsets
    )


def hash_ngrams(
    words: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every ``size`` adjacent words, flat by text. A text with fewer words has one, if it has any word."""
    lengths = np.diff(offsets)
    padded_offsets = lengths_to_offsets(lengths + size - 1)
    padded = np.zeros(padded_offsets[-1] + size, np.uint64)
    padded[spans(padded_offsets[:-1], lengths)] = words
    sums = sum(
        padded[place : place - size] * factor
        for place, factor in enumerate(generate_odd_multipliers(size, seed=1))
    )
    counts = np.maximum(lengths - size + 1, lengths > 0)
    return mix64(sums[spans(padded_offsets[:-1], counts)]), lengths_to_offsets(counts)
