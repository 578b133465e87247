"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski, Heman, Nes and Boncz, 2006).

Values are encoded in blocks of 128, and the last block is padded with its last value. All numbers are little-endian.

    4 bytes   the block's minimum, which is subtracted from its values
    1 byte    the bit width of the packed values
    1 byte    the number of exceptions (values that exceed the bit width)
    1 byte    the number of bytes used for each exception's high bits
    ...       the low bits of all 128 values, least significant bit first
    ...       each exception: one byte for its index in the block, then its high bits

Each block can be decoded independently, given its start offset.
"""

from __future__ import annotations

import math

import numpy as np

from lendmill.llm.arrays import lengths_to_offsets, spans

BLOCK_VALUES = 128
HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def encode(values: np.ndarray, percentile: float = 90) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and the start offset of each block.

    Each block's bit width is chosen to fit at least ``percentile`` percent of its values.
    """
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    blocks = np.pad(
        values.astype("<u4"), (0, -len(values) % BLOCK_VALUES), "edge"
    ).reshape(-1, BLOCK_VALUES)
    headers = np.zeros(len(blocks), HEADER_DTYPE)
    headers["minimum"] = blocks.min(axis=1)
    blocks -= headers["minimum"][:, None]

    rank = max(math.ceil(BLOCK_VALUES * percentile / 100) - 1, 0)
    headers["width"] = _bit_length(np.sort(blocks, axis=1)[:, rank])
    high_bits = blocks >> headers["width"][:, None]
    block_ids, positions = np.divmod(np.flatnonzero(high_bits != 0), BLOCK_VALUES)
    headers["exceptions"] = np.bincount(block_ids, minlength=len(blocks))
    headers["high_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    sizes = (
        HEADER_DTYPE.itemsize
        + _packed_block_size(headers["width"])
        + _exception_record_size(headers) * headers["exceptions"]
    )
    offsets = lengths_to_offsets(sizes)
    data = np.zeros(offsets[-1], np.uint8)
    starts = offsets[:-1]
    _sliding_windows(data, HEADER_DTYPE.itemsize)[starts] = headers.view(
        np.uint8
    ).reshape(len(blocks), -1)
    for width in np.unique(headers["width"]).tolist():
        mask = headers["width"] == width
        _sliding_windows(data, _packed_block_size(width))[
            starts[mask] + HEADER_DTYPE.itemsize
        ] = _pack(blocks[mask], width)

    exception_offsets = _exception_offsets(headers, starts)
    data[exception_offsets] = positions
    high_bits = high_bits[block_ids, positions]
    high_bytes = headers["high_bytes"][block_ids]
    for byte in range(high_bytes.max(initial=0)):
        has_byte = high_bytes > byte
        data[exception_offsets[has_byte] + 1 + byte] = high_bits[has_byte] >> (8 * byte)
    return data, starts


def decode(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at offsets ``starts`` and return their concatenated values, 128 per block."""
    if not len(starts):
        return np.zeros(0, "<u4")
    headers = (
        _sliding_windows(data, HEADER_DTYPE.itemsize)[starts].view(HEADER_DTYPE).ravel()
    )
    blocks = np.zeros((len(starts), BLOCK_VALUES), "<u4")
    for width in np.unique(headers["width"]).tolist():
        mask = headers["width"] == width
        blocks[mask] = _unpack(
            _sliding_windows(data, _packed_block_size(width))[
                starts[mask] + HEADER_DTYPE.itemsize
            ],
            width,
        )

    exception_offsets = _exception_offsets(headers, starts)
    block_ids = np.repeat(np.arange(len(starts)), headers["exceptions"])
    high_bits = np.zeros(len(exception_offsets), np.uint32)
    high_bytes = headers["high_bytes"][block_ids]
    for byte in range(high_bytes.max(initial=0)):
        has_byte = high_bytes > byte
        high_bits[has_byte] |= data[exception_offsets[has_byte] + 1 + byte].astype(
            np.uint32
        ) << (8 * byte)
    blocks[block_ids, data[exception_offsets]] |= (
        high_bits << headers["width"][block_ids]
    )
    return (blocks + headers["minimum"][:, None]).ravel()


def _pack(blocks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack the low ``width`` bits of each block's values. Every 32 values fill exactly ``width`` words."""
    values = np.ascontiguousarray(blocks.reshape(-1, 32).T) & np.uint32(2**width - 1)
    words = np.zeros((width + 2, values.shape[1]), "<u4")
    for i, value in enumerate(values):
        word, shift = divmod(i * width, 32)
        words[word] |= value << shift
        words[word + 1] |= value >> (32 - shift)
    return (
        np.ascontiguousarray(words[:width].T)
        .view(np.uint8)
        .reshape(len(blocks), _packed_block_size(width))
    )


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    n_groups = len(packed) * BLOCK_VALUES // 32
    words = np.zeros((width + 2, n_groups), "<u4")
    words[:width] = packed.view("<u4").reshape(n_groups, width).T
    positions = (divmod(i * width, 32) for i in range(32))
    values = np.array(
        [
            words[word] >> shift | words[word + 1] << (32 - shift)
            for word, shift in positions
        ]
    )
    return (values & np.uint32(2**width - 1)).T.reshape(-1, BLOCK_VALUES)


def _exception_offsets(headers: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the byte offset of each exception record in the given blocks."""
    counts = headers["exceptions"]
    base_offsets = starts + HEADER_DTYPE.itemsize + _packed_block_size(headers["width"])
    return np.repeat(base_offsets, counts) + spans(0, counts) * np.repeat(
        _exception_record_size(headers), counts
    )


def _exception_record_size(headers: np.ndarray) -> np.ndarray:
    return 1 + np.int64(headers["high_bytes"])


def _packed_block_size(width: np.ndarray | int) -> np.ndarray:
    return np.int64(width) * BLOCK_VALUES // 8


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _sliding_windows(data: np.ndarray, size: int) -> np.ndarray:
    """Return a view whose row ``i`` is ``data[i : i + size]``."""
    return np.lib.stride_tricks.sliding_window_view(
        data, size, writeable=data.flags.writeable
    )
