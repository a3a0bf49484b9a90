"""CRC-32C checksums of many byte strings at once.

A CRC is linear, so the checksum of a block is the XOR of one table entry per byte and place.
Texts are padded in front to whole blocks (zero bytes in front change nothing), all blocks are
summed side by side, and each block's sum is then carried over the blocks behind it.
"""

from __future__ import annotations

from functools import cache

import numpy as np

POLYNOMIAL = 0x82F63B78
BLOCK = 256
MASK_DELTA = 0xA282EAD8


@cache
def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(POLYNOMIAL), table >> 1)
    return table


def _after_zero(state: np.ndarray) -> np.ndarray:
    """The states after one more zero byte."""
    return _byte_table()[state & 0xFF] ^ (state >> 8)


@cache
def _place_tables() -> np.ndarray:
    """What each byte value adds to its block's sum, by its place in the block."""
    tables = np.empty((BLOCK, 256), np.uint32)
    tables[-1] = _byte_table()
    for place in range(BLOCK - 2, -1, -1):
        tables[place] = _after_zero(tables[place + 1])
    return tables


@cache
def _skip_tables(power: int) -> np.ndarray:
    """What each byte of a state becomes after ``BLOCK << power`` zero bytes."""
    if power:
        return _skipped(_skip_tables(power - 1), power - 1)
    states = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None])
    for _ in range(BLOCK):
        states = _after_zero(states)
    return states


def _skipped(state: np.ndarray, power: int) -> np.ndarray:
    t = _skip_tables(power)
    return t[0][state & 0xFF] ^ t[1][state >> 8 & 0xFF] ^ t[2][state >> 16 & 0xFF] ^ t[3][state >> 24]


def checksums(texts: list[bytes]) -> np.ndarray:
    """The CRC-32C of every byte string; each has at least four bytes."""
    if not texts:
        return np.empty(0, np.uint32)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    if sizes.min() < 4:
        raise ValueError("checksums are made of four bytes or more")
    blocks = -(-sizes // BLOCK)
    ends = np.cumsum(blocks)
    padded = np.zeros(int(ends[-1]) * BLOCK, np.uint8)
    starts = ends * BLOCK - sizes
    for text, start in zip(texts, starts.tolist(), strict=True):
        padded[start:start + len(text)] = np.frombuffer(text, np.uint8)
    padded[starts[:, None] + np.arange(4)] ^= 0xFF  # the CRC starts with all bits set
    sums = np.zeros(int(ends[-1]), np.uint32)
    for table, column in zip(_place_tables(), np.ascontiguousarray(padded.reshape(-1, BLOCK).T), strict=True):
        sums ^= table[column]
    behind = np.repeat(ends, blocks) - 1 - np.arange(len(sums))
    for power in range(int(behind.max()).bit_length()):
        carried = np.flatnonzero(behind >> power & 1)
        sums[carried] = _skipped(sums[carried], power)
    return ~np.bitwise_xor.reduceat(sums, ends - blocks)


def masked(sums: np.ndarray) -> np.ndarray:
    """The checksums as stored beside their data, turned and shifted so that they aren't CRCs of it."""
    return ((sums >> 15) | (sums << 17)) + np.uint32(MASK_DELTA)
