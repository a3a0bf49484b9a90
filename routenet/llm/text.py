"""Words, shingles and column names shared by the text operators.

A word is a maximal run of bytes other than the six ASCII white-space characters, with
A-Z lower-cased and every other character left as it is.  ``bytes.split`` and
``bytes.lower`` do exactly that.  Texts are handled in blocks cut at white space, so a very
long text never becomes one long Python list.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BLOCK_BYTES = 1 << 22
SHINGLE_WORDS = 5

_SPACE = re.compile(rb"[ \t\n\r\x0b\x0c]")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_blocks(text: str | None) -> Iterator[list[bytes]]:
    """The text's words in order, as lists that each cover about ``BLOCK_BYTES`` bytes."""
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    start = 0
    while start < len(data):
        cut = _SPACE.search(data, start + BLOCK_BYTES)
        end = cut.start() if cut else len(data)
        if words := data[start:end].split():
            yield words
        start = end


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of every word of the text, in order; the same on every machine."""
    parts = [pd.util.hash_array(np.array(words, dtype=object), categorize=False) for words in word_blocks(text)]
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    h = h * _MIX
    return h ^ (h >> np.uint64(29))


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    h = np.full(n, size, np.uint64)
    for j in range(size):
        h = mix(h + words[j:j + n])
    h.sort()
    return h[np.append(True, h[1:] != h[:-1])]


def fresh_names(df: DataFrame, *names: str) -> list[str]:
    """The given names, each with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = "_" + name
        out.append(name)
    return out


def give_back_memory() -> None:
    """Return what Arrow holds but doesn't use to the system; otherwise it stays with the worker, also when idle."""
    pa.default_memory_pool().release_unused()


def slices(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """The batch in parts whose values of a text or binary column take about ``size`` bytes together."""
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy().astype(np.int64)
    part = np.cumsum(lengths) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:], strict=False):
        if end > start:
            yield batch.slice(start, end - start)
