"""Byte-level BPE encoding by speculation and verification, and decoding.

A text is split into words by the tokenizer's pattern.  For each word, greedy longest match
proposes tokens.  A row of tokens is the BPE encoding exactly when every adjacent pair is
compatible, which means that merging would never have joined anything across their border.
That test runs on arrays for all pairs of a batch at once; only words with a failing pair are
merged step by step.

The vocabulary is read from a tokenizers JSON file on the driver and broadcast (its size is
that of the file, not of the data).  Token ids are kept as one binary value per text: the
ids as little-endian unsigned 32-bit integers.  NULL and the empty text give no tokens.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import tee

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routenet.llm.text import give_back_memory

#: How byte-level BPE splits a text into words, as the published tokenizer states it.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words whose tokens a worker remembers, and characters that it splits at a time.
CACHE_WORDS, PIECE_CHARS = 400_000, 1 << 20
#: Bytes up to which failing words are merged together in arrays.
SHORT_WORD = 48

NEVER = np.int64(1) << np.int64(40)


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    moved = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


def token_bytes(spec: dict) -> list[bytes]:
    """The bytes that each token id stands for."""
    vocabulary, to_byte = spec["model"]["vocab"], byte_characters()
    special = {a["content"]: a["id"] for a in spec.get("added_tokens") or []}
    out = [b""] * (1 + max([*vocabulary.values(), *special.values()]))
    for t, i in vocabulary.items():
        out[i] = bytes(to_byte[c] for c in t)
    for t, i in special.items():
        out[i] = t.encode()
    return out


class ByteBpe:
    """Encoder for one byte-level BPE vocabulary."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model, bytes_of = spec["model"], token_bytes(spec)
        as_bytes = {t: bytes_of[i] for t, i in model["vocab"].items()}
        self.special = {a["content"]: a["id"] for a in spec.get("added_tokens") or []}
        size = len(bytes_of)
        self.byte_ids = [0] * 256
        for t, i in model["vocab"].items():
            if len(as_bytes[t]) == 1:
                self.byte_ids[as_bytes[t][0]] = i

        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        left, right, rank = np.full(size, -1), np.full(size, -1), np.full(size, -1)
        for step, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            a, b, made = model["vocab"][a], model["vocab"][b], model["vocab"][a + b]
            self.merges.setdefault((a, b), (step, made))
            if rank[made] < 0:
                left[made], right[made], rank[made] = a, b, step
        self.left, self.right, self.rank, self.size = left, right, rank, size
        codes = np.array([a * size + b for a, b in self.merges], np.int64)
        order = np.argsort(codes)
        self.pair_codes = codes[order]
        self.pair_ranks, self.pair_made = np.array([*self.merges.values()], np.int64)[order].T.copy()

        # Greedy matching proposes only tokens that merging makes of their own bytes.
        made = np.flatnonzero(rank >= 0)
        whole = np.ones(size, bool)
        whole[made] = self.first_crossing(left[made], right[made]) == rank[made]
        for t in made[np.argsort(rank[made])]:
            whole[t] &= whole[left[t]] and whole[right[t]]
        self.proposed = {b: model["vocab"][t] for t, b in as_bytes.items() if whole[model["vocab"][t]]}
        #: Length of the longest token that starts with the given four bytes.
        self.reach: dict[bytes, int] = {}
        for b in self.proposed:
            self.reach[b[:4]] = max(len(b), self.reach.get(b[:4], 0))
        self.words: dict[str, bytes] = {}
        self.splitter = regex.compile(WORD_PATTERN)
        self.specials = regex.compile("(" + "|".join(regex.escape(t) for t in sorted(self.special, key=len, reverse=True)) + ")") if self.special else None

    def merge_of(self, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (``NEVER`` if there is none) and result of merging each ``x`` with its ``y``."""
        code = x * self.size + y
        k = np.minimum(np.searchsorted(self.pair_codes, code), len(self.pair_codes) - 1)
        return np.where(self.pair_codes[k] == code, self.pair_ranks[k], NEVER), self.pair_made[k]

    def first_crossing(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the first merge across the border of each token pair; ``NEVER`` if none.

        Both tokens are taken apart from the last merge backwards.  At each state the
        pieces at the border would have merged if their rank comes before the merges that
        used them up.  Of equal merges, the one further left is done first.
        """
        found = np.full(len(a), NEVER)
        at, x, y = np.arange(len(a)), a.copy(), b.copy()
        until_x, until_y = found.copy(), found.copy()
        while len(at):
            r, _ = self.merge_of(x, y)
            hit = (r < until_x) & (r <= until_y) & (r < NEVER)
            found[at[hit]] = r[hit]
            rx, ry = self.rank[x], self.rank[y]
            go_x = rx > ry
            until_x, until_y = np.where(go_x, rx, until_x), np.where(go_x, until_y, ry)
            more = np.maximum(rx, ry) >= 0
            x, y = np.where(go_x, self.right[x], x), np.where(go_x, y, self.left[y])
            at, x, y, until_x, until_y = at[more], x[more], y[more], until_x[more], until_y[more]
        return found

    def merged_together(self, words: list[bytes]) -> list[bytes]:
        """The exact encodings of many short words, one merge in each of them at a time."""
        width = max(map(len, words))
        n = np.array([*map(len, words)])
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
        ids = np.array(self.byte_ids, np.int64)[raw]
        ranks = np.full((len(words), width), NEVER)
        made = np.zeros_like(ranks)
        inside = np.arange(1, width + 1) < n[:, None]
        ranks[:, :-1], made[:, :-1] = self.merge_of(ids[:, :-1], ids[:, 1:])
        ranks[~inside] = NEVER
        out: list[bytes] = [b""] * len(words)
        of = np.arange(len(words))
        while len(of):
            at, row = ranks.argmin(axis=1), np.arange(len(of))
            done = ranks[row, at] == NEVER
            for i, k, line in zip(of[done], n[done], ids[done].astype("<u4"), strict=True):
                out[i] = line[:k].tobytes()
            if done.any():
                go = ~done
                of, n, at, ids, ranks, made = of[go], n[go], at[go], ids[go], ranks[go], made[go]
                row = np.arange(len(of))
            ids[row, at] = made[row, at]
            # Close the gap: what stands after the merged pair moves one place to the left.
            later = np.arange(width - 1) > at[:, None]
            for table in (ids, ranks, made):
                table[:, :-1] = np.where(later, table[:, 1:], table[:, :-1])
            n = n - 1
            for first in (at - 1, at):
                ok = np.flatnonzero((first >= 0) & (first + 1 < n))
                ranks[row, np.maximum(first, 0)] = np.where(first >= 0, NEVER, ranks[row, 0])
                k = first[ok]
                ranks[ok, k], made[ok, k] = self.merge_of(ids[ok, k], ids[ok, k + 1])
        return out

    def merged(self, word: bytes) -> list[int]:
        """The exact encoding of one long word: merge the pair of lowest rank, leftmost first."""
        ids = [self.byte_ids[b] for b in word]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue = [(*m, i, ids[i], ids[i + 1]) for i in range(len(ids) - 1) if (m := self.merges.get((ids[i], ids[i + 1])))]
        queue = [(rank, i, a, b, made) for rank, made, i, a, b in queue]
        heapq.heapify(queue)
        while queue:
            _, i, a, b, made = heapq.heappop(queue)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = made, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for p, q in ((before[i], i), (i, after[i])):
                if p >= 0 and q < len(ids) and (m := self.merges.get((ids[p], ids[q]))):
                    heapq.heappush(queue, (m[0], p, ids[p], ids[q], m[1]))
        return [t for t in ids if t >= 0]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Packed token ids of each word."""
        proposed, reach = self.proposed, self.reach
        data, ids, ends = [w.encode("utf-8", "surrogatepass") for w in words], [], []
        for w in data:
            start, n = 0, len(w)
            while start < n:
                end = min(n, start + reach.get(w[start:start + 4], 3))
                while (t := proposed.get(w[start:end])) is None:
                    end -= 1
                ids.append(t)
                start = end
            ends.append(len(ids))
        flat, bounds = np.array(ids, np.int64), np.array(ends)
        inner = np.ones(max(len(flat) - 1, 0), bool)
        inner[bounds[bounds < len(flat)] - 1] = False  # pairs of two different words
        at = np.flatnonzero(inner)
        pairs, of = np.unique(flat[at] * self.size + flat[at + 1], return_inverse=True)
        wrong = self.first_crossing(pairs // self.size, pairs % self.size) < NEVER
        packed, begins = flat.astype("<u4").tobytes(), [0, *ends]
        out = [packed[4 * a:4 * b] for a, b in zip(begins, ends, strict=False)]
        failing = np.unique(np.searchsorted(bounds, at[wrong[of]], side="right")).tolist()
        short = sorted((i for i in failing if len(data[i]) <= SHORT_WORD), key=lambda i: len(data[i]))
        for k in range(0, len(short), 20_000):
            some = short[k:k + 20_000]
            for i, ids_of in zip(some, self.merged_together([data[i] for i in some]), strict=True):
                out[i] = ids_of
        for i in failing:
            if len(data[i]) > SHORT_WORD:
                out[i] = np.array(self.merged(data[i]), "<u4").tobytes()
        return out

    def pieces(self, text: str) -> Iterator[str]:
        """The text in pieces cut between a character and white space, where words never cross."""
        start = 0
        while len(text) - start > PIECE_CHARS:
            cut = _CUT.search(text, start + PIECE_CHARS)
            if not cut:
                break
            yield text[start:cut.start() + 1]
            start = cut.start() + 1
        yield text[start:]

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """Packed token ids of each text."""
        done: list[list[bytes]] = [[] for _ in texts]
        held: list[tuple[int, list[str]]] = []

        def flush() -> None:
            self._learn(set().union(*(words for _, words in held)))
            for i, words in held:
                done[i].append(b"".join(map(self.words.__getitem__, words)))
            held.clear()

        chars = 0
        for i, text in enumerate(texts):
            for k, part in enumerate(self.specials.split(text or "") if self.specials else [text or ""]):
                if k % 2:
                    flush()
                    done[i].append(np.array([self.special[part]], "<u4").tobytes())
                    continue
                for piece in self.pieces(part):
                    held.append((i, self.splitter.findall(piece)))
                    chars += len(piece)
                    if chars > PIECE_CHARS:
                        flush()
                        chars = 0
        flush()
        return [b"".join(parts) for parts in done]

    def _learn(self, wanted: set[str]) -> None:
        missing = [*(wanted - self.words.keys())]
        if missing and len(self.words) + len(missing) > CACHE_WORDS:
            self.words, missing = {}, [*wanted]
        if missing:
            self.words.update(zip(missing, self.encode_words(missing), strict=True))


_CUT = regex.compile(r"\S(?=\s)")


@lru_cache(maxsize=1)
def _tokenizer(tokenizer_json: str) -> ByteBpe:
    return ByteBpe(tokenizer_json)


@lru_cache(maxsize=1)
def _token_bytes(tokenizer_json: str) -> list[bytes]:
    return token_bytes(json.loads(tokenizer_json))


def _encoded(tokenizer_json: str, batches: Iterator[list]) -> Iterator[list[bytes]]:
    """Packed ids of the texts of each batch.  Words are forgotten after a task, as idle workers keep their memory."""
    tokenizer = _tokenizer(tokenizer_json)
    yield from map(tokenizer.encode_batch, batches)
    tokenizer.words = {}


def _decoded(tokenizer_json: str, batches: Iterator[list]) -> Iterator[list[str]]:
    """The texts that packed ids stand for; bytes that aren't UTF-8 become U+FFFD."""
    bytes_of = _token_bytes(tokenizer_json).__getitem__
    for batch in batches:
        yield [b"".join(map(bytes_of, np.frombuffer(x or b"", "<u4").tolist())).decode("utf-8", "replace") for x in batch]


def _mapped(docs: DataFrame, tokenizer_file: str, source: str, target: str, kind: T.DataType, work) -> DataFrame:
    """``docs`` with column ``target`` (replaced if it is there) made from ``source`` batch by batch."""
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    kept = [f for f in docs.schema if f.name.lower() != target.lower()]
    schema = T.StructType([*kept, T.StructField(target, kind)])
    arrow_type = pa.binary() if isinstance(kind, T.BinaryType) else pa.string()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches, again = tee(batches)
        made = work(shared.value, (b.column(source).to_pylist() for b in again))
        for batch, values in zip(batches, made, strict=True):
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array(values, arrow_type)], names=schema.names)
            give_back_memory()

    return docs.mapInArrow(run, schema)


def encode(docs: DataFrame, tokenizer_file: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Add the packed token ids of every text.

    An existing column of that name is replaced; all other columns pass through.
    """
    return _mapped(docs, tokenizer_file, text_col, ids_col, T.BinaryType(), _encoded)


def decode(docs: DataFrame, tokenizer_file: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """Add the text that packed token ids stand for; NULL ids give the empty text."""
    return _mapped(docs, tokenizer_file, ids_col, text_col, T.StringType(), _decoded)


def token_count(ids_col: str = "token_ids"):
    """Number of tokens in a packed column."""
    return (F.octet_length(ids_col) / 4).cast("long")
