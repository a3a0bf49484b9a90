"""Token ids of whole texts as the ``tokenizers`` library makes them.

For tokenizers that drop white space no token reaches over a blank, so texts are cut at ASCII
white space, the library encodes each distinct run of other characters once, and its ids are
remembered.  The result equals the library's for the whole text.  NULL counts as the empty text.

Most of the library's time goes into normalising and splitting.  Where a tokenizer only composes
characters, lower-cases them and splits by ``SPLIT``, that is done here, for many texts at once, as long
as they hold plain European letters, digits and punctuation.  The library's model then encodes each
distinct word.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from routenet.llm.bpe import byte_characters
from routenet.llm.text import give_back_memory, slices

#: Runs in a generation of what a worker remembers, and bytes of text that it takes at a time.
RECENT_RUNS, SLICE_BYTES = 250_000, 8 << 20
#: A common splitting rule of tokenizers that drop white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Characters that normalising leaves as they are but for their case, each by itself.
PLAIN = "!-~À-įĲ-ň‘’“”–—…"


class _Recent(dict):
    """Values by key, made when first asked for; about the latest two generations are kept."""

    def __init__(self, make: Callable, size: int):
        super().__init__()
        self.make, self.size, self.older = make, size, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _splits_simply(spec: dict) -> bool:
    """Whether a byte-level tokenizer composes, lower-cases and splits by ``SPLIT``, and does nothing else."""
    steps = [*((spec["normalizer"] or {}).get("normalizers") or []), *((spec["pre_tokenizer"] or {}).get("pretokenizers") or [])]
    if [s["type"] for s in steps] != ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]:
        return False
    _, blanks, _, split, letters = steps
    return (
        blanks["pattern"] == {"Regex": r"\s+"} and blanks["content"] == " " and split["pattern"] == {"Regex": SPLIT}
        and split["behavior"] == "Removed" and split["invert"] and not letters["add_prefix_space"] and not letters["use_regex"]
    )


class LibraryEncoder:
    """Packed ids of texts, made of those of their runs of characters without white space."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self.by_library("a b") != self.by_library("a") + self.by_library("b") or self.by_library(" \n"):
            raise ValueError("this tokenizer keeps white space; its texts can't be cut there")
        spec = json.loads(tokenizer_json)
        self.simple, self.model = _splits_simply(spec), self.tokenizer.model
        self.split, self.plain = regex.compile(SPLIT).findall, regex.compile(f"[{PLAIN}]+").fullmatch
        self.added = [a["content"].lower() for a in spec["added_tokens"]]
        self.letters = {byte: character for character, byte in byte_characters().items()}
        self.runs = _Recent(self.run_ids, RECENT_RUNS)

    def by_library(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def run_ids(self, run: str) -> bytes:
        low = run.lower()
        if not self.simple or not self.plain(run) or any(a in low for a in self.added):
            return self.by_library(run)
        if low != run:
            return self.runs[low]
        words = [run] if run.isalpha() else self.split(run)
        if len(words) > 1:
            return b"".join(map(self.runs.__getitem__, words))
        word = run if run.isascii() else run.encode().decode("latin-1").translate(self.letters)
        return _packed([t.id for t in self.model.tokenize(word)])

    def separated(self, texts: pa.Array) -> pa.Array:
        """The texts with plain ones in lower case and a blank between a word and the punctuation behind it.

        Both leave the ids as they are.  An apostrophe or a digit behind a word stays with it, as it may
        begin another split.
        """
        low = pc.utf8_lower(texts)
        as_is = pc.match_substring_regex(texts, f"[^{PLAIN}\\s]")
        for added in self.added:
            as_is = pc.or_(as_is, pc.match_substring(low, added))
        return pc.if_else(as_is, texts, pc.replace_substring_regex(low, r"(\p{L})([^\s\p{L}\p{N}'][^\s\p{L}\p{N}]*)", r"\1 \2 "))

    def encode(self, texts: pa.Array, end: list[int]) -> pa.Array:
        """Packed ids of each text with those of ``end`` behind them; each distinct run is looked up once."""
        texts = texts.fill_null("")
        split = pc.ascii_split_whitespace(self.separated(texts) if self.simple else texts)
        runs = split.flatten().dictionary_encode()
        ids = [self.runs[run] for run in runs.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, ids), np.int32, len(ids)) // 4
        known, begins = np.frombuffer(b"".join(ids), "<u4"), np.cumsum(sizes, dtype=np.int32) - sizes
        which = runs.indices.to_numpy()
        lengths = sizes[which]
        ends = np.append(np.int32(0), np.cumsum(lengths, dtype=np.int32))
        places = np.repeat(begins[which] - ends[:-1], lengths)
        places += np.arange(ends[-1], dtype=np.int32)
        tokens = known[places]
        text_ends = ends[np.cumsum(pc.list_value_length(split).to_numpy())].astype(np.int64)
        tokens = np.insert(tokens, np.repeat(text_ends, len(end)), np.tile(np.array(end, "<u4"), len(texts)))
        offsets = 4 * np.append(0, text_ends + len(end) * np.arange(1, len(texts) + 1))
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, *map(pa.py_buffer, (offsets.tobytes(), tokens.tobytes()))]).cast(pa.binary())


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> LibraryEncoder:
    return LibraryEncoder(tokenizer_json)


def encode(docs: DataFrame, tokenizer_file: str, text_col: str = "text", ids_col: str = "token_ids",
           end_id: int | None = None) -> DataFrame:
    """Add the ids of every text as packed little-endian 32-bit integers, ``end_id`` last if given.

    An existing column of that name is replaced; all other columns pass through, and repeated
    rows stay.  An empty table gives an empty table.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    end = [] if end_id is None else [end_id]
    kept = [f for f in docs.schema if f.name.lower() != ids_col.lower()]
    schema = T.StructType([*kept, T.StructField(ids_col, T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for part in slices(batch, text_col, SLICE_BYTES):
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(f.name) for f in kept), encoder.encode(part.column(text_col), end)], names=schema.names)
            give_back_memory()

    return docs.mapInArrow(run, schema)
