"""Token counts under a unigram tokenizer, without making the tokens.

A unigram tokenizer splits a text into the pieces whose scores have the largest sum.  Only
their number is wanted here, so an Aho-Corasick automaton enumerates the vocabulary pieces
that end at each character, and dynamic programming carries just the best score and its piece
count.  Of equal sums the one whose last piece starts first wins.  A character that is no
piece itself may stand alone at the lowest score less 10, and counts as one token per UTF-8 byte.
These are the rules of the usual unigram tokenizers.

The vocabulary may be one of merges, which lists its pieces by rank instead of probability.  Piece
frequencies follow Zipf's law closely, so the piece at rank r gets the log probability of
1 / (r + ``ZIPF_SHIFT``), scaled to a sum of 1.  Nothing is trained, and a text's count doesn't depend on
the other texts.

Blanks become the word mark U+2581 and one more stands in front of a text that isn't empty.  No
piece reaches from a word over the next mark, so words are counted apart and remembered.  The
vocabulary file is read on the driver and broadcast.  NULL and the empty text have 0 tokens.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

MARK = "▁"
UNKNOWN_PENALTY = 10.0
#: Flattens the law for the most frequent pieces, as Mandelbrot found for words.
ZIPF_SHIFT = 2.7
CACHE_WORDS, PIECE_CHARS = 500_000, 1 << 20

_CUT = re.compile("[^ ](?= )")
_WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


class UnigramCounter:
    """Counts the pieces of the best split of a text."""

    def __init__(self, scores: dict[str, float]):
        if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in scores):
            raise ValueError("the vocabulary has pieces that reach into the next word")
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.characters = {p for p in scores if len(p) == 1}
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        self.words: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        best, pieces = [0.0], [0]
        for end, (length, score) in self.automaton.iter(word):
            while len(best) < end + 2:
                self._alone(word, best, pieces)
                best.append(float("-inf"))
                pieces.append(0)
            start = end + 1 - length
            if (total := best[start] + score) > best[-1]:
                best[-1], pieces[-1] = total, pieces[start] + 1
        while len(best) <= len(word):
            self._alone(word, best, pieces)
            best.append(float("-inf"))
            pieces.append(0)
        self._alone(word, best, pieces)
        return pieces[-1]

    def _alone(self, word: str, best: list[float], pieces: list[int]) -> None:
        """Let the last character stand alone if it is no piece and that is better."""
        at = len(best) - 1
        if at and word[at - 1] not in self.characters and (total := best[at - 1] + self.unknown) > best[at]:
            best[at], pieces[at] = total, pieces[at - 1] + len(word[at - 1].encode("utf-8", "surrogatepass"))

    def count(self, text: str | None) -> int:
        text, total, start = text or "", 0, 0
        while start < len(text):
            cut = _CUT.search(text, start + PIECE_CHARS)
            end = cut.start() + 1 if cut else len(text)
            part = text[start:end].replace(" ", MARK)
            for word in _WORDS.findall(part if start else MARK + part):
                n = self.words.get(word)
                if n is None:
                    if len(self.words) >= CACHE_WORDS:
                        self.words.clear()
                    n = self.words[word] = self.count_word(word)
                total += n
            start = end
        return total


def read_scores(model_file: str) -> dict[str, float]:
    """The text pieces of a sentencepiece model with log probabilities by their rank."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    other = (model.is_control, model.is_unknown, model.is_byte)
    pieces = [i for i in range(model.get_piece_size()) if not any(is_kind(i) for is_kind in other)]
    ranked = sorted(pieces, key=model.get_score, reverse=True)
    weights = [1 / (rank + ZIPF_SHIFT) for rank in range(1, len(ranked) + 1)]
    total = math.fsum(weights)
    return {model.id_to_piece(i): math.log(w / total) for i, w in zip(ranked, weights, strict=True)}


@lru_cache(maxsize=2)
def _counter(scores: tuple[tuple[str, float], ...]) -> UnigramCounter:
    return UnigramCounter(dict(scores))


def count_tokens(docs: DataFrame, model_file: str, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """Add the token count of every text; an existing column of that name is replaced.

    Repeated rows are counted each, and an empty table gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(read_scores(model_file).items()))
    kept = [f for f in docs.schema if f.name.lower() != count_col.lower()]
    schema = T.StructType([*kept, T.StructField(count_col, T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in batches:
            counts = pa.array([counter.count(t) for t in batch.column(text_col).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), counts], names=schema.names)

    return docs.mapInArrow(run, schema)
