"""Language identification with a string kernel.

The kernel of two texts is the number of character n-grams (one to four characters, the
blended spectrum) that occur in both, divided by the root of the product of their n-gram
counts.  It is approximated from landmark texts (Nyström): one-versus-rest kernel ridge
regression is solved on the landmarks' similarities.  Because the kernel is a product of
n-gram presence vectors, landmarks and regression weights fold into one weight per n-gram
and language, so a batch of texts is scored by one matrix product.

N-grams are hashed to a fixed number of places.  Training reads at most ``per_language``
texts of each language; what comes back to the driver is one bit per place and text.  A text
that is NULL or has no letter gets the language ``und`` and the score 0, as does every text
when there is nothing to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routenet.llm.sampling import sample_per_label

PLACES = 1 << 16
MAX_GRAM = 4
BLOCK_CHARS, BATCH_TEXTS = 1 << 20, 32
UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class LanguageModel:
    """Languages and the weight of each n-gram place for each of them."""

    languages: list[str]
    weights: np.ndarray


def _mark(text: str, row: np.ndarray) -> None:
    """Set the places of the text's n-grams to one; all that isn't a letter is one blank."""
    for start in range(0, len(text), BLOCK_CHARS):
        block = text[max(0, start - MAX_GRAM + 1):start + BLOCK_CHARS].lower()
        codes = np.frombuffer(block.encode("utf-32-le", "surrogatepass"), "<u4")
        blank = _BLANK[np.minimum(codes, len(_BLANK) - 1)]
        keep = ~(blank & np.append(False, blank[:-1]))
        codes = np.where(blank, 32, codes)[keep].astype(np.uint64)
        h = np.zeros(len(codes), np.uint64)
        for n in range(1, MAX_GRAM + 1):
            if len(codes) < n:
                break
            h = (h[:len(codes) - n + 1] + codes[n - 1:] + np.uint64(n)) * _STEP
            row[(h >> np.uint64(48)).astype(np.int64)] = 1


def _blanks() -> np.ndarray:
    """For every character up to U+FFFF, whether it is no letter; later ones count as letters."""
    table = np.array([not chr(c).isalpha() for c in range(0x10000)] + [False])
    return table


_BLANK = _blanks()


def _presence(texts: list[str], rows: np.ndarray) -> np.ndarray:
    rows[:len(texts)] = 0
    for row, text in zip(rows, texts, strict=False):
        _mark(text, row)
    return rows[:len(texts)]


def train(
    docs: DataFrame, rows: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    per_language: int = 300, landmarks: int = 400, ridge: float = 1e-3,
) -> LanguageModel:
    """Learn from a bounded sample of the rows that meet the condition ``rows``."""
    known = docs.where(rows & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    chosen = sample_per_label(
        known.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang")), "id", "lang", per_language)
    texts = known.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The sample is bounded by its parameter and the number of languages.
    sample = texts.join(F.broadcast(chosen), "id").mapInArrow(_packed, "lang string, bits binary")
    found = sorted(map(tuple, sample.collect()))
    languages = sorted({lang for lang, _ in found})
    if not languages:
        return LanguageModel([], np.zeros((PLACES, 0), np.float32))
    x = np.unpackbits(np.frombuffer(b"".join(b for _, b in found), np.uint8)).reshape(len(found), PLACES).astype(np.float32)
    x /= np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1))
    y = np.array([[lang == k for k in languages] for lang, _ in found], np.float64)
    marks = x[np.linspace(0, len(x) - 1, min(landmarks, len(x))).astype(int)]
    among = (marks @ marks.T).astype(np.float64)
    values, vectors = np.linalg.eigh(among)
    good = values > 1e-6 * values[-1]
    root = vectors[:, good] / np.sqrt(values[good])
    features = (x @ marks.T) @ root
    solved = np.linalg.solve(features.T @ features + ridge * len(x) * np.eye(features.shape[1]), features.T @ y)
    return LanguageModel(languages, (marks.T @ (root @ solved)).astype(np.float32))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = np.zeros((1, PLACES), np.uint8)
    for batch in batches:
        bits, langs = [], []
        for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist(), strict=True):
            if _LETTER.search(text):
                bits.append(np.packbits(_presence([text], row)).tobytes())
                langs.append(lang)
        yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(bits, pa.binary())], names=["lang", "bits"])


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, lang_pred, score`` of every row; the score is the winning language's fitted share."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights = shared.value.languages, shared.value.weights
        # One more column counts the n-grams.
        table = np.hstack([weights, np.ones((PLACES, 1), np.float32)])
        held = np.zeros((BATCH_TEXTS, PLACES), np.float32)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            best, sure = [UNKNOWN] * len(texts), np.zeros(len(texts))
            ask = [i for i, t in enumerate(texts) if languages and t and _LETTER.search(t)]
            for k in range(0, len(ask), BATCH_TEXTS):
                some = ask[k:k + BATCH_TEXTS]
                product = _presence([texts[i] for i in some], held) @ table
                fitted = np.clip(product[:, :-1] / np.sqrt(product[:, -1:]), 1e-6, 1)
                top = fitted.argmax(axis=1)
                for i, j, share in zip(some, top, fitted.max(axis=1) / fitted.sum(axis=1), strict=True):
                    best[i], sure[i] = languages[j], share
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(best, pa.string()), pa.array(sure, pa.float64())],
                names=["id", "lang_pred", "score"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {id_type}, lang_pred string, score double")
