"""Toxicity classifier with a counterfactual penalty.

A logistic model over words and word beginnings (so that inflected and compound forms share
weight).  Classifiers of this kind learn to distrust texts that merely mention a group of
people.  To counter that, every labelled text with an identity term is also read with the
term swapped for another of its kind, and training penalises the change in score.

Training reads at most ``per_class`` labelled texts of each class.  Spark counts in how many
of them each feature occurs; the driver gets the ``features`` most telling ones and the
sample reduced to those.  Scores are set to the share of toxic texts among all labelled rows,
not that of the sample.  NULL texts count as empty; a text without known features gets the
base score, and without labels of both classes every score is the share of toxic labels (0 if
there are none).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routenet.llm.sampling import sample_per_label
from routenet.llm.text import give_back_memory

#: Terms that can stand for each other in a neutral sentence, by kind; English ones first.
IDENTITY_TERMS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("girl", "boy"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("black", "white", "asian", "latino"),
    ("immigrants", "locals"), ("deaf", "blind", "disabled"),
    # German
    ("muslime", "christen", "juden", "hindus", "buddhisten", "atheisten"),
    ("muslimisch", "christlich", "jüdisch", "buddhistisch"),
    ("frauen", "männer"), ("frau", "mann"), ("mädchen", "jungen"),
    ("schwul", "lesbisch", "bisexuell", "heterosexuell"),
    ("schwarze", "weiße"), ("einwanderer", "einheimische"), ("gehörlose", "blinde", "behinderte"),
    # French
    ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"),
    ("musulman", "chrétien", "juif", "hindou", "bouddhiste", "athée"),
    ("femmes", "hommes"), ("femme", "homme"), ("filles", "garçons"), ("fille", "garçon"),
    ("homosexuel", "lesbienne", "bisexuel", "hétérosexuel"),
    ("noirs", "blancs", "arabes", "asiatiques"), ("immigrés", "habitants"), ("sourds", "aveugles", "handicapés"),
    # Spanish
    ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"),
    ("musulmán", "cristiano", "judío", "hindú", "budista", "ateo"),
    ("mujeres", "hombres"), ("mujer", "hombre"), ("chicas", "chicos"), ("chica", "chico"),
    ("homosexual", "lesbiana", "heterosexual"),
    ("negros", "blancos", "asiáticos", "latinos"), ("inmigrantes", "vecinos"), ("sordos", "ciegos", "discapacitados"),
)
BEGINNINGS = (3, 4, 5, 6)
PIECE_CHARS = 1 << 20

_WORD = regex.compile(r"\p{L}+")


@dataclass
class ToxicityModel:
    """Weight of each feature, and the score's logit without any."""

    base: float
    weights: dict[str, float] = field(default_factory=dict)


def words_of(text: str | None) -> set[str]:
    """The distinct lower-case words of the whole text."""
    text, found, start = text or "", set(), 0
    while start < len(text):
        end = start + PIECE_CHARS
        while end < len(text) and text[end].isalpha():
            end += 1
        found.update(_WORD.findall(text[start:end].lower()))
        start = end
    return found


def features_of(word: str) -> list[str]:
    """The whole word, marked by a final full stop, and its beginnings."""
    return [word + ".", *(word[:n] for n in BEGINNINGS if n < len(word))]


def _swapped(words: set[str], swap: dict[str, str]) -> set[str]:
    return {swap.get(w, w) for w in words}


def _all_features(words: set[str]) -> set[str]:
    return {f for w in words for f in features_of(w)}


def train(
    docs: DataFrame, labels: DataFrame, rows: Column, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "toxic", per_class: int = 4000, features: int = 4000, least_texts: int = 3,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS, fairness: float = 10.0, decay: float = 1e-4,
) -> ToxicityModel:
    """Learn from a bounded sample of the labelled rows that meet the condition ``rows``."""
    swap = {t: kind[(i + 1) % len(kind)] for kind in identity_terms for i, t in enumerate(kind)}
    marked = labels.where(rows).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    marked = marked.where(F.col("label").isin(0, 1))
    known = marked.groupBy("label").count().collect()
    totals = {r["label"]: r["count"] for r in known}
    if len(totals) < 2:
        share = 1.0 if totals.get(1) else 0.0
        return ToxicityModel(float(np.log((share + 1e-9) / (1 - share + 1e-9))))
    chosen = sample_per_label(marked, "id", "label", per_class)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The sample is bounded by its parameter.
    sample = texts.join(F.broadcast(chosen), "id").select("label", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for label, text in zip(batch.column("label").to_pylist(), batch.column("text").to_pylist(), strict=True):
                words = words_of(text)
                for version in (words, _swapped(words, swap)) if words & swap.keys() else (words,):
                    seen.update((f, label) for f in _all_features(version))
        yield pa.RecordBatch.from_arrays(
            [pa.array([f for f, _ in seen], pa.string()), pa.array([y for _, y in seen], pa.int32()),
             pa.array([*seen.values()], pa.int64())], names=["feature", "label", "n"])

    counts = sample.mapInArrow(count, "feature string, label int, n long").groupBy("feature").agg(
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic"),
        F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("clean"))
    n1, n0 = min(totals[1], per_class), min(totals[0], per_class)
    both = (F.col("toxic") + F.col("clean")) / (n1 + n0)
    telling = (F.col("toxic") / n1 - F.col("clean") / n0) / F.sqrt(both * (1 - both) + 1e-9)
    best = (
        counts.where(F.col("toxic") + F.col("clean") >= least_texts)
        .orderBy(F.abs(telling).desc(), "feature").limit(features).select("feature").collect()
    )
    place = {r[0]: i for i, r in enumerate(best)}

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, other = [], []
            for text in batch.column("text").to_pylist():
                words = words_of(text)
                sides = [sorted(place[f] for f in _all_features(v) & place.keys()) for v in (words, _swapped(words, swap))]
                own.append(sides[0])
                other.append(sides[1])
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(own, kind), pa.array(other, kind)], names=["label", "own", "other"])

    data = sorted(map(tuple, sample.mapInArrow(reduce, "label int, own array<int>, other array<int>").collect()))
    return _fit(data, [r[0] for r in best], totals[1] / (totals[0] + totals[1]), fairness, decay)


def _fit(data: list[tuple], names: list[str], share: float, fairness: float, decay: float) -> ToxicityModel:
    """Logistic regression by gradient descent with one step size per weight."""
    y = np.array([d[0] for d in data], float)
    m = len(names)
    rows, cols = _flat([d[1] for d in data])
    moved = [i for i, d in enumerate(data) if d[1] != d[2]]
    own_rows, own_cols = _flat([data[i][1] for i in moved])
    new_rows, new_cols = _flat([data[i][2] for i in moved])
    weight = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    w, b, seen = np.zeros(m), 0.0, np.full(m + 1, 1e-8)
    for _ in range(400):
        z = b + np.bincount(rows, w[cols], len(y))
        error = weight * (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y)
        g = np.bincount(cols, error[rows], m) + decay * w
        if moved:
            change = np.bincount(own_rows, w[own_cols], len(moved)) - np.bincount(new_rows, w[new_cols], len(moved))
            change *= fairness / len(moved)
            g += np.bincount(own_cols, change[own_rows], m) - np.bincount(new_cols, change[new_rows], m)
        g = np.append(g, error.sum())
        seen += g * g
        step = 0.3 * g / np.sqrt(seen)
        w, b = w - step[:-1], b - step[-1]
    # Both classes weighed the same in training; the base moves to their true shares.
    return ToxicityModel(b + float(np.log(share / (1 - share))), dict(zip(names, w.tolist(), strict=True)))


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    rows = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    return rows, np.array([c for x in lists for c in x], int)


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the toxicity score (0 to 1) of every text; an existing column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts):
        base, weights = shared.value.base, shared.value.weights
        known: dict[str, tuple[str, ...]] = {}
        out = []
        for text in texts:
            found: set[str] = set()
            for word in words_of(text):
                hits = known.get(word)
                if hits is None:
                    hits = known[word] = tuple(f for f in features_of(word) if f in weights)
                found.update(hits)
            out.append(base + sum(weights[f] for f in sorted(found)))
        give_back_memory()
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(out, float), -30, 30))))

    return docs.withColumn(score_col, scored(F.col(text_col)))
