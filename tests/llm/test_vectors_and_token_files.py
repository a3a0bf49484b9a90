"""Vector codes, whitening and token record files on small rows against plain versions."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from routenet.llm import library_tokens, token_records, vector_codes, whitening
from routenet.llm.crc32c import checksums

NAN, INF = float("nan"), float("inf")
VECTORS = "vec_id long, embedding array<float>, x string, code string"


def vectors_of(spark, rows):
    """Rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, v, "x", "c") for i, v in rows], VECTORS)


def some_vectors(n, size, seed=0, spread=None):
    points = np.random.default_rng(seed).standard_normal((n, size)) * (1 if spread is None else spread)
    return [(i, [float(np.float32(c)) for c in v]) for i, v in enumerate(points)]


def whole(rows):
    return np.floor(256 * np.array([v for _, v in rows])).astype(np.int64)


def plain_codes(x, parts, entries, rounds):
    cut = x.reshape(len(x), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    for k in range(rounds + 1):
        distance = ((cut[:, :, None] - books[None]) ** 2).sum(-1)
        codes = distance.argmin(-1)
        for p in range(parts if k < rounds else 0):
            for e in set(codes[:, p]):
                books[p, e] = cut[codes[:, p] == e, p].sum(0) // (codes[:, p] == e).sum()
    return codes, distance.min(-1).sum(1), books


@pytest.mark.parametrize("spread", [1.0, 0.004])  # the small one makes many ties
def test_vector_codes_equal_a_full_search(spark, spread):
    rows = some_vectors(300, 12, spread=spread)
    broken = [(1000, None), (1001, [NAN] * 12), (1002, [INF] * 12), (1003, [None] * 12), (1004, []), (1005, [1.0])]
    coded, books = vector_codes.compress(vectors_of(spark, rows + broken + rows[:3]), parts=4, entries=20, rounds=2)
    got = coded.collect()
    codes, errors, expected = plain_codes(whole(sorted(rows + rows[:3])), 4, 20, 2)
    assert np.array_equal(books, expected)
    assert sorted((r.id, list(r.code), r.error) for r in got) == [
        (i, list(c), e) for (i, _), c, e in zip(sorted(rows + rows[:3]), codes.tolist(), errors.tolist(), strict=True)]


def test_vector_codes_of_few_or_no_vectors(spark):
    coded, books = vector_codes.compress(vectors_of(spark, [(5, [1.0, 2.0]), (6, [1.0, 2.0])]), parts=2)
    assert [(list(r.code), r.error) for r in coded.collect()] == [([0, 0], 0)] * 2 and books.shape == (2, 2, 1)
    coded, books = vector_codes.compress(vectors_of(spark, [(5, None)]))
    assert coded.isEmpty() and not books.size
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress(vectors_of(spark, [(5, [1.0, 2.0])]), parts=3)


def test_whitening_equals_a_full_decomposition(spark):
    rows = some_vectors(400, 40, spread=np.linspace(1, 3, 40))
    copies = [(2000 + k, rows[0][1]) for k in range(300)]
    found, fitted = whitening.whiten(vectors_of(spark, rows + copies + [(3000, None), (3001, [NAN] * 40)]), components=3)
    got = {r.id: r for r in found.collect()}
    x = whole(rows)
    centred = x - x.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    expected = centred @ directions[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    whitened = np.array([got[i].whitened for i, _ in rows])
    assert np.allclose(whitened * np.sign(whitened[0] * expected[0]), expected, atol=1e-8)
    assert np.allclose(fitted.eigenvalues, values[::-1][:3]) and np.isclose(fitted.trace, values.sum())
    assert fitted.n == 400 and fitted.identity_error < 1e-9 and len(got) == 700
    assert [got[i].deviation for i, _ in rows] == ((400 * x - x.sum(0)) ** 2).sum(1).tolist()
    assert got[2005].whitened == got[0].whitened


def test_whitening_without_variance(spark):
    found, fitted = whitening.whiten(vectors_of(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]))
    assert [(r.deviation, r.whitened) for r in found.collect()] == [(0, [])] * 2 and fitted.trace == 0
    found, fitted = whitening.whiten(vectors_of(spark, [(1, [1.0, 2.0]), (2, [3.0, 2.0])]))
    assert sorted(abs(r.whitened[0]) for r in found.collect()) == [1.0, 1.0] and len(fitted.eigenvalues) == 1
    assert whitening.whiten(vectors_of(spark, []))[0].isEmpty()


@pytest.mark.parametrize("values", [np.ones(70), np.r_[np.ones(60), np.zeros(10)], np.r_[1e6, np.linspace(1.01, 1, 69)]])
def test_leading_components_of_flat_spectra(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((70, 70)))[0]
    matrix = turn * values @ turn.T
    found, directions, _ = whitening.leading_components(lambda q: matrix @ q, 70, 4)
    assert np.allclose(found, np.sort(values)[::-1][:4]) and np.allclose(matrix @ directions, directions * found, atol=1e-5)


def test_checksums():
    assert checksums([b"123456789"])[0] == 0xE3069283  # the published check value
    long = bytes(range(256)) * 40
    assert checksums([long, long[:300]]).tolist() == [int(checksums([t])[0]) for t in (long, long[:300])]


def test_library_tokens_of_whole_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Hello, World's  end\n\nx", "", None, "a" * 5000, "<|endoftext|>b<|endoftext|> <|end", "naïve é 中文 \U0001F642",
             "\x1c!\x1c! \x85 ?　?", "ΣΣ İ", " "]
    docs = spark.createDataFrame([(i, t, b"old") for i, t in enumerate(texts)], "doc_id long, text string, token_ids binary")
    library = Tokenizer.from_file(path)
    for end in (None, 2):
        got = {r.doc_id: np.frombuffer(r.token_ids, "<u4").tolist() for r in library_tokens.encode(docs, path, end_id=end).collect()}
        assert got == {i: library.encode(t or "", add_special_tokens=False).ids + [2] * (end == 2) for i, t in enumerate(texts)}
    with pytest.raises(PythonException, match="keeps white space"):
        library_tokens.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).collect()


def sequences(spark, lengths, largest=60_000):
    """Sequences with ids 0, 1, ... in order, in three partitions, and their tokens."""
    tokens = [np.random.default_rng(i).integers(0, largest, n).astype("<u4") for i, n in enumerate(lengths)]
    rows = spark.createDataFrame([(i, t.tobytes()) for i, t in enumerate(tokens)], "doc_id long, token_ids binary")
    return rows.repartitionByRange(3, "doc_id").sortWithinPartitions("doc_id"), tokens


@pytest.mark.parametrize("width, options", [(2, {}), (4, {"partition_bytes": 3000}), (4, {"partition_bytes": 9000, "shuffle_seed": 7})])
def test_token_records_round_trip(spark, tmp_path, width, options):
    rows, tokens = sequences(spark, [3, 0, 700, 1, 2_500_000, 8, *range(60)])
    token_records.write_sequences(rows, f"{tmp_path}/a", token_bytes=width)
    got = token_records.read_sequences(spark, f"{tmp_path}/a", **options).collect()
    starts = np.cumsum([0, *map(len, tokens)]).tolist()
    assert {r.id: (r.start, r.n_tokens, bytes(r.token_ids)) for r in got} == {
        i: (starts[i], len(t), t.tobytes()) for i, t in enumerate(tokens)}
    assert len(got) == len(tokens) and ([r.id for r in got] == [*range(66)]) == ("shuffle_seed" not in options)


def test_token_records_of_odd_rows(spark, tmp_path):
    rows = spark.createDataFrame([(None, b"\1\0\0\0"), (3, None), (3, None)], "doc_id long, token_ids binary").coalesce(1)
    token_records.write_sequences(rows, f"{tmp_path}/a")
    assert [(r.id, r.start, r.n_tokens) for r in token_records.read_sequences(spark, f"{tmp_path}/a").collect()] == [
        (None, 0, 1), (3, 1, 0), (3, 1, 0)]
    token_records.write_sequences(rows.where("doc_id > 5"), f"{tmp_path}/b")
    assert token_records.read_sequences(spark, f"{tmp_path}/b").isEmpty()
    with pytest.raises(PythonException, match="16 bits"):
        token_records.write_sequences(sequences(spark, [9], 1 << 30)[0], f"{tmp_path}/c", token_bytes=2)


def test_damaged_token_records_are_noticed(spark, tmp_path):
    rows, _ = sequences(spark, [50] * 9)
    token_records.write_sequences(rows.coalesce(1), f"{tmp_path}/a")
    (file,) = Path(f"{tmp_path}/a").glob("*.tokens")
    data = bytearray(file.read_bytes())
    data[5 * 224 + 60] ^= 1
    file.write_bytes(data)
    with pytest.raises(PythonException, match="record 5 is damaged"):
        token_records.read_sequences(spark, f"{tmp_path}/a").select(F.sum("n_tokens")).collect()
