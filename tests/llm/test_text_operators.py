"""The text operators on small rows against plain versions of what they compute."""

from __future__ import annotations

import hashlib
import os
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from routenet.llm import (
    bpe, decontamination, exact_dedup, language_id, language_model, near_duplicates, personal_data, token_counts,
    toxicity, warc,
)
from routenet.llm.text import shingles, word_hashes

WORDS = [f"w{i}" for i in range(400)]
LONG = " ".join(WORDS)
SCHEMA = "doc_id long, text string, run string, gram string, score string"


def docs_of(spark, texts, schema=SCHEMA):
    """Rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "r", "g", "s") for i, t in texts], schema)


def test_words_and_shingles():
    assert len(word_hashes("A b c\x1cd\te\x0bf")) == 4  # only ASCII white space separates
    assert np.array_equal(word_hashes("ÀB"), word_hashes("Àb")) and not np.array_equal(word_hashes("À"), word_hashes("à"))
    assert [len(shingles(word_hashes(t))) for t in ("", "a", "a b c d e f", "a a a a a a a")] == [0, 1, 2, 1]


def test_exact_duplicates(spark):
    rows = [(1, "Same"), (7, "same"), (3, "SAME"), (4, None), (5, ""), (6, "É"), (8, "é"), (None, "same"), (9, "x"), (9, "x")]
    got = {(r.id, r.text_sha256): r for r in exact_dedup.duplicate_groups(docs_of(spark, rows), keep="largest").collect()}
    same = hashlib.sha256(b"same").hexdigest()
    assert {k[0]: (r.keep_id, r.group_size, r.kept) for k, r in got.items() if k[1] == same} == {
        1: (7, 4, False), 3: (7, 4, False), 7: (7, 4, True), None: (7, 4, False)}
    left = exact_dedup.drop_duplicates(docs_of(spark, rows), keep="smallest")
    assert left.columns == ["doc_id", "text", "run", "gram", "score"]
    assert sorted(r.doc_id for r in left.collect()) == [1, 4, 6, 8, 9]


def test_one_text_over_many_partitions(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("copy").alias("text"))
    (group,) = exact_dedup.duplicate_groups(rows, keep="largest").groupBy("keep_id", "group_size").agg(
        F.sum(F.col("kept").cast("int")).alias("kept")).collect()
    assert tuple(group) == (2999, 3000, 1)
    assert [r.doc_id for r in exact_dedup.drop_duplicates(rows).collect()] == [0]


def test_near_duplicates(spark):
    near = LONG.replace("w200 ", "other ")
    far = " ".join(w if i % 8 else "x" for i, w in enumerate(WORDS))
    rows = [(10, LONG), (4, near), (5, far), (6, None), (7, " "), (8, "a b"), (9, "A\tb"), (3, near.upper())]
    got = {r.id: (r.n_shingles, r.component_id) for r in near_duplicates.similar_documents(docs_of(spark, rows)).collect()}
    assert got == {10: (396, 3), 4: (396, 3), 3: (396, 3), 5: (got[5][0], 5), 6: (0, 6), 7: (0, 7), 8: (1, 8), 9: (1, 8)}
    left = near_duplicates.drop_similar(docs_of(spark, rows))
    assert sorted(r.doc_id for r in left.collect()) == [3, 5, 6, 7, 8]


def test_near_duplicates_linked_by_a_text_without_id(spark):
    def changed(n):
        return " ".join(f"x{i}" if i % 20 == 10 and i < 20 * n else w for i, w in enumerate(WORDS))

    ends = [(5, changed(0)), (2, changed(14))]
    for rows, component in ((ends, {5: 5, 2: 2}), ([*ends, (None, changed(7))], {5: 2, 2: 2, None: 2})):
        assert {r.id: r.component_id for r in near_duplicates.similar_documents(docs_of(spark, rows)).collect()} == component


def test_decontamination_tolerates_replaced_words(spark):
    item = " ".join(WORDS[:40])
    changed = " ".join("zz" if i % 5 == 4 else w for i, w in enumerate(WORDS[:40]))
    bench = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    rows = [(1, f"before {item} after"), (2, f"before {changed} after"), (3, " ".join(WORDS[:8]) + " end"), (4, None), (5, "Too short"), (6, "far too short")]
    found = decontamination.overlaps(docs_of(spark, rows), bench).collect()
    assert sorted((r.id, r.item_id, r.matched_words) for r in found) == [(1, 1, 40), (2, 1, 32), (5, 3, 2)]
    assert sorted(r.doc_id for r in decontamination.drop_overlapping(docs_of(spark, rows), bench).collect()) == [3, 4, 6]


def test_decontamination_compares_the_words_around_seeds(spark):
    short, long = WORDS[:15], WORDS[100:300]
    bench = spark.createDataFrame([(1, " ".join(short)), (2, " ".join(long))], "item_id long, text string")
    replaced = [tuple(range(i, 15, 5)) for i in range(5)] + [(1, 2, 9), (3, 7, 11), (0, 7, 14)]
    rows = [(i, "before " + " ".join("zz" if j in at else w for j, w in enumerate(short)) + " after") for i, at in enumerate(replaced)]
    rows.append((50, " ".join([*short[:7], "new", *short[7:]])))
    # One phrase of a long item, and every tenth word by chance.
    rows.append((60, " ".join(w if i < 6 or i % 10 == 0 else "zz" for i, w in enumerate(long))))
    found = {(r.id, r.item_id): r.matched_words for r in decontamination.overlaps(docs_of(spark, rows), bench).collect()}
    assert found == {(i, 1): 12 for i in range(len(replaced))} | {(50, 1): 15}


def test_decontamination_keeps_far_phrases_apart(spark):
    item, filler = WORDS[:40], " ".join(f"x{i}" for i in range(5000))
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    phrases = [" ".join(item[i:i + 6]) for i in (0, 15, 30)]
    rows = [(1, f" {filler} ".join(phrases)), (2, f"{filler} {' '.join(item[:14])} {filler}")]
    assert [(r.id, r.matched_words) for r in decontamination.overlaps(docs_of(spark, rows), bench).collect()] == [(2, 14)]


def test_decontamination_of_repetitive_texts(spark):
    # Periods of one, three and a hundred words, longer than a passage that is compared at once.
    verse = [f"v{i}" for i in range(100)]
    items = [["la"] * 300, ["a", "b", "c"] * 20, verse[:90]]
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    rows = [(10, "la " * 9000), (11, "a b c " * 3000), (12, " ".join(verse * 90)), (13, "x " * 4090 + items[2][0] + " " + " ".join(verse[1:90])),
            (14, "la " * 8)]
    found = {(r.id, r.item_id): r.matched_words for r in decontamination.overlaps(docs_of(spark, rows), bench).collect()}
    assert found == {(10, 0): 300, (11, 1): 60, (12, 2): 90, (13, 2): 90}


def test_bpe_equals_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["Hello world's  end \n\n x", "", None, "aaaaaaaa" * 30, "<|endoftext|>a<|endoftext|> <|end", "naïve 中文 🙂 ²Ⅷ", "\x1c\x85　 a", LONG]
    docs = docs_of(spark, enumerate(texts))
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, path), path).collect()}
    library = Tokenizer.from_file(path)
    for i, t in enumerate(texts):
        ids = library.encode(t or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].token_ids, "<u4").tolist() == ids
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False) == (t or "")


def test_token_counts_equal_a_unigram_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert SentencePieceProcessor(model_file=path).get_piece_size() == 32000
    scores = token_counts.read_scores(path)
    library = Tokenizer(Unigram([("<unk>", 0.0), *((f"<0x{i:02X}>", 0.0) for i in range(256)), *scores.items()], 0, True))
    texts = ["the  cat sat", "", None, "𐍈 中\n\nx", "a" * 500, " ", LONG]
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs_of(spark, enumerate(texts)), path).collect()}
    assert got == {i: len(library.encode("▁" + t.replace(" ", "▁")).ids) if t else 0 for i, t in enumerate(texts)}


def test_token_counts_are_near_those_of_the_real_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    text = ("The committee will publish its report on the new railway next month, and every town along the line has been "
            "asked to say where its station should stand.")
    (row,) = token_counts.count_tokens(docs_of(spark, [(1, text)]), path).collect()
    assert abs(row.n_tokens / len(SentencePieceProcessor(model_file=path).encode(text)) - 1) < 0.1
    assert abs(sum(np.exp(list(token_counts.read_scores(path).values()))) - 1) < 1e-9


def test_near_duplicates_equal_all_pairs_near_the_limit(spark):
    rng, texts = np.random.default_rng(5), {}
    for i in range(300):  # copies of six texts with some words replaced, about as far apart as the limit allows
        words = [f"t{i % 6}w{j}" for j in range(60 + i % 6)]
        for at in rng.integers(0, len(words), rng.integers(0, 4)):
            words[at] = f"r{rng.integers(0, 40)}"
        texts[i] = " ".join(words)
    sets = {i: set(shingles(word_hashes(t)).tolist()) for i, t in texts.items()}
    smallest = {i: i for i in texts}
    links = [(a, b) for a in texts for b in texts if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while moves := [(x, smallest[y]) for a, b in links for x, y in ((a, b), (b, a)) if smallest[y] < smallest[x]]:
        smallest.update(sorted(moves, reverse=True))
    got = {r.id: r.component_id for r in near_duplicates.similar_documents(docs_of(spark, texts.items())).collect()}
    assert got == smallest and 6 < len(set(smallest.values())) < 200


def test_language_and_toxicity(spark):
    # Made-up sentences for the test; "grumpf" plays the insult.
    en, de = "the house of the king is on the hill", "das haus des königs ist auf dem hügel"
    rows = [(i, f"{(en, de)[i % 2]} {i}" + (" grumpf" if i % 3 == 0 else " women"), ("en", "de")[i % 2]) for i in range(60)]
    docs = spark.createDataFrame([*rows, (100, None, None), (101, "123", "en")], "doc_id long, text string, lang string")
    model = language_id.train(docs, F.lit(True))
    got = {r.id: r.lang_pred for r in language_id.predict(docs, model).collect()}
    assert all(got[i] == lang for i, _, lang in rows) and got[100] == got[101] == "und"
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)] + [(100, None)], "doc_id long, toxic int")
    toxic = toxicity.train(docs, labels, F.lit(True))
    scores = {r.doc_id: r.score for r in toxicity.score(docs, toxic).collect()}
    assert all((scores[i] >= 0.3) == (i % 3 == 0) for i in range(60)) and scores[100] < 0.5
    strict = toxicity.train(docs, labels, F.lit(True), fairness=1000.0)
    plain = toxicity.train(docs, labels, F.lit(True), fairness=0.0)
    gap = [abs(m.weights.get("women.", 0) - m.weights.get("men.", 0)) for m in (strict, plain)]
    assert gap[0] < gap[1]


@pytest.mark.parametrize("one, other", [("frauen", "männer"), ("femmes", "hommes"), ("mujeres", "hombres")])
def test_toxicity_swaps_terms_of_each_language(spark, one, other):
    # Made-up texts for the test; "grumpf" plays the insult.
    docs = spark.createDataFrame([(i, "grumpf" if i % 3 == 0 else one) for i in range(30)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(30)], "doc_id long, toxic int")
    models = [toxicity.train(docs, labels, F.lit(True), fairness=f) for f in (1000.0, 0.0)]
    gap = [abs(m.weights.get(one + ".", 0) - m.weights.get(other + ".", 0)) for m in models]
    assert gap[0] < gap[1]


def test_personal_data(spark):
    # Invented addresses and numbers.
    text = "mail a.b@c.example.org or +1 (200) 555-0100, host 10.0.0.256 and 10.0.0.1, card 4111 1111 1111 1111"
    spans = personal_data.base_spans(text)
    assert {k: [text[a:b] for a, b in v] for k, v in spans.items()} == {
        "email": ["a.b@c.example.org"], "ip": ["10.0.0.1"], "card": ["4111 1111 1111 1111"], "phone": ["+1 (200) 555-0100"]}
    seeds = [(i, f"please call +1 200 555 {1000 + i} today") for i in range(30)]
    found = {r.id: r for r in personal_data.find_entities(docs_of(spark, [*seeds, (50, "please call 5550199 today"), (51, None)])).collect()}
    assert [tuple(s) for s in found[50].spans] == [("phone", 12, 19)] and not found[50].base and not found[51].spans


def test_common_new_forms_of_personal_data(spark):
    # Invented numbers.
    known = [(i, f"please call +1 200 555 {1000 + i} today") for i in range(30)]
    new = [(100 + i, f"please call {5550100 + i} today") for i in range(60)]
    mixed = [(200 + i, f"seen in +1 200 556 {1000 + i} again") for i in range(30)]
    mixed += [(300 + i, f"seen in {1990 + i} again") for i in range(20)] + [(400, "seen in 7770100 again")]
    found = {r.id: r for r in personal_data.find_entities(docs_of(spark, known + new + mixed)).collect()}
    assert all([tuple(s) for s in found[i].spans] == [("phone", 12, 19)] and not found[i].base for i, _ in new)
    assert not any(found[i].spans for i in range(300, 320)) and not found[400].spans


def test_warc_round_trip(spark, tmp_path):
    html = "<p>" + "é" * 60
    pages = spark.createDataFrame([(3, "http://a/ b\n", html), (1, None, html), (2, "u", None), (4, "u", "tiny"), (5, "u", "tiny")],
                                  "page_id long, url string, html string")
    warc.register(spark)
    warc.page_records(pages).write.format("warc").mode("append").save(f"{tmp_path}/a")
    read = spark.read.format("warc").load(f"{tmp_path}/a")
    got = {r.record_id: r for r in read.collect()}
    assert got["<urn:page:3>"].refers_to == "<urn:page:1>" and got["<urn:page:3>"].record_type == "revisit"
    assert bytes(got["<urn:page:1>"].payload).decode() == html and got["<urn:page:3>"].payload_length == len(html.encode())
    assert got["<urn:page:3>"].target_uri == "http://a/%20b%0A" and bytes(got["<urn:page:2>"].payload) == b""
    assert {r.record_id for r in read.where("record_type = 'revisit'").collect()} == {"<urn:page:3>"}
    bare = spark.read.format("warc").option("payload", "false").load(f"{tmp_path}/a")
    assert bare.where("payload is not null").isEmpty() and bare.count() == 5


def test_language_model(spark):
    rows = [(i, "the cat sat on the mat " * 5) for i in range(40)] + [(50, None), (51, "zq xv jk qz " * 9)]
    got = {r.id: r for r in language_model.score_texts(docs_of(spark, rows), F.col("doc_id") < 50).collect()}
    assert got[50].n_tokens == got[50].n_known == 1 and got[51].n_known == 1 and got[1].train_tokens == 40 * 31
    assert got[1].bits_per_byte < 0.5 < 4 < got[51].bits_per_byte and got[1].score <= 0


def test_language_model_learns_its_weights_from_every_text(spark):
    """Made-up texts in one partition: the weights are those of one pass over all of them."""
    texts = [f"text {i} of {i % 7} kinds" for i in range(700)]
    model = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1))
    own = replace(model, weights=np.full_like(model.weights, 0.3))
    for start in range(0, len(texts), language_model.WEIGHT_TEXTS):
        learnt = np.zeros((2, *own.weights.shape))
        own.log2(texts[start:start + language_model.WEIGHT_TEXTS], learnt)
        own = replace(own, weights=(learnt[0] / learnt[1]).astype(np.float32))
    assert np.allclose(model.weights, own.weights, atol=1e-5)


@pytest.mark.parametrize("run", [
    exact_dedup.duplicate_groups, exact_dedup.drop_duplicates, near_duplicates.similar_documents, personal_data.find_entities,
    lambda d: language_id.predict(d, language_id.train(d, F.lit(True), lang_col="run")),
    lambda d: language_model.score_texts(d, F.lit(True)), lambda d: decontamination.overlaps(d, d.withColumnRenamed("doc_id", "item_id")),
])
def test_empty_tables(spark, run):
    assert run(docs_of(spark, [])).isEmpty()


def test_patterns_of_personal_data_take_long_texts():
    assert not any(personal_data.base_spans("a" * 10**6 + "1" * 10**5).values())
