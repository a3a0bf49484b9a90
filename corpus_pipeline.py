"""The corpus pipeline: from raw documents to token ids.

Five stages, each one operator of ``routenet.llm`` over all that the stage before it kept:

1. ``toxicity`` drops documents that the classifier scores as toxic.
2. ``exact_duplicates`` keeps one document of each group of equal texts.
3. ``near_duplicates`` keeps one document of each group of similar texts.
4. ``decontamination`` drops documents that hold a passage of a benchmark item.
5. ``tokens`` encodes what is left, with the text as it decodes from the tokens.

A stage is a function of ``(spark, docs, folder)``, where ``folder`` holds the tables ``labels``
and ``benchmark``.  Every stage but the last returns the columns of ``docs``.  NULL texts count
as empty; rows without an id are kept by the stages that drop documents by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routenet.llm import bpe, decontamination, exact_dedup, near_duplicates, toxicity
from routenet.llm.queries import TOXIC_FROM, table, tokenizer_file
from routenet.llm.text import fresh_names
from routenet.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that score below the toxicity limit; all labels are used for training."""
    model = toxicity.train(docs, table(spark, folder, "labels"), F.lit(True))
    (score,) = fresh_names(docs, "toxicity")
    return toxicity.score(docs, model, score_col=score).where(F.col(score) < TOXIC_FROM).select(*docs.columns)


def drop_equal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts: that with the largest id."""
    return exact_dedup.drop_duplicates(docs, keep="largest")


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id."""
    return near_duplicates.drop_similar(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without passages of the benchmark."""
    return decontamination.drop_overlapping(docs, table(spark, folder, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids, their number and the text decoded from them, per document."""
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    encoded = bpe.encode(docs.select("doc_id", "text"), vocabulary).select("doc_id", "token_ids")
    return bpe.decode(encoded, vocabulary, text_col="text").select(
        "doc_id", "text", "token_ids", bpe.token_count().alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_duplicates", drop_equal),
    ("near_duplicates", drop_similar),
    ("decontamination", drop_contaminated),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
