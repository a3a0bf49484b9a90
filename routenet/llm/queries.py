"""The text operators applied to whole tables: one function of ``(spark, folder)`` each.

``folder`` holds the Parquet tables ``documents``, ``labels``, ``benchmark``,
``pages`` and ``embeddings``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routenet.llm import (
    bpe, decontamination, exact_dedup, language_id, language_model, library_tokens, near_duplicates, personal_data,
    token_counts, token_records, toxicity, vector_codes, warc, whitening,
)
from routenet.llm.sampling import held_out_rows, training_rows
from routenet.session import scratch_path

TOXIC_FROM = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of them."""
    docs = table(spark, folder, "documents")
    model = language_id.train(docs, training_rows("doc_id", 4, 2))
    return language_id.predict(docs, model).select(
        F.col("id").alias("doc_id"), held_out_rows("id", 4, 2).alias("held_out"), "lang_pred", "score")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    docs = table(spark, folder, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, vocabulary).select("doc_id", "token_ids")
    return bpe.decode(encoded, vocabulary).select(
        "doc_id", bpe.token_count().alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and whether the document stays."""
    groups = exact_dedup.duplicate_groups(table(spark, folder, "documents"), keep="largest")
    return groups.withColumnRenamed("id", "doc_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels of three quarters of them."""
    docs = table(spark, folder, "documents")
    model = toxicity.train(docs, table(spark, folder, "labels"), training_rows("doc_id", 4, 2))
    return toxicity.score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out_rows("doc_id", 4, 2).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives in the shared folder, as read back from them."""
    warc.register(spark)
    path = scratch_path(spark, "pages-warc")
    warc.page_records(table(spark, folder, "pages")).write.format("warc").mode("append").save(path)
    records = spark.read.format("warc").load(path)
    stored = F.col("payload").isNotNull()
    return records.select(
        warc.page_number("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", warc.page_number("refers_to").alias("refers_to"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of unigram tokens of every document under the 32k-piece vocabulary."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model")).select("doc_id", "n_tokens")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document, named by its smallest id."""
    found = near_duplicates.similar_documents(table(spark, folder, "documents"))
    return found.withColumnRenamed("id", "doc_id")


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with that item."""
    found = decontamination.overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind and all spans."""
    found = personal_data.find_entities(table(spark, folder, "documents"))
    counts = [personal_data.count_of("base", kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select(
        F.col("id").alias("doc_id"), *counts, F.sha2(personal_data.span_text("base"), 256).alias("base_sha256"),
        personal_data.span_text("spans").alias("spans"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under models learnt from six sevenths of them."""
    docs = table(spark, folder, "documents")
    return language_model.score_texts(docs, training_rows("doc_id", 7, 2)).select(
        F.col("id").alias("doc_id"), held_out_rows("id", 7, 2).alias("held_out"),
        "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def vector_codes_and_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as 16 codebook indices, with its error and that of all vectors of its label."""
    rows = table(spark, folder, "embeddings").select(F.struct("vec_id", "label").alias("key"), "embedding")
    found, books = vector_codes.compress(rows, id_col="key")
    labelled = found.select("id.vec_id", "id.label", "code", "error")
    by_label = labelled.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return labelled.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the first four principal components, one row each, scaled to unit variance."""
    found, fitted = whitening.whiten(table(spark, folder, "embeddings"))
    shares = F.array(*[F.lit(float(e / fitted.trace)) for e in fitted.eigenvalues]).cast("array<double>")
    return found.select("id", "deviation", F.posexplode("whitened").alias("place", "value")).select(
        F.col("id").alias("vec_id"), (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"),
        "deviation", F.col("value").alias("whitened"), F.get(shares, F.col("place")).alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"))


def token_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids written to binary record files in id order, as read back from them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = library_tokens.encode(ordered, tokenizer_file("word_bpe_49k.json"), end_id=2)
    path = scratch_path(spark, "token-records")
    token_records.write_sequences(encoded, path, token_bytes=2)
    return token_records.read_sequences(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
