"""The corpus operators applied to whole tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sourcegauge.llm import additive, bpe, language, mixing, ppm, quality, ranking, simhash, toxicity
from sourcegauge.session import materialise


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_table(spark, tables, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def fold(id_col: str, folds: int):
    """A row's fold, from a checksum of its id written as text."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's main language, learnt from the labelled documents outside fold 1 of 3."""
    docs = _table(spark, tables, "documents").select("doc_id", "text", "lang", (fold("doc_id", 3) == 1).alias("held_out"))
    model = language.train(docs.where(~F.col("held_out")))
    found = language.identify(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "lang_shares")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token count and digests of every document's token ids and of the text decoded from them."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = bpe.encode(_table(spark, tables, "documents").select("doc_id", "text"), vocabulary).drop("text")
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's toxicity, learnt from labelled documents outside fold 0 of 5."""
    docs = _table(spark, tables, "documents").select("doc_id", "text", (fold("doc_id", 5) == 0).alias("held_out"))
    labels = _table(spark, tables, "labels").where(fold("doc_id", 5) != 0)
    model = toxicity.train(docs.where(~F.col("held_out")), labels)
    return toxicity.score(docs, model).select(
        "doc_id",
        "held_out",
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        F.size("toxic_passages").alias("n_passages"),
    )


def document_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's log-probability under a byte model and a word model of the documents outside fold 2 of 7."""
    docs = _table(spark, tables, "documents").select("doc_id", "text", (fold("doc_id", 7) == 2).alias("held_out"))
    counts = materialise(ppm.corpus_counts(docs.where(~F.col("held_out"))), "corpus-counts")
    return ppm.score(docs, counts)


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """What a training mix of 1.5 times all words takes of each document, in order of first use."""
    placed = mixing.place(_table(spark, tables, "documents"))
    first = placed.withColumn("first_position", F.array_min("positions"))
    return first.drop("positions").orderBy(F.col("first_position").asc_nulls_last(), "doc_id")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's quality measures and whether it passes the base limits and the rule cascade.

    Only texts within the base limits enter the cascade.
    """
    measured = quality.measures(_table(spark, tables, "documents").select("doc_id", "text"))
    rules = quality.order_rules(measured, known=quality.MEASURES)
    base_failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return measured.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        F.when(base_failed, F.lit(False)).otherwise(quality.passes(rules, known=quality.MEASURES)).alias("kept"),
    )


def documents_for_items(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranking.rank(_table(spark, tables, "documents").select("doc_id", "text"), _table(spark, tables, "benchmark"), k=10)


def document_grades(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's probability of good quality, learnt from labelled documents outside fold 0 of 5."""
    docs = _table(spark, tables, "documents").select("doc_id", "text", (fold("doc_id", 5) == 0).alias("held_out"))
    labels = _table(spark, tables, "labels").where(fold("doc_id", 5) != 0)
    model = additive.train(docs.where(~F.col("held_out")), labels, "quality")
    return additive.score(docs, model).select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
