"""From raw documents to token ids, in stages that each work on what the one before kept.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; all but the last
keep the columns of ``docs``.  ``run`` writes each stage's result before the next begins,
so a lost executor costs at most a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import mixing, near_duplicates, personal_data, pieces, quality
from adpulse.llm.bitmaps import bitmap, marked
from adpulse.llm.tables import documents, stored, tokenizer_file


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy."""
    return quality.ledger(docs.withColumn("__row", F.struct(*docs.columns))).where(
        quality.passes(quality.STANDARD)).select("__row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, one with the smallest id; rows without
    an id come last.  Rows are told apart by a key of their own, as ids may repeat."""
    rows = stored(docs.withColumn("__key", F.monotonically_increasing_id()), "keyed_documents")
    groups = near_duplicates.near_duplicates(rows.select(F.col("__key").alias("doc_id"), "text"))
    members = rows.select("__key", "doc_id").join(groups.select(F.col("doc_id").alias("__key"), "component_id"), "__key")
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "__key"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select(F.col("first.__key").alias("number"))
    return marked(rows, F.col("__key"), bitmap(kept)).select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace e-mail addresses, IP addresses, card numbers and phone numbers by their kind."""
    hidden = personal_data.redact(docs, personal_data.fit_model(docs))
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as the target weights of its source ask for."""
    mixed = mixing.mix(docs.withColumn("__row", F.struct(*docs.columns)), mixing.word_count(F.col("text")))
    return mixing.take(mixed).select("__row.*")


def encode_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, and the text that they decode to."""
    return pieces.encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode_text),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
