"""Prepare documents for training: filter, deduplicate, mix, tokenise.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. All but the
last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.byte_bpe import ByteBpe, default_ranks
from ordermart.llm.mixing import mix_rows, mixing_plan
from ordermart.llm.quality_rules import keep_good
from ordermart.llm.simhash import drop_near_duplicates
from ordermart.llm.suffix_dedup import remove_repeats
from ordermart.session import materialize


# Bytes of texts a Python worker takes at once. By default it may be 64 MB, several times over while they are converted.
BATCH_BYTES = 8 << 20


def _small_batches(spark: SparkSession) -> None:
    """Keep the memory of Python workers low however long texts are; holds for the rest of the session."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a rule of the current quality policy; null texts fail."""
    return keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    _small_batches(spark)
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take long strings that occur more than once out of the texts, and count characters anew."""
    _small_batches(spark)
    return remove_repeats(docs).withColumns({"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {})


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of rarer sources by the mixing plan, in the order to train on."""
    mixed = mix_rows(docs, mixing_plan(docs)).select("doc", "mix_block", "mix_order")
    return mixed.repartitionByRange("mix_block", "mix_order").sortWithinPartitions("mix_block", "mix_order").select("doc.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each whole text, and whether decoding them gives its exact bytes.

    ``part`` and ``part_row`` are the file of ``docs`` and the row in it that a
    text comes from. Sorted by them, the rows are in the order to train on.
    """
    _small_batches(spark)
    place = [F.col("_metadata.file_name").alias("part"), F.col("_metadata.row_index").alias("part_row")]
    encoded = docs.select("doc_id", "lang", "source", *place, ByteBpe(spark, default_ranks()).encode_checked(F.col("text")).alias("found"))
    return encoded.select("doc_id", "lang", "source", "found.ids", F.size("found.ids").cast("long").alias("n_tokens"), "found.exact",
                          "part", "part_row")


STAGES = [
    ("quality rules", filter_quality),
    ("near-duplicates", drop_copies),
    ("repeated passages", cut_repeats),
    ("source mixing", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
