"""Prepares a text corpus for training, stage by stage.

Each stage takes the documents that its predecessor kept and returns them with
the same columns; the last returns the packed token pieces.  Stages are written
to the shared checkpoint folder and read again, so that a failure repeats one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyberpulse.llm import decontamination, jobs, language, secrets, simhash
from cyberpulse.llm.common import keep_where
from cyberpulse.session import run_folder
from cyberpulse.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, as they hold no letters."""
    net = language.train(docs, ~jobs.held_out())

    def keep():
        tables = net.pair_tables()
        return lambda texts: [net.predict(text, tables)[0] != language.UNKNOWN for text in texts]

    return keep_where(docs, keep)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Rows that share an id are taken as versions of one document, of which the one
    whose text sorts first stays.  Rows without an id can't be
    compared and all stay.
    """
    groups = simhash.near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BITS)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").groupBy("doc_id").agg(
        F.min_by(F.struct(*docs.columns), F.struct("text")).alias("row"))     # a struct, as null texts count too
    return kept.select("row.*").union(docs.where("doc_id is null"))


def without_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which a benchmark item occurs."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def secrets_masked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets in the texts and bring the character counts up to date."""
    return secrets.redact_secrets(docs).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the texts into token pieces and place them in training sequences."""
    return jobs.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmark", without_benchmark_text),
    ("secrets", secrets_masked),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    folder = run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
