"""The corpus jobs: each applies one operator to a whole table of a data folder.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding, label) as Parquet.  Jobs that need a
tokenizer take its folder from the environment variable ``TOKENIZER_DIR``
unless it is given.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyberpulse.llm import (decontamination, language, neighbours, packing, patterns, periodic, pseudonyms, ranked,
                            repeats, secrets, simhash, token_trees, webpages)
from cyberpulse.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
END_OF_TEXT = 2
SHINGLE_WORDS = 3
MAX_BITS = 2


def held_out() -> Column:
    """The fifth of the documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest document id
    that it is linked to by steps of at most two differing bits."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BITS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, and whether it was held out
    from training."""
    docs = read_table(spark, data_dir, "documents")
    net = language.train(docs, ~held_out())
    return language.identify(docs, net).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces and their places in 4096-token sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    pieces = packing.token_pieces(docs, tokenizer_definition("word_bpe_49k.json"), SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return packing.pack(pieces, SEQUENCE_TOKENS)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of each kind every document holds, where they are, and
    a checksum of the places that the fixed patterns give."""
    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return secrets.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id", *[count(kind) for kind in ("assign", "access", "hex", "novel")],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in which a benchmark item occurs, with the item and the
    fewest edits of an occurrence."""
    return decontamination.find_overlaps(read_table(spark, data_dir, "documents"),
                                         read_table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, without what its site repeats around it."""
    return webpages.extract_text(read_table(spark, data_dir, "pages"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def token_counts_after_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count before and after personal values were
    replaced, counted again only around the replacements."""
    ranks = (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken").read_bytes()
    edited = pseudonyms.pseudonymize(read_table(spark, data_dir, "documents"), pseudonym_key(spark))
    return token_trees.update_trees(token_trees.build_trees(edited, ranks, "original"), ranks).drop("tree")


def pseudonym_key(spark: SparkSession) -> str:
    """The key set as ``cyberpulse.pseudonym.key``.  Without one, a fixed key is
    used, which keeps values linked but lets anyone who has it undo them."""
    return spark.conf.get("cyberpulse.pseudonym.key", "unprotected")


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with its personal values replaced by pseudonyms."""
    return pseudonyms.pseudonymize(read_table(spark, data_dir, "documents"), pseudonym_key(spark)).select(
        "doc_id", "text", F.size("edits").cast("long").alias("n_replaced"),
        F.array_sort(F.array_distinct("edits.kind")).alias("kinds"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing strings of 100 bytes that occur earlier leaves of every document."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    return ranked.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=10)


def documents_packed_by_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces in sequences that hold next to no padding."""
    return patterns.pack_by_patterns(read_table(spark, data_dir, "documents"),
                                     tokenizer_definition("word_bpe_49k.json"), SEQUENCE_TOKENS, END_OF_TEXT)


def repetition_report(docs: DataFrame) -> DataFrame:
    """How many repeating stretches of words every document holds, the longest of
    them, and checksums of all stretches and of the text without the repeats."""
    line = F.concat_ws("", F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    found = periodic.periodic_runs(docs).withColumn("longest", longest.cast("struct<length:long,start:long,period:long>"))
    length, start, period = (F.col(f"longest.{name}") for name in ("length", "start", "period"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-start).alias("start"), length.alias("length"),
        (-period).alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(line, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
