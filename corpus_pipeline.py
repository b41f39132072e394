"""From raw documents to packed training sequences, one stage after the other.

Each stage takes the documents that the one before it kept and returns documents with the same
columns; the last one returns their token pieces, placed in sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivelog.llm import decontaminate, language, lines, packing, simhash
from drivelog.llm.rows import text_mark, without
from drivelog.plans.staging import stage


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Names each document's language in ``lang``, by which it is packed, and drops those in none, since they have no letters.

    Documents in a language that the corpus has too little of to learn, or that none declares, stay, as ``und``. So there are
    few languages, whatever is declared.
    """
    rows = docs.select(F.struct("doc_id", text_mark().alias("mark")).alias("source"), "text",
                       F.col("lang").alias("markup"), F.col("source").alias("host"))
    # Rows that share id and text, but not what they declare, get one answer too.
    named = language.identify(rows).groupBy("source").agg(F.min("language").alias("_language")).select("source.*", "_language")
    named = named.select(F.col("doc_id").alias("_id"), F.col("mark").alias("_mark"), "_language")
    found = docs.join(named, F.col("doc_id").eqNullSafe(F.col("_id")) & (text_mark() == F.col("_mark")))
    return found.filter(F.col("_language") != language.NO_LANGUAGE).select(
        *[F.col("_language").alias("lang") if c == "lang" else c for c in docs.columns])


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes lines that ten or more documents hold; a document stays, even if nothing is left of it."""
    return lines.with_text(docs, lines.drop_repeated_lines(docs, min_documents=10, min_chars=1))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies; rows that repeat its id stay with it."""
    found = simhash.near_duplicates(docs, words=3, max_bits=2)
    return without(docs, found.filter(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id", "mark").distinct())


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which at least a twentieth are benchmark passages."""
    found = decontaminate.find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return without(docs, found.filter("contaminated").select("doc_id", "mark").distinct())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, in pieces placed in sequences of 2,048 tokens, each in one language, so that languages can be weighted."""
    return packing.pack(docs, packing.default_tokenizer(), by="lang")


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``, each written before the next one starts."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
