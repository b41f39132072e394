"""The text operators applied to the tables of a folder, with their production parameters.

Each query reads its whole table and returns one row per document or page (or piece of one), with
digests in place of long results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drivelog.llm import (decontaminate, language, lines, packing, quality, secrets, sentencepieces, sharding, simhash, urls,
                          whitening)
from drivelog.session import new_output_dir


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Probabilities of good quality and of toxicity of every document, and whether to keep it."""
    return quality.score_documents(read(spark, root, "documents"), read(spark, root, "labels")).drop("mark")


def text_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document and every web page; a row has a ``doc_id`` or a ``page_id``."""
    docs, pages = read(spark, root, "documents"), read(spark, root, "pages")
    doc_id, page_id = F.col("doc_id").cast("long"), F.col("page_id").cast("long")
    none = F.lit(None).cast("long")
    rows = docs.select(F.struct(doc_id.alias("doc_id"), none.alias("page_id")).alias("source"), "text",
                       F.col("lang").alias("markup"), F.col("source").alias("host"))
    rows = rows.unionByName(pages.select(
        F.struct(none.alias("doc_id"), page_id.alias("page_id")).alias("source"), language.page_text(F.col("html")).alias("text"),
        language.declared_language(F.col("html")).alias("markup"), urls.host_of(F.col("url")).alias("host")))
    return language.identify(rows).select("source.*", "language", "probability")


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document without the lines that ten or more documents hold."""
    out = lines.drop_repeated_lines(read(spark, root, "documents"), min_documents=10, min_chars=1)
    return out.select("document.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Places all documents in eight equal shards by their id, and says where a ninth would move them."""
    text = F.coalesce("text", F.lit(""))
    sizes = read(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.assign_shards(sizes, "doc_id", {s: 1 for s in range(sharding.SHARDS)})
    grown = sharding.shard_of(F.col("doc_id"), {s: 1 for s in range(sharding.SHARDS + 1)})
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown.alias("grown_shard"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    out = packing.pack(read(spark, root, "documents"), packing.default_tokenizer())
    return out.select("doc_id", "piece", "start", "length", F.col("checksum").alias("ids_crc32"), "sequence_id", "offset")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in 13-word windows of benchmark items."""
    out = decontaminate.find_passages(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return out.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                      F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allows or blocks every web page by rules on its address and those of its aliases."""
    pages = read(spark, root, "pages")
    rules = spark.createDataFrame(urls.RULES, "host string, path string, verdict string")
    return urls.judge_pages(pages, urls.page_links(pages), rules)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where credentials stand in each document, from a scan with a new ledger."""
    out = secrets.scan_versions(read(spark, root, "documents"), new_output_dir(spark, "secret-ledger"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return out.select("version.doc_id", *[count(r.kind) for r in secrets.RULES], F.sha2(listed, 256).alias("base_sha256"),
                      listed.alias("spans"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash and the group of near copies it belongs to."""
    return simhash.near_duplicates(read(spark, root, "documents"), words=3, max_bits=2).drop("mark")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SentencePiece ids and the text that they give back, as digests."""
    out = sentencepieces.encode_documents(read(spark, root, "documents"), sentencepieces.default_model())
    return out.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their first four whitened components."""
    return whitening.whiten(read(spark, root, "embeddings"))
