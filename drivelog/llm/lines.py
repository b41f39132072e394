"""Removal of lines that many documents share, with levelled sorted runs of line hashes.

A run is a bucketed, sorted table of line keys with the number of documents that hold them. Each
new batch of documents is counted, merge-anti-joined with the keys that the runs already know as
repeated, and added as a run of its own. When a level is full, its runs are merged into one run
of the next level. Only hashes and counts move between tasks until the repeated lines are known;
then each text meets the places of its own.

A line's key is the line without ASCII white space at both ends and with A-Z in lower case. Keys
are compared by 128-bit BLAKE2 digests.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivelog.llm.rows import quoted, shuffle_partitions, text_mark, whole
from drivelog.plans.staging import new_stage, stage
from drivelog.session import ship_package

BATCHES = 4
FANOUT = 2
SPACE = b" \t\n\v\f\r"


class LineRuns:
    """Levelled runs of ``(key, documents)``, each sorted by key within hash buckets."""

    def __init__(self, spark: SparkSession, min_documents: int, fanout: int = FANOUT):
        self.spark = spark
        self.min_documents = min_documents
        self.fanout = fanout
        self.buckets = shuffle_partitions(spark)
        self.levels: list[list[str]] = []

    def _write(self, counts: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (counts.repartition(self.buckets, "key").write.bucketBy(self.buckets, "key").sortBy("key")
         .option("path", new_stage(self.spark, name)).saveAsTable(name))
        return name

    def close(self) -> None:
        """Takes the runs out of the session's catalog; their files go with the other stages."""
        for name in [n for level in self.levels for n in level]:
            self.spark.sql(f"DROP TABLE {name}")
        self.levels = []

    def _merged(self, names: list[str]) -> DataFrame:
        runs = self.spark.table(names[0])
        for name in names[1:]:
            other = self.spark.table(name).withColumnRenamed("documents", "more")
            total = F.coalesce("documents", F.lit(0)) + F.coalesce("more", F.lit(0))
            runs = runs.join(other, "key", "full_outer").select("key", total.alias("documents"))
        return runs

    def add(self, keys: DataFrame) -> None:
        """Adds a batch: ``keys`` has one row per document and distinct line ``key``."""
        fresh = keys.groupBy("key").agg(F.count(F.lit(1)).alias("documents"))
        for name in [n for level in self.levels for n in level]:
            known = self.spark.table(name).filter(F.col("documents") >= self.min_documents)
            fresh = fresh.join(known, "key", "left_anti")
        run, level = self._write(fresh), 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self.fanout:
                return
            full, self.levels[level] = self.levels[level], []
            run, level = self._write(self._merged(full)), level + 1
            for name in full:
                self.spark.sql(f"DROP TABLE {name}")

    def repeated(self) -> DataFrame:
        """The keys that at least ``min_documents`` documents hold."""
        names = [n for level in self.levels for n in level]
        return self._merged(names).filter(F.col("documents") >= self.min_documents).select("key")


def _keys(min_chars: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks, groups, keys, places = [], [], [], [], []
            for doc_id, mark, group, text in zip(*(c.to_pylist() for c in batch.columns)):
                found: dict[bytes, list[int]] = {}
                for i, line in enumerate((text or "").encode().lower().split(b"\n")):
                    line = line.strip(SPACE)
                    if line and (min_chars <= 1 or len(line.decode()) >= min_chars):
                        found.setdefault(line, []).append(i)
                for line, at in found.items():
                    ids.append(doc_id)
                    marks.append(mark)
                    groups.append(group)
                    keys.append(hashlib.blake2b(line, digest_size=16).digest())
                    places.append(at)
            yield pa.record_batch(
                [pa.array(ids, batch.schema.types[0]), pa.array(marks, pa.int64()), pa.array(groups, pa.int32()),
                 pa.array(keys, pa.binary()), pa.array(places, pa.list_(pa.int32()))],
                ["doc_id", "mark", "batch", "key", "places"])
    return scan


def _drop(texts: pa.Array, places: pa.Array) -> pa.Array:
    rows = []
    for text, at in zip(texts.to_pylist(), places.to_pylist()):
        lines, gone = (text or "").split("\n"), set(at or ())
        kept = "\n".join([x for i, x in enumerate(lines) if i not in gone]) if gone else text or ""
        rows.append({"text": kept, "n_lines": len(lines), "n_dropped": len(gone)})
    return pa.array(rows, pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())]))


def drop_repeated_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1,
                        batches: int = BATCHES) -> DataFrame:
    """Drops every line whose key at least ``min_documents`` documents hold, from all of them.

    ``docs`` has ``doc_id`` and ``text``. Returns one row per row of ``docs``: ``document`` (the row
    as it was), ``text`` (the lines that stay, joined by a line feed), ``n_lines`` (before) and
    ``n_dropped``. A null or empty text is one empty line, which stays; keys shorter than
    ``min_chars`` code points stay. Each row counts as a document, repeated rows too. An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = stage(docs.select("doc_id", text_mark().alias("mark"),
                              F.pmod(text_mark(), F.lit(batches)).cast("int").alias("batch"), "text")
                  .mapInArrow(_keys(min_chars), f"doc_id {id_type}, mark long, batch int, key binary, places array<int>"),
                  "line-keys")
    runs = LineRuns(spark, min_documents)
    for b in range(batches):
        runs.add(found.filter(F.col("batch") == b).select("key"))
    repeated = stage(runs.repeated(), "repeated-lines")
    runs.close()
    gone = (found.join(repeated, "key").groupBy("doc_id", "mark")
            .agg(F.flatten(F.collect_list("places")).alias("places"))
            .select(F.col("doc_id").alias("_gone_id"), F.col("mark").alias("_gone_mark"), "places"))
    rows = docs.select(whole(docs, "document"), F.col("doc_id").alias("_id"), text_mark().alias("_mark"))
    joined = rows.join(gone, F.col("_id").eqNullSafe(F.col("_gone_id")) & (F.col("_mark") == F.col("_gone_mark")),
                       "left")
    drop = F.arrow_udf(_drop, "text string, n_lines long, n_dropped long")
    return (joined.select("document", drop(F.col("document.text"), F.col("places")).alias("out"))
            .select("document", "out.text", "out.n_lines", "out.n_dropped"))


def with_text(docs: DataFrame, cleaned: DataFrame) -> DataFrame:
    """The columns of ``docs`` with the new text, and its length where there is an ``n_chars``."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(*[new.get(c, F.col(f"document.{quoted(c)}")).alias(c) for c in docs.columns])
