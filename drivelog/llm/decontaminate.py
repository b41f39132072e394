"""Benchmark passages in documents, found by a prefix-filtered set join of word shingles.

A benchmark item is cut into windows of consecutive words. For a document to hold a whole window it
must hold every shingle of it, so one shingle suffices as the join prefix, and the rarest one in the
corpus joins the fewest rows. A joined pair must pass two bounds, that the window begins and ends
within the document, and is then compared word by word.

Texts are scanned twice: to count how often each benchmark shingle occurs, and to pick the places of
the chosen ones with the words around them. A bitmap of fixed size tells the scans which shingles
matter; it is built by Spark and does not grow with the benchmark, and what it lets through wrongly
finds no partner in the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivelog.llm.rows import stage_rows, text_mark
from drivelog.llm.textscan import letters_table, shingle_hashes, slices, text_buffer, word_index
from drivelog.plans.staging import stage
from drivelog.session import ship_package

SHINGLE = 4
BITMAP_BITS = 24
TABLE = letters_table()

WINDOWS = "item_id string, words array<string>, tokens array<struct<at int, size int, token long>>"
PLACES = "array<struct<token: long, at: int, first: int, words: array<string>>>"


def _windows(size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_buffer(batch.column("text"))
            starts, ends, hashes, first = word_index(data, offsets, TABLE)
            rows = []
            for i, item in enumerate(batch.column("item_id").to_pylist()):
                lo, hi = first[i], first[i + 1]
                words = [TABLE[data[a:b]].tobytes().decode() for a, b in zip(starts[lo:hi], ends[lo:hi])]
                long, k = min(size, len(words)), min(SHINGLE, len(words))
                tokens = shingle_hashes(hashes[lo:hi], k).view(np.int64).tolist() if words else []
                for w in range(len(words) - long + 1 if words else 0):
                    rows.append({"item_id": item, "words": words[w:w + long], "tokens": [
                        {"at": j, "size": k, "token": tokens[w + j]} for j in range(long - k + 1)]})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("item_id", pa.string()), ("words", pa.list_(pa.string())),
                ("tokens", pa.list_(pa.struct([("at", pa.int32()), ("size", pa.int32()), ("token", pa.int64())])))]))
    return cut


def _bitmap(tokens: DataFrame) -> np.ndarray:
    """One bit per value of the low bits of ``token``: at most ``2 ** BITMAP_BITS / 64`` rows are read."""
    slot = F.col("token").bitwiseAND((1 << BITMAP_BITS) - 1)
    rows = (tokens.select(F.shiftright(slot, 6).alias("word"), F.pmod(slot, F.lit(64)).cast("int").alias("bit"))
            .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).collect())
    bits = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    bits[[r.word for r in rows]] = [r.bits for r in rows]
    return bits.view(np.uint8)


def _hits(hashes: np.ndarray, first: np.ndarray, sizes: list[int], bitmap: np.ndarray):
    """Word numbers and tokens of the shingles in ``bitmap`` that lie within one text."""
    where, tokens = [], []
    low = np.uint64((1 << BITMAP_BITS) - 1)
    for k in sizes:
        shingles = shingle_hashes(hashes, k)
        slots = (shingles & low).astype(np.int64)
        at = np.flatnonzero(bitmap[slots >> 3] >> (slots & 7).astype(np.uint8) & np.uint8(1))
        at = at[np.searchsorted(first, at, "right") == np.searchsorted(first, at + k - 1, "right")]
        where.append(at)
        tokens.append(shingles[at].view(np.int64))
    if not where:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(where), np.concatenate(tokens)


def _count(sizes: list[int], bitmap: np.ndarray):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, _, hashes, first = word_index(*text_buffer(batch.column("text")), TABLE)
            tokens, n = np.unique(_hits(hashes, first, sizes, bitmap)[1], return_counts=True)
            yield pa.record_batch([pa.array(tokens, pa.int64()), pa.array(n, pa.int64())], ["token", "n"])
    return scan


def _find(sizes: list[int], bitmap: np.ndarray, reach: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_buffer(batch.column("text"))
            starts, ends, hashes, first = word_index(data, offsets, TABLE)
            at, tokens = _hits(hashes, first, sizes, bitmap)
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            owner = np.searchsorted(first, at, "right") - 1
            for doc, i, token in zip(owner.tolist(), at.tolist(), tokens.tolist()):
                lo, hi = max(first[doc], i - reach), min(first[doc + 1], i + reach)
                words = TABLE[data[starts[lo]:ends[hi - 1]]]
                words[words == 0] = 32
                found[doc].append({"token": token, "at": i - int(first[doc]), "first": int(lo - first[doc]),
                                   # Bytes split at ASCII spaces only; other white space belongs to words.
                                   "words": [w.decode() for w in words.tobytes().split()]})
            places = pa.array(found, pa.list_(pa.struct([
                ("token", pa.int64()), ("at", pa.int32()), ("first", pa.int32()), ("words", pa.list_(pa.string()))])))
            yield pa.record_batch([batch.column("doc_id"), batch.column("mark"), pa.array(np.diff(first), pa.int64()),
                                   places], ["doc_id", "mark", "n_words", "places"])
    return scan


def _covered(spans: Column) -> Column:
    """The number of words in a union of ``(start, end)`` spans."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        F.array_sort(spans), zero,
        lambda s, x: F.struct(F.greatest(s["end"], x["end"]).alias("end"),
                              (s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(s["end"], x["start"]))).alias("n")),
        lambda s: s["n"])


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5) -> DataFrame:
    """How much of each document lies in windows of benchmark items.

    A window is ``window`` consecutive words of an item; a shorter item, if it has words, is one
    window. Words are runs of digits, letters and non-ASCII characters, with A-Z in lower case. Returns
    one row per row of ``docs``: ``doc_id``, ``mark`` (a hash of the text), ``n_words``, ``n_hit`` (words in
    windows that occur), ``items`` (their items' ids as sorted strings) and ``contaminated``: some word is
    hit, and at least ``percent`` of all. Null and empty texts have no words. Items with one id count
    once; an item without id hits words but is not listed. An empty benchmark hits nothing.
    """
    ship_package(docs.sparkSession)
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    # Items made from one template share windows. These are joined once, and stand for a group of items.
    shared = stage(items.mapInArrow(_windows(window), WINDOWS).groupBy("words").agg(
        F.first("tokens").alias("tokens"), F.array_sort(F.collect_set("item_id")).alias("items")), "shared-windows")
    groups = stage_rows(shared.select("items").distinct(), "item-groups").withColumnRenamed("row", "group")
    windows = stage_rows(shared.join(groups, "items").select("words", "tokens", "group"), "item-windows")
    tokens = windows.select("row", F.explode("tokens").alias("t")).select("row", "t.*")
    sizes = sorted(r.size for r in tokens.select("size").distinct().collect())
    texts = docs.select("text")
    counts = stage(texts.mapInArrow(_count(sizes, _bitmap(tokens)), "token long, n long")
                   .groupBy("token").agg(F.sum("n").alias("n")), "shingle-counts")
    rarest = (tokens.join(counts, "token").groupBy("row").agg(
        F.count(F.lit(1)).alias("present"), F.min(F.struct("n", "at", "token")).alias("t")))
    prefixes = stage(windows.join(rarest, "row").filter(F.col("present") == F.size("tokens"))
                     .select("group", F.col("words").alias("window"), F.col("t.at").alias("offset"), "t.token"),
                     "window-prefixes")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = stage_rows(
        docs.select("doc_id", text_mark().alias("mark"), "text")
        .mapInArrow(_find(sizes, _bitmap(prefixes), window), f"doc_id {id_type}, mark long, n_words long, places {PLACES}"),
        "window-places")
    places = found.select("row", "n_words", F.explode("places").alias("p")).select("row", "n_words", "p.*")
    start, size = F.col("at") - F.col("offset"), F.size("window")
    inside = (start >= 0) & (start + size <= F.col("n_words"))
    equal = F.slice("words", F.greatest(start - F.col("first"), F.lit(0)) + 1, size) == F.col("window")
    hits = (places.join(prefixes, "token").filter(inside).filter(equal)
            .select("row", start.alias("start"), (start + size).alias("end"), "group"))
    hit = stage(hits.groupBy("row").agg(_covered(F.collect_set(F.struct("start", "end"))).alias("n_hit"),
                                        F.collect_set("group").alias("groups")), "passages")
    listed = (hit.select("row", F.explode("groups").alias("group")).join(groups, "group").groupBy("row")
              .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
    hit = hit.drop("groups").join(listed, "row")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return found.join(hit, "row", "left").select(
        "doc_id", "mark", "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias("contaminated"))
