"""Packing of tokenized documents into fixed-length sequences, planned on a histogram of lengths.

Documents are cut into pieces of at most ``capacity`` tokens. Best-fit decreasing then runs over the
counts of each length, not over pieces: at most ``capacity`` numbers reach Spark's driver, however
large the corpus. The plan says which slots the pieces of a length take, in order of their rank
among all pieces of that length, and each piece finds its slot by a join on length and rank.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from drivelog.llm.rows import shuffle_partitions, stage_rows
from drivelog.operators.asof import prefix_ordinal
from drivelog.session import ship_package

CAPACITY = 2048
END = 0
TOKENIZER = "byte_bpe_50k.json"
#: How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = 10_000
LONG_SPACES = re.compile(rf"\s{{{LONG_SPACE}}}")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


class Coder:
    """Encodes texts with a byte-level BPE file, to the ids that ``tokenizers`` gives with its usual settings.

    Such files write printable bytes as themselves and the others, in order, as the characters from
    256 on. The strings of special tokens get those tokens' ids.
    """

    def __init__(self, spec: str):
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        fields = json.loads(spec)
        special = {t["content"]: t["id"] for t in fields.get("added_tokens", [])}
        ranks = {bytes(byte[c] for c in token): i for token, i in fields["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.spec = spec

    def encode(self, text: str) -> list[int]:
        # The faster library breaks down on about a million white-space characters in a row.
        if len(text) > LONG_SPACE and LONG_SPACES.search(text):
            return Tokenizer.from_str(self.spec).encode(text, add_special_tokens=False).ids
        return self.fast.encode(text, allowed_special="all")


@lru_cache(1)
def coder(spec: str) -> Coder:
    return Coder(spec)


def cut_points(n: int, capacity: int) -> list[int]:
    """Where the pieces of ``n`` tokens start and end: all are full but the first, which takes the rest."""
    return [0, *range(n % capacity or capacity, n + 1, capacity)]


def _pieces(shared, capacity: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = coder(shared.value)
        for batch in batches:
            ids, groups, pieces, starts, lengths, tokens = [], [], [], [], [], []
            for doc_id, group, text in zip(batch.column("doc_id").to_pylist(), batch.column("group").to_pylist(), batch.column("text")):
                found = np.array([*code.encode(text.as_py() or ""), END], "<u4")
                cuts = cut_points(len(found), capacity)
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    ids.append(doc_id)
                    groups.append(group)
                    pieces.append(k)
                    starts.append(a)
                    lengths.append(b - a)
                    tokens.append(found[a:b].tobytes())
            yield pa.record_batch(
                [pa.array(ids, batch.schema.types[0]), pa.array(groups, pa.string()), pa.array(pieces, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(tokens, pa.binary())],
                ["doc_id", "group", "piece", "start", "length", "ids"])
    return scan


def plan_slots(counts: dict[int, int], capacity: int) -> tuple[list[tuple[int, int, int, int, int, int]], int]:
    """Best-fit decreasing over ``counts`` of each length, for many sequences at a time.

    Returns the slots and the number of sequences. A slot row ``(length, rank, until, sequence, per,
    offset)`` places the pieces with ranks from ``rank`` to before ``until``, ``per`` in each sequence from
    ``sequence`` on, one after the other from ``offset``. Sequences with equal free space are kept as
    ranges, so the work depends on ``capacity`` and not on the counts.
    """
    free: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    rows, total = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]

        def place(first: int, room: int, sequences: int, per: int) -> None:
            nonlocal rank, left
            if sequences:
                rows.append((length, rank, rank + sequences * per, first, per, capacity - room))
                free[room - per * length].append((first, sequences))
                rank, left = rank + sequences * per, left - sequences * per

        def fill(first: int, room: int, sequences: int) -> int:
            """Fills sequences of one range; returns how many it used."""
            per = room // length
            full = min(sequences, left // per)
            place(first, room, full, per)
            if full < sequences and left:
                place(first + full, room, 1, left)
                return full + 1
            return full

        for room in range(length, capacity):
            waiting, free[room] = free[room] if left else [], [] if left else free[room]
            for first, sequences in waiting:
                used = fill(first, room, sequences) if left else 0
                if used < sequences:
                    free[room].append((first + used, sequences - used))
            if not left:
                break
        if left:
            total += fill(total, capacity, -(-left // (capacity // length)))
    return rows, total


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, by: str | None = None) -> DataFrame:
    """Packs all documents into few sequences of at most ``capacity`` tokens.

    A document is its text's token ids and a closing id 0; a null text is empty, so nothing but that id.
    ``tokenizer`` names a byte-level BPE file that Spark's driver can read. Returns one row per piece:
    ``doc_id``, ``piece``, ``start`` (the document's ids before it), ``length``, ``ids`` (little-endian unsigned
    32-bit), their CRC-32 ``checksum``, ``sequence_id`` and ``offset`` there. Repeated rows are packed as documents of their own. An
    empty table gives an empty result. With ``by``, a column of few short strings, a sequence holds documents of one value only,
    which the result names in a column ``by`` (an empty string for null).
    """
    spark = docs.sparkSession
    ship_package(spark)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    with open(tokenizer, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())
    group = F.coalesce(F.col(by), F.lit("")) if by else F.lit("")
    pieces = stage_rows(docs.select("doc_id", "text", group.alias("group")).mapInArrow(
        _pieces(shared, capacity), f"doc_id {id_type}, group string, piece int, start long, length long, ids binary")
        .withColumn("checksum", F.crc32("ids")), "token-pieces")
    counts: dict[str, dict[int, int]] = {}
    for r in pieces.groupBy("group", "length").agg(F.count(F.lit(1)).alias("n")).collect():
        counts.setdefault(r.group, {})[r.length] = r.n
    plan, first = [], 0
    for name in sorted(counts):
        rows, total = plan_slots(counts[name], capacity)
        plan += [(name, length, rank, until, first + sequence, per, place) for length, rank, until, sequence, per, place in rows]
        first += total
    slots = spark.createDataFrame(plan, "of string, size long, rank long, until long, sequence long, per long, place long")
    part = F.pmod(F.xxhash64("row"), F.lit(shuffle_partitions(spark)))
    ranked = prefix_ordinal(pieces.select("row", "group", "length"), ["group", "length"], [part], [F.col("row")], "nth")
    # The plan's size is bounded by the capacity and the number of groups, whatever the corpus.
    placed = ranked.join(F.broadcast(slots), (F.col("group") == F.col("of")) & (F.col("length") == F.col("size")) & (F.col("nth") >= F.col("rank"))
                         & (F.col("nth") < F.col("until")))
    nth = F.col("nth") - F.col("rank")
    places = placed.select("row", (F.col("sequence") + F.floor(nth / F.col("per"))).cast("long").alias("sequence_id"),
                           (F.col("place") + F.pmod(nth, F.col("per")) * F.col("length")).alias("offset"))
    packed = pieces.join(places, "row").drop("row")
    return packed.withColumnRenamed("group", by) if by else packed.drop("group")
