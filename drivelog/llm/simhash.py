"""Near-duplicate documents by SimHash, with candidates from the pigeonring principle.

A fingerprint's 64 bits form a ring of ``2 * max_bits + 1`` segments. If two fingerprints differ
in at most ``max_bits`` bits, then from some segment on, every chain of ``l`` consecutive segments
differs in at most ``l * max_bits / segments`` bits. The first two segments of that chain are then
equal: they are the join key. Longer chains prune the joined pairs before the full comparison.

Only distinct fingerprints are compared. Where many of them share a key, pairs would grow with the
square of their number; there each fingerprint instead names its own one-bit neighbours on the
other segments, and fingerprints that share a neighbour are linked to the smallest of them. That
finds the same groups, with rows in proportion to the fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivelog.llm.components import connected_components
from drivelog.llm.rows import text_mark
from drivelog.plans.staging import stage
from drivelog.session import ship_package

SEED = 42
PAIRS_UP_TO = 32
VOTES = 1 << 16


def fingerprint(text: str | None, words: int = 3) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number; 0 for a text without words."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(words, len(tokens))
    spans = list(zip(starts[:len(tokens) - k + 1].tolist(), ends[k - 1:].tolist()))
    votes = np.zeros(64, np.int64)
    for i in range(0, len(spans), VOTES):
        h = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in spans[i:i + VOTES]], ">u8")
        votes += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(spans)).view(">i8")[0])


def _fingerprints(words: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), words) for t in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), batch.column("mark"), pa.array(prints, pa.int64())],
                                  ["doc_id", "mark", "print"])
    return scan


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def ring(max_bits: int) -> list[int]:
    """Bit masks of the ring's segments, of nearly equal width."""
    n = 2 * max_bits + 1
    cuts = [64 * i // n for i in range(n + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]


def _chain(masks: list[int], length: int) -> Column:
    """By start segment ``at``: the mask of the chain of ``length`` segments."""
    n = len(masks)
    chains = [sum(masks[(i + j) % n] for j in range(length)) for i in range(n)]
    return F.element_at(F.array(*[F.lit(_signed(m)) for m in chains]), F.col("at") + 1)


def near_links(prints: DataFrame, max_bits: int, pairs_up_to: int = PAIRS_UP_TO) -> DataFrame:
    """Edges ``a, b`` that connect exactly the groups of links of at most ``max_bits`` differing bits.

    ``prints`` has distinct values in ``print``. ``pairs_up_to`` is the number of fingerprints with
    one key up to which they are compared in pairs; it changes the cost and not the groups. Keys with
    more use one-bit neighbours, which cover two differing bits; for other distances all pairs of a
    key are compared.
    """
    if max_bits == 0:
        return prints.select(F.col("print").alias("a"), F.col("print").alias("b")).limit(0)
    masks = ring(max_bits)
    n = len(masks)
    keyed = (prints.select("print", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("at"))
             .select("print", "at", F.col("print").bitwiseAND(_chain(masks, 2)).alias("key")))
    sizes = keyed.groupBy("at", "key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    keyed = stage(keyed.join(sizes, ["at", "key"]), "ring-keys")
    few = keyed.filter(F.col("size") <= pairs_up_to) if max_bits == 2 else keyed
    differ = F.col("a").bitwiseXOR(F.col("b"))
    pairs = few.select("at", "key", F.col("print").alias("a")).join(
        few.select("at", "key", F.col("print").alias("b")), ["at", "key"]).filter("a < b")
    for length in range(3, n):
        pairs = pairs.filter(F.bit_count(differ.bitwiseAND(_chain(masks, length))) <= length * max_bits // n)
    links = pairs.filter(F.bit_count(differ) <= max_bits).select("a", "b")
    if max_bits != 2:
        return links
    bits = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << i)) for i in range(64)])
    free = F.filter(bits, lambda b: b.bitwiseAND(_chain(masks, 2)) == 0)
    near = (keyed.filter(F.col("size") > pairs_up_to).select("print", F.explode(free).alias("bit"))
            .select("print", F.col("print").bitwiseXOR(F.col("bit")).alias("near")).distinct())
    stars = near.groupBy("near").agg(F.min("print").alias("b"), F.count(F.lit(1)).alias("size")).filter("size > 1")
    return links.unionByName(near.join(stars, "near").select(F.col("print").alias("a"), "b"))


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """Groups documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns one row per row of ``docs``: ``doc_id``, ``mark`` (a hash of the text), ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest ``doc_id`` of the group. Texts without words,
    null ones too, have fingerprint zero and are linked like any other. A null ``doc_id`` never names a
    group unless all in it are null. Repeated rows fall into one group.
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = stage(docs.select("doc_id", text_mark().alias("mark"), "text")
                  .mapInArrow(_fingerprints(words), f"doc_id {id_type}, mark long, print long"), "fingerprints")
    classes = stage(found.groupBy("print").agg(F.min("doc_id").alias("least")), "fingerprint-classes")
    groups = connected_components(near_links(classes.select("print"), max_bits))
    rooted = classes.join(groups, F.col("print") == F.col("node"), "left").select(
        "print", "least", F.coalesce("component", "print").alias("root"))
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = stage(rooted.join(names, "root").select("print", "component_id"), "fingerprint-groups")
    digits = F.lpad(F.lower(F.hex("print")), 16, "0")
    return found.join(named, "print").select("doc_id", "mark", digits.alias("fingerprint"), "component_id")
