import random

import xxhash

from pyspark.sql import functions as F

from drivelog.llm import simhash


def slow_fingerprint(text, words=3):
    w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        w = w.replace(c, " ")
    w = [x for x in w.split(" ") if x]
    s = [" ".join(w[i:i + words]) for i in range(max(1, len(w) - words + 1))] if w else []
    h = [xxhash.xxh64(x.encode(), seed=42).intdigest() for x in s]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def groups(prints, max_bits):
    """The smallest reachable value of each, by comparing all pairs."""
    found = {p: p for p in prints}

    def root(x):
        while found[x] != x:
            x = found[x]
        return x
    for a in prints:
        for b in prints:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits:
                x, y = sorted((root(a), root(b)))
                found[y] = x
    return {p: root(p) for p in prints}


def test_fingerprints_and_groups(spark):
    base = " ".join(f"w{i}" for i in range(400))
    texts = [None, "", " \t", "One", "one\x0btwo", "É x y z q", base, base.upper(), base + " w400",
             base.replace("w7 ", "v7 "), "other text with words of its own", "long " * 60_000, base]
    df = spark.createDataFrame([(i + 5, t, "clash") for i, t in enumerate(texts)] + [(None, "One", "x"), (5, None, "y")],
                               "doc_id long, text string, print string")
    rows = simhash.near_duplicates(df).collect()
    prints = {slow_fingerprint(t) for t in texts}
    root = groups(prints, 2)
    least = {}
    for i, t in enumerate(texts):
        least.setdefault(root[slow_fingerprint(t)], i + 5)
    assert len(rows) == len(texts) + 2
    for r in rows:
        text = texts[r.doc_id - 5] if r.doc_id else "One"
        assert r.fingerprint == f"{slow_fingerprint(text):016x}"
        assert r.component_id == least[root[slow_fingerprint(text)]]
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_links_keep_every_group(spark):
    rng = random.Random(3)
    prints = set()
    for _ in range(12):
        p = rng.getrandbits(64)
        for _ in range(40):
            prints.add(p)
            q = p
            for _ in range(rng.choice((1, 2, 2, 3))):
                q ^= 1 << rng.randrange(64)
            p = q if rng.random() < 0.5 else p
            prints.add(q)
    prints = [simhash._signed(p) for p in prints]
    df = spark.createDataFrame([(p,) for p in prints], "print long")
    for max_bits, most in ((2, 4), (2, 1000), (3, 1000)):
        edges = simhash.near_links(df, max_bits, pairs_up_to=most)
        found = {r.node: r.component for r in simhash.connected_components(edges).collect()}
        assert {p: found.get(p, p) for p in prints} == groups(prints, max_bits)
    wide = edges.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) > 3)
    assert wide.count() == 0
