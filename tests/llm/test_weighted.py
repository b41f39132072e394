import random
from collections import Counter

from pyspark.sql import functions as F

from drivelog.llm.weighted import fingerprints, likeness, signatures


def jaccard(a, b):
    x, y = Counter(a.lower().split()), Counter(b.lower().split())
    return sum((x & y).values()) / sum((x | y).values())


def test_collision_rate_is_the_similarity():
    rng = random.Random(1)
    for _ in range(8):
        words = [f"w{int(rng.expovariate(0.05))}" for _ in range(400)]
        a, b = " ".join(words[:rng.randrange(150, 400)]), " ".join(words[rng.randrange(200):])
        x, y = signatures([a, b], 4096)
        assert abs((x == y).mean() - jaccard(a, b)) < 0.03
        assert (signatures([b], 4096)[0] == y).all()


def test_fingerprints_of_odd_texts(spark):
    texts = [None, "", " \n", "a", "A\x0b", "é" * 100_000, "long text " * 90_000, " ".join(map(str, range(20_000)))]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = df.select("doc_id", fingerprints(F.col("text"), F.lit("a")).alias("f")).select(
        "doc_id", F.col("f")[0].alias("f"), likeness(F.col("f")[0], F.col("f")[1]).alias("n")).orderBy("doc_id").collect()
    assert [len(r.f) for r in rows] == [128] * 8 and rows[0].f == rows[1].f == rows[2].f == bytes(128)
    assert rows[3].f == rows[4].f and rows[3].n == 1 and max(r.n for r in rows if r.doc_id not in (3, 4)) < 0.1
    assert df.limit(0).select(fingerprints(F.col("text"))).count() == 0
