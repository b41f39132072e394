from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from drivelog.llm.sharding import assign_shards, shard_of


def test_weights_and_growth(spark):
    weights = {0: 1, 1: 1, 2: 2}
    keys = spark.range(40_000).select("id", shard_of(F.col("id"), weights).alias("old"),
                                      shard_of(F.col("id"), {**weights, 3: 1}).alias("new"))
    moved = Counter((r.old, r.new) for r in keys.collect())
    assert {new for old, new in moved if old != new} == {3}
    size = Counter()
    for (old, _), n in moved.items():
        size[old] += n
    assert all(abs(size[s] / 40_000 - w / 4) < 0.01 for s, w in weights.items())
    assert abs(sum(n for (_, new), n in moved.items() if new == 3) / 40_000 - 0.2) < 0.01
    with pytest.raises(ValueError):
        shard_of(F.col("id"), {0: 0})


def test_slots_are_gapless(spark):
    rows = [(i // 3 if i % 10 else None, "x", i) for i in range(300)]
    df = spark.createDataFrame(rows, "key long, row string, slot int")
    places, homes = defaultdict(list), defaultdict(set)
    for r in assign_shards(df, "key", {s: 1 for s in range(4)}).collect():
        places[r.shard].append(r.slot)
        homes[r.key].add(r.shard)
    assert sum(map(len, places.values())) == 300
    assert all(sorted(x) == list(range(len(x))) for x in places.values())
    assert all(len(x) == 1 for x in homes.values())
    assert assign_shards(df.limit(0), "key", {0: 1}).count() == 0
