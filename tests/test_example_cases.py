"""Split draws, shard numbering, label statistics and read-back batching."""

import math

import pytest
from pyspark.sql import functions as F

from drivelog.operators import examples as ex
from drivelog.operators import stats


def test_split_draw_value(spark):
    row = spark.range(1).select(ex.split_draw(0, F.lit("ds0"), F.lit("center"),
                                              F.lit(1477000000000000000)).alias("d")).first()
    assert row["d"] == 3924911619 / 2 ** 32


def test_split_weights():
    assert ex.split_weights(0.2, 0.5) == [("train", 0.4), ("validation", 0.1)]
    assert ex.split_weights("validation") == [("validation", 1.0)]
    assert ex.split_weights(1.0, 0) == [("validation", 1.0)]
    with pytest.raises(ValueError):
        ex.split_weights("test")
    with pytest.raises(ValueError):
        ex.split_weights("train", -1)


def test_split_outcomes(spark):
    frames = spark.createDataFrame([(0.39, "center"), (0.45, "center"), (0.45, "left"), (0.6, "center")],
                                   "draw double, side string")
    weights = ex.split_weights(0.2, 0.5)
    name = F.when(F.col("draw") < weights[0][1], "train").when(
        F.col("draw") < weights[0][1] + weights[1][1], "validation").otherwise("discarded")
    out = ex.filter_validation_cameras(frames.withColumn("split_name", name)).collect()
    assert [r["outcome"] for r in out] == ["train", "validation", "discarded", "discarded"]


@pytest.mark.parametrize("n,sizes", [(12001, {"train-00000-of-00001": 6001, "train-00001-of-00001": 6000}),
                                     (5999, {"train-00000-of-00000": 5999})])
def test_shards(spark, n, sizes):
    examples = spark.range(n).select(F.lit("train").alias("split"), F.lit("ds").alias("dataset"),
                                     (F.col("id") * 1000).alias("ts_ns"), F.lit("/c").alias("topic"),
                                     F.lit("p").alias("path"), F.col("id").alias("seq"))
    out = ex.assign_shards(examples, 6000, bucket_ns=100_000)
    got = {r["shard"]: r["n"] for r in out.groupBy("shard").agg(F.count("*").alias("n")).collect()}
    assert got == sizes
    offsets = out.groupBy("shard").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect()
    assert all(r["lo"] == 0 and r["hi"] == sizes[r["shard"]] - 1 for r in offsets)


def test_label_stats_count_samples_before_padding(spark):
    df = spark.createDataFrame([
        ((1.0,), (3.0,), None, None),
        ((3.0,), None, None, None),
    ], "steer_prev struct<angle:double>, steer_next struct<angle:double>, "
       "gps_prev struct<lat:double,long:double>, gps_next struct<lat:double,long:double>")
    row = stats.label_stats(df).filter("measure = 'angle'").first()
    assert row["n"] == 3
    assert math.isclose(row["mean"], 7 / 3) and math.isclose(row["std"], math.sqrt(8) / 3)


def test_batches_drop_partial(spark):
    recs = spark.createDataFrame([(f"r/train-0000{i // 7}", i % 7) for i in range(23)], "shard string, offset long")
    numbered = ex.number_records(recs)
    assert sorted(r["ordinal"] for r in numbered.collect()) == list(range(23))
    batched = ex.batch_records(numbered, 23, 10).collect()
    assert len(batched) == 20 and max(r["batch"] for r in batched) == 1
    assert len(ex.limit_batches(ex.batch_records(numbered, 23, 10), 5, 10).collect()) == 10
