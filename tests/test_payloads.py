"""Images are moved for the frames that need them only. All messages are made up for the test."""

import pytest
from pyspark.sql import functions as F

from drivelog.operators import payloads
from drivelog.operators.messages import every_field
from drivelog.plans import message_jobs

from tests.builders import camera, messages_df, steering


@pytest.fixture()
def messages(spark, tmp_path):
    rows = [camera("d", i, i, path=f"{i % 3}.bag") for i in range(0, 90_000, 30)] + [steering("d", 1, 5)]
    messages_df(spark, rows + rows[5:9]).repartition(4).write.parquet(f"{tmp_path}/m")
    return spark.read.parquet(f"{tmp_path}/m")


def plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("bitmaps, ranges, most", [(1 << 14, 1 << 20, 0), (0, 1 << 20, 600), (0, 0, 3005)])
def test_marks_hold_the_wanted_messages(messages, monkeypatch, bitmaps, ranges, most):
    monkeypatch.setattr(payloads, "MOST_BITMAPS", bitmaps)
    monkeypatch.setattr(payloads, "MOST_RANGES", ranges)
    wanted = messages.filter((F.col("seq") % 900 == 0) & F.col("seq").between(30_000, 40_000)).select("path", "seq").distinct()
    marked = payloads.with_marks(messages, wanted).filter("marked")
    keys = {tuple(r) for r in wanted.collect()}
    found = [(r.path, r.seq) for r in marked.select("path", "seq").collect()]
    assert keys <= set(found) and len(found) <= max(most, len(keys))
    frames = payloads.with_images(wanted, messages)
    assert sorted((r.path, r.seq) for r in frames.filter("image IS NOT NULL").collect()) == sorted(keys)


def test_only_wanted_images_are_shuffled(spark, messages):
    wanted = messages.filter("seq % 900 = 0 AND image IS NOT NULL").select("path", "seq").distinct()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were too many keys to broadcast
    try:
        text = plan(payloads.with_images(wanted, messages))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    final = text.split("== Initial Plan ==")[0]
    assert 0 <= final.index("SortMergeJoin") < final.index("BroadcastHashJoin")


def test_unrepeated_messages_stay_where_they_are(messages):
    out = payloads.without_copies(messages)
    assert out.count() == 3001 and out.select("path", "seq").distinct().count() == 3001
    moved = payloads.with_marks(messages, messages.groupBy("path", "seq").count().filter("count > 1")).filter("marked")
    assert moved.count() == 8


def test_a_value_in_another_column_is_a_conflict(spark, tmp_path):
    row = list(steering("d", 1, 5))
    pedal = len(row) - 3
    one, other = list(row), list(row)
    one[pedal], other[pedal + 1] = (0.5,), (0.5,)
    df = messages_df(spark, [tuple(one), tuple(other), tuple(row), tuple(row)])
    assert df.select(F.xxhash64(*every_field(df)).alias("h")).distinct().count() == 3
    df.write.parquet(f"{tmp_path}/messages.parquet")
    spark.createDataFrame([("a.bag",)], "path string").write.parquet(f"{tmp_path}/bag_infos.parquet")
    got = {r.rule: r.violations for r in message_jobs.validate_messages(spark, str(tmp_path), f"{tmp_path}/q").collect()}
    assert got["conflicting_duplicates"] == 1 and got["duplicate_rows"] == 3
