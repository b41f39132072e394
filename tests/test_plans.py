"""Plan checks: alignment stays in built-in expressions, reads no image bytes, pairs nothing
quadratically, and does not depend on partitioning or bucket width."""

import re

import pytest

from drivelog.plans import align_jobs

from tests.compare import spark_rows

JOBS = [align_jobs.interpolate_frames, align_jobs.bracket_samples, align_jobs.asof_backward,
        align_jobs.outer_align, align_jobs.motion_gate]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_alignment_plan_shape(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad
    for line in plan.splitlines():
        if "ReadSchema" in line or "FileScan" in line:
            assert not re.search(r"[\[,]image#\d+", line) and "image:struct" not in line, line


def test_filters_reach_the_scan(spark, data_dir):
    from drivelog.plans import message_jobs

    plan = _plan(message_jobs.steering_table(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,/vehicle/steering_report)]" in plan


@pytest.mark.parametrize("job", [align_jobs.interpolate_frames, align_jobs.motion_gate, align_jobs.bracket_samples],
                         ids=lambda j: j.__name__)
def test_independent_of_partitions_and_buckets(spark, data_dir, job):
    root = f"{data_dir}/sf0.01"

    def rows(df):
        return sorted(spark_rows(df, df.columns), key=repr)

    base = rows(job(spark, root))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert rows(job(spark, root, bucket_ns=1_000_000_000)) == base
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        assert rows(job(spark, root, bucket_ns=250_000_000)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
