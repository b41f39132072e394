"""Motion gate: frames are kept only while the vehicle has been driving forward.

Rules (per dataset):

1. Each steering sample belongs to the first frame stamp strictly after it.
2. It is judged with the latest gear sample strictly before that frame stamp; the gear is
   forward when its state is above ``reverse_gear`` (2) or when no gear has been seen.
3. The sample is good when forward and ``NOT (speed < min_speed)``; exactly ``min_speed`` and
   NaN are good, a missing speed is not.
4. A frame is kept when the last ``min_run`` (11) steering samples before it are all good.
   The gate starts closed in every dataset.

The run length is computed from ordinals: ``run = ordinal - ordinal of the last bad sample``,
with both carried across time buckets (see ``drivelog.operators.asof``), so no task ever
holds a whole drive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivelog.operators.align import bracket_channels, bracket_specs, sample_struct
from drivelog.operators.asof import DEFAULT_BUCKET_NS, Nearest, asof_attach, bucket_of, sorting_tasks
from drivelog.operators.messages import topic_of_kind

MIN_SPEED = 1.0
MIN_RUN = 11
REVERSE_GEAR = 2


def frame_gears(frames: DataFrame, messages: DataFrame, bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """Frame keys with ``gear_prev``, the latest gear sample strictly before each frame."""
    keys = frames.select("dataset", "ts_ns", "path", "seq")
    gears = messages.filter(topic_of_kind("gear")).select(
        "dataset", "ts_ns", "path", "seq",
        sample_struct(F.col("gear.state.gear").alias("state")).alias("_gear"))
    return asof_attach(keys, gears, ["dataset"], "ts_ns", ["_gear"],
                       [Nearest("gear_prev", "_gear", "backward", False)], bucket_ns=bucket_ns)


def judged_samples(frames: DataFrame, messages: DataFrame, min_speed: float = MIN_SPEED,
                   reverse_gear: int = REVERSE_GEAR, bucket_ns: int = DEFAULT_BUCKET_NS,
                   stage=None) -> DataFrame:
    """Steering samples with the frame each belongs to, that frame's gear, and ``good``.

    Samples after a dataset's last frame belong to no frame (``frame`` is NULL); they are not
    judged (``good`` is false) but remain as the next sample of the last frames.
    """
    geared = frame_gears(frames, messages, bucket_ns)
    if stage is not None:
        geared = stage(geared, "frame-gears")
    geared = geared.select(
        "dataset", "ts_ns", "path", "seq",
        F.struct(F.col("ts_ns").alias("ts"), "path", "seq",
                 F.col("gear_prev.state").alias("gear_state"),
                 F.col("gear_prev").isNotNull().alias("gear_seen")).alias("_frame"))
    steering = messages.filter(topic_of_kind("steering")).select(
        "dataset", "ts_ns", "path", "seq",
        F.col("steering.steering_wheel_angle").alias("angle"),
        F.col("steering.steering_wheel_torque").alias("torque"),
        F.col("steering.speed").alias("speed"))
    owned = asof_attach(steering, geared, ["dataset"], "ts_ns", ["_frame"],
                        [Nearest("frame", "_frame", "forward", False)], bucket_ns=bucket_ns)
    forward = ~F.col("frame.gear_seen") | F.coalesce(F.col("frame.gear_state") > F.lit(reverse_gear), F.lit(False))
    moving = F.coalesce(~(F.col("speed") < F.lit(min_speed)), F.lit(False))
    return owned.withColumn("good", F.col("frame").isNotNull() & forward & moving)


def sample_runs(judged: DataFrame, bucket_ns: int = DEFAULT_BUCKET_NS, by: Sequence[str] = ("dataset",)) -> DataFrame:
    """Adds ``ordinal``, ``run`` (consecutive good samples ending here) and ``run_before``, within ``by``.

    Within a time bucket, a running max gives the bucket-local ordinal of the last bad sample;
    bucket counts and last bad ordinals are prefix-carried over the small per-bucket table.
    """
    b = judged.withColumn("_b", bucket_of("ts_ns", bucket_ns))
    part = [*by, "_b"]
    w = Window.partitionBy(*part).orderBy("ts_ns", "path", "seq")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    local = (b.withColumn("_local", F.row_number().over(w))
             .withColumn("_bad_local", F.when(~F.col("good"), F.col("_local")))
             .withColumn("_last_bad", F.max("_bad_local").over(upto))
             .withColumn("_prev_bad", F.max("_bad_local").over(before)))
    summary = local.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"), F.max("_bad_local").alias("_bucket_bad"))
    prior = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    summary = (summary.withColumn("_offset", F.coalesce(F.sum("_n").over(prior), F.lit(0)).cast("long"))
               .withColumn("_abs_bad", F.col("_offset") + F.col("_bucket_bad"))
               .withColumn("_carry_bad", F.max("_abs_bad").over(prior))
               .select(*part, "_offset", "_carry_bad"))
    joined = local.join(summary, part, "left")
    ordinal = F.col("_offset") + F.col("_local")
    last_bad = F.coalesce(F.col("_offset") + F.col("_last_bad"), F.col("_carry_bad"), F.lit(0))
    prev_bad = F.coalesce(F.col("_offset") + F.col("_prev_bad"), F.col("_carry_bad"), F.lit(0))
    return (joined.withColumn("ordinal", ordinal.cast("long"))
            .withColumn("run", (ordinal - last_bad).cast("long"))
            .withColumn("run_before", (ordinal - 1 - prev_bad).cast("long"))
            .drop("_b", "_local", "_bad_local", "_last_bad", "_prev_bad", "_offset", "_carry_bad"))


def gate_and_bracket(frames: DataFrame, messages: DataFrame, min_speed: float = MIN_SPEED,
                     min_run: int = MIN_RUN, reverse_gear: int = REVERSE_GEAR,
                     bucket_ns: int = DEFAULT_BUCKET_NS, stage=None) -> DataFrame:
    """Every frame with ``run``, ``kept`` and its previous/next steering and GPS samples.

    ``steer_prev``/``gps_prev`` are the latest samples strictly before the frame and
    ``steer_next``/``gps_next`` the earliest at or after it; all columns of ``frames`` stay.
    ``stage``, when given, materializes the judged sample runs (a function DataFrame ->
    DataFrame such as ``drivelog.plans.staging.stage``) to keep the plan small.
    """
    runs = sample_runs(judged_samples(frames, messages, min_speed, reverse_gear, bucket_ns, stage), bucket_ns)
    if stage is not None:
        runs = stage(runs, "sample-runs")
    return bracket_runs(frames, runs, messages, min_run, bucket_ns)


def bracket_runs(frames: DataFrame, runs: DataFrame, messages: DataFrame, min_run: int = MIN_RUN,
                 bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """``gate_and_bracket`` for steering samples whose ``run`` is known; ``messages`` holds the GPS samples.

    Both are counted first, so they should be written tables.
    """
    steer = runs.select("dataset", "ts_ns", "path", "seq",
                        sample_struct(F.col("angle"), F.col("torque"), F.col("speed"), F.col("run")).alias("_steer"))
    gps_samples, _ = bracket_channels(messages.filter(topic_of_kind("gps")), with_gear=False)
    samples = (steer.withColumn("_gps", F.lit(None).cast(gps_samples.schema["_gps"].dataType))
               .unionByName(gps_samples.select("dataset", "ts_ns", "path", "seq",
                                               F.lit(None).cast(steer.schema["_steer"].dataType).alias("_steer"),
                                               "_gps")))
    attached = asof_attach(frames, samples, ["dataset"], "ts_ns", ["_steer", "_gps"], bracket_specs(),
                           bucket_ns=bucket_ns, tasks=sorting_tasks(samples))
    run = F.coalesce(F.col("steer_prev.run"), F.lit(0)).cast("long")
    return attached.withColumn("run", run).withColumn("kept", run >= F.lit(min_run))


def gate_sensitivity(frames: DataFrame, messages: DataFrame, min_speeds: Sequence[float], run_lengths: Sequence[int],
                     reverse_gear: int = REVERSE_GEAR, bucket_ns: int = DEFAULT_BUCKET_NS, stage=None) -> DataFrame:
    """Frames of each dataset, and how many the gate would keep, for every pair of thresholds.

    Here a sample is bad only when its speed is known to be below ``min_speed`` or its gear to be at most
    ``reverse_gear``, so that missing values don't hide what a threshold does.
    """
    speeds = F.explode(F.array(*[F.lit(float(s)) for s in min_speeds])).alias("min_speed")
    by = ["dataset", "min_speed"]
    judged = judged_samples(frames, messages, reverse_gear=reverse_gear, bucket_ns=bucket_ns, stage=stage)
    bad = (F.coalesce(F.col("speed") < F.col("min_speed"), F.lit(False))
           | F.coalesce(F.col("frame.gear_state") <= reverse_gear, F.lit(False)))
    tried = judged.filter(F.col("frame").isNotNull()).select("dataset", "ts_ns", "path", "seq", "speed", "frame", speeds)
    runs = sample_runs(tried.withColumn("good", ~bad), bucket_ns, by).select(
        *by, "ts_ns", "path", "seq", sample_struct(F.col("run")).alias("_steer"))
    stamps = frames.groupBy("dataset", "ts_ns").agg(F.count(F.lit(1)).alias("n")).select("*", speeds)
    attached = asof_attach(stamps, runs, by, "ts_ns", ["_steer"], [Nearest("steer_prev", "_steer", "backward", False)],
                           bucket_ns=bucket_ns)
    run = F.coalesce("steer_prev.run", F.lit(0))
    kept = F.array(*[F.struct(F.lit(r).cast("long").alias("run_length"), F.sum(F.when(run >= r, F.col("n")).otherwise(0)).alias("kept"))
                     for r in run_lengths])
    return (attached.groupBy(*by).agg(F.sum("n").alias("frames"), kept.alias("kept"))
            .select(*by, "frames", F.inline("kept")).select(*by, "run_length", "frames", "kept"))


def gate_transitions(judged_runs: DataFrame, min_run: int = MIN_RUN) -> DataFrame:
    """Each opening (``enable``) and closing (``disable``) of the gate over judged samples.

    The gate opens at the sample whose run reaches ``min_run`` and closes at a bad sample
    that follows an open state.
    """
    enable = F.col("run") == F.lit(min_run)
    disable = ~F.col("good") & (F.col("run_before") >= F.lit(min_run))
    return (judged_runs.filter(F.col("frame").isNotNull() & (enable | disable))
            .select("dataset", F.col("path").alias("sample_path"), F.col("seq").alias("sample_seq"),
                    F.col("ts_ns").alias("sample_ts_ns"), F.col("frame.ts").alias("frame_ts_ns"),
                    F.when(enable, F.lit("enable")).otherwise(F.lit("disable")).alias("event"),
                    "speed", F.coalesce(F.col("frame.gear_state"), F.lit(0)).alias("gear")))


def alignment_gaps(gated: DataFrame, datasets: DataFrame) -> DataFrame:
    """Per dataset, kept frames and how many lack a previous or next steering or GPS sample."""
    kept = gated.filter("kept")
    counts = kept.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("kept"),
        F.count_if(F.col("steer_prev").isNull()).alias("no_prev_steering"),
        F.count_if(F.col("steer_next").isNull()).alias("no_next_steering"),
        F.count_if(F.col("gps_prev").isNull()).alias("no_prev_gps"),
        F.count_if(F.col("gps_next").isNull()).alias("no_next_gps"))
    cols = ["kept", "no_prev_steering", "no_next_steering", "no_prev_gps", "no_next_gps"]
    return (datasets.select("dataset").distinct().join(counts, "dataset", "left")
            .select("dataset", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols]))
