"""Alignment of frames with sensor samples: exact-stamp outer alignment, linear interpolation in
time, nearest samples before and after each frame, and the padded before/after pairs.

All of it runs on keys and small sensor values; image payloads never enter these plans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivelog.operators.asof import DEFAULT_BUCKET_NS, Nearest, asof_attach, sorting_tasks
from drivelog.operators.messages import topic_of_kind

STEERING_VALUES = (("angle", "steering.steering_wheel_angle"), ("torque", "steering.steering_wheel_torque"),
                   ("speed", "steering.speed"))
GPS_VALUES = (("lat", "gps.latitude"), ("long", "gps.longitude"), ("alt", "gps.altitude"))


def sample_struct(*values: Column) -> Column:
    """A sample's stamp and values. Its file would be most of its size, so that stays outside."""
    return F.struct(F.col("ts_ns").alias("ts"), *values)


def valid_value(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def outer_align(messages: DataFrame) -> DataFrame:
    """One row per ``(dataset, ts_ns)`` holding a frame, steering or GPS message.

    Counts of each kind at the stamp, and the steering angle and GPS latitude of the message
    latest in ``(path, seq)`` order at that stamp. Expressed as one grouped aggregate (a full
    outer equi-join of the three streams on the stamp, folded into a single shuffle).
    """
    m = messages.filter(topic_of_kind("camera") | topic_of_kind("steering") | topic_of_kind("gps"))
    is_cam, is_steer, is_gps = topic_of_kind("camera"), topic_of_kind("steering"), topic_of_kind("gps")
    key = F.struct("path", "seq")
    return m.groupBy("dataset", "ts_ns").agg(
        F.count_if(is_cam).alias("frames"),
        F.count_if(is_steer).alias("steering"),
        F.count_if(is_gps).alias("gps"),
        F.max_by(F.col("steering.steering_wheel_angle"), F.when(is_steer, key)).alias("angle"),
        F.max_by(F.col("gps.latitude"), F.when(is_gps, key)).alias("lat"),
    )


def value_channels(messages: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Messages with one channel per named value, which holds valid values only."""
    return messages.select("dataset", "ts_ns", "path", "seq", *[
        F.when(valid_value(v), sample_struct(v.alias("v"))).alias(f"_ch_{name}") for name, v in values.items()])


def in_between(t: Column, before: Column, after: Column) -> Column:
    """The value at ``t`` on the line between two samples; stamp differences are taken as integers before conversion."""
    share = (t - before["ts"]).cast("double") / (after["ts"] - before["ts"]).cast("double")
    return before["v"] + (after["v"] - before["v"]) * share


def around(name: str) -> list[Nearest]:
    """The valid samples of a channel at or before (``_p_<name>``) and after (``_n_<name>``) a stamp."""
    return [Nearest(f"_p_{name}", f"_ch_{name}", "backward", True), Nearest(f"_n_{name}", f"_ch_{name}", "forward", False, latest=True)]


def interpolate_values(left: DataFrame, samples: DataFrame, names: Sequence[str], leading: float | None,
                       bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """Adds the named values of ``value_channels`` at each row's stamp, by the rule of ``interpolate_at``.

    ``samples`` are counted first, so they should come from a written table.
    """
    attached = asof_attach(left, samples, ["dataset"], "ts_ns", [f"_ch_{n}" for n in names],
                           [spec for n in names for spec in around(n)], bucket_ns=bucket_ns, tasks=sorting_tasks(samples))
    values = []
    for n in names:
        p, q = F.col(f"_p_{n}"), F.col(f"_n_{n}")
        values.append(F.when(p.isNull(), F.lit(leading).cast("double")).when(q.isNull(), p["v"])
                      .otherwise(in_between(F.col("ts_ns"), p, q)).alias(n))
    return attached.select(*left.columns, *values)


def interpolate_at(left: DataFrame, messages: DataFrame, leading: float | None,
                   bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """Adds ``angle, torque, speed, lat, long, alt`` interpolated linearly in time at each row.

    Per dataset and per column, with ``(t0, v0)`` the last valid sample at or before ``t`` and
    ``(t1, v1)`` the first after it, and at equal stamps the latest in ``(path, seq)``: ``v0 + (v1 - v0)(t - t0)/(t1 - t0)`` with both, ``v0``
    with only ``t0``, and ``leading`` (0.0, or NULL) with no ``t0``.
    """
    samples = messages.filter(topic_of_kind("steering") | topic_of_kind("gps"))
    values = {name: F.col(source) for name, source in STEERING_VALUES + GPS_VALUES}
    return interpolate_values(left, value_channels(samples, values), list(values), leading, bucket_ns)


def interpolate_frames(frames: DataFrame, messages: DataFrame, bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """Every frame with steering and GPS values interpolated in time, 0.0 where unknown."""
    return interpolate_at(frames, messages, 0.0, bucket_ns)


def interpolate_gaps(messages: DataFrame, bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """Values interpolated at every stamp of the merged frame/steering/GPS timeline.

    Leading gaps stay NULL; trailing gaps hold the last valid value.
    """
    timeline = (messages.filter(topic_of_kind("camera") | topic_of_kind("steering") | topic_of_kind("gps"))
                .select("dataset", "ts_ns").distinct())
    return interpolate_at(timeline, messages, None, bucket_ns)


def bracket_channels(messages: DataFrame, with_gear: bool = True) -> tuple[DataFrame, list[str]]:
    """Whole steering, GPS and (optionally) gear samples as channels for bracketing."""
    kinds = topic_of_kind("steering") | topic_of_kind("gps")
    if with_gear:
        kinds = kinds | topic_of_kind("gear")
    cols = [
        F.when(topic_of_kind("steering"), sample_struct(
            F.col("steering.steering_wheel_angle").alias("angle"),
            F.col("steering.steering_wheel_torque").alias("torque"),
            F.col("steering.speed").alias("speed"))).alias("_steer"),
        F.when(topic_of_kind("gps"), sample_struct(
            F.col("gps.latitude").alias("lat"), F.col("gps.longitude").alias("long"),
            F.col("gps.altitude").alias("alt"))).alias("_gps"),
    ]
    chans = ["_steer", "_gps"]
    if with_gear:
        cols.append(F.when(topic_of_kind("gear"), sample_struct(
            F.col("gear.state.gear").alias("state"), F.col("gear.cmd.gear").alias("cmd"))).alias("_gear"))
        chans.append("_gear")
    return messages.filter(kinds).select("dataset", "ts_ns", "path", "seq", *cols), chans


def attach_neighbours(frames: DataFrame, samples: DataFrame, channels: Sequence[str],
                      specs: Sequence[Nearest], bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    return asof_attach(frames, samples, ["dataset"], "ts_ns", channels, specs, bucket_ns=bucket_ns)


def bracket_specs(prefixes: Sequence[str] = ("steer", "gps")) -> list[Nearest]:
    """Previous (strictly before) and next (at or after) sample of each channel."""
    specs = []
    for p in prefixes:
        specs.append(Nearest(f"{p}_prev", f"_{p}", "backward", False))
        specs.append(Nearest(f"{p}_next", f"_{p}", "forward", True))
    return specs


def pair(prev: Column, nxt: Column, field: str, zero: Column) -> Column:
    """``[prev, next]``, ``[prev, prev]``, ``[next, next]`` or ``[0, 0]``, taking samples whole."""
    first = F.coalesce(prev, nxt)
    second = F.coalesce(nxt, prev)
    return F.array(F.when(first.isNull(), zero).otherwise(first[field]),
                   F.when(second.isNull(), zero).otherwise(second[field]))


def bracket_arrays(df: DataFrame) -> DataFrame:
    """Turns ``steer_prev/next`` and ``gps_prev/next`` structs into length-2 feature arrays."""
    z_long, z_double = F.lit(0).cast("long"), F.lit(0.0).cast("double")
    sp, sn, gp, gn = F.col("steer_prev"), F.col("steer_next"), F.col("gps_prev"), F.col("gps_next")
    return df.select(
        "*",
        pair(sp, sn, "ts", z_long).alias("steer_timestamp"),
        pair(sp, sn, "angle", z_double).alias("steer_angle"),
        pair(sp, sn, "torque", z_double).alias("steer_torque"),
        pair(sp, sn, "speed", z_double).alias("steer_speed"),
        pair(gp, gn, "ts", z_long).alias("gps_timestamp"),
        pair(gp, gn, "lat", z_double).alias("gps_lat"),
        pair(gp, gn, "long", z_double).alias("gps_long"),
        pair(gp, gn, "alt", z_double).alias("gps_alt"),
    )
