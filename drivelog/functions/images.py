"""Image checks and coding as Spark expressions.

Decoding and encoding run on executors inside the JVM (the JDK's image I/O, packaged in
``drivelog/codec/drivelog-codec.jar`` and registered as Java UDFs), so they stay out of Python
and are evaluated only on the rows whose branch needs them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivelog.functions.formats import is_compressed, sniff_format

JAR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "codec", "drivelog-codec.jar")

PROBE_TYPE = T.StructType([
    T.StructField("format", T.StringType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("pixel_mean", T.DoubleType()),
    T.StructField("mean_r", T.DoubleType()),
    T.StructField("mean_g", T.DoubleType()),
    T.StructField("mean_b", T.DoubleType()),
    T.StructField("var_r", T.DoubleType()),
    T.StructField("var_g", T.DoubleType()),
    T.StructField("var_b", T.DoubleType()),
])
RAW_TYPE = T.StructType([T.StructField("data", T.BinaryType()), T.StructField("pixel_mean", T.DoubleType())])

RAW_ENCODINGS = {"bgr8": 3, "rgb8": 3, "mono8": 1}

PROBE, TRANSCODE, ENCODE_RAW = "drivelog_image_probe", "drivelog_image_transcode", "drivelog_image_encode_raw"
EXAMPLE_RECORD = "drivelog_example_record"
SHARD_CHECK = "drivelog_shard_check"
SHARD_CHECK_TYPE = T.StructType([
    T.StructField("records", T.LongType()),
    T.StructField("crc_failures", T.LongType()),
    T.StructField("truncated", T.BooleanType()),
])

SHARD_EXAMPLES, PIXELS = "drivelog_shard_examples", "drivelog_image_pixels"
SHARD_EXAMPLES_TYPE = T.StructType([
    T.StructField("examples", T.ArrayType(T.StructType([
        T.StructField("image_timestamp", T.LongType()),
        T.StructField("steer_timestamp", T.ArrayType(T.LongType())),
        T.StructField("steer_angle", T.ArrayType(T.FloatType())),
        T.StructField("image_encoded", T.BinaryType()),
    ]))),
    *SHARD_CHECK_TYPE.fields,
])
SHARD_STAMPS = "drivelog_shard_stamps"
SHARD_STAMPS_TYPE = T.StructType([
    T.StructField("first_ts_ns", T.LongType()),
    T.StructField("last_ts_ns", T.LongType()),
    *SHARD_CHECK_TYPE.fields,
])


def register_codec(spark: SparkSession) -> None:
    """Adds the codec jar to the session and registers its functions (once per session)."""
    if spark.catalog.functionExists(EXAMPLE_RECORD):
        return
    if not os.path.exists(JAR):
        raise FileNotFoundError(f"{JAR} is missing; build it with drivelog/codec/build.sh")
    spark.sql(f"ADD JAR '{JAR}'")
    _register_once_per_row(spark, PROBE, "drivelog.codec.ImageCodec$Probe", PROBE_TYPE)
    _register_once_per_row(spark, SHARD_CHECK, "drivelog.codec.ShardCheck", SHARD_CHECK_TYPE)
    _register_once_per_row(spark, SHARD_EXAMPLES, "drivelog.codec.ShardExamples", SHARD_EXAMPLES_TYPE)
    _register_once_per_row(spark, SHARD_STAMPS, "drivelog.codec.ShardStamps", SHARD_STAMPS_TYPE)
    spark.udf.registerJavaFunction(PIXELS, "drivelog.codec.ImageCodec$Pixels", T.BinaryType())
    spark.udf.registerJavaFunction(TRANSCODE, "drivelog.codec.ImageCodec$Transcode", T.BinaryType())
    spark.udf.registerJavaFunction(ENCODE_RAW, "drivelog.codec.ImageCodec$EncodeRaw", RAW_TYPE)
    spark.udf.registerJavaFunction(EXAMPLE_RECORD, "drivelog.codec.ExampleRecord", T.BinaryType())


def _register_once_per_row(spark: SparkSession, name: str, class_name: str, return_type: T.DataType) -> None:
    """Registers a Java UDF marked non-deterministic, so that Catalyst evaluates it once in the
    projection that computes it instead of inlining it into every filter pushed below that
    projection (decoding an image once per row, not once per reference)."""
    spark.sparkContext._jvm.drivelog.codec.Register.oncePerRow(spark._jsparkSession, name, class_name, return_type.json())


def probe(data: Column) -> Column:
    """Decoded format, shape and RGB moments of a JPEG or PNG payload; NULL if undecodable."""
    return F.call_function(PROBE, data)


def pixels(data: Column) -> Column:
    """A JPEG or PNG payload as 8-bit pixels, red, green and blue, rows from the top; NULL if undecodable."""
    return F.call_function(PIXELS, data)


def transcode(data: Column, fmt: str) -> Column:
    """The decoded pixels of a JPEG or PNG payload, encoded as ``fmt``."""
    return F.call_function(TRANSCODE, data, F.lit(fmt))


def encode_raw(image: Column, fmt: str) -> Column:
    """``struct(data, pixel_mean)``: a raw frame as 8-bit BGR pixels encoded as ``fmt``."""
    return F.call_function(ENCODE_RAW, image["data"], image["encoding"], image["width"], image["height"],
                           image["step"], F.lit(fmt))


def raw_check(image: Column) -> tuple[Column, Column]:
    """``(channels, reason)`` of a raw frame; the reason is NULL when the frame is usable."""
    enc = image["encoding"]
    ch = F.when(enc == "mono8", F.lit(1)).when(enc.isin("bgr8", "rgb8"), F.lit(3))
    w, h, step = image["width"], image["height"], image["step"]
    size = F.coalesce(F.length(image["data"]), F.lit(0))
    reason = (F.when(image.isNull(), F.lit("no image"))
              .when(ch.isNull(), F.lit("unknown raw encoding"))
              .when(w.isNull() | h.isNull() | (w <= 0) | (h <= 0), F.lit("bad dimensions"))
              .when(step.isNull() | (step < w * ch), F.lit("row step shorter than a row"))
              .when(size < step.cast("long") * h.cast("long"), F.lit("pixel data shorter than step x height"))
              .when(sniff_format(image["data"]).isNotNull() & probe(image["data"]).isNotNull(), F.lit("raw frame holds encoded image bytes")))
    return ch, reason


def inspect_frames(frames: DataFrame) -> DataFrame:
    """Adds ``compressed, width, height, channels, valid, reason`` to frames with an ``image``.

    A compressed frame must decode as JPEG or PNG to exactly three channels; its dimensions
    are the decoded ones. A raw frame must have a known encoding, positive dimensions, a row
    step of at least a row, and enough pixel bytes, and must not hold encoded (JPEG or PNG)
    bytes; its dimensions are the declared ones.
    """
    spark = frames.sparkSession
    register_codec(spark)
    img = F.col("image")
    comp = is_compressed(img["format"])
    decoded = F.when(comp, probe(img["data"]))
    with_probe = frames.withColumn("compressed", comp).withColumn("_probe", decoded)
    raw_ch, raw_reason = raw_check(img)
    p = F.col("_probe")
    reason = F.when(F.col("compressed"),
                    F.when(p.isNull(), F.lit("not a decodable jpeg or png"))
                    .when(p["channels"] != 3, F.format_string("decodes to %d channels", p["channels"]))
                    ).otherwise(raw_reason)
    return (with_probe
            .withColumn("width", F.when(F.col("compressed"), p["width"]).otherwise(img["width"]))
            .withColumn("height", F.when(F.col("compressed"), p["height"]).otherwise(img["height"]))
            .withColumn("channels", F.when(F.col("compressed"), p["channels"]).otherwise(raw_ch))
            .withColumn("reason", reason)
            .withColumn("valid", F.col("reason").isNull())
            .withColumn("detected", F.when(F.col("compressed"), sniff_format(img["data"]))))


def encoded_image(fmt: str = "jpg") -> tuple[Column, Column]:
    """``(data, passthrough)`` for inspected frames: compressed payloads already in ``fmt`` pass
    through byte for byte, other compressed payloads are transcoded, raw frames are encoded."""
    img = F.col("image")
    passthrough = F.col("compressed") & F.coalesce(F.col("detected") == F.lit(fmt), F.lit(False))
    data = (F.when(passthrough, img["data"])
            .when(F.col("compressed"), transcode(img["data"], fmt))
            .otherwise(encode_raw(img, fmt)["data"]))
    return data, passthrough
