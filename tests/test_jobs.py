"""Jobs that write files: what they report matches what was written and read back."""

import pytest
from pyspark.sql import functions as F

from drivelog.plans import dump_jobs, export_jobs, message_jobs, read_jobs
from tests import builders as b


def test_sensor_tables_round_trip(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    out = str(tmp_path / "tables")
    report = {(r["dataset"], r["table"]): r["rows"] for r in dump_jobs.write_sensor_tables(spark, root, out).collect()}
    steering = message_jobs.steering_table(spark, root).groupBy("dataset").count().collect()
    for r in steering:
        assert report[(r["dataset"], "steering")] == r["count"]
    csv = spark.read.option("header", True).csv(f"{out}/steering")
    assert csv.columns[:4] == ["timestamp", "angle", "torque", "speed"]
    ts = [int(r["timestamp"]) for r in csv.filter(F.col("dataset") == steering[0]["dataset"]).collect()]
    assert ts == sorted(ts)


def test_one_csv_file_per_dataset_and_table(spark, tmp_path):
    rows = [b.steering(d, i, 1000 - i, angle=i / 4) for d in ("day/one", ".") for i in range(300)]
    root = tmp_path / "in"
    b.messages_df(spark, [*rows, b.gps("day/one", 900, 5), rows[0]]).write.parquet(f"{root}/messages.parquet")
    out = tmp_path / "out"
    report = {(r["dataset"], r["table"]): r["rows"] for r in dump_jobs.write_sensor_tables(spark, str(root), f"file://{out}").collect()}
    assert len(report) == 14 and report["day/one", "gps"] == 1 and report[".", "gps"] == report[".", "camera"] == 0
    files = sorted(str(f.relative_to(out)) for f in out.rglob("*") if f.is_file() and not f.name.startswith("."))
    assert len(files) == 14 and all(f.endswith("/table.csv") for f in files)
    for folder in ("dataset=day%2Fone", "dataset=."):
        lines = (out / "steering" / folder / "table.csv").read_text().splitlines()
        assert lines == ["timestamp,angle,torque,speed"] + [f"{b.BASE + 1000 - i},{i / 4},0.0,5.0" for i in reversed(range(300))]
    assert (out / "gps" / "dataset=." / "table.csv").read_text() == "timestamp,status,service,lat,long,alt\n"
    with pytest.raises(FileExistsError):
        dump_jobs.write_sensor_tables(spark, str(root), str(out))


def test_export_shards_round_trip(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    out = str(tmp_path / "export")
    index = export_jobs.export_center_only(spark, root, out).collect()
    assert index and all(r["side"] == "center" for r in index)
    shards = {}
    for r in index:
        shards.setdefault(r["shard"], []).append(r["offset"])
    for name, offsets in shards.items():
        assert sorted(offsets) == list(range(len(offsets))), name
    sizes = sorted(len(v) for v in shards.values())
    for split in {r["split"] for r in index}:
        per = [len(v) for k, v in shards.items() if k.startswith(split)]
        assert max(per) - min(per) <= 1
    from drivelog.sources.tfrecord import read_tfrecord_shards

    written = read_tfrecord_shards(spark, f"{out}/records")
    assert written.count() == len(index) == sum(sizes)
    assert {r["shard"] for r in written.select("shard").distinct().collect()} == set(shards)


def test_outcomes_sum_to_frames(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    counts = {r["outcome"]: r["frames"] for r in export_jobs.export_counts(spark, root).collect()}
    scanned = message_jobs.scan_messages(spark, root).filter(F.col("topic").contains("_camera")).count()
    assert sum(counts.values()) == scanned


def test_read_examples_batches(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    rows = read_jobs.read_examples(spark, root, str(tmp_path / "report")).collect()
    assert len(rows) % 10 == 0
    assert all(len(r["steer_timestamp"]) == 2 for r in rows)


def test_validation_report_has_all_rules(spark, data_dir, tmp_path):
    out = message_jobs.validate_messages(spark, f"{data_dir}/odd", str(tmp_path / "q")).collect()
    assert {r["rule"] for r in out} == {"unknown_topic", "payload_mismatch", "duplicate_rows",
                                        "conflicting_duplicates", "unknown_file"}
    assert {r["rule"]: r["violations"] for r in out}["duplicate_rows"] > 0


def test_tfrecord_shards_round_trip(spark, data_dir, tmp_path):
    import struct

    from drivelog.plans.export_jobs import FEATURES
    from drivelog.sources.tfrecord import masked_crc32c, read_tfrecord_shards

    root = f"{data_dir}/sf0.01"
    out = str(tmp_path / "export")
    index = {(r["shard"], r["offset"]): r for r in export_jobs.export_center_only(spark, root, out).collect()}
    back = read_tfrecord_shards(spark, f"{out}/records", verify_crc=True).collect()
    assert not any(r["corrupt"] for r in back)
    assert {(r["shard"], r["offset"]) for r in back} == set(index)
    for r in back:
        assert r["image_timestamp"] == index[(r["shard"], r["offset"])]["ts_ns"]
        assert r["image_colorspace"] == "RGB" and r["image_format"] == "jpg" and r["image_channels"] == 3
        assert len(r["steer_timestamp"]) == 2 and len(r["gps_lat"]) == 2
    # Framing: length, masked CRC of the length, payload, masked CRC of the payload.
    name = sorted({r["shard"] for r in back})[0]
    data = open(f"{out}/records/{name}", "rb").read()
    (n,) = struct.unpack("<Q", data[:8])
    assert struct.unpack("<I", data[8:12])[0] == masked_crc32c(data[:8])
    assert struct.unpack("<I", data[12 + n:16 + n])[0] == masked_crc32c(data[12:12 + n])
    # A truncated copy reads as its whole records followed by one corrupt record.
    cut = tmp_path / "cut"
    cut.mkdir()
    (cut / name).write_bytes(data[: len(data) - 5])
    rows = read_tfrecord_shards(spark, str(cut)).collect()
    assert rows[-1]["corrupt"] and not any(r["corrupt"] for r in rows[:-1])
    assert len(rows) == sum(1 for r in back if r["shard"] == name)


def test_ingest_restart_leaves_no_missing_or_doubled_rows(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    out = str(tmp_path / "landed")
    first = message_jobs.ingest_messages(spark, root, out).count()
    again = message_jobs.ingest_messages(spark, root, out)
    assert again.count() == first == again.select("path", "seq").distinct().count()


def test_export_shifts_clocks_and_reads_back(spark, data_dir, tmp_path):
    from drivelog.plans.read_jobs import validated_batches
    from drivelog.sources.tfrecord import read_tfrecord_shards

    root = f"{data_dir}/sf0.01"
    out = str(tmp_path / "shifted")
    export_jobs.export_examples(spark, root, out, per_shard=100, steering_offset_ns=-20_000_000,
                                gps_offset_ns=150_000_000).count()
    records = read_tfrecord_shards(spark, f"{out}/records")
    shifted = message_jobs.shift_clocks(spark, root)
    steer = {r["ts_ns"] for r in shifted.filter("kind = 'steering'").collect()}
    stamps = {t for r in records.select("steer_timestamp").collect() for t in r["steer_timestamp"]}
    assert stamps and stamps <= steer
    batched, report = validated_batches(records, "train", 24, 32, 3)
    rep = report.first()
    assert rep["records"] == records.count() and rep["batched"] == batched.count()
