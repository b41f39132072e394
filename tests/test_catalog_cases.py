"""Log admission, topic preference and remapping on hand-made metadata (made up for the test)."""

from pyspark.sql import functions as F

from drivelog import schemas
from drivelog.operators import catalog as cat
from drivelog.operators import messages as msg

MIN = 60.0


def test_admission_in_name_order(spark):
    rows = [("ds/a.bag", 0.0, 5 * MIN), ("ds/b.bag", 15 * MIN, 20 * MIN), ("ds/c.bag", 45 * MIN, 50 * MIN),
            ("ds/d.bag", 28 * MIN, 36 * MIN), ("ds/e.bag", None, None)]
    infos = spark.createDataFrame(
        [(p, "2.0", s, e, None if s is None else e - s, 0, 0, "none", True, []) for p, s, e in rows],
        schemas.BAG_INFOS)
    adm = {r["path"]: r["admitted"] for r in cat.admit_logs(cat.log_catalog(infos)).collect()}
    assert adm == {"ds/a.bag": True, "ds/b.bag": True, "ds/c.bag": False, "ds/d.bag": True}
    ext = cat.dataset_extent(cat.admit_logs(cat.log_catalog(infos))).collect()[0]
    assert (ext["start_ns"], ext["end_ns"], ext["logs"]) == (0, int(36 * MIN * 1e9), 3)


def test_gps_preference_per_file_and_remap(spark):
    t = lambda name: (name, "t", 1, None)
    infos = spark.createDataFrame([
        ("ds/1.bag", "2.0", 0.0, 1.0, 1.0, 0, 2, "none", True, [t(schemas.GPS_OLD_TOPIC)]),
        ("ds/2016-10-25-b.bag", "2.0", 0.0, 1.0, 1.0, 0, 2, "none", True,
         [t(schemas.GPS_OLD_TOPIC), t(schemas.GPS_NEW_TOPIC)]),
    ], schemas.BAG_INFOS)
    m = spark.createDataFrame([
        ("ds", "ds/1.bag", schemas.GPS_OLD_TOPIC, 1, 5, "gps"),
        ("ds", "ds/2016-10-25-b.bag", schemas.GPS_OLD_TOPIC, 1, 5, "gps"),
        ("ds", "ds/2016-10-25-b.bag", schemas.GPS_NEW_TOPIC, 2, 5, "gps"),
        ("ds", "ds/1.bag", "/left_camera/image_color", 3, 5, "left_camera"),
        ("ds", "ds/2016-10-25-b.bag", "/center_camera/image_color/compressed", 4, 5, "center_camera"),
        ("ds", "ds/1.bag", "/right_camera/image_color", 5, 5, "right_camera"),
        ("ds", "ds/1.bag", "/left_camera/image_color", 6, 5, "camera"),
    ], "dataset string, path string, topic string, seq long, ts_ns long, frame_id string")
    kept = msg.prefer_gps_topic(m, cat.files_preferring_new_gps(infos)).filter(msg.topic_of_kind("gps"))
    assert sorted((r["path"], r["topic"]) for r in kept.collect()) == [
        ("ds/1.bag", schemas.GPS_OLD_TOPIC), ("ds/2016-10-25-b.bag", schemas.GPS_NEW_TOPIC)]
    flags = cat.remapped_datasets(infos.select("path"))
    swapped = {r["seq"]: (r["topic"], r["frame_id"]) for r in msg.remap_cameras(m, flags).collect()}
    assert swapped[3] == ("/center_camera/image_color", "center_camera")
    assert swapped[4] == ("/left_camera/image_color/compressed", "left_camera")
    assert swapped[5] == ("/right_camera/image_color", "right_camera")
    assert swapped[6] == ("/center_camera/image_color", "camera")
    twice = msg.remap_cameras(msg.remap_cameras(m, flags).drop("remapped"), flags)
    assert sorted(twice.select("seq", "topic", "frame_id").collect()) == sorted(
        m.select("seq", "topic", "frame_id").collect())


def test_discovery_from_a_folder(spark, tmp_path):
    from drivelog.sources.discover import list_files

    # A made-up recording folder: logs, non-log files, a nested dataset folder.
    for rel in ["a.bag", "notes.txt", "d1/x.bag", "d1/x.bag.active", "d1/Y.BAG", "d1/extra/z.bag"]:
        p = tmp_path / rel
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_bytes(b"#ROSBAG" + rel.encode())
    listing = list_files(spark, str(tmp_path))
    assert listing.schema == schemas.BAG_FILES
    found = {r["path"]: r["dataset"] for r in cat.discover_datasets(listing).collect()}
    assert found == {"a.bag": ".", "d1/x.bag": "d1", "d1/extra/z.bag": "d1/extra"}
