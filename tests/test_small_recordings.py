"""Jobs over a hand-made recording folder with both GPS topics, copies and logs without topics."""

import pytest

from drivelog import schemas
from drivelog.operators import catalog as cat
from drivelog.plans import export_jobs, message_jobs

from tests.builders import BASE, camera, message, messages_df, steering

TOPIC = "struct<topic:string,type:string,messages:bigint,frequency:double>"
INFOS = f"path string, version string, start double, end double, duration double, size bigint, messages bigint, compression string, indexed boolean, topics array<{TOPIC}>"


def info(path, topics):
    start = BASE / 1e9
    return (path, "2.0", start, start + 1, 1.0, 10, sum(n for _, n in topics), "none", True, [(t, "", n, None) for t, n in topics])


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("recordings"))
    fix = ((0, 1), 37.0, -122.0, 1.0)
    rows = [message("d", "d/a.bag", 1, schemas.GPS_OLD_TOPIC, 1, gps=fix), message("d", "d/a.bag", 2, schemas.GPS_NEW_TOPIC, 2, gps=fix),
            steering("d", 3, 3, path="d/a.bag"), camera("d", 4, 4, path="d/a.bag"), camera("d", 4, 4, path="d/a.bag"), camera("d", 4, 4, path="d/a.bag")]
    messages_df(spark, rows).write.parquet(f"{path}/messages.parquet")
    topics = [(schemas.GPS_OLD_TOPIC, 1), (schemas.GPS_NEW_TOPIC, 1), (schemas.STEERING_TOPIC, 1), ("/center_camera/image_color", 1)]
    spark.createDataFrame([info("d/a.bag", topics), info("e/b.bag", [])], INFOS).write.parquet(f"{path}/bag_infos.parquet")
    spark.createDataFrame([("d/a.bag", 10), ("e/b.bag", 10)], "path string, length bigint").selectExpr(
        "*", "timestamp_ntz'2016-01-01 00:00:00' AS modification_time").write.parquet(f"{path}/bag_files.parquet")
    return path


def test_scan_keeps_both_gps_topics(spark, root):
    assert sorted(r.seq for r in message_jobs.scan_messages(spark, root).collect()) == [1, 2, 3, 4]


def test_surplus_copies_are_quarantined(spark, root, tmp_path):
    out = {r.rule: r.violations for r in message_jobs.validate_messages(spark, root, str(tmp_path / "q")).collect()}
    assert out["duplicate_rows"] == 2 and out["conflicting_duplicates"] == 0
    assert [r.seq for r in spark.read.parquet(str(tmp_path / "q/duplicate_rows")).collect()] == [4, 4]


def test_logs_without_topics_are_expected_to_hold_nothing(spark, root):
    infos = spark.read.parquet(f"{root}/bag_infos.parquet")
    got = {r.dataset: (r.export_messages, r.images) for r in cat.expected_counts(infos, cat.admit_logs(cat.log_catalog(infos))).collect()}
    assert got == {"d": (3, 1), "e": (0, 0)}


def test_counts_match_on_an_intact_recording(spark, root):
    rows = {r.dataset: r for r in export_jobs.reconcile_counts(spark, root).collect()}
    assert rows["d"].messages_match and rows["d"].images_match and rows["e"].messages_match
