"""Jobs that write files, over one hand-made drive (all rows are made up). Folders are named by URIs."""

import pytest

from drivelog import schemas
from drivelog.plans import dump_jobs, export_jobs

from tests.builders import BASE, camera, message, messages_df, steering
from tests.test_images import png
from tests.test_small_recordings import INFOS, info

PATH = "d/a.bag"
CENTER = "/center_camera/image_color"
PNG = "bgr8; png compressed bgr8"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("drive"))
    pixels = ("", "bgr8", 2, 2, 6, bytes(range(12)))
    rows = [steering("d", i, i, angle=float(i), path=PATH) for i in range(12)]
    rows += [camera("d", 20 + i, 20 + i, path=PATH) for i in range(3)]
    rows += [camera("d", 30, 20, side="left", path=PATH), camera("d", 40, 20, path=PATH),
             message("d", PATH, 41, CENTER, 41, "center_camera", image=(None, *pixels[1:])),
             message("d", PATH, 42, CENTER + "/compressed", 42, "center_camera", image=(PNG, None, None, None, None, png(4, 3, 3, 9))),
             message("d", PATH, 43, CENTER + "/compressed", 43, "center_camera", image=(PNG, None, None, None, None, b"no image"))]
    messages_df(spark, rows).write.parquet(f"{path}/messages.parquet")
    topics = [(schemas.STEERING_TOPIC, 12), (CENTER, 5), ("/left_camera/image_color", 1), (CENTER + "/compressed", 2)]
    spark.createDataFrame([info(PATH, topics)], INFOS).write.parquet(f"{path}/bag_infos.parquet")
    spark.createDataFrame([(PATH, 10)], "path string, length bigint").selectExpr(
        "*", "timestamp_ntz'2016-01-01 00:00:00' AS modification_time").write.parquet(f"{path}/bag_files.parquet")
    return path


def test_dump_names_the_files_it_writes(spark, root, tmp_path):
    rows = {r.filename: r for r in dump_jobs.dump_dataset(spark, root, f"file://{tmp_path}/dump", fmt="png").collect()}
    on_disk = {str(p.relative_to(tmp_path / "dump/frames/d")) for p in (tmp_path / "dump/frames").rglob("*.png")}
    assert set(rows) == on_disk and len(rows) == 6
    last = rows[f"center/{BASE + 42}.png"]
    assert (last.width, last.height, last.angle, last.lat) == (4, 3, 11.0, 0.0)
    assert [r.seq for r in spark.read.parquet(f"{tmp_path}/dump/quarantine").collect()] == [43]


def test_shards_follow_their_plan(spark, root, tmp_path):
    (plan,) = export_jobs.plan_shards(spark, root, per_shard=3, split="train").collect()
    assert tuple(plan) == ("train", 7, 2, 1, "-of-00001")
    files = {r.shard: tuple(r)[1:] for r in export_jobs.write_examples(spark, root, f"file://{tmp_path}/out", per_shard=3, split="train").collect()}
    assert files == {"train-00000-of-00001": (4, BASE + 20, BASE + 21), "train-00001-of-00001": (3, BASE + 22, BASE + 42)}
    assert {p.name for p in (tmp_path / "out/records").iterdir() if not p.name.startswith(".")} == set(files)


def test_validation_sets_hold_center_frames(spark, root):
    rows = sorted(export_jobs.export_validation(spark, root, per_shard=3).collect(), key=lambda r: (r.shard, r.offset))
    assert [(r.seq, r.shard[-14:], r.offset) for r in rows] == [
        (20, "00000-of-00001", 0), (40, "00000-of-00001", 1), (21, "00000-of-00001", 2),
        (22, "00001-of-00001", 0), (41, "00001-of-00001", 1), (42, "00001-of-00001", 2)]
    assert all(r.shard.startswith("validation-") for r in rows)
