from pathlib import Path

from drivelog.plans.staging import release_stages, stage
from drivelog.session import checkpoint_root


def test_released_stages_are_gone_and_other_files_stay(spark):
    release_stages(spark)
    stage(spark.range(5), "numbers")
    folder = Path(checkpoint_root(spark).removeprefix("file://")) / "drivelog-stage"
    other = folder / "kept.txt"
    other.write_text("not a stage")
    assert len(list(folder.glob("numbers-*"))) == 1
    assert release_stages(spark) == 1
    assert not list(folder.glob("numbers-*")) and other.exists()
    assert release_stages(spark) == 0
