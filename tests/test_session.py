"""The shared folder and staging: only folders the library wrote itself are ever deleted."""

import pathlib

from switchboard.session import discard, shared_dir, stage_with_path


def test_discard_removes_only_own_folders(spark, tmp_path):
    foreign = tmp_path / "given"
    foreign.mkdir()
    (foreign / "keep.txt").write_text("made by the test")
    staged, path = stage_with_path(spark.range(5), "test")
    assert staged.count() == 5
    discard(spark, [str(foreign), path])
    assert (foreign / "keep.txt").exists()
    assert not pathlib.Path(path.replace("file:", "")).exists()
    discard(spark, [path])   # already gone: nothing happens


def test_shared_dir_comes_from_the_session(spark):
    assert shared_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
