"""Shared-folder resolution and the create-once markers the writers rely on."""

from __future__ import annotations

from ledgerloom.session import (
    list_children,
    new_work_dir,
    read_marker,
    shared_dir,
    unique_name,
    write_marker,
)


def test_shared_dir_is_the_session_checkpoint_folder(spark):
    folder = shared_dir(spark)
    assert folder == spark.sparkContext.getCheckpointDir()
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(folder.rstrip("/") + "/job-")


def test_markers_are_created_once(spark, scratch):
    marker = f"{scratch}/committed/000000000001"
    assert write_marker(spark, marker, "first")
    assert not write_marker(spark, marker, "second")
    assert read_marker(spark, marker) == "first"
    assert read_marker(spark, f"{scratch}/committed/missing") is None
    visible = [n for n in list_children(spark, f"{scratch}/committed") if not n.startswith(".")]
    assert visible == ["000000000001"]


def test_unique_names_differ():
    names = {unique_name("x") for _ in range(100)}
    assert len(names) == 100 and all(n.startswith("x-") for n in names)
