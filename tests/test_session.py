"""The shared working folder and run folders."""

from __future__ import annotations

from shoplens.session import run_dir, shared_dir


def test_run_folders_are_fresh_and_under_the_shared_folder(spark):
    root = shared_dir(spark)
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert root and first.startswith(root + "/shoplens/job/") and first != second
