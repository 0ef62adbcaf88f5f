"""The shared work folder."""

from __future__ import annotations

import os

from kestrel.session import checkpoint_root, new_work_dir


def test_work_dirs_live_under_the_checkpoint_folder_and_are_unique(spark):
    root = checkpoint_root(spark)
    root = root[len("file:"):] if root.startswith("file:") else root
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b
    assert os.path.dirname(a) == root.rstrip("/") and os.path.dirname(b) == root.rstrip("/")
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
