"""A stored copy is replaced whole and stays readable when a later one fails."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripstar.plans.snapshot import Snapshot
from tripstar.session import work_dir
from tripstar.sources import fs


def test_one_current_copy(spark):
    root = work_dir(spark, "snapshot")
    with pytest.raises(ValueError):
        Snapshot(spark, root).read()
    first = Snapshot(spark, root)
    for n in (3, 5, 4):
        first.replace(spark.range(n))
    assert Snapshot(spark, root).read().count() == 4
    assert len(fs.child_dirs(spark, f"{root}/copies")) == 1


def test_a_failed_copy_leaves_the_old_one(spark):
    root = work_dir(spark, "snapshot")
    Snapshot(spark, root).replace(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        Snapshot(spark, root).replace(spark.range(9).select(F.raise_error(F.lit("stopped")).cast("long").alias("id")))
    assert Snapshot(spark, root).read().count() == 3
