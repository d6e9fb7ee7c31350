"""Stage tables: built once, reused while complete, rebuilt beside an unfinished attempt."""

import os
import tempfile

from emberpanel.plans import staged
from emberpanel.session import STAGE_DIR_CONF
from emberpanel.sources.stages import complete_attempt, stage


def test_stage_is_reused_and_unfinished_attempts_are_left_alone(spark):
    root = tempfile.mkdtemp(prefix="emberpanel-stage-test-")
    calls = []

    def build():
        calls.append(1)
        return spark.range(5).withColumnRenamed("id", "x")

    first = stage(spark, "numbers", build, ["input-a"], stage_dir=root)
    again = stage(spark, "numbers", build, ["input-a"], stage_dir=root)
    assert len(calls) == 1
    assert sorted(r["x"] for r in again.collect()) == sorted(r["x"] for r in first.collect()) == list(range(5))

    # An attempt that stopped before its commit marker is never read and never removed.
    folder = os.path.dirname(complete_attempt(spark, os.path.join(root, "numbers", os.listdir(
        os.path.join(root, "numbers"))[0])).replace("file:", ""))
    unfinished = os.path.join(folder, "stopped-attempt")
    os.makedirs(unfinished)
    with open(os.path.join(unfinished, "part-00000.parquet"), "w") as f:
        f.write("not parquet")
    assert stage(spark, "numbers", build, ["input-a"], stage_dir=root).count() == 5
    assert len(calls) == 1 and os.path.exists(unfinished)

    # Other inputs make another stage.
    stage(spark, "numbers", build, ["input-b"], stage_dir=root)
    assert len(calls) == 2


def test_only_the_cleaning_report_copies_the_landed_detections(spark, sf0001):
    before, root = spark.conf.get(STAGE_DIR_CONF), tempfile.mkdtemp(prefix="emberpanel-stage-test-")
    spark.conf.set(STAGE_DIR_CONF, root)
    try:
        staged.clean(spark, sf0001)
        assert "clean_detections" in os.listdir(root) and "raw_detections" not in os.listdir(root)
        staged.clean(spark, sf0001, report=True)
        assert "raw_detections" in os.listdir(root)
    finally:
        spark.conf.set(STAGE_DIR_CONF, before)
