"""Working folders come from the session's checkpoint setting; lineage cuts go there too."""

import os
import time
from pathlib import Path

from pyspark.sql import functions as F

from kestrel.session import CLEANUP_CONF, cut_lineage, path_exists, qualified, run_folder, shared_root, stored


def test_run_folders_are_new_and_below_the_shared_root(spark):
    root = shared_root(spark)
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first != second
    assert os.path.dirname(first) == root.rstrip("/") and first.startswith("file:")
    assert os.path.isdir(first.removeprefix("file:"))


def test_cut_lineage_keeps_rows_and_drops_the_plan(spark):
    df = spark.range(100).withColumn("twice", F.col("id") * 2)
    cut = cut_lineage(df)
    assert cut.agg(F.sum("twice")).first()[0] == 9900
    assert "Range" not in cut._jdf.queryExecution().optimizedPlan().toString()


def test_a_stored_step_leaves_no_shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()

    def shuffle_files():
        return {path for folder in folders for path in Path(folder.getPath()).rglob("shuffle_*.data")}

    before, setting = shuffle_files(), spark.conf.get(CLEANUP_CONF, None)
    rows = stored(spark.range(1000).repartition(4, "id"), run_folder(spark, "job"), "rows")
    end = time.monotonic() + 5
    while shuffle_files() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not shuffle_files() - before
    assert rows.count() == 1000
    assert spark.conf.get(CLEANUP_CONF, None) == setting


def test_path_exists_for_local_paths(spark, scratch):
    assert path_exists(spark, scratch)
    assert not path_exists(spark, os.path.join(scratch, "missing"))


def test_paths_without_a_scheme_follow_the_default_file_system(spark, scratch):
    """With another default file system, a bare path is looked up there and not on the local disk."""
    conf = spark._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.viewfs.mounttable.shelf.link./jobs", f"file://{scratch}")
    conf.set("fs.defaultFS", "viewfs://shelf/")
    try:
        spark.range(3).write.parquet("/jobs/rows")
        assert path_exists(spark, "/jobs/rows") and not os.path.exists("/jobs/rows")
        assert qualified(spark, "/jobs/rows") == "viewfs://shelf/jobs/rows"
    finally:
        conf.set("fs.defaultFS", before)
