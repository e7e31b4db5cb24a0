"""Session settings and the shared working folder of a job."""

from __future__ import annotations

import gc
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Whether Spark deletes the shuffle files of a query as soon as it ends.
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(app_name: str = "kestrel", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  max_partition_bytes: str | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution and no web UI.

    On a cluster leave ``master`` unset and let the launcher decide; ``shuffle_partitions``
    should then be sized so one shuffle partition holds roughly 128-256 MB, and
    ``max_partition_bytes`` (for example ``"256m"``) sets how much file data one scan task reads.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if max_partition_bytes:
        builder = builder.config("spark.sql.files.maxPartitionBytes", max_partition_bytes)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a full URI on the file system that Spark itself resolves it to."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.makeQualified(hadoop_path).toString()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, as a full URI.

    Jobs write their tables, exports and streaming checkpoints below it, so every executor
    sees them and a lost executor loses nothing. Only a local session without the setting
    gets a fresh folder of its own; a cluster session must name one.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs")
        root = f"file://{tempfile.mkdtemp(prefix='kestrel-')}"
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return qualified(spark, root)


def new_folder_name(start: str) -> str:
    """A folder name that begins with ``start`` and that nothing else uses."""
    return f"{start}-{uuid.uuid4().hex[:12]}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the shared root, as a full URI."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{shared_root(spark)}/{new_folder_name(job)}")
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
    return path.toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that Spark resolves it to."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the reloaded frame."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as parquet below a run folder and return the written table.

    Later steps read the files instead of recomputing the plan, a lost executor costs only its
    own unfinished tasks, and Spark knows the size of what it reads back. The shuffle files of the
    plan are deleted when it is written, so they do not lie beside those of the next step.
    """
    conf = df.sparkSession.conf
    before = conf.get(CLEANUP_CONF, None)
    conf.set(CLEANUP_CONF, "true")
    try:
        df.write.parquet(f"{folder}/{name}")
    finally:
        if before is None:
            conf.unset(CLEANUP_CONF)
        else:
            conf.set(CLEANUP_CONF, before)
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now; it does so once the driver has
    collected the plans that used them."""
    gc.collect()
    spark._jvm.System.gc()
