"""Session settings and the checkpoint folder used to cut long lineages."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(app_name: str = "ludotheque", cores: int | str = "*",
                  shuffle_partitions: int = 8, checkpoint: str | None = None) -> SparkSession:
    """A local session tuned for small runs: AQE on, UI off, UTC clock.
    ``checkpoint`` names the checkpoint folder (a fresh temporary one if
    omitted, which is right only for a single machine)."""
    ckpt = checkpoint or tempfile.mkdtemp(prefix="ludotheque-ckpt-")
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .config(CHECKPOINT_CONF, ckpt)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context.

    The folder comes from ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh temporary folder; on a cluster the
    setting is required, because a folder local to one machine would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = sc.getConf().get(CHECKPOINT_CONF, None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder before running this job")
        path = tempfile.mkdtemp(prefix="ludotheque-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder name under the checkpoint folder for one run's files."""
    import uuid

    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the checkpoint folder and
    read it back: the plan runs once, and later steps start from the files, so
    their lineage is short and a lost executor recomputes nothing before it."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """``df`` as a side of joins that are always shuffled.  Spark would send a table below the
    broadcast limit through its driver, again for every join of every round."""
    return df.hint("merge")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
