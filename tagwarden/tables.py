"""Table access and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Tables of the screening service, one Parquet dataset each under a base folder.
TABLES = (
    "payload_list",
    "training_texts",
    "test_texts",
    "ragged_lines",
    "message_posts",
    "stored_messages",
    "raw_requests",
    "request_log",
    "training_curves",
    "model_schema",
)


def read_table(spark: SparkSession, base_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Read one table; with ``spread``, a table stored in fewer splits than the
    cluster has cores is redistributed so per-row work uses every core.

    Jobs ask for it only where heavy per-row work (features, scoring) comes
    before any shuffle.  Large tables have many splits and are returned as
    read, so no shuffle is added at scale.
    """
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    return spread_thin(df) if spread else df


def spread_thin(df: DataFrame) -> DataFrame:
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores * 2)
    return df


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and return a frame reading it.

    The rows are cached while the checkpoint is written, so they are computed
    once, and the cache is dropped as soon as the checkpoint exists.
    """
    shared_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Models, written tables and streaming checkpoints go below it, so they
    survive the loss of any executor.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path and not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        # A single-machine session has no shared storage to name; its own
        # scratch folder plays that part.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tagwarden-"))
        path = sc.getCheckpointDir()
    return str(path).rstrip("/")


# Raised when saved models, tables or stream state of earlier code can no longer be read.
FORMAT_VERSION = 3


def output_dir(spark: SparkSession, base_dir: str, job: str) -> str:
    """Folder for one job's written output (models, tables, stream checkpoints).

    It is keyed by the input folder and FORMAT_VERSION, so models and stream
    checkpoints outlive changes of the code.
    """
    key = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/tagwarden/v{FORMAT_VERSION}/{key}/{job}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; other troubles than its absence raise."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(conf).exists(target)


def qualified_path(spark: SparkSession, path: str) -> str:
    """A path with its file system, written as Spark writes the paths of files that it reads."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(conf).makeQualified(target).toString()
