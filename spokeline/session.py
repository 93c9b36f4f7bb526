"""Session helpers: the shared work folder, size-checked broadcasts and bounded batches."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Bytes of rows handed to Python at once, so that a task's memory doesn't grow with the size of a row.
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Hand rows to Python in batches of at most ``BATCH_BYTES`` from now on in this session.

    A larger row comes alone. A result is computed when it is written, so the setting outlives the call.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Job outputs, streaming checkpoints and lineage cuts of registered queries
    live under it, never in a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared root for one run of job ``name``."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpoints at ``spark.checkpoint.dir`` when only the setting is given."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(spark) + "/rdd-checkpoints")


def cut_lineage(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder and drop its lineage."""
    ensure_checkpoint_dir(spark)
    return df.checkpoint(eager=True)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    fs, p = _hadoop_path(spark, path)
    return fs.exists(p)


def list_subfolders(spark: SparkSession, path: str) -> list:
    """Names of the folders directly under ``path`` (empty when it does not exist)."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only after checking the row count; otherwise leave the join to the planner.

    The frame is checkpointed first so the count and the join read the same
    materialised rows.
    """
    spark = df.sparkSession
    df = cut_lineage(spark, df)
    return F.broadcast(df) if df.count() <= max_rows else df
