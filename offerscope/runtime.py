"""Where jobs keep the tables and checkpoints they write.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir``
(read from the session), each run in a fresh subfolder so that concurrent or
repeated runs never collide. Without that setting they use Spark's warehouse
directory.
"""

import math
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Whole history rows that one task usually sorts at once, some 150 MB.
ROWS_PER_TASK = 500_000


def work_root(spark: SparkSession) -> str:
    """The shared folder for job tables.

    The session's ``spark.checkpoint.dir`` when set, else the context's
    checkpoint folder, else a folder inside Spark's warehouse directory
    (the shared location a cluster configures for tables).
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/offerscope-work"
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root for one run of job ``name``."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def task_count(rows: DataFrame) -> int:
    """Partitions for an exchange of ``rows``: at least one per core, and more the more rows there are.

    A session's usual number of partitions is fixed, and merged ones are
    measured compressed, so either way a task's rows would grow with the
    table. The rows are counted for this, which reads hardly anything of a
    stored table.

    Up to ``spark.shuffle.sort.bypassMergeThreshold`` partitions, scanned rows
    are written as they come; for more, each scanned piece is sorted first, and
    a piece of a well compressed file holds millions of rows. So the number
    stays there until a task would get eight times its usual rows.
    """
    context = rows.sparkSession.sparkContext
    unsorted = int(context.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    count = rows.count()
    parts = min(math.ceil(count / ROWS_PER_TASK), max(unsorted, math.ceil(count / (8 * ROWS_PER_TASK))))
    return max(context.defaultParallelism, parts)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the work root when the context has no folder yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_root(spark) + "/rdd-checkpoints")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether a table folder holds any Parquet file; a write of no rows may leave a folder without one."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return False
    files = fs.listFiles(p, True)
    while files.hasNext():
        if files.next().getPath().getName().endswith(".parquet"):
            return True
    return False


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file rather than a folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def count_files(spark: SparkSession, path: str, suffix: str = "") -> int:
    """Number of data files below ``path`` (recursively), optionally by name suffix."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(p, True)
    n = 0
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")) and name.endswith(suffix):
            n += 1
    return n
