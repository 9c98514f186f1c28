"""Session-level helpers shared by the jobs.

* ``workspace`` gives each job run its own folder under the cluster's shared
  ``spark.checkpoint.dir``, so written tables and checkpoints survive the loss
  of an executor and never land on a machine-local disk.
* ``ship_package`` makes this package importable by Python workers before a
  pandas UDF or Python data source runs.
* ``join_dimension`` joins a fact table to a dimension table, broadcasting the
  dimension only after proving it is under a row bound.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest dimension (row count) that is broadcast to every task.  Dimensions
# here are station lists and code tables: narrow rows, so 2M rows stays well
# under a hundred megabytes.
BROADCAST_MAX_ROWS = 2_000_000

# Setting of a session that writes many timestamps: plain microseconds are faster to write and to read
# than the 12-byte values that Spark stores by default.
PLAIN_TIMESTAMPS = "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"

_SHIPPED: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, as a full address.

    It is read from ``spark.checkpoint.dir``, or from the folder given to
    ``setCheckpointDir``.  Only when neither is set (a local session on a
    laptop) is a fresh local folder made and given to the context, once.
    """
    context = _context(spark)
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="seqforge-checkpoints-")
        if context is None:
            return f"file:{root}"
        context.setCheckpointDir(f"file:{root}")
        root = context.getCheckpointDir()
    return qualified(spark, root).rstrip("/")


def _context(spark: SparkSession):
    """The SparkContext of a classic session, or None for a Spark Connect session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def hadoop_path(spark: SparkSession, path: str):
    """Hadoop file system and path, resolved just as Spark's readers resolve ``path``."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), target


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme and authority, so that Spark and Python read one place."""
    if _context(spark) is None:
        return path
    fs, target = hadoop_path(spark, path)
    return fs.makeQualified(target).toString()


def workspace(spark: SparkSession, purpose: str) -> str:
    """A new path under the checkpoint root for one job run, not yet existing.

    Results are lazy and may read it until the application ends, so it is
    removed then.
    """
    folder = f"{checkpoint_root(spark)}/seqforge/{purpose}-{uuid.uuid4().hex[:12]}"
    if _context(spark) is not None:
        fs, target = hadoop_path(spark, folder)
        fs.mkdirs(target)
        fs.deleteOnExit(target)
    return f"{folder}/data"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet in a fresh workspace folder and read it back.

    This cuts the lineage like ``checkpoint()`` (and survives the loss of an
    executor, because the folder is shared), but computes the input only once
    and keeps it columnar, so later scans prune columns and push filters.
    """
    path = workspace(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ship_package(spark: SparkSession) -> None:
    """Add this package to the Python path of every executor, once per application.

    Spark serves the archive from the driver to executors that join later, too.
    """
    sc = _context(spark)
    key = sc.applicationId if sc is not None else spark.session_id
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="seqforge-pyfiles-"), "seqforge.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    if sc is not None:
        sc.addPyFile(target)
    else:
        spark.addArtifacts(target, pyfile=True)
    _SHIPPED.add(key)


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows+1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "inner",
                   max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a large fact table to a dimension table.

    The dimension is broadcast only when it is proven to hold at most
    ``max_rows`` rows, which keeps a hot key (one station may own a third of
    the feed) inside map tasks.  A larger dimension falls back to a shuffled
    join, where adaptive execution splits skewed partitions.
    """
    if fits_broadcast(dim, max_rows):
        return fact.join(F.broadcast(dim), on, how)
    return fact.join(dim, on, how)
