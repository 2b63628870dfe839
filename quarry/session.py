"""Session helpers: a local session for tests and scripts, and shared folders.

Jobs read folders from the session rather than inventing machine-local paths:
lineage is cut and written tables go under ``spark.checkpoint.dir`` when the
cluster names it, else under ``spark.sql.warehouse.dir``; both are shared
locations on a cluster.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def local_session(app: str = "quarry", cores: int | str = "*",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session tuned for small data; the UI stays off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]").appName(app)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir is not None and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names.

    Where none is set, a local session gets a new temporary folder; on a
    cluster that would lose data, so there it is an error.
    """
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
        d = tempfile.mkdtemp(prefix="quarry-checkpoints-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the session's checkpoint folder.

    Used between iterations of loops (k-means) so plans do not grow and a lost
    executor does not force recomputation from the start.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def output_root(spark: SparkSession) -> str:
    """Folder for written tables: the session's warehouse folder."""
    return spark.conf.get("spark.sql.warehouse.dir").replace("file:", "", 1) if \
        spark.conf.get("spark.sql.warehouse.dir").startswith("file:") else \
        spark.conf.get("spark.sql.warehouse.dir")


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder for written tables.

    ``spark.checkpoint.dir`` when the cluster names one (its root, stable
    across applications, so restartable jobs find their progress again);
    else the parent of the context's checkpoint folder, which Spark suffixes
    with an application id; else ``spark.sql.warehouse.dir``.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d and spark.sparkContext.getCheckpointDir():
        d = os.path.dirname(spark.sparkContext.getCheckpointDir().rstrip("/"))
    if d:
        return d.replace("file:", "", 1) if d.startswith("file:") else d
    return output_root(spark)


def job_folder(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """``out_dir`` if given, else ``<shared folder>/quarry/<job>``."""
    if out_dir:
        return out_dir
    return os.path.join(shared_root(spark), "quarry", job)


def input_job_folder(spark: SparkSession, job: str, data_dir: str, out_dir: str | None = None) -> str:
    """``out_dir`` if given, else a folder for this job and this input, so that jobs on other inputs keep theirs."""
    tag = hashlib.md5(os.path.abspath(data_dir).encode()).hexdigest()[:10]
    return job_folder(spark, f"{job}_{tag}", out_dir)


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


# Rows per partition of a cached working set: iterative algorithms run one job
# per iteration, so tiny partitions only add scheduling overhead.
ROWS_PER_PARTITION = 100_000


def sized_cache(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> tuple[DataFrame, int]:
    """Cache ``df`` in about one partition per ``rows_per_partition`` rows.

    Returns the cached frame and its row count.  The cache is recomputed from
    lineage if an executor holding it is lost.
    """
    n = df.count()
    parts = max(1, -(-n // rows_per_partition))
    # a shuffle, not coalesce: coalesce would also shrink the upstream stage
    out = df.repartition(parts).persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out, n


_MEMO: dict[tuple, tuple[str, object]] = {}


def folder_state(spark: SparkSession, folder: str) -> str:
    """A digest of the names, sizes and modification times of all files under ``folder``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
    seen = []
    while files.hasNext():
        f = files.next()
        seen.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(seen)).encode()).hexdigest()


def session_memo(spark: SparkSession, key: tuple, data_dir: str, build):
    """Build a deterministic intermediate once per application, key and state of the data folder.

    Used for results several reports share within one session (a fitted
    model, a prepared split).  When a file under ``data_dir`` changes, the
    result is built anew and the old one forgotten.  ``build`` should return
    checkpointed frames: Spark would answer later queries on the same path
    from persisted ones, even after the files have changed.
    """
    k = (spark.sparkContext.applicationId, os.path.abspath(data_dir), *key)
    state = folder_state(spark, data_dir)
    if k not in _MEMO or _MEMO[k][0] != state:
        _MEMO[k] = (state, build())
    return _MEMO[k][1]


def clear_session_memo(spark: SparkSession) -> None:
    """Forget the shared fits of this application."""
    app = spark.sparkContext.applicationId
    for k in [k for k in _MEMO if k[0] == app]:
        del _MEMO[k]
