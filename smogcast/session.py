"""Session helpers: building a session and locating the shared folder jobs write state into."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "smogcast", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC session clock, adaptive execution)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage. Only a local-mode session without the
    setting gets a fresh private folder, which is then recorded on the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="smogcast-state-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def state_dir(spark: SparkSession, job: str, fresh: bool = True) -> str:
    """A folder for one job's tables under the shared checkpoint root.

    ``fresh=True`` gives a new folder per run (the caller owns and may clear it); ``fresh=False``
    gives the job's stable folder, reused across runs for restartable jobs.
    """
    root = checkpoint_root(spark)
    name = f"{job}-{uuid.uuid4().hex[:12]}" if fresh else job
    return root.rstrip("/") + "/smogcast/" + name


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` to its end: Spark's commit marker is there."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def complete_tables(spark: SparkSession, folder: str) -> list[str]:
    """Names of the tables in ``folder`` that were written to their end, in order."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(f.getPath().getName() for f in files.listStatus(path)) if files.exists(path) else []
    return [n for n in names if is_complete(spark, f"{folder}/{n}")]


def saved_once(spark: SparkSession, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table saved under ``name``, which ``build`` makes if there is none yet.

    Every attempt writes to a folder of its own and counts only when complete, so neither a stop nor a
    second job at the same time can leave half a table.
    """
    folder = state_dir(spark, name, fresh=False)
    done = complete_tables(spark, folder)
    if not done:
        done = [uuid.uuid4().hex]
        build().write.parquet(f"{folder}/{done[0]}")
    return spark.read.parquet(f"{folder}/{done[0]}")


def cut_lineage(df, spark: SparkSession | None = None):
    """Materialise ``df`` reliably (``checkpoint``) so later stages do not recompute it.

    The checkpoint lands in the shared folder, so a lost executor does not lose it.
    """
    spark = spark or df.sparkSession
    checkpoint_root(spark)
    return df.checkpoint(eager=True)
