"""Writing result tables so that readers only ever see complete runs.

Each output folder holds ``runs/<run_id>/<table>/`` Parquet folders and a
``_commits/<run_id>`` marker written after every table of the run is
complete. Readers resolve the newest committed run, so a rerun replaces the
visible tables at once, and a run that fails half-way leaves the previous
complete results readable. Older runs stay on storage for the retention
policy of the deployment to remove.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"
RUNS = "runs"


def work_root(spark: SparkSession) -> str:
    """Shared folder for written tables, from the session's ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage. In local mode an
    unset value is replaced by a fresh temporary folder, which is also set
    as the session's checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder for written tables")
        root = tempfile.mkdtemp(prefix="orderlens-")
        sc.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root


def saved(frame: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the session's shared checkpoint folder.

    Later steps read them from there, so they neither compute them again nor
    depend on the executors that did.
    """
    if frame.sparkSession.sparkContext.getCheckpointDir() is None:
        frame.sparkSession.sparkContext.setCheckpointDir(work_root(frame.sparkSession))
    return frame.checkpoint()


def job_folder(spark: SparkSession, job: str) -> str:
    return os.path.join(work_root(spark), "orderlens", job)


def file_system(spark: SparkSession, path: str):
    """The path and its file system, as Hadoop objects."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_run_id() -> str:
    now = _dt.datetime.now(_dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def committed_runs(spark: SparkSession, folder: str) -> list[str]:
    p, fs = file_system(spark, os.path.join(folder, COMMITS))
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if not s.getPath().getName().startswith("."))


def latest_run(spark: SparkSession, folder: str) -> str | None:
    runs = committed_runs(spark, folder)
    return runs[-1] if runs else None


def commit_run(spark: SparkSession, folder: str, run_id: str) -> None:
    p, fs = file_system(spark, os.path.join(folder, COMMITS, run_id))
    out = fs.create(p, False)
    out.close()


def run_path(folder: str, run_id: str, name: str) -> str:
    return os.path.join(folder, RUNS, run_id, name)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    w = df.write.mode(mode).format("parquet")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def publish(
    spark: SparkSession,
    folder: str,
    frames: dict[str, DataFrame],
    partition_by: dict[str, list[str]] | None = None,
    run_id: str | None = None,
) -> str:
    """Write every frame as a table of one new run, then commit the run.

    Runs are never overwritten: a retried attempt writes a fresh run id, and
    a half-written attempt stays uncommitted and invisible to readers.
    """
    run_id = run_id or new_run_id()
    for name, df in frames.items():
        write_table(df, run_path(folder, run_id, name), (partition_by or {}).get(name))
    commit_run(spark, folder, run_id)
    return run_id


def batch_run_id(query_id: str, batch_id: int) -> str:
    """Run id of a streaming batch, unique per attempt; a new checkpoint has another query id."""
    return f"{query_id}-{batch_id:012d}-{uuid.uuid4().hex[:8]}"


def batch_of_run(run_id: str) -> str:
    """What all attempts of one streaming batch share in their run ids."""
    return run_id.rsplit("-", 1)[0]


def batch_committed(spark: SparkSession, folder: str, query_id: str, batch_id: int) -> bool:
    return f"{query_id}-{batch_id:012d}" in map(batch_of_run, committed_runs(spark, folder))


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of the newest committed run in ``folder``."""
    run_id = latest_run(spark, folder)
    if run_id is None:
        raise FileNotFoundError(f"no committed results in {folder}")
    return spark.read.parquet(run_path(folder, run_id, name))
