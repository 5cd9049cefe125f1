"""Shared storage for a job's intermediate and output tables.

Jobs that cut lineage or write results use the shared folder the cluster names in
`spark.checkpoint.dir`, never a machine-local temporary folder, so a lost executor
can be replaced without losing finished work.
"""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Taken from `spark.checkpoint.dir`, else from a checkpoint folder already set on
    the context. Only a local-mode session (one machine, as in tests) without either
    gets a fresh temporary folder; a cluster session without one is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getConf().get(CHECKPOINT_SETTING, None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_SETTING} is not set; name a shared folder for the cluster")
        root = tempfile.mkdtemp(prefix="brigade-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/brigade/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once into a Parquet table below the shared checkpoint folder and
    read it back, cutting its lineage.

    Used where several outputs derive from one verdict, or an iterative job would
    otherwise grow its plan every round. The stored copy survives lost executors.

    Nothing reads the shuffles behind a stored copy again. So the session is set to remove
    the shuffle files of every finished query, which else pile up over a job's stages.
    """
    spark = df.sparkSession
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    path = f"{checkpoint_root(spark)}/brigade/stage-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def side_by_side(spark: SparkSession, *jobs: Callable) -> list:
    """Run `jobs`, none of which needs another's result, at the same time; their results in order.

    Jobs of many short stages leave most of the cluster idle when they run one after the other.
    """
    with ThreadPoolExecutor(len(jobs)) as threads:
        return [f.result() for f in [threads.submit(inheritable_thread_target(spark)(job)) for job in jobs]]
