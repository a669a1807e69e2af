"""Session-level helpers: where tables live and where jobs may write.

Jobs that write intermediate or result tables put them under the shared folder
the cluster names in ``spark.checkpoint.dir``. That folder is visible to every
executor, so a lost executor never takes written data with it. The library
never sets the folder itself; callers (or tests) set it when it is unset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of a stored table ``name`` (one Parquet dataset) under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_glob(data_dir: str, name: str) -> str:
    """A glob matching a stored table's files, usable as a file-stream source
    whether the table is one file or a folder of files."""
    return f"{table_path(data_dir, name)}*"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored Parquet table by name; columns are pruned later by Catalyst."""
    return spark.read.parquet(table_path(data_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: writing to a machine-local folder would
    lose data when an executor goes away.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        try:
            conf_dir = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            conf_dir = None
    if not conf_dir:
        conf_dir = spark.sparkContext.getCheckpointDir()
    if not conf_dir:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return conf_dir.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/fleetlens/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``Dataset.checkpoint`` use the shared folder from the session settings."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/fleetlens/_rdd_checkpoints")
