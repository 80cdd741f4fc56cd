"""Session-level helpers: the shared work folder and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output.

    Taken from ``spark.checkpoint.dir``; jobs that persist intermediate
    tables put them under it, so every executor can read them back.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        # A local session is its own cluster: one scratch folder per context
        # is shared by all of its tasks.
        key = spark.sparkContext.applicationId
        if key not in _LOCAL_DIRS:
            _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="vitrine-")
        base = _LOCAL_DIRS[key]
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/vitrine/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make the shared folder the RDD checkpoint folder, if none is set yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/vitrine/checkpoints")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: materialise ``df`` in the shared folder.

    Used by iterative jobs so a lost executor recomputes from the saved
    table instead of replaying every earlier iteration.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
