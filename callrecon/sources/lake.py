"""Where jobs write: the lake folder, reliable checkpoints and run folders.

On a cluster every write goes to shared storage.  The lake folder is the
session setting ``callrecon.lake.dir``; without it, a ``callrecon-lake``
folder under the session's ``spark.checkpoint.dir``.  Nothing falls back to
a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

LAKE_SETTING = "callrecon.lake.dir"
CHECKPOINT_SETTING = "spark.checkpoint.dir"


class LakeNotConfiguredError(RuntimeError):
    """Neither a lake folder nor a checkpoint folder is configured."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session."""
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        raise LakeNotConfiguredError(f"set {CHECKPOINT_SETTING} to a shared folder")
    return root


def lake_root(spark: SparkSession) -> str:
    """The lake folder jobs write their tables under."""
    root = spark.conf.get(LAKE_SETTING, None)
    return root or os.path.join(checkpoint_root(spark), "callrecon-lake")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext at the session's checkpoint folder if it has none."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, job: str, key: str | None = None) -> str:
    """A folder for one run of ``job``.

    With ``key`` the folder is stable for equal keys, so a restarted run
    finds its own earlier progress; without it every run gets a new folder.
    """
    from callrecon import __version__

    leaf = hashlib.sha256(f"{key}|{__version__}".encode()).hexdigest()[:16] if key is not None else uuid.uuid4().hex
    return os.path.join(lake_root(spark), job, leaf)
