"""Session helpers: where reliable checkpoints and table snapshots go.

On a cluster the shared folder comes from ``spark.checkpoint.dir``. Only a local session
without that setting (tests, a laptop) gets a private folder created here.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and snapshots, making sure checkpointing works."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.getCheckpointDir() is not None:
        # Set by the application through setCheckpointDir; it ends in a per-context uuid.
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    key = sc.applicationId
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="civload-")
        sc.setCheckpointDir(_LOCAL_FALLBACK[key])
    return _LOCAL_FALLBACK[key]


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run's snapshots; never reused."""
    return f"{shared_dir(spark)}/civload/{purpose}/{uuid.uuid4().hex}"
