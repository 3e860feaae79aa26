"""Defaults shared by the operators, and the per-run work area."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Weights of the impact score: citations, references, co-authors.
CITATION_WEIGHT = 0.4
REFERENCE_WEIGHT = 0.2
COAUTHOR_WEIGHT = 0.1
# Each normalised metric is scaled to 0..10 before weighting.
METRIC_SCALE = 10
# Source weights: archived records count 1, journal articles 1.5.
RECORD_SOURCE_WEIGHT = 1.0
ARTICLE_SOURCE_WEIGHT = 1.5
# Inclusive quarter range of the dense trend grid.
TREND_START = (2018, 1)
TREND_END = (2023, 4)
# Decimal places kept on every score and summed score.
SCORE_DECIMALS = 4


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs: the same one in every call.

    Uses ``spark.checkpoint.dir`` from the session, else the folder given to
    ``setCheckpointDir``.  Only a local session with neither gets a fresh
    private folder, so tests and single-machine runs work; a cluster must
    name a shared folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not root and not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="citelens-"))
    # Spark keeps its checkpoints in a folder of its own below the one it was given.
    return (root or context.getCheckpointDir().rstrip("/").rpartition("/")[0]).rstrip("/")


def work_area(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/citelens/{name}-{uuid.uuid4().hex[:12]}"


def lasting_area(spark: SparkSession, name: str, folder: str) -> str:
    """The folder of job ``name`` over input ``folder``: the same in every run.

    Stream positions and stored results live here, so a later run goes on
    where the last one stopped.
    """
    return f"{checkpoint_root(spark)}/citelens/{name}-{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:12]}"
