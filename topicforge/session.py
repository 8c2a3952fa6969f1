"""Where jobs keep what they write: fitted models, prepared corpora,
stream checkpoints and sink tables.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session that has none gets a fresh
private folder of its own (and it is registered as the checkpoint
directory); a cluster session without the setting is an error, because a
machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="topicforge-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``work_path(spark, 'models', 'lda')``."""
    return "/".join([shared_dir(spark), "topicforge", *parts])


def input_path(spark: SparkSession, name: str, *tables: str) -> str:
    """A path for what is derived from the files of ``tables``. It changes when
    a file is added, removed or replaced, so state of other data, or of an older
    version, is never taken for this one's. Only file listings are read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(tables))
    number = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    version = files.agg(F.sum(number)).first()[0] or 0
    return work_path(spark, name, f"{int(version) % 2 ** 64:016x}")
