"""Session settings that the jobs expect, and checkpoint-folder handling."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (partition coalescing and
# skew-join splitting), no web UI, Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "chatlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    On a cluster leave ``master`` unset so that spark-submit decides; size
    ``shuffle_partitions`` to the data (about 128 MB of shuffle per task).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    A fallback is only used, and then set, where the session has none (as in
    tests).  Raises when neither is given, because a machine-local folder is
    not safe once executors can be lost.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if fallback is None:
        raise ValueError("spark.checkpoint.dir is not set; pass a shared folder")
    sc.setCheckpointDir(fallback)
    return sc.getCheckpointDir() or fallback


def session_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session.

    Where it is unset, a session that runs in one process gets one under its
    warehouse folder; on a cluster this raises, as executors share no local folder.
    """
    alone = re.match(r"local(\[|$)", spark.sparkContext.master)
    fallback = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_chatlens_checkpoints"
    return checkpoint_dir(spark, fallback if alone else None)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the session's checkpoint folder."""
    return f"{session_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
