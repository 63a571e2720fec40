"""Session settings every job relies on."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Event dates, window bounds and zone-less result columns are all defined
    in UTC, so every job calls this before building its plan.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)


HDFS_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_settings(spark: SparkSession) -> dict[str, str]:
    """Settings that streams are started with.

    - By default a micro-batch drops late rows against the previous batch's
      watermark, but the first batch after a restart uses the current one, so
      a stopped and restarted query can drop rows an uninterrupted run keeps.
      Using the current watermark in every batch gives the same drops either
      way. (It rules out chaining several stateful operators in one query,
      which no job here does.)
    - Tasks merge their rows into sessions before the shuffle, so a user
      sending a large share of a micro-batch adds a few partial sessions per
      task and not every event.
    - State lives in RocksDB unless another store was chosen: the default
      store holds every state row on the JVM heap. A restarted query keeps the
      store its checkpoint recorded.
    """
    settings = {
        "spark.sql.streaming.statefulOperator.allowMultiple": "false",
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    }
    store = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(store, HDFS_STATE_STORE) == HDFS_STATE_STORE:
        settings[store] = ROCKSDB_STATE_STORE
    return settings


@contextmanager
def settings_during(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply settings inside the ``with`` block and put the session back afterwards."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``; jobs never fall back to a
    machine-local folder, since executors on other hosts could not see it.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        # A single-machine session (tests, notebooks) may use a fresh local
        # folder; a cluster must name a shared one.
        root = tempfile.mkdtemp(prefix="eventide-")
        spark.conf.set("spark.checkpoint.dir", root)
        sc.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/eventide/{name}-{uuid.uuid4().hex[:12]}"
