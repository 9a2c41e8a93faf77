"""Session settings and the shared folder for written tables.

Jobs that write tables (logs, summaries, snapshots, stream checkpoints) put them
under the folder the cluster names in ``spark.checkpoint.dir``; it must be on
shared storage so that every executor, and a restarted driver, sees the same
files. A local session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

# Settings the jobs are designed around. Adaptive execution re-plans joins and
# coalesces or splits shuffle partitions at run time; skew handling splits a
# hot join key over several tasks. Times are wall-clock text with no zone, so
# the session zone is pinned to UTC to keep any timestamp cast from shifting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    STATE_STORE: (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None,
    app_name: str = "paysift",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings.setdefault("spark.ui.enabled", "false")
    settings.setdefault("spark.ui.showConsoleProgress", "false")
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, whatever the session's setting.

    A stream takes over the settings when it starts, so the session's own is put back after.
    """
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, RECOMMENDED_CONF[STATE_STORE])
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def shared_dir(spark: SparkSession) -> str:
    """The folder for written tables, taken from ``spark.checkpoint.dir``.

    Where the setting is absent, a local session gets a temporary folder and a
    cluster session is refused: a machine-local folder is invisible to other
    executors and lost with the machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "before running jobs that write tables"
            )
        base = tempfile.mkdtemp(prefix="paysift-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/paysift/{name}-{uuid.uuid4().hex[:12]}"
