"""Session helpers: recommended settings and shared working folders.

Jobs that write intermediate tables, checkpoints or outputs put them under
the folder the cluster names in ``spark.checkpoint.dir``.  That folder must
be on shared storage (HDFS, S3, a network file system) so that a lost
executor does not lose the data.  Only a local-mode session without the
setting gets a fresh scratch folder, which is what tests and single-machine
runs use.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Settings that suit the jobs of this package on a large cluster.  Adaptive
#: execution re-plans joins from runtime sizes, coalesces small shuffle
#: partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Page bodies can exceed 50 KB; smaller Arrow batches bound the memory
    # of the Python worker that parses them.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.ui.enabled": "false",
    # Streaming aggregates keep one row per station (or station-year) with
    # no watermark; RocksDB keeps that state on local disk instead of the
    # executor heap, and checkpoints only the changes.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


#: Bytes of an Arrow batch sent to Python while a table is written.  Spark's own
#: bound of 64 MB would be held several times by each task.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Bound the Arrow batches of queries that run inside by :data:`BATCH_BYTES`."""
    before = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, before)


def build_session(master: str | None = "local[*]", app_name: str = "skylark",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with :data:`RECOMMENDED_CONF` applied.

    ``master=None`` leaves the master to ``spark-submit``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder comes from ``spark.checkpoint.dir`` (or one already set on the
    SparkContext).  A local-mode session without one gets a fresh scratch
    folder; a cluster session without one is an error, because a folder on
    one machine would not survive the loss of that machine.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # sessions without a local SparkContext
        sc = None
    current = sc.getCheckpointDir() if sc is not None else None
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = sc.master if sc is not None else spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(HDFS, S3 or a network file system) before running these jobs")
        configured = tempfile.mkdtemp(prefix="skylark-checkpoints-")
    if sc is None:
        return configured.rstrip("/")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new, unused folder path under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
