"""Session settings and scratch locations shared by the jobs.

Jobs that write intermediate tables, checkpoints or sinks put them under the shared
folder named by ``spark.checkpoint.dir``. On a cluster that folder is set by the
cluster's configuration and lives on shared storage; a local session without it gets
a fresh folder of its own under the system temp directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Settings a stateful streaming query needs before its first start.
STATEFUL_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
}

# A union of two inputs with equal partitioning claims to have it too, but adaptive execution may merge the
# partitions of each input differently. Keyed work on such a union would then miss rows of its keys.
UNION_PARTITIONING = "spark.sql.unionOutputPartitioning"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. Where a local session leaves it unset, a
    new folder is made and registered as the checkpoint dir; on a cluster that is an error,
    since executors would each write to their own disks.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="keyflux-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared root for one run of a job; Spark's writers create it."""
    root = shared_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_stateful_settings(spark: SparkSession) -> None:
    """Set what a stateful streaming query needs, keeping values already chosen."""
    for k, v in STATEFUL_SETTINGS.items():
        cur = spark.conf.get(k, None)
        if k == "spark.sql.streaming.stateStore.providerClass" and cur != v:
            spark.conf.set(k, v)
        elif cur is None:
            spark.conf.set(k, v)
    deal_unions_anew(spark)


def deal_unions_anew(spark: SparkSession) -> None:
    """Have keyed work on unions shuffle them, also where their inputs are already dealt by key."""
    spark.conf.set(UNION_PARTITIONING, "false")


def conf_int(spark: SparkSession, key: str, default: int) -> int:
    """An integer tuning setting from the session, or its default."""
    v = spark.conf.get(key, None)
    return int(v) if v not in (None, "") else default


_SHIPPED_CONF = "keyflux.executorPackage"


def ship_package(spark: SparkSession) -> None:
    """Make this package's functions usable by Python workers (once per session).

    Jobs whose Python step runs outside the driver's interpreter (Arrow batch
    functions, stateful processors) call this before building their plan. The
    package's classes and functions are then pickled by value, so executors and
    Spark's own helper processes need no installed copy of the package.
    """
    if spark.conf.get(_SHIPPED_CONF, None):
        return
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])
    spark.conf.set(_SHIPPED_CONF, "by-value")
