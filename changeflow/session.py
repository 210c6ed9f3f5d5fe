"""Session helpers: settings the jobs rely on and the shared work folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this package is written for. AQE re-plans joins at run
# time (broadcast only when the measured side is small, split skewed partitions)
# and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# Starting points for a large cluster (hundreds of executors, tens of TB of
# topics): many initial shuffle partitions that adaptive execution coalesces
# to about 256 MB each, scan splits of the same size, skewed shuffle
# partitions split above 1 GB, and RocksDB for stream state too large for the
# executors' heaps (set before a stream's first run; it is kept in its checkpoint).
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app: str = "changeflow",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings and no web UI."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and written tables.

    On a cluster this is ``spark.checkpoint.dir`` (a folder every executor can
    reach). When the session has none, a new folder on Hadoop's default file
    system is used and registered as the checkpoint folder. That may be this
    machine's disk only if Spark runs in one process.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = path.get() if path.isDefined() else None
    if not path:
        sc = spark.sparkContext
        store = sc._jvm.org.apache.hadoop.fs.FileSystem.get(sc._jsc.hadoopConfiguration())
        if store.getUri().getScheme() != "file":
            path = f"{store.getHomeDirectory()}/changeflow-{uuid.uuid4().hex}"
        elif re.fullmatch(r"local(\[[^-]*\])?", sc.master):
            path = tempfile.mkdtemp(prefix="changeflow-")
        else:
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the work folder for one run of ``job``."""
    return f"{work_dir(spark)}/changeflow/{job}/{uuid.uuid4().hex}"


def table_path(base_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return os.path.join(base_dir, f"{name}.parquet")


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (for Pandas UDFs and state functions).

    Zips the installed package once per application and adds it with
    ``addPyFile``, which distributes it to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import shutil

    import changeflow
    pkg_dir = os.path.dirname(os.path.abspath(changeflow.__file__))
    out = tempfile.mkdtemp(prefix="changeflow-pkg-")
    archive = shutil.make_archive(os.path.join(out, "changeflow"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="changeflow")
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    For inputs that a plan reads twice (a per-key scan and its per-bucket
    summary): the expensive part upstream (scanning and parsing messages)
    then runs once, and the lineage is cut at a copy every executor can read.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
