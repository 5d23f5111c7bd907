"""Session settings and the shared work folder.

Jobs that write intermediate or output files put them under the folder the
cluster names in ``spark.checkpoint.dir``; that folder must be on shared storage
(HDFS, S3, ...). Only a local-mode session without that setting gets a private
folder of its own, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job over this package's tables relies on: UTC timestamps, adaptive
# execution (coalescing and skew-join splitting) and Arrow batches for the few
# pandas UDFs.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Let Spark remove the checkpoint files of RDDs it no longer references.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "councilvox",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_session_conf(spark)
    return spark


def apply_session_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs rely on (safe to call repeatedly)."""
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset, a
    local-mode session gets a fresh private folder; any other master must set it,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return str(root).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on this cluster")
    root = tempfile.mkdtemp(prefix="councilvox-")
    sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    base = checkpoint_root(spark)
    return f"{base}/councilvox/{job}/{uuid.uuid4().hex}"


def local_path(uri: str) -> str | None:
    """The local file-system path of a ``file:`` URI or plain path, else None."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    if "://" in uri:
        return None
    return os.path.abspath(uri)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable by Python workers (for pandas UDFs).

    Installed packages need nothing. When it is imported from a source folder
    that workers would not see, a zip of it is added with ``addPyFile`` once per
    application, which is how Spark distributes Python code to executors.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    if "site-packages" not in parent:
        import zipfile

        target = os.path.join(tempfile.mkdtemp(prefix="councilvox-py-"), "councilvox.zip")
        with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, names in os.walk(pkg_dir):
                for name in names:
                    if name.endswith(".py") or name.endswith(".sql"):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, parent))
        sc.addPyFile(target)
    _SHIPPED.add(key)


# Python objects made from a batch take many times its bytes, and an executor has a worker for each core.
ARROW_BATCH_BYTES = 8 * 1024 * 1024


def cap_arrow_batches(spark: SparkSession | None = None, max_bytes: int = ARROW_BATCH_BYTES) -> None:
    """Bound the bytes of each Arrow batch sent to pandas UDFs that see whole files.

    A batch holds whole rows, and a row here can be a whole recording, so the
    default cap of 10,000 rows per batch is no bound at all. Only ever lowers a
    limit the session already has.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    current = spark.conf.get(key, None)
    try:
        value = int(str(current).lower().rstrip("b")) if current is not None else None
    except ValueError:
        value = None
    if value is None or value <= 0 or value > max_bytes:
        spark.conf.set(key, str(max_bytes))
