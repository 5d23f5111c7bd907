"""Jobs over the package catalogue: manifests, hashes, versions and snapshots.

Publishing jobs write into a package store on shared storage; by default a new
store under the session's checkpoint folder, otherwise the ``store_root`` given.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ship_package, work_dir
from ..operators import catalog as cat
from ..sinks.files import read_bytes, write_bytes_atomic
from ..sinks.packages import PackageStore
from ..sinks.reports import write_manifest as dump_manifest
from ..sources.tables import read_table

CLIP_ROOT = "file:/data/training-data/diarized"
DEFAULT_INSTANCE = "velmora"


def _versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "package_versions")


def build_manifest(spark: SparkSession, tables_dir: str, root: str = CLIP_ROOT) -> DataFrame:
    """The labelled clip folder as logical keys with size and content hash."""
    manifest = cat.build_manifest(read_table(spark, tables_dir, "audio_files"), root)
    cat.check_unique_keys(manifest, ["logical_key"])
    return manifest


def build_model_manifest(spark: SparkSession, tables_dir: str, folder: str = cat.MODEL_FOLDER) -> DataFrame:
    """Kept files of each local model folder (no logs or checkpoints)."""
    return cat.build_model_manifest(read_table(spark, tables_dir, "package_files"), folder)


def manifest_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One order-independent hash per local model folder, with file count and bytes."""
    return cat.manifest_hash(build_model_manifest(spark, tables_dir), ["run_id"])


def list_versions(spark: SparkSession, tables_dir: str, package: str = cat.MODEL_PACKAGE,
                  n: int = 10) -> DataFrame:
    """The latest n versions of a package, newest first, with printable lines."""
    return cat.list_versions(_versions(spark, tables_dir), package, n)


def version_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training start, stage and metrics parsed from every model version's message."""
    return cat.version_metrics(_versions(spark, tables_dir))


def best_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest-accuracy evaluated model version per instance."""
    return cat.best_models(cat.version_metrics(_versions(spark, tables_dir)))


def resolve_model(spark: SparkSession, tables_dir: str, instance: str | None = DEFAULT_INSTANCE,
                  top_hash: str | None = None) -> DataFrame:
    """The model version a run uses: pinned, else the instance's best."""
    return cat.resolve_model(_versions(spark, tables_dir), instance, top_hash)


def read_snapshot(spark: SparkSession, tables_dir: str, package: str = cat.DATA_PACKAGE,
                  top_hash: str | None = None, prefix: str | None = None) -> DataFrame:
    """Files of one stored version (latest when no hash), optionally under a folder."""
    return cat.read_snapshot(_versions(spark, tables_dir), read_table(spark, tables_dir, "package_entries"),
                             package, top_hash, prefix)


def _object_uri(physical_key: str, store_root: str | None) -> str:
    if store_root and physical_key.startswith("store://"):
        return f"{store_root.rstrip('/')}/{physical_key[len('store://'):]}"
    return physical_key


def _fetcher(store_root: str | None):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            status = []
            for key, target in zip(pdf["physical_key"], pdf.pop("target")):
                try:
                    data = read_bytes(_object_uri(key, store_root))
                except Exception:
                    data = None
                if data is not None:
                    write_bytes_atomic(target, data)
                status.append("missing_object" if data is None else "written")
            yield pdf.assign(status=status)
    return fetch


PULLED = "top_hash string, relative_key string, size long, sha256 string, physical_key string, status string"


def pull_versions(entries: DataFrame, chosen: DataFrame, folder: str, report: str, store_root: str | None = None) -> DataFrame:
    """Write the files under ``folder`` of all ``chosen`` versions (top_hash, dest) to their destinations in one job.

    One row per file with its key relative to the folder and a ``status``: ``written``, or ``missing_object`` if
    the store lacks its content. The rows are kept in the new folder ``report``.
    """
    spark = entries.sparkSession
    ship_package(spark)
    prefix = folder.rstrip("/") + "/"
    rel = F.substring(F.col("logical_key"), len(prefix) + 1, 1 << 30)
    files = (entries.where(F.startswith("logical_key", F.lit(prefix))).dropDuplicates(["top_hash", "logical_key"])
             .join(chosen.dropDuplicates(["top_hash"]), "top_hash"))
    listing = files.select("top_hash", rel.alias("relative_key"), "size", "sha256", "physical_key", F.concat("dest", F.lit("/"), rel).alias("target"))
    listing.repartition("target").mapInPandas(_fetcher(store_root), PULLED).write.parquet(report)
    return spark.read.schema(PULLED).parquet(report)


def pull_snapshot(versions: DataFrame, entries: DataFrame, dest: str, package: str,
                  top_hash: str | None, instance: str | None, folder: str,
                  store_root: str | None = None) -> DataFrame:
    """Resolve a model version, write its files under ``dest`` by relative key and list them (see :func:`pull_versions`).

    An unknown package or hash, or an instance without an evaluated model, is an error.
    """
    dest = dest.rstrip("/")
    if top_hash is None:
        top_hash = cat.resolve_model(versions, instance, None, package).first().top_hash
    chosen = versions.sparkSession.createDataFrame([(cat.resolve_version(versions, package, top_hash), dest)], "top_hash string, dest string")
    return pull_versions(entries, chosen, folder, f"{dest}/_fetch_status/{uuid.uuid4().hex}", store_root)


def pull_model(spark: SparkSession, tables_dir: str, package: str = cat.MODEL_PACKAGE,
               top_hash: str | None = None, instance: str | None = DEFAULT_INSTANCE,
               folder: str = cat.MODEL_FOLDER, dest: str | None = None,
               store_root: str | None = None) -> DataFrame:
    """Fetch a stored model version (pinned, or the instance's best) into ``dest``."""
    dest = dest or work_dir(spark, "pulled-model")
    return pull_snapshot(_versions(spark, tables_dir), read_table(spark, tables_dir, "package_entries"),
                         dest, package, top_hash, instance, folder, store_root)


def publish_snapshot(spark: SparkSession, tables_dir: str, run_id: str | None = None,
                     package: str = cat.MODEL_PACKAGE, message: str | None = None,
                     instance: str | None = None, model_name: str = cat.MODEL_FOLDER,
                     dry_run: bool = False, store_root: str | None = None) -> DataFrame:
    """Publish local model folders (one, or each when ``run_id`` is None) as new versions."""
    store = PackageStore(spark, store_root or work_dir(spark, "package-store"))
    files = read_table(spark, tables_dir, "package_files")
    with_content = cat.build_model_manifest(files, model_name, keep_content=True)
    if run_id:
        with_content = with_content.filter(F.col("run_id") == run_id)
    text = F.lit(message) if message else F.concat(F.lit("published from local folder "), F.col("run_id"))
    rows = store.push_many(with_content, "run_id", package, text, instance, model_name, dry_run)
    if not rows.limit(1).collect():
        raise LookupError("no local model folder to publish")
    return rows.select("package", "top_hash", "pushed_at", "message", "instance", "model_name")


def upload_training_data(spark: SparkSession, tables_dir: str, root: str = CLIP_ROOT,
                         package: str = cat.DATA_PACKAGE, commit: str | None = None,
                         dry_run: bool = False, store_root: str | None = None,
                         manifest_dest: str | None = None) -> DataFrame:
    """Publish the labelled clip folder as a data version, or dump its manifest in a dry run."""
    files = read_table(spark, tables_dir, "audio_files")
    manifest = cat.build_manifest(files, root)
    cat.check_unique_keys(manifest, ["logical_key"])
    if dry_run:
        dump_manifest(manifest, manifest_dest or work_dir(spark, "manifest"))
        summary = cat.manifest_hash(manifest, []).collect()[0]
        return spark.createDataFrame([(summary.top_hash, summary.n_files, summary.total_bytes, True)],
                                     "top_hash string, n_files long, total_bytes long, dry_run boolean")
    with_content = cat.build_manifest(files, root, keep_content=True)
    store = PackageStore(spark, store_root or work_dir(spark, "package-store"))
    message = cat.DATA_MESSAGE.format(commit=commit or "unknown")
    pushed = store.push(with_content, package, message, None, None, False)
    return pushed.select("top_hash", "n_files", "total_bytes", "dry_run")


def write_manifest(spark: SparkSession, tables_dir: str, root: str = CLIP_ROOT,
                   dest: str | None = None) -> DataFrame:
    """Dump the clip folder's manifest as JSON lines; nothing is published."""
    manifest = build_manifest(spark, tables_dir, root)
    return dump_manifest(manifest, dest or work_dir(spark, "manifest"))
