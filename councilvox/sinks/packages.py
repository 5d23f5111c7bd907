"""A content-addressed package store on shared storage.

Layout under the store root:

* ``objects/<sha[:2]>/<sha256>`` - file contents, written once per content hash;
* ``entries/top_hash=<hash>/``    - Parquet manifests, appended per push;
* ``versions/``                   - Parquet listing, one row appended per version.

A push stores contents first, then the manifest, and appends the version row
last, so a listed version is always complete. A lock file admits one writer at
a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import checkpoint_root, ship_package
from ..functions import storage
from ..operators.catalog import check_unique_keys, manifest_hash
from .files import file_exists, write_bytes_atomic

VERSION_SCHEMA = T.StructType([
    T.StructField("package", T.StringType()),
    T.StructField("top_hash", T.StringType()),
    T.StructField("pushed_at", T.TimestampNTZType()),
    T.StructField("message", T.StringType()),
    T.StructField("instance", T.StringType()),
    T.StructField("model_name", T.StringType()),
])
ENTRY_SCHEMA = T.StructType([
    T.StructField("top_hash", T.StringType()),
    T.StructField("logical_key", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("sha256", T.StringType()),
    T.StructField("physical_key", T.StringType()),
])


def _store_objects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        status = []
        for uri, content in zip(pdf["physical_key"], pdf["content"]):
            if file_exists(uri):
                status.append("present")
            else:
                write_bytes_atomic(uri, bytes(content) if content is not None else b"")
                status.append("stored")
        yield pd.DataFrame({"physical_key": pdf["physical_key"], "status": status})


class PackageStore:
    """Versions of named packages of files, addressed by an order-independent top hash."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def object_uri(self, sha: F.Column) -> F.Column:
        return F.concat(F.lit(self.root + "/objects/"), F.substring(sha, 1, 2), F.lit("/"), sha)

    def versions(self) -> DataFrame:
        path = f"{self.root}/versions"
        if not storage.exists(self.spark, path):
            return self.spark.createDataFrame([], VERSION_SCHEMA)
        return self.spark.read.schema(VERSION_SCHEMA).parquet(path)

    def entries(self) -> DataFrame:
        """Stored manifests, one row per file of a version (a version pushed twice has its
        entries twice here; readers de-duplicate by top hash and logical key)."""
        path = f"{self.root}/entries"
        if not storage.exists(self.spark, path):
            return self.spark.createDataFrame([], ENTRY_SCHEMA)
        return self.spark.read.schema(ENTRY_SCHEMA).parquet(path).select(*ENTRY_SCHEMA.fieldNames())

    def _lock(self) -> str:
        lock = f"{self.root}/_lock"
        fs, p = storage._fs_and_path(self.spark, lock)
        try:
            fs.create(p, False).close()
        except Exception as exc:
            raise RuntimeError(f"another writer holds {lock}") from exc
        return lock

    def push_many(self, files: DataFrame, group_col: str, package: str, message: F.Column,
                  instance: str | None = None, model_name: str | None = None,
                  dry_run: bool = False) -> DataFrame:
        """Publish each ``group_col`` group of ``files`` (logical_key, size, sha256,
        content) as its own new version, all in one distributed pass.

        ``message`` is a column expression over the group column. Returns one row
        per group: the group, package, top_hash, pushed_at, message, instance,
        model_name, n_files, total_bytes, dry_run. Contents are stored first, then
        the manifests, and the version rows are appended last; a dry run stores
        nothing.
        """
        manifest = files.select(group_col, "logical_key", "size", "sha256")
        check_unique_keys(manifest, [group_col, "logical_key"])
        checkpoint_root(self.spark)
        hashes = manifest_hash(manifest, [group_col]).checkpoint(eager=True)
        pushed_at = datetime.now(timezone.utc).replace(tzinfo=None)
        rows = hashes.select(
            group_col, F.lit(package).alias("package"), "top_hash",
            F.lit(pushed_at.isoformat(sep=" ")).cast("timestamp_ntz").alias("pushed_at"), message.alias("message"),
            F.lit(instance).cast("string").alias("instance"), F.lit(model_name).cast("string").alias("model_name"),
            "n_files", "total_bytes", F.lit(dry_run).alias("dry_run"))
        if dry_run:
            return rows
        lock = self._lock()
        try:
            ship_package(self.spark)
            # No shuffle to de-duplicate contents: equal contents map to one
            # object name and each write is atomic, so a repeat is harmless.
            objects = (files.select(self.object_uri(F.col("sha256")).alias("physical_key"), "content"))
            objects.mapInPandas(_store_objects, "physical_key string, status string").count()
            entries = (manifest.join(hashes.select(group_col, "top_hash"), group_col)
                       .withColumn("physical_key", self.object_uri(F.col("sha256")))
                       .select(*ENTRY_SCHEMA.fieldNames()))
            entries.write.mode("append").partitionBy("top_hash").parquet(f"{self.root}/entries")
            rows.select(*VERSION_SCHEMA.fieldNames()).write.mode("append").parquet(f"{self.root}/versions")
        finally:
            storage.delete_own(self.spark, lock)
        return rows

    def push(self, files: DataFrame, package: str, message: str, instance: str | None = None,
             model_name: str | None = None, dry_run: bool = False) -> DataFrame:
        """Publish ``files`` (logical_key, size, sha256, content) as one new version."""
        one = files.withColumn("_version", F.lit(0))
        rows = self.push_many(one, "_version", package, F.lit(message), instance, model_name, dry_run)
        found = rows.drop("_version").collect()
        if not found:
            raise ValueError(f"no files to publish for {package}")
        return self.spark.createDataFrame(found, rows.drop("_version").schema)
