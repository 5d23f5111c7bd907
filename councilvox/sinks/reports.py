"""Run reports and manifest dumps."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..functions import storage
from ..functions.paths import bound_label

# CSV options that round-trip any text: quotes doubled, no trimming, multi-line values.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "multiLine": "true", "encoding": "UTF-8"}
ERRORS_SCHEMA = T.StructType([T.StructField("transcript", T.StringType()),
                              T.StructField("error", T.StringType())])
MANIFEST_SCHEMA = T.StructType([T.StructField("logical_key", T.StringType()),
                                T.StructField("size", T.LongType()),
                                T.StructField("sha256", T.StringType())])


def report_paths(root: str, start: datetime | None, end: datetime | None) -> tuple[str, str]:
    """Results and errors locations of a run with the given bounds."""
    root = root.rstrip("/")
    return (f"{root}/results--start_{bound_label(start)}--end_{bound_label(end)}.parquet",
            f"{root}/errors.csv")


def read_errors_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).schema(ERRORS_SCHEMA).csv(path)


def _set_aside(spark: SparkSession, root: str, paths: list[str]) -> None:
    """Move what an earlier run left at ``paths`` into a new folder under ``root``."""
    folder = f"{root.rstrip('/')}/earlier/{uuid.uuid4().hex}"
    for path in paths:
        if storage.exists(spark, path):
            storage.make_folder(spark, folder)
            if not storage.rename(spark, path, f"{folder}/{path.rsplit('/', 1)[1]}"):
                raise OSError(f"cannot move the earlier report {path}")


def write_run_report(results: DataFrame, errors: DataFrame, start: datetime | None, end: datetime | None,
                     root: str, run_folder: str | None = None) -> DataFrame:
    """Write errors as CSV and results as Parquet under ``root`` (and ``run_folder``).

    One row: results_path, errors_path, n_results, n_errors. Empty inputs still
    write both files with their columns. The files always hold this run: those of an
    earlier one are moved together into a new folder under ``<root>/earlier``.
    """
    spark = results.sparkSession
    results_path, errors_path = report_paths(root, start, end)
    _set_aside(spark, root, [results_path, errors_path])
    results.write.mode("errorifexists").parquet(results_path)
    errors.select("transcript", "error").write.mode("errorifexists").options(**CSV_OPTIONS).csv(errors_path)
    written_results = spark.read.parquet(results_path)
    written_errors = read_errors_csv(spark, errors_path)
    if run_folder:
        copy_results, copy_errors = report_paths(run_folder, start, end)
        _set_aside(spark, run_folder, [copy_results, copy_errors])
        written_results.write.mode("errorifexists").parquet(copy_results)
        written_errors.write.mode("errorifexists").options(**CSV_OPTIONS).csv(copy_errors)
    n_results, n_errors = written_results.count(), written_errors.count()
    return spark.createDataFrame([(results_path, errors_path, n_results, n_errors)],
                                 "results_path string, errors_path string, n_results long, n_errors long")


def write_manifest(manifest: DataFrame, dest: str) -> DataFrame:
    """Dump a manifest as JSON lines (one object per row) and return what was written."""
    manifest.select("logical_key", "size", "sha256").write.mode("errorifexists").json(dest)
    return manifest.sparkSession.read.schema(MANIFEST_SCHEMA).json(dest)
