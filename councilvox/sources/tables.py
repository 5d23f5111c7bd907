"""Access to the input tables of one archive folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw tables of an archive, one Parquet file or folder each.
TABLE_NAMES = (
    "meeting_sessions",
    "transcript_files",
    "annotation_files",
    "audio_files",
    "package_files",
    "package_versions",
    "package_entries",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
