"""Listing files from storage in the shape of the archive's listing tables.

``audio_files``, ``transcript_files``, ``annotation_files`` and ``package_files``
are listings with ``path, modification_time, length, content``. These readers
build the same shape straight from a folder with Spark's ``binaryFile`` source,
so every job can run on files as they lie in storage. Note that ``binaryFile``
skips names starting with '.' or '_' (Hadoop's hidden files) and empty files, so
those never reach the quarantine reports when reading from a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_binary_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Every file under ``root`` (recursively) as ``path, modification_time, length, content``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(root)
    # Modification instants as UTC wall-clock time, whatever the session's zone.
    zone = spark.conf.get("spark.sql.session.timeZone", "UTC")
    utc = F.convert_timezone(F.lit(zone), F.lit("UTC"), F.col("modificationTime").cast("timestamp_ntz"))
    return df.select("path", utc.alias("modification_time"), "length", "content")


def list_text_files(spark: SparkSession, root: str, glob: str | None = "*.json") -> DataFrame:
    """Like :func:`list_binary_files`, with ``content`` decoded as UTF-8 text (JSON files)."""
    return list_binary_files(spark, root, glob).withColumn("content", F.col("content").cast("string"))
