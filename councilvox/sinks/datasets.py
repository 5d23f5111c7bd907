"""The prepared dataset on storage: Parquet partitioned by split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import storage

DATASET_COLUMNS = ["chunk_id", "source", "recording_id", "segment_id", "label", "start_ms", "end_ms",
                   "chunk_index", "split", "audio"]
SPLITS = ("train", "test", "valid")


VERSION_PREFIX = "version="


def write_dataset(dataset: DataFrame, dest: str) -> str:
    """Write the dataset partitioned by ``split`` as the new current version at ``dest``.

    Each write goes to a fresh ``version=<n>`` folder and readers take the highest
    committed one, so writing again replaces the dataset without deleting the
    earlier files, and a failed write (no ``_SUCCESS`` marker) is never read.
    Returns ``dest``.
    """
    target = storage.next_snapshot(dataset.sparkSession, dest, VERSION_PREFIX)
    (dataset.select(*DATASET_COLUMNS).write.mode("errorifexists")
     .partitionBy("split").parquet(target))
    return dest


def current_version(spark: SparkSession, dest: str) -> str:
    """The folder of the current (latest committed) dataset version."""
    found = storage.latest_committed(spark, dest, VERSION_PREFIX)
    if found is None:
        raise FileNotFoundError(f"no complete dataset at {dest}")
    return found


def read_dataset(spark: SparkSession, path: str, split: str | None = None) -> DataFrame:
    """The written rows, all splits or one; an unknown split or unfinished write is an error."""
    if split is not None and split not in SPLITS:
        raise ValueError(f"unknown split {split!r}; expected one of {SPLITS}")
    version = current_version(spark, path)
    df = (spark.read.option("basePath", version)
          .option("mergeSchema", "false").parquet(version)
          .withColumn("split", F.col("split").cast("string")))
    if split is not None:
        df = df.filter(F.col("split") == split)
    return df.select(*DATASET_COLUMNS)
