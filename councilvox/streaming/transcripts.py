"""Ingesting transcript files as they land.

The listing of new transcript files (``path, modification_time, length,
content``) is read as a file stream; each micro-batch appends its sentences to
the sentence table and its unreadable files to the quarantine. Output folders are
keyed by batch id and a replayed batch keeps its complete output, and the file
source records which files it has taken in the checkpoint, so a restart neither
loses nor repeats rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions import storage
from ..sources.transcripts import SENTENCE_COLUMNS, read_transcripts, validate_transcripts

LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampNTZType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.StringType()),
])


def start_transcript_ingest(spark: SparkSession, landing_dir: str, sentences_dir: str,
                            quarantine_dir: str, checkpoint_dir: str, files_per_batch: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops once the landing folder is drained."""
    reader = spark.readStream.schema(LISTING_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing_dir)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch holds the same files; its output is kept when complete,
        # otherwise written again under a fresh attempt folder.
        batch.persist()
        try:
            for out, rows in ((sentences_dir, read_transcripts(batch)), (quarantine_dir, validate_transcripts(batch))):
                folder = f"{out}/batch_id={batch_id}"
                if not storage.committed_children(spark, folder):
                    rows.write.parquet(f"{folder}/{uuid.uuid4().hex}")
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _batch_outputs(spark: SparkSession, folder: str) -> list[str]:
    """One committed attempt folder per batch."""
    out = []
    for name in storage.list_names(spark, folder):
        attempts = storage.committed_children(spark, f"{folder}/{name}")
        if name.startswith("batch_id=") and attempts:
            out.append(attempts[0])
    return out


def read_sentence_table(spark: SparkSession, sentences_dir: str) -> DataFrame:
    """All ingested sentences."""
    parts = _batch_outputs(spark, sentences_dir)
    if not parts:
        return spark.createDataFrame([], "session_id string, sentence_index int, index int, start_ms long, "
                                         "end_ms long, text string, speaker_name string, confidence double")
    return spark.read.parquet(*parts).select(*SENTENCE_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """All quarantined transcript files with their reasons."""
    parts = _batch_outputs(spark, quarantine_dir)
    if not parts:
        return spark.createDataFrame([], "path string, session_id string, reason string, length long")
    return spark.read.parquet(*parts).select("path", "session_id", "reason", F.col("length"))
