"""Annotating sessions as their export records arrive.

Each micro-batch merges its records into the current-sessions table, finds the
sessions it touched, re-runs annotation for those that are now selected, and
replaces their outcomes in the outcome table. Merging is idempotent and
order-independent, and both tables are written as complete snapshots before a
batch commits, so a replayed batch or a restart from the checkpoint gives the
same final outcomes as one batch run over the current sessions.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.outcomes import OUTCOME_COLUMNS
from ..plans.annotation import Scorer, annotate_session_rows, model_of_run
from ..sources import sessions as sess

RECORD_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("event", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("body_name", T.StringType()),
        T.StructField("event_datetime", T.TimestampNTZType()),
    ])),
    T.StructField("instance", T.StringType()),
    T.StructField("session_index", T.IntegerType()),
    T.StructField("session_datetime", T.TimestampNTZType()),
    T.StructField("transcript_path", T.StringType()),
    T.StructField("audio_path", T.StringType()),
    T.StructField("video_uri", T.StringType()),
    T.StructField("exported_at", T.TimestampNTZType()),
])


def read_outcomes(spark: SparkSession, state_root: str) -> DataFrame:
    table = sess.SessionsTable(spark, f"{state_root}/outcomes")
    latest = table.read()
    if latest is None:
        return spark.createDataFrame([], ", ".join(
            f"{c} {'timestamp_ntz' if c == 'session_datetime' else 'string'}" for c in OUTCOME_COLUMNS))
    return latest.select(*OUTCOME_COLUMNS)


def start_session_annotation(spark: SparkSession, landing_dir: str, transcript_files: DataFrame,
                             scorer_of: Callable[[str], Scorer], versions: DataFrame, instance: str | None,
                             start: datetime | None, end: datetime | None, remote_root: str | None, run_ts: datetime,
                             state_root: str, checkpoint_dir: str, mirror_root: str | None = None,
                             files_per_batch: int | None = None, available_now: bool = True,
                             top_hash: str | None = None) -> StreamingQuery:
    """Start the stream over landing export records; outcomes go to ``<state_root>/outcomes``.

    The model is the version ``top_hash``, or else the best one of the instance in
    ``versions``; without one nothing starts. It is chosen once, so all batches and restarts use the same.
    """
    scorer = scorer_of(model_of_run(versions, instance, top_hash, state_root))
    sessions_table = sess.SessionsTable(spark, f"{state_root}/sessions")
    outcomes_dir = f"{state_root}/outcomes"
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            current = sessions_table.merge(batch)
            touched = batch.select(F.col("id").alias("session_id")).distinct()
            rows = current.join(touched, "session_id", "left_semi")
            selected = sess.scan_sessions(rows, instance, start, end)
            fresh = annotate_session_rows(spark, selected, transcript_files, scorer, remote_root, run_ts,
                                          f"{state_root}/runs/batch={batch_id}", mirror_root)
            previous = read_outcomes(spark, state_root)
            merged = previous.join(touched, "session_id", "left_anti").unionByName(fresh)
            sess.SessionsTable(spark, outcomes_dir).write_snapshot(merged)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
