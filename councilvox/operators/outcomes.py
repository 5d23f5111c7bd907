"""Outcomes of an annotation run: one success or one error per selected session.

A failure never stops the batch: every check is a column, the first failing
check names the error, and results plus errors always equal the selection.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.paths import annotated_transcript_path, run_dir, stored_transcript_uri
from ..sources.transcripts import parse_transcripts

OUTCOME_COLUMNS = ["session_id", "event_id", "instance", "session_datetime", "transcript_path",
                   "audio_path", "annotated_transcript_path", "stored_annotated_transcript_uri", "error"]
RESULT_COLUMNS = ["annotated_transcript_path", "event_id", "session_id", "session_datetime",
                  "stored_annotated_transcript_uri"]

# Error codes, in the order they are checked.
ERROR_CODES = ("missing_transcript", "corrupt_transcript", "missing_audio", "undecodable_audio",
               "write_failed")


def assign_output_paths(sessions: DataFrame, remote_root: str | None, run_ts: datetime,
                        dest: str | None = None) -> DataFrame:
    """Annotated output path, run folder and remote address of each session with a transcript."""
    folder = run_dir(remote_root, run_ts)
    target = F.lit(dest) if dest is not None else annotated_transcript_path(F.col("transcript_path"))
    return (sessions.filter(F.col("transcript_path").isNotNull())
            .select("session_id", "transcript_path",
                    target.alias("annotated_transcript_path"),
                    F.lit(folder).cast("string").alias("run_dir"),
                    stored_transcript_uri(folder, run_ts, F.col("session_id"))
                    .alias("stored_annotated_transcript_uri")))


def transcript_status(selected: DataFrame, transcript_files: DataFrame) -> DataFrame:
    """``transcript_path, listed, readable`` for the transcripts the selection names.

    Files are first cut down to the named paths (a semi-join), so only those
    files' contents are parsed.
    """
    named = selected.select(F.col("transcript_path").alias("path")).filter(F.col("path").isNotNull()).distinct()
    files = transcript_files.select("path", "length", "content").join(named, "path", "left_semi")
    return (parse_transcripts(files)
            .select(F.col("path").alias("transcript_path"), F.lit(True).alias("listed"), "readable"))


def capture_outcomes(selected: DataFrame, transcript_files: DataFrame, remote_root: str | None,
                     run_ts: datetime, audio_problems: DataFrame | None = None,
                     write_failures: DataFrame | None = None, status: DataFrame | None = None) -> DataFrame:
    """One outcome row per selected session.

    ``audio_problems`` and ``write_failures`` hold ``session_id`` rows of sessions
    whose audio did not decode or whose annotated transcript was not written.
    Audio counts as present when ``audio_path`` is not null. ``status`` may pass a
    precomputed :func:`transcript_status` so a run parses each transcript once
    for readability.
    """
    status = status if status is not None else transcript_status(selected, transcript_files)
    rows = selected.join(status, "transcript_path", "left")
    undecodable = F.lit(False)
    if audio_problems is not None:
        rows = rows.join(audio_problems.select("session_id").distinct()
                         .withColumn("_bad_audio", F.lit(True)), "session_id", "left")
        undecodable = F.coalesce(F.col("_bad_audio"), F.lit(False))
    failed_write = F.lit(False)
    if write_failures is not None:
        rows = rows.join(write_failures.select("session_id").distinct()
                         .withColumn("_bad_write", F.lit(True)), "session_id", "left")
        failed_write = F.coalesce(F.col("_bad_write"), F.lit(False))
    error = (F.when(F.col("transcript_path").isNull() | F.col("listed").isNull(), "missing_transcript")
             .when(~F.col("readable"), "corrupt_transcript")
             .when(F.col("audio_path").isNull(), "missing_audio")
             .when(undecodable, "undecodable_audio")
             .when(failed_write, "write_failed"))
    folder = run_dir(remote_root, run_ts)
    ok = error.isNull()
    return rows.select(
        "session_id", "event_id", "instance", "session_datetime", "transcript_path", "audio_path",
        F.when(ok, annotated_transcript_path(F.col("transcript_path"))).alias("annotated_transcript_path"),
        F.when(ok, stored_transcript_uri(folder, run_ts, F.col("session_id")))
        .alias("stored_annotated_transcript_uri"),
        error.alias("error"))


def results_table(outcomes: DataFrame) -> DataFrame:
    """Successful sessions in the report's column order."""
    return outcomes.filter(F.col("error").isNull()).select(*RESULT_COLUMNS)


def errors_table(outcomes: DataFrame) -> DataFrame:
    """Failed sessions as ``transcript, error``."""
    return outcomes.filter(F.col("error").isNotNull()).select(
        F.col("transcript_path").alias("transcript"), "error")


def run_summary(outcomes: DataFrame) -> DataFrame:
    """One row: sessions selected, annotated and errored (zeros for an empty run)."""
    return outcomes.agg(
        F.count(F.lit(1)).alias("n_selected"),
        F.count_if(F.col("error").isNull()).alias("n_annotated"),
        F.count_if(F.col("error").isNotNull()).alias("n_errored"))


def error_breakdown(outcomes: DataFrame) -> DataFrame:
    """Failed sessions per instance and error code."""
    return (outcomes.filter(F.col("error").isNotNull())
            .groupBy("instance", "error").agg(F.count(F.lit(1)).alias("n_sessions")))
