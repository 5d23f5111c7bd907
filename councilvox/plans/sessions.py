"""Jobs over the session export and the transcript listing.

Default run parameters (instance, range, remote root, run time) are those of a
typical annotation run; pass others as keyword arguments.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ..operators import assets, outcomes
from ..sources import sessions as sess
from ..sources import transcripts as tr
from ..operators import scoring
from ..sources.tables import read_table

DEFAULT_INSTANCE = "velmora"
DEFAULT_START = datetime(2021, 1, 1)
DEFAULT_END = datetime(2022, 1, 1)
DEFAULT_REMOTE_ROOT = "store://annotated/"
DEFAULT_RUN_TS = datetime(2027, 1, 1, 8, 9, 10)

# DuckDB SQL over the raw tables for the jobs' default parameters (instance
# velmora, remote root store://annotated/, run time 2027-01-01T08:09:10).
_CURRENT_CTE = "WITH current_sessions AS (" + sess.CURRENT_SESSIONS_SQL + ")\n"

SESSIONS_IN_RANGE_SQL = _CURRENT_CTE + r"""
SELECT session_id, event_id, instance, session_datetime, transcript_path, audio_path
FROM current_sessions
WHERE instance = 'velmora' AND session_datetime >= TIMESTAMP '2021-01-01 00:00:00'
  AND session_datetime < TIMESTAMP '2022-01-01 00:00:00'
"""

ATTACHED_ASSETS_SQL = _CURRENT_CTE + r"""
SELECT c.session_id, c.event_id, c.instance, c.session_datetime, f.path AS transcript_path,
       f.length AS transcript_length, f.path IS NOT NULL AS has_transcript, c.audio_path,
       c.audio_path IS NOT NULL AS has_audio
FROM current_sessions c LEFT JOIN transcript_files f ON f.path = c.transcript_path
"""

MISSING_ASSETS_SQL = _CURRENT_CTE + r"""
SELECT session_id, 'no_transcript_path' AS problem, NULL::VARCHAR AS path
FROM current_sessions WHERE transcript_path IS NULL
UNION ALL
SELECT session_id, 'transcript_not_found', transcript_path FROM current_sessions
WHERE transcript_path IS NOT NULL AND transcript_path NOT IN (SELECT path FROM transcript_files)
UNION ALL
SELECT session_id, 'no_audio_path', NULL FROM current_sessions WHERE audio_path IS NULL
UNION ALL
SELECT regexp_extract(path, '([^/]+)/transcript\.json$', 1), 'orphan_transcript', path FROM transcript_files
WHERE path NOT IN (SELECT transcript_path FROM current_sessions WHERE transcript_path IS NOT NULL)
"""

OUTPUT_PATHS_SQL = _CURRENT_CTE + r"""
SELECT session_id, transcript_path,
       regexp_replace(transcript_path, '([^/])\.[^./]*$', '\1') || '-annotated.json' AS annotated_transcript_path,
       'store://annotated/2027-01-01T08-09-10' AS run_dir,
       'store://annotated/2027-01-01T08-09-10/' || sha256('2027-01-01T08:09:10:' || session_id) || '.json'
           AS stored_annotated_transcript_uri
FROM current_sessions WHERE transcript_path IS NOT NULL
"""

_OUTCOMES_CTE = _CURRENT_CTE + r""", readable_files AS (
    SELECT path, coalesce(json_valid(content) AND json_type(content) = 'OBJECT'
                          AND json_type(content, '$.sentences') = 'ARRAY', false) AS readable
    FROM transcript_files),
outcomes AS (
    SELECT c.session_id, c.event_id, c.instance, c.session_datetime, c.transcript_path, c.audio_path,
           CASE WHEN c.transcript_path IS NULL OR f.path IS NULL THEN 'missing_transcript'
                WHEN NOT f.readable THEN 'corrupt_transcript'
                WHEN c.audio_path IS NULL THEN 'missing_audio' END AS error
    FROM current_sessions c LEFT JOIN readable_files f ON f.path = c.transcript_path)
"""

OUTCOMES_SQL = _OUTCOMES_CTE + r"""
SELECT session_id, event_id, instance, session_datetime, transcript_path, audio_path,
       CASE WHEN error IS NULL THEN regexp_replace(transcript_path, '([^/])\.[^./]*$', '\1') || '-annotated.json'
       END AS annotated_transcript_path,
       CASE WHEN error IS NULL THEN 'store://annotated/2027-01-01T08-09-10/'
            || sha256('2027-01-01T08:09:10:' || session_id) || '.json' END AS stored_annotated_transcript_uri,
       error
FROM outcomes WHERE instance = 'velmora'
"""

RUN_SUMMARY_SQL = _OUTCOMES_CTE + r"""
SELECT count(*) AS n_selected, count(*) FILTER (WHERE error IS NULL) AS n_annotated,
       count(*) FILTER (WHERE error IS NOT NULL) AS n_errored
FROM outcomes WHERE instance = 'velmora'
"""

RESULTS_SQL = "WITH run_outcomes AS (" + OUTCOMES_SQL + r""")
SELECT annotated_transcript_path, event_id, session_id, session_datetime, stored_annotated_transcript_uri
FROM run_outcomes WHERE error IS NULL
"""

ERRORS_SQL = "WITH run_outcomes AS (" + OUTCOMES_SQL + r""")
SELECT transcript_path AS transcript, error FROM run_outcomes WHERE error IS NOT NULL
"""

ERROR_BREAKDOWN_SQL = _OUTCOMES_CTE + r"""
SELECT instance, error, count(*) AS n_sessions FROM outcomes WHERE error IS NOT NULL GROUP BY instance, error
"""


def current_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sess.upsert_sessions(read_table(spark, tables_dir, "meeting_sessions"))


def upsert_sessions(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the export into the stored sessions table at ``table_path`` (a new table in
    the work folder when None) and return the table as stored."""
    from ..config import work_dir

    records = read_table(spark, tables_dir, "meeting_sessions")
    table = sess.SessionsTable(spark, table_path or work_dir(spark, "sessions-table"))
    return table.merge(records)


def scan_sessions(spark: SparkSession, tables_dir: str, instance: str | None = DEFAULT_INSTANCE,
                  start: datetime | None = DEFAULT_START, end: datetime | None = DEFAULT_END) -> DataFrame:
    """Current sessions of one instance whose start lies in ``[start, end)``."""
    return sess.scan_sessions(current_sessions(spark, tables_dir), instance, start, end)


def attach_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current session with its transcript file and audio path."""
    return assets.attach_assets(current_sessions(spark, tables_dir),
                                read_table(spark, tables_dir, "transcript_files"))


def missing_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions lacking a transcript or audio, and transcript files no session names."""
    return assets.missing_assets(current_sessions(spark, tables_dir),
                                 read_table(spark, tables_dir, "transcript_files"))


def assign_output_paths(spark: SparkSession, tables_dir: str, remote_root: str | None = DEFAULT_REMOTE_ROOT,
                        run_ts: datetime = DEFAULT_RUN_TS, dest: str | None = None) -> DataFrame:
    """Annotated output path, run folder and remote address per session with a transcript."""
    return outcomes.assign_output_paths(current_sessions(spark, tables_dir), remote_root, run_ts, dest)


def capture_outcomes(spark: SparkSession, tables_dir: str, instance: str | None = DEFAULT_INSTANCE,
                     start: datetime | None = None, end: datetime | None = None,
                     remote_root: str | None = DEFAULT_REMOTE_ROOT,
                     run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """One success or error per selected session (audio present when its path is set)."""
    selected = scan_sessions(spark, tables_dir, instance, start, end)
    return outcomes.capture_outcomes(selected, read_table(spark, tables_dir, "transcript_files"),
                                     remote_root, run_ts)


def results_table(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Successful sessions of a run in report column order."""
    return outcomes.results_table(capture_outcomes(spark, tables_dir, **params))


def errors_table(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Failed sessions of a run as transcript and error."""
    return outcomes.errors_table(capture_outcomes(spark, tables_dir, **params))


def run_summary(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Sessions selected, annotated and errored in a run."""
    return outcomes.run_summary(capture_outcomes(spark, tables_dir, **params))


def error_breakdown(spark: SparkSession, tables_dir: str, remote_root: str | None = DEFAULT_REMOTE_ROOT,
                    run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Failed sessions per instance and error code, over all current sessions."""
    current = current_sessions(spark, tables_dir).select(
        "session_id", "event_id", "instance", "session_datetime", "transcript_path", "audio_path")
    out = outcomes.capture_outcomes(current, read_table(spark, tables_dir, "transcript_files"),
                                    remote_root, run_ts)
    return outcomes.error_breakdown(out)


def read_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sentence of every readable transcript."""
    return tr.read_transcripts(read_table(spark, tables_dir, "transcript_files"))


def validate_transcripts(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Write the unreadable transcript files with their reasons to a quarantine table
    (a new one in the work folder when None) and return it as written."""
    from ..config import work_dir

    target = quarantine_path or work_dir(spark, "transcript-quarantine")
    tr.validate_transcripts(read_table(spark, tables_dir, "transcript_files")).write.mode(
        "errorifexists").parquet(target)
    return spark.read.parquet(target)


def validate_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences whose timing or text cannot support labelling, with the reason."""
    return tr.validate_sentences(read_table(spark, tables_dir, "transcript_files"))


def sentence_chunks(spark: SparkSession, tables_dir: str, min_ms: int = 500, max_ms: int = 2000) -> DataFrame:
    """Audio chunks of every transcript sentence, as a classifier scores them."""
    return scoring.sentence_chunks(read_transcripts(spark, tables_dir), min_ms, max_ms)


def write_run_report(spark: SparkSession, tables_dir: str, instance: str | None = DEFAULT_INSTANCE,
                     start: datetime | None = None, end: datetime | None = None,
                     remote_root: str | None = DEFAULT_REMOTE_ROOT, run_ts: datetime = DEFAULT_RUN_TS,
                     report_root: str | None = None) -> DataFrame:
    """Write a run's errors (CSV) and results (Parquet) under ``report_root``.

    The run folder copy goes beside them, under ``<report_root>/run-folder``,
    mirroring the remote run folder.
    """
    from ..config import work_dir
    from ..functions.paths import run_dir
    from ..sinks.reports import write_run_report as write_report
    from ..sinks.transcripts import physical_uri

    report_root = report_root or work_dir(spark, "run-report")
    out = capture_outcomes(spark, tables_dir, instance, start, end, remote_root, run_ts)
    import uuid

    snapshot = f"{report_root}/_outcomes/{uuid.uuid4().hex}"
    out.write.parquet(snapshot)
    out = spark.read.parquet(snapshot)
    folder = run_dir(remote_root, run_ts)
    return write_report(outcomes.results_table(out), outcomes.errors_table(out), start, end, report_root,
                        physical_uri(folder, f"{report_root}/run-folder") if folder else None)
