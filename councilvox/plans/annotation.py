"""Labelling the speakers of meeting transcripts, with failures reported as data.

The run selects the sessions of one instance in a date range, resolves the model
(an unknown model is an error before any work), cuts each transcript into
sentence chunks, scores the chunks, writes one annotated transcript per success
and a report of results and errors. A scorer is any function from sentence
chunks to long-form label scores; :class:`ModelScorer` uses a trained
classifier on the sessions' recordings.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import work_dir
from ..functions import storage
from ..functions.paths import run_dir as run_folder_of
from ..ml.classifier import label_scores, load_model
from ..ml.features import extract_features
from ..operators import catalog as cat
from ..operators import outcomes as oc
from ..operators.audio_cut import cut_audio
from ..operators.scoring import annotate_transcripts, sentence_chunks
from ..sinks.reports import write_run_report
from ..sinks.transcripts import physical_uri, write_transcripts
from ..sources import sessions as sess
from ..sources.audio import duration_ms, with_decode_status
from ..sources.tables import read_table
from ..sources.transcripts import parse_transcripts, sentences_with_path

Scorer = Callable[[DataFrame], DataFrame]
SCORE_KEYS = ["session_id", "sentence_index", "chunk_index"]


class ModelScorer:
    """Scores sentence chunks with a saved classifier on the sessions' recordings.

    ``recordings`` lists the session audio files (``path, content``); chunks are
    cut from them by ``audio_path`` and featurised before scoring. A recording may end
    before its transcript does: chunks that end after it have no score.
    """

    def __init__(self, model_dir: str, recordings: DataFrame):
        self.model = load_model(model_dir)
        self.recordings = recordings

    def durations(self, paths: DataFrame) -> DataFrame:
        """``audio_path, duration_ms`` of the recordings at the distinct ``paths`` that can be decoded."""
        files = self.recordings.select("path", F.octet_length("content").alias("length"), "content")
        decoded = with_decode_status(files.join(paths, "path", "left_semi")).filter(F.col("reason").isNull())
        return decoded.select(F.col("path").alias("audio_path"), duration_ms(F.col("h")).alias("duration_ms"))

    def audio_problems(self, sessions: DataFrame) -> DataFrame:
        """``session_id`` of the sessions whose recording is not there or cannot be decoded."""
        decoded = self.durations(sessions.select(F.col("audio_path").alias("path")).distinct())
        return sessions.join(decoded, "audio_path", "left_anti").select("session_id")

    def __call__(self, chunks: DataFrame) -> DataFrame:
        lengths = self.durations(chunks.select(F.col("audio_path").alias("path")).distinct())
        heard = chunks.join(lengths, "audio_path").filter(F.col("end_ms") <= F.col("duration_ms"))
        cut = cut_audio(heard, self.recordings, carry=["session_id", "sentence_index", "chunk_index"])
        featured = cut.filter(F.col("error").isNull()).withColumn("features", extract_features(F.col("audio")))
        return label_scores(self.model, featured, SCORE_KEYS)


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(microsecond=0, tzinfo=None)


def label_sessions(successes: DataFrame, transcript_files: DataFrame, scorer: Scorer,
                   min_confidence: float = 0.0) -> DataFrame:
    """Sentence labels (``session_id, sentence_index, speaker_name, ...``) of successful sessions."""
    paths = successes.select(F.col("transcript_path").alias("path")).distinct()
    files = transcript_files.select("path", "length", "content").join(paths, "path", "left_semi")
    sentences = (sentences_with_path(files).drop("session_id")
                 .join(successes.select("session_id", F.col("transcript_path").alias("path"), "audio_path"),
                       "path"))
    chunks = sentence_chunks(sentences).join(
        sentences.select("session_id", "sentence_index", "audio_path"), ["session_id", "sentence_index"])
    scores = scorer(chunks)
    return annotate_transcripts(sentences, scores, min_confidence)


def _final_write_status(state_dir: str, spark: SparkSession) -> DataFrame | None:
    """Per session whether any attempt wrote its transcript (1 or 0); None before the first write."""
    path = f"{state_dir}/written"
    if not storage.exists(spark, path):
        return None
    statuses = spark.read.schema("session_id string, status string").parquet(path)
    return statuses.groupBy("session_id").agg(
        F.max(F.when(F.col("status") == "written", 1).otherwise(0)).alias("written"))


def write_session_transcripts(spark: SparkSession, selected: DataFrame, transcript_files: DataFrame,
                              scorer: Scorer, remote_root: str | None, run_ts: datetime, state_dir: str,
                              mirror_root: str | None = None,
                              min_confidence: float = 0.0) -> tuple[DataFrame, DataFrame | None]:
    """First phase of a run: label and write the transcripts of the sessions not yet written.

    Returns the transcripts' readability status and the sessions whose audio the scorer
    cannot use, both checkpointed; no transcript is written for those. Write statuses are
    stored under ``state_dir`` batch by batch, so a session written by an earlier attempt
    is never annotated again, wherever that attempt stopped.
    """
    from ..config import checkpoint_root

    checkpoint_root(spark)
    status = oc.transcript_status(selected, transcript_files).checkpoint(eager=True)
    initial = oc.capture_outcomes(selected, transcript_files, remote_root, run_ts, status=status)
    successes = initial.filter(F.col("error").isNull())
    bad_audio = None
    if hasattr(scorer, "audio_problems"):
        bad_audio = scorer.audio_problems(successes).checkpoint(eager=True)
        successes = successes.join(bad_audio, "session_id", "left_anti")
    done = _final_write_status(state_dir, spark)
    todo = successes
    if done is not None:
        todo = successes.join(done.filter(F.col("written") == 1).select("session_id"), "session_id", "left_anti")
    labels = label_sessions(todo, transcript_files, scorer, min_confidence)
    statuses = write_transcripts(todo, labels, transcript_files, mirror_root, f"{state_dir}/written")
    statuses.write.format("noop").mode("overwrite").save()
    return status, bad_audio


def annotate_session_rows(spark: SparkSession, selected: DataFrame, transcript_files: DataFrame,
                          scorer: Scorer, remote_root: str | None, run_ts: datetime, state_dir: str,
                          mirror_root: str | None = None, min_confidence: float = 0.0) -> DataFrame:
    """Annotate the ``selected`` sessions and return their outcomes.

    Write statuses are stored under ``state_dir`` and read back, so sessions
    already written by an earlier attempt are not annotated again and a restart
    never duplicates work; outcomes are materialised once under ``state_dir``.
    """
    status, bad_audio = write_session_transcripts(spark, selected, transcript_files, scorer, remote_root, run_ts,
                                                  state_dir, mirror_root, min_confidence)
    final = _final_write_status(state_dir, spark)
    failed = final.filter(F.col("written") == 0).select("session_id") if final is not None else None
    outcome = oc.capture_outcomes(selected, transcript_files, remote_root, run_ts, audio_problems=bad_audio, write_failures=failed,
                                  status=status)
    target = f"{state_dir}/outcomes/{uuid.uuid4().hex}"
    outcome.write.parquet(target)
    return spark.read.parquet(target).select(*oc.OUTCOME_COLUMNS)


def model_of_run(versions: DataFrame, instance: str | None, top_hash: str | None, state_dir: str) -> str:
    """The hash of the model a run uses: resolved once, then kept under ``state_dir`` for restarts."""
    spark = versions.sparkSession
    kept = storage.committed_children(spark, f"{state_dir}/model")
    if kept:
        return spark.read.parquet(kept[0]).first().top_hash
    model = cat.resolve_model(versions, instance, top_hash)
    model.write.parquet(f"{state_dir}/model/{uuid.uuid4().hex}")
    return model.first().top_hash


def annotate_sessions(spark: SparkSession, tables_dir: str, scorer: Scorer | None, instance: str | None,
                      start: datetime | None = None, end: datetime | None = None,
                      top_hash: str | None = None, remote_root: str | None = None,
                      run_ts: datetime | None = None, report_root: str | None = None,
                      mirror_root: str | None = None, state_dir: str | None = None,
                      min_confidence: float = 0.0,
                      scorer_of: Callable[[str], Scorer] | None = None) -> DataFrame:
    """Annotate every session of ``instance`` in ``[start, end)`` and write the run report.

    Returns the outcome table: one row per selected session. ``scorer_of`` makes the
    scorer from the hash of the model version that the run resolves; without it the
    given ``scorer`` is used as it is. Re-running with the same ``state_dir`` and
    ``run_ts`` resumes an interrupted run, with the model it began with.
    """
    start, end = sess.bound_of(start), sess.bound_of(end)
    run_ts = run_ts or utc_now()
    state_dir = state_dir or work_dir(spark, "annotation-run")
    chosen = model_of_run(read_table(spark, tables_dir, "package_versions"), instance, top_hash, state_dir)
    if scorer_of is not None:
        scorer = scorer_of(chosen)
    report_root = report_root or f"{state_dir}/report"
    files = read_table(spark, tables_dir, "transcript_files")
    current = sess.upsert_sessions(read_table(spark, tables_dir, "meeting_sessions"))
    selected = sess.scan_sessions(current, instance, start, end)
    outcome = annotate_session_rows(spark, selected, files, scorer, remote_root, run_ts, state_dir,
                                    mirror_root, min_confidence)
    folder = run_folder_of(remote_root, run_ts)
    write_run_report(oc.results_table(outcome), oc.errors_table(outcome), start, end, report_root,
                     physical_uri(folder, mirror_root) if folder else None)
    return outcome


def annotate_transcript_file(spark: SparkSession, transcript_path: str, transcript_files: DataFrame,
                             scorer_of: Callable[[str], Scorer], versions: DataFrame, top_hash: str,
                             audio_path: str | None = None, dest: str | None = None,
                             mirror_root: str | None = None) -> tuple[DataFrame, str | None]:
    """Annotate one transcript file with the model version ``top_hash``; returns its labelled sentences and an error or None.

    ``scorer_of`` makes the scorer from the hash; one that ``versions`` does not list is an error before any work.
    The annotated JSON goes to ``dest`` or beside the input (``-annotated.json``).
    An unreadable transcript gives no rows and an error naming it.
    """
    from ..functions.paths import annotated_path_of

    scorer = scorer_of(cat.resolve_model(versions, None, top_hash).first().top_hash)
    one = transcript_files.filter(F.col("path") == transcript_path)
    columns = ["session_id", "sentence_index", "start_ms", "end_ms", "text", "speaker_name"]
    empty = spark.createDataFrame([], "session_id string, sentence_index int, start_ms long, "
                                      "end_ms long, text string, speaker_name string")
    status = parse_transcripts(one).select("session_id", "readable").collect()
    if not status or not status[0].readable:
        return empty, f"cannot read transcript {transcript_path}"
    target = dest or annotated_path_of(transcript_path)
    success = spark.createDataFrame(
        [(status[0].session_id, transcript_path, target, None, audio_path)],
        "session_id string, transcript_path string, annotated_transcript_path string, "
        "stored_annotated_transcript_uri string, audio_path string")
    labels = label_sessions(success, one, scorer)
    statuses = write_transcripts(success, labels, one, mirror_root).collect()
    error = None if statuses and statuses[0].status == "written" else f"cannot write {target}"
    return labels.select(*columns).orderBy("sentence_index"), error


def scorer_from_store(spark: SparkSession, store_root: str, recordings: DataFrame,
                      instance: str | None = None, top_hash: str | None = None,
                      folder: str = cat.MODEL_FOLDER, dest: str | None = None) -> ModelScorer:
    """Resolve a model version in a package store (pinned, or the instance's best),
    fetch its files into ``dest`` and load them as a :class:`ModelScorer`."""
    from ..sinks.packages import PackageStore
    from .catalog import pull_snapshot

    store = PackageStore(spark, store_root)
    versions = store.versions()
    chosen = cat.resolve_model(versions, instance, top_hash).collect()[0].top_hash
    dest = dest or work_dir(spark, "model")
    listing = pull_snapshot(versions, store.entries(), dest, cat.MODEL_PACKAGE, chosen, instance, folder)
    if listing.isEmpty() or not listing.where("status != 'written'").isEmpty():
        raise FileNotFoundError(f"model version {chosen} could not be fetched from {store_root}")
    return ModelScorer(dest, recordings)
