"""Labelling sessions again once a better model than theirs has been published.

A ledger says which model labelled each session: Parquet rows of session_id, top_hash, accuracy and
labelled_at, to which every run appends. The latest row of a session counts.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import checkpoint_root, work_dir
from ..functions import storage
from ..operators import catalog as cat
from ..operators import outcomes as oc
from ..sinks.transcripts import write_transcripts
from ..sources import sessions as sess
from ..sources.tables import read_table
from .annotation import Scorer, label_sessions, utc_now

LEDGER = "session_id string, top_hash string, accuracy double, labelled_at timestamp_ntz"


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The model behind each session's present labels: session_id, top_hash, accuracy."""
    rows = spark.read.schema(LEDGER).parquet(ledger) if storage.exists(spark, ledger) else spark.createDataFrame([], LEDGER)
    return rows.groupBy("session_id").agg(F.max(F.struct("labelled_at", "accuracy", "top_hash")).alias("last")).select(
        "session_id", "last.top_hash", "last.accuracy")


def labelled_sessions(spark: SparkSession, tables_dir: str, run_ts: datetime) -> DataFrame:
    """The current sessions of all instances whose transcript and audio are there, with their output paths and exported_at."""
    current = sess.upsert_sessions(read_table(spark, tables_dir, "meeting_sessions"))
    outcomes = oc.capture_outcomes(sess.sessions_between(current, None, None), read_table(spark, tables_dir, "transcript_files"), None, run_ts)
    return outcomes.where("error is null").drop("error").join(current.select("session_id", "exported_at"), "session_id")


def relabel_stale_sessions(spark: SparkSession, tables_dir: str, ledger: str, scorer_of: Callable[[str], Scorer],
                           mirror_root: str | None = None, run_ts: datetime | None = None) -> DataFrame:
    """Label again the sessions whose instance now has a better model than the one that labelled them, or that none labelled.

    One row per session that can be labelled: session_id, instance, old_hash, old_accuracy, new_hash, new_accuracy and
    relabelled. A model of equal accuracy is no reason to label again. Only stale sessions' transcripts are written,
    in place of the earlier ones, and only what was written enters the ledger; so a run that stops midway goes on
    where it was, and one more run relabels nothing.
    """
    checkpoint_root(spark)
    run_ts = run_ts or utc_now()
    files = read_table(spark, tables_dir, "transcript_files")
    best = cat.best_models(cat.version_metrics(read_table(spark, tables_dir, "package_versions")))
    sessions = (labelled_sessions(spark, tables_dir, run_ts)
                .join(read_ledger(spark, ledger).toDF("session_id", "old_hash", "old_accuracy"), "session_id", "left")
                .join(best.select("instance", F.col("top_hash").alias("best_hash"), F.col("accuracy").alias("best_accuracy")), "instance", "left"))
    worse = F.col("old_hash").isNull() | F.coalesce(F.col("old_accuracy") < F.col("best_accuracy"), F.lit(True))
    sessions = sessions.withColumn("stale", F.col("best_hash").isNotNull() & worse).checkpoint()
    statuses = work_dir(spark, "relabelled")
    # One model after the other: there is at most one for each instance.
    for (top_hash,) in sessions.where("stale").select("best_hash").distinct().collect():
        todo = sessions.where(F.col("stale") & (F.col("best_hash") == top_hash))
        write_transcripts(todo, label_sessions(todo, files, scorer_of(top_hash)), files, mirror_root).write.parquet(f"{statuses}/{top_hash}")
        written = spark.read.parquet(f"{statuses}/{top_hash}").where("status = 'written'").select("session_id")
        (todo.join(written, "session_id").select("session_id", F.col("best_hash").alias("top_hash"), F.col("best_accuracy").alias("accuracy"),
                                                 F.lit(run_ts.isoformat(sep=" ")).cast("timestamp_ntz").alias("labelled_at"))
         .write.mode("append").parquet(ledger))
    now = read_ledger(spark, ledger).toDF("session_id", "new_hash", "new_accuracy")
    return sessions.join(now, "session_id", "left").select(
        "session_id", "instance", "old_hash", "old_accuracy", "new_hash", "new_accuracy",
        (F.col("stale") & F.col("new_hash").eqNullSafe(F.col("best_hash"))).alias("relabelled")).checkpoint()
