"""Training a speaker model and labelling recorded meetings from their own audio with it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import work_dir
from ..functions.text import same_speaker
from ..operators import outcomes as oc
from ..sinks.datasets import read_dataset
from ..sinks.reports import write_run_report
from ..sinks.transcripts import write_transcripts
from ..sources import sessions as sess
from ..sources.tables import read_table
from ..sources.transcripts import sentences_with_path
from . import annotation, modeling, training_data

COUNTS = ["n_sentences", "n_labelled", "n_hand", "n_agree"]


def sessions_with_recordings(selected: DataFrame, recordings: DataFrame) -> DataFrame:
    """``selected`` with ``audio_path`` only where ``recordings`` has that file."""
    listed = recordings.select(F.col("path").alias("audio_path"), F.lit(True).alias("_listed"))
    return selected.join(listed, "audio_path", "left").withColumn("audio_path", F.when(F.col("_listed"), F.col("audio_path"))).drop("_listed")


def agreement_counts(labels: DataFrame, hand: DataFrame, known: DataFrame) -> DataFrame:
    """Per session: sentences, those labelled, those of them that a person labelled with a ``known`` label, and those that agree.

    ``labels`` and ``hand`` hold ``session_id, sentence_index, speaker_name``.
    """
    keys = ["session_id", "sentence_index"]
    speakers = known.select(same_speaker(F.col("label")).alias("hand")).distinct().withColumn("_known", F.lit(True))
    guessed = labels.select(*keys, F.col("speaker_name").alias("guess"))
    # Blank names are no labels, whatever the training data has.
    named = hand.select(*keys, same_speaker(F.col("speaker_name")).alias("hand")).where("hand != ''")
    both = guessed.join(named, keys, "left").join(speakers, "hand", "left")
    by_hand = F.col("guess").isNotNull() & F.col("_known")
    return both.groupBy("session_id").agg(
        F.count("*").alias("n_sentences"), F.count("guess").alias("n_labelled"), F.count_if(by_hand).alias("n_hand"),
        F.count_if(by_hand & (same_speaker(F.col("guess")) == F.col("hand"))).alias("n_agree"))


def label_recorded_sessions(spark: SparkSession, tables_dir: str, start: datetime | str | None = "2019-01-01",
                            end: datetime | str | None = None, model_name: str = "council-voices",
                            store_root: str | None = None, output_root: str | None = None, run_ts: datetime | None = None) -> DataFrame:
    """Train and publish a model, then label all sessions in ``[start, end)`` that have a recording with it.

    One row per session: session_id, model_hash, annotated_transcript_path, error, n_sentences, n_labelled,
    n_hand and n_agree (see :func:`agreement_counts`). The model is loaded back from the store by its hash, so
    what labels the sessions is what was published. A session without a usable transcript or recording is a row with
    its ``error`` and nulls, and gets no transcript. Annotated transcripts, results and errors are written under
    ``output_root``, by default a new folder of the shared work area.
    """
    start, end, run_ts = sess.bound_of(start), sess.bound_of(end), run_ts or annotation.utc_now()
    output_root = output_root or work_dir(spark, "recorded-sessions")
    store_root = store_root or work_dir(spark, "package-store")
    dataset = work_dir(spark, "dataset")
    training_data.prepare_training_data(spark, tables_dir, dest=dataset)
    model_hash = modeling.train_and_evaluate(spark, tables_dir, dataset, model_name, None, store_root).first().top_hash
    recordings = read_table(spark, tables_dir, "session_audio").select("path", "content")
    scorer = annotation.scorer_from_store(spark, store_root, recordings, top_hash=model_hash, folder=model_name)

    files = read_table(spark, tables_dir, "transcript_files")
    current = sess.upsert_sessions(read_table(spark, tables_dir, "meeting_sessions"))
    selected = sessions_with_recordings(sess.sessions_between(current, start, end), recordings).checkpoint()
    status = oc.transcript_status(selected, files).checkpoint()
    usable = oc.capture_outcomes(selected, files, None, run_ts, status=status).where("error is null")
    bad_audio = scorer.audio_problems(usable).checkpoint()
    successes = usable.join(bad_audio, "session_id", "left_anti")

    annotation.label_sessions(successes, files, scorer).write.parquet(f"{output_root}/labels")
    labels = spark.read.parquet(f"{output_root}/labels")
    write_transcripts(successes, labels, files, f"{output_root}/files").write.parquet(f"{output_root}/written")
    unwritten = spark.read.parquet(f"{output_root}/written").where("status != 'written'")
    outcome = oc.capture_outcomes(selected, files, None, run_ts, bad_audio, unwritten, status).checkpoint()
    write_run_report(oc.results_table(outcome), oc.errors_table(outcome), start, end, f"{output_root}/report")

    named = (sentences_with_path(files.join(successes.select(F.col("transcript_path").alias("path")).distinct(), "path", "left_semi")).drop("session_id")
             .join(successes.select("session_id", F.col("transcript_path").alias("path")), "path"))
    counts = agreement_counts(labels, named, read_dataset(spark, dataset, "train").select("label"))
    ok = F.col("error").isNull()
    return outcome.join(counts, "session_id", "left").select(
        "session_id", F.lit(model_hash).alias("model_hash"), "annotated_transcript_path", "error",
        *[F.when(ok, F.coalesce(name, F.lit(0))).cast("long").alias(name) for name in COUNTS])
