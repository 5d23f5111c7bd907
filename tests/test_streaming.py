from datetime import datetime

import pytest
from pyspark.sql import functions as F

from councilvox.operators import outcomes as oc
from councilvox.operators.catalog import resolve_model
from councilvox.plans import annotation
from councilvox.plans import sessions as session_jobs
from councilvox.sources.tables import read_table
from councilvox.streaming import sessions as session_stream
from councilvox.streaming import transcripts as transcript_stream
from tests.conftest import rows_of

RUN_TS = datetime(2027, 1, 1, 8, 9, 10)


def _land(df, landing, key, parts):
    bucket = F.conv(F.substring(F.md5(F.col(key).cast("string")), 1, 1), 16, 10).cast("int") % 3
    for p in parts:
        df.filter(bucket == p).write.mode("overwrite").parquet(f"{landing}/arrival-{p}")


def test_transcript_ingest_with_restart_equals_batch(spark, sf001, tmp_uri):
    files = read_table(spark, sf001, "transcript_files")
    landing = tmp_uri + "/landing"
    args = (spark, landing + "/*", tmp_uri + "/sentences", tmp_uri + "/quarantine", tmp_uri + "/cp")
    _land(files, landing, "path", [1])
    transcript_stream.start_transcript_ingest(*args, files_per_batch=1).awaitTermination()
    _land(files, landing, "path", [2, 0])
    transcript_stream.start_transcript_ingest(*args, files_per_batch=1).awaitTermination()
    transcript_stream.start_transcript_ingest(*args).awaitTermination()
    got = transcript_stream.read_sentence_table(spark, tmp_uri + "/sentences")
    assert rows_of(got) == rows_of(session_jobs.read_transcripts(spark, sf001))
    assert rows_of(transcript_stream.read_quarantine(spark, tmp_uri + "/quarantine")) == rows_of(
        session_jobs.validate_transcripts(spark, sf001))


def constant_scorer(chunks):
    """Every chunk scores label 'x' with probability 1."""
    return chunks.select("session_id", "sentence_index", "chunk_index", F.lit("x").alias("label"),
                         F.lit(1.0).alias("score"))


def test_session_stream_matches_batch_run(spark, sf001, tmp_uri):
    files = read_table(spark, sf001, "transcript_files")
    records = read_table(spark, sf001, "meeting_sessions")
    landing = tmp_uri + "/landing"
    state = tmp_uri + "/state"
    versions, used = read_table(spark, sf001, "package_versions"), []

    def scorer_of(top_hash):
        used.append(top_hash)
        return constant_scorer

    with pytest.raises(LookupError):
        session_stream.start_session_annotation(spark, landing + "/*", files, scorer_of, versions, "nowhere", None, None, None, RUN_TS, tmp_uri + "/none", tmp_uri + "/none-cp")

    def run():
        session_stream.start_session_annotation(
            spark, landing + "/*", files, scorer_of, versions, "velmora", None, None, "store://r/", RUN_TS,
            state, tmp_uri + "/cp", tmp_uri + "/files", files_per_batch=1).awaitTermination()
    _land(records, landing, "exported_at", [2, 0])
    run()
    _land(records, landing, "exported_at", [1])
    run()
    streamed = session_stream.read_outcomes(spark, state)
    batch = annotation.annotate_sessions(spark, sf001, constant_scorer, "velmora", None, None, None,
                                         "store://r/", RUN_TS, mirror_root=tmp_uri + "/batch-files",
                                         state_dir=tmp_uri + "/batch-state")
    assert rows_of(streamed) == rows_of(batch)
    assert used == [resolve_model(versions, "velmora").first().top_hash] * 2
    expected = oc.capture_outcomes(session_jobs.scan_sessions(spark, sf001, "velmora", None, None), files,
                                   "store://r/", RUN_TS)
    assert rows_of(batch) == rows_of(expected)


def test_restart_after_writes_does_not_redo_sessions(spark, sf001, tmp_uri):
    files = read_table(spark, sf001, "transcript_files")
    selected = session_jobs.scan_sessions(spark, sf001, "velmora", None, None)
    state = tmp_uri + "/state"
    annotation.write_session_transcripts(spark, selected, files, constant_scorer, "store://r/", RUN_TS,
                                         state, tmp_uri + "/files")
    n_first = spark.read.parquet(f"{state}/written").count()
    resumed = annotation.annotate_sessions(spark, sf001, constant_scorer, "velmora", None, None, None,
                                           "store://r/", RUN_TS, mirror_root=tmp_uri + "/files", state_dir=state)
    n_ok = resumed.filter(F.col("error").isNull()).count()
    # The restart wrote no transcript again.
    assert [n_first, spark.read.parquet(f"{state}/written").count()] == [n_ok, n_ok]
    once = annotation.annotate_sessions(spark, sf001, constant_scorer, "velmora", None, None, None,
                                        "store://r/", RUN_TS, mirror_root=tmp_uri + "/files2",
                                        state_dir=tmp_uri + "/state2")
    assert rows_of(resumed) == rows_of(once)
