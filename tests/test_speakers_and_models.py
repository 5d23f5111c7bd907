"""Label spellings, speaking times, and which model labelled what, on small made-up rows."""

import json
import random
import unicodedata
from datetime import datetime, timedelta

import duckdb
import pytest
from pyspark.sql import functions as F

from councilvox.operators import catalog, labels, speech
from councilvox.plans import catalog as catalog_jobs
from councilvox.plans import relabelling
from councilvox.sinks.packages import ENTRY_SCHEMA, VERSION_SCHEMA
from councilvox.sinks.transcripts import physical_uri
from councilvox.sources import sessions
from councilvox.streaming.sessions import RECORD_SCHEMA
from tests.conftest import rows_of

DAY = datetime(2021, 1, 1)


def test_one_spelling_for_each_speaker(spark):
    composed, apart = unicodedata.normalize("NFC", "dávi"), unicodedata.normalize("NFD", "dávi")
    clips = [composed, composed, apart, apart, apart, "Ana", "ana", None, "", "  ", "bo "]
    monologues, sentences = ["ana", "ana ", "DÁVI ", None], ["Ana", "bo", "bo", "b o", "davi"]
    frame = lambda values, name: spark.createDataFrame([(v,) for v in values], f"{name} string")
    found = rows_of(labels.reconcile_labels(frame(clips, "label"), frame(monologues, "label"), frame(sentences, "speaker_name")))
    con = duckdb.connect()
    for name, values, column in (("clips", clips, "label"), ("monologues", monologues, "label"), ("sentences", sentences, "speaker_name")):
        con.execute(f"create table {name} ({column} varchar)")
        con.executemany(f"insert into {name} values (?)", [[v] for v in values])
    assert found == sorted(con.execute(labels.PREFERRED_LABELS_SQL).fetchall())
    preferred = {row[0]: row[1] for row in found}
    assert preferred[composed] == preferred["DÁVI "] == apart and preferred["davi"] == "davi" and preferred["ana "] == "Ana"
    assert all(preferred[label] == label for label in preferred.values())


def test_overlaps_equal_all_pairs(spark):
    rng = random.Random(1)
    rows = [(f"r{i % 3}", i, rng.choice(["ana", "Ana ", "bo", "cy", "", None]), start := rng.randrange(0, 400_000, 500), start + rng.choice([0, -5, 700, 30_000, 200_000, 60_000]))
            for i in range(150)]
    rows += [("r1", 500, "ana", None, 5), ("r1", 501, "bo", 60_000, 120_000), ("r1", 502, "ana", 120_000, 180_000)]
    found = rows_of(speech.overlapping_speech(spark.createDataFrame(rows, "recording_id string, segment_id long, label string, start_ms long, end_ms long")))
    con = duckdb.connect()
    con.execute("create table intervals (recording_id varchar, segment_id bigint, label varchar, start_ms bigint, end_ms bigint)")
    con.executemany("insert into intervals values (?, ?, ?, ?, ?)", rows)
    assert found == sorted(con.execute(speech.OVERLAPS_SQL).fetchall()) and len(found) > 100


def test_airtime_counts_a_file_for_each_session_that_names_it(spark):
    annotated = [("a", 0, 1000, "ana"), ("a", 500, 1500, "ana"), ("a", 0, 700, "bo"), ("a", 0, 9, None), ("b", 0, 5, None), ("c", 0, 5, "ana")]
    successes = spark.createDataFrame([("s1", "a"), ("s2", "a"), ("s3", "b"), ("s4", "d")], "session_id string, transcript_path string")
    found = speech.speaker_airtime(successes, spark.createDataFrame(annotated, "path string, start_ms long, end_ms long, speaker_name string"))
    assert rows_of(found) == [(s, *row) for s in ("s1", "s2") for row in (("ana", 2000, 2), ("bo", 700, 1))]


def _versions(spark, pushes):
    """Evaluated versions from (instance, hash letter, day, accuracy)."""
    return spark.createDataFrame([("meetings/speaker-model", letter * 64, DAY + timedelta(day), f"2021-01-01T00:00:00 -- eval acc: {accuracy:.5f}, pre: 0.5, rec: 0.5, loss: 0.1", instance, "m")
                                  for instance, letter, day, accuracy in pushes], VERSION_SCHEMA)


def test_best_model_known_at_a_time(spark):
    rng = random.Random(2)
    pushes = [(rng.choice(["v", "c", None]), "abcdef"[i % 6], rng.randrange(10), rng.choice([0.5, 0.6, 0.7])) for i in range(25)]
    events = [(i, rng.choice(["v", "c", "x"]), DAY + timedelta(rng.randrange(-1, 12), rng.choice([0, 5]))) for i in range(60)]
    metrics = catalog.version_metrics(_versions(spark, pushes))
    found = rows_of(catalog.best_models_at(metrics, spark.createDataFrame(events, "id int, instance string, at timestamp_ntz")))
    expected = []
    for event in events:
        known = [(accuracy, day, letter * 64) for instance, letter, day, accuracy in pushes if instance == event[1] and DAY + timedelta(day) <= event[2]]
        accuracy, _, top_hash = max(known, default=(None,) * 3)
        expected.append((*event, top_hash, accuracy))
    assert found == sorted(expected)


def test_only_stale_sessions_are_labelled_again(spark, tmp_path):
    folder, mirror, ledger = (str(tmp_path / name) for name in ("tables", "files", "ledger"))
    records, transcripts = [], []
    for name, instance in (("worse", "v"), ("equal", "v"), ("never", "v"), ("nomodel", "x"), ("lost", "v")):
        path = f"file:/t/{name}/transcript.json"
        records.append((name, ("e", None, DAY), instance, 0, DAY, path, "file:/a.wav", None, DAY))
        content = json.dumps({"sentences": [{"start_time": 0, "end_time": 1, "text": "x"}]})
        if name != "lost":
            transcripts.append((path, DAY, len(content), content))
    spark.createDataFrame(records, RECORD_SCHEMA).write.parquet(f"{folder}/meeting_sessions.parquet")
    spark.createDataFrame(transcripts, "path string, modification_time timestamp_ntz, length long, content string").write.parquet(f"{folder}/transcript_files.parquet")
    _versions(spark, [("v", "a", 1, 0.5), ("v", "b", 2, 0.7), ("v", "c", 3, 0.7), ("v", "d", 4, 0.6)]).write.parquet(f"{folder}/package_versions.parquet")
    spark.createDataFrame([("worse", "a" * 64, 0.5, DAY), ("equal", "a" * 64, 0.5, DAY), ("equal", "b" * 64, 0.7, DAY + timedelta(1))], relabelling.LEDGER).write.parquet(ledger)

    def scorer_of(top_hash):
        return lambda chunks: chunks.select("session_id", "sentence_index", "chunk_index", F.lit(top_hash[0]).alias("label"), F.lit(1.0).alias("score"))

    run = lambda: {r.session_id: (r.old_hash and r.old_hash[0], r.new_hash and r.new_hash[0], r.relabelled) for r in relabelling.relabel_stale_sessions(
        spark, folder, ledger, scorer_of, mirror, DAY + timedelta(9)).collect()}
    assert run() == {"worse": ("a", "c", True), "equal": ("b", "b", False), "never": (None, "c", True), "nomodel": (None, None, False)}
    written = lambda name: (tmp_path / physical_uri(f"file:/t/{name}/transcript-annotated.json", mirror))
    assert json.loads(written("worse").read_text())["sentences"][0]["speaker_name"] == "c" and not written("equal").exists()
    stamp = written("worse").stat().st_mtime_ns
    assert run() == {"worse": ("c", "c", False), "equal": ("b", "b", False), "never": ("c", "c", False), "nomodel": (None, None, False)}
    assert written("worse").stat().st_mtime_ns == stamp


def test_ties_between_exports_go_by_event_before_start(spark):
    record = lambda event, start: ("s", (event, "x", DAY), "v", 0, DAY + timedelta(start), "t", "a", None, DAY)
    table = spark.createDataFrame([record("e1", 9), record("e2", 1), record("e2", 2), record(None, 10)], RECORD_SCHEMA)
    assert tuple(sessions.upsert_sessions(table).select("event_id", "session_datetime").first()) == ("e2", DAY + timedelta(2))


def test_pulled_files_are_listed_with_their_status(spark, tmp_path):
    stored = tmp_path / "object"
    stored.write_bytes(b"weights")
    entries = [("a" * 64, "m/config.json", 7, "x", f"file:{stored}"), ("a" * 64, "m/config.json", 7, "x", f"file:{stored}"), ("a" * 64, "m/deep/lost", 1, "y", "file:/nowhere/lost"),
               ("a" * 64, "other/file", 7, "x", f"file:{stored}"), ("b" * 64, "m/config.json", 7, "x", f"file:{stored}")]
    entries, versions = spark.createDataFrame(entries, ENTRY_SCHEMA), _versions(spark, [("v", "a", 1, 0.5)])
    pull = lambda **given: catalog_jobs.pull_snapshot(versions, entries, str(tmp_path / "model"), "meetings/speaker-model", **{"top_hash": None, "instance": "v", "folder": "m"} | given)
    assert [(row[1], row[5]) for row in rows_of(pull())] == [("config.json", "written"), ("deep/lost", "missing_object")]
    assert (tmp_path / "model/config.json").read_bytes() == b"weights"
    for unknown in ({"top_hash": "b" * 64}, {"instance": "x"}):
        with pytest.raises(LookupError):
            pull(**unknown)
