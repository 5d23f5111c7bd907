import glob
import hashlib
import json
from datetime import datetime

from pyspark.sql import functions as F

from councilvox.functions.paths import annotated_path_of, run_dir
from councilvox.operators import outcomes as oc
from councilvox.sinks.reports import read_errors_csv, report_paths, write_run_report

RUN_TS = datetime(2027, 1, 1, 8, 9, 10)
SEL_DDL = ("session_id string, event_id string, instance string, session_datetime timestamp_ntz, "
           "transcript_path string, audio_path string")
FILES_DDL = "path string, modification_time timestamp_ntz, length long, content string"


def test_annotated_path_rule(spark):
    paths = ["x/a.json", "x/a.b.json", "x/a", "x/.json", "file:/d/s1/transcript.json", "a.json"]
    expected = ["x/a-annotated.json", "x/a.b-annotated.json", "x/a-annotated.json", "x/.json-annotated.json",
                "file:/d/s1/transcript-annotated.json", "a-annotated.json"]
    sessions = spark.createDataFrame([(str(i), p) for i, p in enumerate(paths)],
                                     "session_id string, transcript_path string")
    got = {r.session_id: r.annotated_transcript_path for r in
           oc.assign_output_paths(sessions, None, RUN_TS).collect()}
    assert [got[str(i)] for i in range(len(paths))] == expected
    assert [annotated_path_of(p) for p in paths] == expected


def test_run_folder_and_remote_uri(spark):
    assert run_dir("b/d/", RUN_TS) == "b/d/2027-01-01T08-09-10"
    assert run_dir("b/d//", RUN_TS) == "b/d//2027-01-01T08-09-10"
    assert run_dir("", RUN_TS) is None and run_dir(None, RUN_TS) is None
    sessions = spark.createDataFrame([("s1", "t.json"), ("s2", None)], "session_id string, transcript_path string")
    rows = oc.assign_output_paths(sessions, "store://annotated/", RUN_TS).collect()
    assert len(rows) == 1
    digest = hashlib.sha256(b"2027-01-01T08:09:10:s1").hexdigest()
    assert rows[0].stored_annotated_transcript_uri == f"store://annotated/2027-01-01T08-09-10/{digest}.json"
    assert oc.assign_output_paths(sessions, None, RUN_TS).collect()[0].stored_annotated_transcript_uri is None


def test_every_selected_session_has_one_outcome(spark):
    ts = datetime(2021, 1, 1)
    good = json.dumps({"sentences": [{"index": 0, "start_time": 0.0, "end_time": 1.0, "text": "hi"}]})
    files = spark.createDataFrame([("t/ok.json", ts, len(good), good),
                                   ("t/cut.json", ts, 12, '{"sentences": [{"ind'),
                                   ("t/noaudio.json", ts, len(good), good)], FILES_DDL)
    selected = spark.createDataFrame([
        ("ok", "e", "v", ts, "t/ok.json", "a/ok.wav"),
        ("cut", "e", "v", ts, "t/cut.json", "a/cut.wav"),
        ("gone", "e", "v", ts, "t/gone.json", "a/gone.wav"),
        ("none", "e", "v", ts, None, "a/none.wav"),
        ("noaudio", "e", "v", ts, "t/noaudio.json", None),
        ("badaudio", "e", "v", ts, "t/ok.json", "a/bad.wav"),
        ("badwrite", "e", "v", ts, "t/ok.json", "a/ok.wav")], SEL_DDL)
    audio_problems = spark.createDataFrame([("badaudio",)], "session_id string")
    write_failures = spark.createDataFrame([("badwrite",)], "session_id string")
    out = oc.capture_outcomes(selected, files, "r/", RUN_TS, audio_problems, write_failures)
    got = {r.session_id: r for r in out.collect()}
    assert {k: v.error for k, v in got.items()} == {
        "ok": None, "cut": "corrupt_transcript", "gone": "missing_transcript", "none": "missing_transcript",
        "noaudio": "missing_audio", "badaudio": "undecodable_audio", "badwrite": "write_failed"}
    assert got["ok"].annotated_transcript_path == "t/ok-annotated.json"
    assert got["ok"].stored_annotated_transcript_uri.startswith("r/2027-01-01T08-09-10/")
    assert got["cut"].annotated_transcript_path is None
    summary = oc.run_summary(out).collect()[0]
    assert (summary.n_selected, summary.n_annotated, summary.n_errored) == (7, 1, 6)
    assert oc.results_table(out).columns == oc.RESULT_COLUMNS
    errors = sorted((r.transcript or "", r.error) for r in oc.errors_table(out).collect())
    assert ("", "missing_transcript") in errors and len(errors) == 6
    empty = oc.run_summary(out.filter(F.lit(False))).collect()[0]
    assert (empty.n_selected, empty.n_annotated, empty.n_errored) == (0, 0, 0)


def test_run_report_round_trips(spark, tmp_uri):
    ts = datetime(2021, 1, 1)
    # Made-up error texts with quotes, commas, newlines and edge spaces.
    errors = spark.createDataFrame([("t/a.json", 'said "no", then\nleft '), (None, "missing_transcript"),
                                    (" t/b.json ", "a,b")], "transcript string, error string")
    results = spark.createDataFrame([("t/a-annotated.json", "e", "s", ts, None)],
                                    "annotated_transcript_path string, event_id string, session_id string, "
                                    "session_datetime timestamp_ntz, stored_annotated_transcript_uri string")
    row = write_run_report(results, errors, None, datetime(2022, 1, 1), tmp_uri, tmp_uri + "/run").collect()[0]
    assert row.results_path == f"{tmp_uri}/results--start_None--end_2022-01-01T00-00-00.parquet"
    assert (row.n_results, row.n_errors) == (1, 3)
    back = {tuple(r) for r in read_errors_csv(spark, row.errors_path).collect()}
    assert back == {("t/a.json", 'said "no", then\nleft '), (None, "missing_transcript"), (" t/b.json ", "a,b")}
    assert spark.read.parquet(report_paths(tmp_uri + "/run", None, datetime(2022, 1, 1))[0]).count() == 1
    part = sorted(glob.glob(row.errors_path + "/*.csv"))[0]
    with open(part) as fh:
        assert fh.readline().strip() == "transcript,error"


def test_empty_report_keeps_columns(spark, tmp_uri):
    errors = spark.createDataFrame([], "transcript string, error string")
    results = spark.createDataFrame([], "annotated_transcript_path string, event_id string, session_id string, "
                                        "session_datetime timestamp_ntz, stored_annotated_transcript_uri string")
    row = write_run_report(results, errors, None, None, tmp_uri).collect()[0]
    assert row.results_path.endswith("results--start_None--end_None.parquet")
    assert spark.read.parquet(row.results_path).columns == oc.RESULT_COLUMNS
    assert read_errors_csv(spark, row.errors_path).count() == 0
