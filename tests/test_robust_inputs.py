"""Files with unusual or broken contents become rows, never failures. All contents are made up."""

import json
import struct
from datetime import datetime

import pytest

from councilvox.functions.wav import decode_mono
from councilvox.operators.catalog import build_model_manifest
from councilvox.operators.scoring import evaluate_classifier
from councilvox.plans.annotation import ModelScorer
from councilvox.sinks.files import read_bytes, resolve, write_bytes_atomic
from councilvox.sinks.reports import write_run_report
from councilvox.sources.annotations import read_annotations, validate_annotations
from councilvox.sources.audio import audio_inventory
from councilvox.sources.sessions import bound_of
from councilvox.sources.transcripts import read_transcripts, validate_sentences, validate_transcripts
from tests.conftest import rows_of


def _chunk(name, body, size=None):
    return struct.pack("<4sI", name, len(body) if size is None else size) + body + b"\0" * (len(body) % 2)


def _fmt(rate=8000):
    return _chunk(b"fmt ", struct.pack("<HHIIHH", 1, 1, rate, rate * 2 % (1 << 32), 2, 16))


def _wav(*chunks):
    body = b"WAVE" + b"".join(chunks)
    return b"RIFF" + struct.pack("<I", len(body) % (1 << 32)) + body


SOUND = _chunk(b"data", b"\1\0" * 800)
HEADERS = {
    "plain": (_wav(_fmt(), SOUND), None),
    "far_data": (_wav(_fmt(), _chunk(b"LIST", b"x" * 100_000), _chunk(b"JUNK", b"y" * 100_000), SOUND), None),
    "straddling_fmt": (_wav(_chunk(b"JUNK", b"x" * (4096 - 12 - 8 - 12)), _fmt(), SOUND), None),
    "huge_chunk": (_wav(_fmt(), _chunk(b"LIST", b"x" * 10, 0xFFFFFFF0)), "truncated"),
    "no_rate": (_wav(_fmt(0), SOUND), "unsupported"),
    "impossible_rate": (_wav(_fmt(0xFFFFFF00), SOUND), "unsupported"),
    "cut_short": (_wav(_fmt(), _chunk(b"data", b"\1\0" * 8, 4000)), "truncated"),
}


def test_any_wav_header_gives_one_row(spark):
    rows = [(f"file:/data/gecko/audio/{name}.wav", len(content), bytearray(content)) for name, (content, _) in HEADERS.items()]
    found = {r.recording_id: r for r in audio_inventory(spark.createDataFrame(rows, "path string, length long, content binary")).collect()}
    assert {name: r.reason for name, r in found.items()} == {name: reason for name, (_, reason) in HEADERS.items()}
    for name, (content, _) in HEADERS.items():
        decoded = decode_mono(content)
        assert (decoded is None) == (found[name].reason is not None), name
        if decoded is not None:
            assert (found[name].duration_ms, found[name].sample_rate) == (len(decoded[0]) * 1000 // decoded[1], decoded[1])


SENTENCE = {"index": 0, "start_time": 1.0, "end_time": 2.0, "text": "hello", "speaker_name": None}
GOOD = json.dumps({"sentences": [SENTENCE]})
CONTENTS = {
    "good": (GOOD, None), "spaced": (f"\n {GOOD} \n", None), "mixed": ('{"sentences": [%s, 5, null, "a"]}' % json.dumps(SENTENCE), None),
    "nan": (GOOD.replace("1.0", "NaN"), "invalid_json"), "two": (GOOD + GOOD, "invalid_json"), "listed": (f"{GOOD},{GOOD}", "invalid_json"),
    "trailing": (GOOD + " junk }", "invalid_json"), "cut": (GOOD[:-4], "invalid_json"), "array": (f"[{GOOD}]", "invalid_json"),
    "no_list": ('{"sentences": 3}', "invalid_json"), "empty": (" \n", "empty"), "far": (GOOD.replace("1.0", "1e300"), None),
}


def test_transcripts_are_exactly_one_json_object(spark):
    files = spark.createDataFrame([(f"file:/t/{n}/transcript.json", len(c), c) for n, (c, _) in CONTENTS.items()],
                                  "path string, length long, content string")
    assert {r.session_id: r.reason for r in validate_transcripts(files).collect()} == {n: r for n, (_, r) in CONTENTS.items() if r}
    rows = read_transcripts(files).collect()
    assert sorted((r.session_id, r.sentence_index, r.start_ms) for r in rows if r.session_id in ("good", "far")) == [("far", 0, None), ("good", 0, 1000)]
    assert [r.text for r in sorted(rows, key=lambda r: r.sentence_index) if r.session_id == "mixed"] == ["hello", None, None, None]


def test_only_unicode_white_space_is_no_text(spark):
    texts = ["\ufeff", "\u00a0 \u2003", ""]
    content = json.dumps({"sentences": [SENTENCE | {"index": i, "start_time": float(i), "end_time": i + 1.0, "text": t} for i, t in enumerate(texts)]})
    files = spark.createDataFrame([("file:/t/s/transcript.json", 1, content)], "path string, length long, content string")
    assert rows_of(validate_sentences(files)) == [("s", 1, "no_text"), ("s", 2, "no_text")]


def test_annotations_are_exactly_one_json_object(spark):
    good = '{"monologues": [{"speaker": {"id": "ana"}, "start": 0.5, "end": 1.5, "terms": [{"text": "a"}]}]}'
    files = spark.createDataFrame([("file:/a/good.json", good), ("file:/a/two.json", good + good), ("file:/a/nan.json", good.replace("0.5", "NaN")),
                                   ("file:/a/far.json", good.replace("1.5", "1e300"))], "path string, content string")
    assert rows_of(read_annotations(files)) == [("far", 0, "ana", 500, None, 1), ("good", 0, "ana", 500, 1500, 1)]
    assert rows_of(validate_annotations(files)) == [("far", 0, "empty_interval"), ("nan", None, "invalid_json"), ("two", None, "invalid_json")]


def test_sessions_with_absent_or_broken_audio_are_named(spark):
    recordings = spark.createDataFrame([("file:/r/good.wav", bytearray(HEADERS["plain"][0])), ("file:/r/bad.wav", bytearray(b"RIFFnoWAVE"))],
                                       "path string, content binary")
    scorer = ModelScorer.__new__(ModelScorer)
    scorer.recordings = recordings
    sessions = spark.createDataFrame([(n, f"file:/r/{n}.wav") for n in ("good", "bad", "absent")], "session_id string, audio_path string")
    assert rows_of(scorer.audio_problems(sessions)) == [("absent",), ("bad",)]


def test_reports_hold_their_own_run(spark, tmp_uri):
    results = spark.createDataFrame([("a",), ("b",)], "session_id string")
    errors = spark.createDataFrame([("t", "missing_audio")], "transcript string, error string")
    first = write_run_report(results, errors, None, None, tmp_uri, tmp_uri + "/run").first()
    again = write_run_report(results.limit(1), errors.limit(0), None, None, tmp_uri, tmp_uri + "/run").first()
    other = write_run_report(results, errors.union(errors), None, datetime(2022, 1, 1), tmp_uri).first()
    assert [(r.n_results, r.n_errors) for r in (first, again, other)] == [(2, 1), (1, 0), (2, 2)]


def test_named_files_on_any_store(tmp_path):
    uri = f"file:{tmp_path}/Full Council/ä.json"
    write_bytes_atomic(uri, b"x")
    assert read_bytes(uri) == b"x" and read_bytes("file://" + uri[5:]) == b"x"
    assert resolve("s3a://bucket/Full Council/ä.json", {"region": "us-east-1"})[1] == "bucket/Full Council/ä.json"
    assert resolve("abfss://box@account.dfs.core.windows.net/a b")[1] == "box/a b"


def test_small_gaps(spark):
    assert bound_of("2021-03-01") == datetime(2021, 3, 1) and bound_of(None) is None
    files = spark.createDataFrame([("file:/m/run1/v1+tuned/config.json", 1, bytearray(b"x"))], "path string, length long, content binary")
    assert build_model_manifest(files, folder="v1+tuned").count() == 1
    predictions = spark.createDataFrame([("a", "a", 0.9), ("b", None, None)], "label string, prediction string, p_true double")
    assert evaluate_classifier(predictions, "macro").first().precision == pytest.approx(0.5)
