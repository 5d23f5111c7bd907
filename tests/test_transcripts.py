import json
import math

import pytest

from councilvox.plans import sessions as jobs
from councilvox.operators import scoring
from councilvox.sources import transcripts as tr
from councilvox.sources.tables import read_table


def _ms(x):
    return None if x is None else math.floor(x * 1000 + 0.5)


def _parse(content):
    try:
        doc = json.loads(content)
    except ValueError:
        return None
    if isinstance(doc, dict) and isinstance(doc.get("sentences"), list):
        return doc["sentences"]
    return None


def _expected_sentences(files):
    out = set()
    for path, content in files:
        sents = _parse(content)
        if sents is None:
            continue
        sid = path.split("/")[-2]
        for i, s in enumerate(sents):
            out.add((sid, i, s.get("index"), _ms(s.get("start_time")), _ms(s.get("end_time")),
                     s.get("text"), s.get("speaker_name"), s.get("confidence")))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_read_transcripts_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    files = [(r.path, r.content) for r in read_table(spark, folder, "transcript_files").collect()]
    got = {tuple(r) for r in jobs.read_transcripts(spark, folder).collect()}
    assert got == _expected_sentences(files)


# Made-up transcript contents covering the readable / unreadable cases.
ODD_FILES = [
    ("file:/d/a/transcript.json", '{"sentences": []}'),
    ("file:/d/b/transcript.json", '{"sentences": [{"index": 0, "start_time": 1.0005, "end_time": 2.5, "text": " hi "}]'),
    ("file:/d/c/transcript.json", "   \n"),
    ("file:/d/d/transcript.json", ""),
    ("file:/d/e/transcript.json", '[{"sentences": []}]'),
    ("file:/d/f/transcript.json", '{"sentences": null}'),
    ("file:/d/g/transcript.json", '{"sentences": [{"index": 3, "start_time": null, "end_time": 1.2,'
                                  ' "text": "caf\\u00e9 \\ud83d\\udc4d", "speaker_name": "Ana "}]}'),
    ("file:/d/h/transcript.json", "{'sentences': []}"),
    ("file:/d/i/transcript.json", '{"sentences": []} trailing'),
    ("file:/d/j/transcript.json", '\n  {"sentences": [{"index": 0, "start_time": 0.5, "end_time": 1.0, "text": "x"}]}\r\n\t'),
]


def _files_df(spark, rows):
    return spark.createDataFrame([(p, None, len(c.encode()), c) for p, c in rows],
                                 "path string, modification_time timestamp_ntz, length long, content string")


def test_readable_and_quarantined_partition_the_files(spark):
    files = _files_df(spark, ODD_FILES)
    got = {(r.session_id, r.sentence_index, r.start_ms, r.end_ms, r.text, r.speaker_name)
           for r in tr.read_transcripts(files).collect()}
    assert got == {("g", 0, None, 1200, "café 👍", "Ana "), ("j", 0, 500, 1000, "x", None)}
    bad = {r.path.split("/")[-2]: r.reason for r in tr.validate_transcripts(files).collect()}
    assert bad == {"b": "invalid_json", "c": "empty", "d": "empty", "e": "invalid_json", "f": "invalid_json",
                   "h": "invalid_json", "i": "invalid_json"}


def test_validate_sentences_reasons(spark):
    sentences = [
        {"index": 0, "start_time": 1.0, "end_time": 2.0, "text": "ok"},
        {"index": 1, "start_time": None, "end_time": 2.0, "text": "x"},
        {"index": 2, "start_time": 3.0, "end_time": None, "text": "x"},
        {"index": 3, "start_time": 5.0, "end_time": 4.0, "text": "x"},
        {"index": 4, "start_time": 6.0, "end_time": 7.0, "text": "  \t"},
        {"index": 4, "start_time": 8.0, "end_time": 9.0, "text": "dup"},
        {"index": 6, "start_time": 7.5, "end_time": 9.0, "text": "early"},
        {"index": 7, "start_time": 9.5, "end_time": 9.9},
        {"index": 8, "start_time": 10.0, "end_time": 11.0, "text": "fine"},
    ]
    files = _files_df(spark, [("file:/d/s1/transcript.json", json.dumps({"sentences": sentences}))])
    got = {r.sentence_index: r.reason for r in tr.validate_sentences(files).collect()}
    assert got == {1: "no_start", 2: "no_end", 3: "negative_duration", 4: "no_text",
                   5: "repeated_index", 6: "out_of_order", 7: "no_text"}


def test_validate_sentences_brute_force(spark, sf001):
    files = [(r.path, r.content) for r in read_table(spark, sf001, "transcript_files").collect()]
    expected = set()
    for path, content in files:
        sents = _parse(content)
        if sents is None:
            continue
        seen, last_start = set(), None
        for i, s in enumerate(sents):
            st, en, text, idx = _ms(s.get("start_time")), _ms(s.get("end_time")), s.get("text"), s.get("index")
            reason = None
            if st is None:
                reason = "no_start"
            elif en is None:
                reason = "no_end"
            elif en < st:
                reason = "negative_duration"
            elif text is None or "".join(text.split()) == "":
                reason = "no_text"
            elif idx is not None and idx in seen:
                reason = "repeated_index"
            elif last_start is not None and st < last_start:
                reason = "out_of_order"
            if reason:
                expected.add((path.split("/")[-2], i, reason))
            if idx is not None:
                seen.add(idx)
            if st is not None:
                last_start = st
    got = {tuple(r) for r in jobs.validate_sentences(spark, sf001).collect()}
    assert got == expected


def test_sentence_chunks_rule(spark):
    rows = [("s", i, 1000, 1000 + d, "t", None) for i, d in enumerate([0, 499, 500, 2000, 2499, 2500, 100])]
    sentences = spark.createDataFrame(rows, "session_id string, sentence_index int, start_ms long, end_ms long, "
                                            "text string, speaker_name string")
    counts = {}
    for r in scoring.sentence_chunks(sentences).collect():
        counts[r.sentence_index] = counts.get(r.sentence_index, 0) + 1
        assert r.chunk_id == f"s:{r.sentence_index}:{r.chunk_index}"
    assert counts == {2: 1, 3: 1, 4: 1, 5: 2}
