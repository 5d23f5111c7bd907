import io
import json
import struct
import wave

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from councilvox.ml.classifier import fit_classifier, load_model, predict, save_model
from councilvox.ml.features import N_FEATURES, extract_features, wav_features
from councilvox.operators.audio_cut import cut_audio
from councilvox.sinks.datasets import read_dataset, write_dataset
from councilvox.sinks.transcripts import physical_uri, write_transcripts
from tests.helpers import tone, wav_bytes

SPEAKERS = {"ana": 300.0, "bo": 900.0, "cy": 2200.0, "di": 4100.0}


def _decode(data):
    with wave.open(io.BytesIO(bytes(data))) as w:
        return w.getframerate(), w.getnchannels(), np.frombuffer(w.readframes(w.getnframes()), "<i2")


def test_cut_audio_frames_and_stereo_mean(spark):
    rate = 8000
    left = np.arange(-800, 800, dtype=np.int16) * 3
    right = np.full(1600, -1, dtype=np.int16)
    stereo = np.stack([left, right], axis=1).reshape(-1)
    files = spark.createDataFrame([("file:/a/m.wav", bytearray(wav_bytes(left, rate))),
                                   ("file:/a/s.wav", bytearray(wav_bytes(stereo, rate, channels=2))),
                                   ("file:/a/bad.wav", bytearray(b"RIFF"))], "path string, content binary")
    chunks = spark.createDataFrame([("m0", "file:/a/m.wav", 0, 100), ("m1", "file:/a/m.wav", 150, 300),
                                    ("s0", "file:/a/s.wav", 10, 60), ("b0", "file:/a/bad.wav", 0, 50),
                                    ("x0", "file:/a/none.wav", 0, 50)],
                                   "chunk_id string, audio_path string, start_ms long, end_ms long")
    out = {r.chunk_id: r for r in cut_audio(chunks, files).collect()}
    assert out["m0"].n_samples == 800 and out["m1"].n_samples == 400  # the file ends at 200 ms
    rate_m1, ch, samples = _decode(out["m1"].audio)
    assert (rate_m1, ch) == (rate, 1) and list(samples) == list(left[1200:1600])
    _, _, s = _decode(out["s0"].audio)
    expected = [int((int(a) + int(b)) / 2) for a, b in zip(left[80:480], right[80:480])]
    assert list(s) == expected
    assert out["b0"].error == "unreadable_audio" and out["b0"].audio is None
    assert out["x0"].error == "unreadable_audio"


def test_cut_audio_reads_every_header_layout(spark):
    """Made-up mono files: canonical, with a block before the data, with an odd data size, and cut short."""
    samples = np.arange(-500, 500, dtype=np.int16)
    plain = wav_bytes(samples, 8000)
    listed = plain[:36] + b"LIST" + struct.pack("<I", 3) + b"abc\0" + plain[36:]
    odd = plain[:40] + struct.pack("<I", 1999) + plain[44:]
    contents = {"plain": plain, "listed": listed, "odd": odd, "short": plain[:-2], "head": plain[:40], "empty": b"", "none": None}
    files = spark.createDataFrame([(name, c and bytearray(c)) for name, c in contents.items()], "path string, content binary")
    spans = [(0, 50), (100, 125), (120, 400), (300, 400)]
    chunks = spark.createDataFrame([(f"{name}:{i}", name, a, b, i) for name in contents for i, (a, b) in enumerate(spans)],
                                   "chunk_id string, audio_path string, start_ms long, end_ms long, place int")
    out = cut_audio(chunks, files, carry=["place", "audio_path"])
    assert out.columns == ["audio_path", "place", "chunk_id", "sample_rate", "n_samples", "audio", "error"]
    rows = out.collect()
    assert len(rows) == len(contents) * len(spans)
    for r in rows:
        if r.audio_path in ("plain", "listed", "odd"):
            whole = samples[:999] if r.audio_path == "odd" else samples
            start, end = (8 * ms for ms in spans[r.place])
            assert bytes(r.audio) == wav_bytes(whole[start:end], 8000) and r.n_samples == len(whole[start:end])
            assert r.sample_rate == 8000 and r.error is None
        else:
            assert (r.sample_rate, r.n_samples, r.audio, r.error) == (None, None, None, "unreadable_audio")


def _tone_dataset(spark, n_per_speaker=40):
    rows = []
    for label, freq in SPEAKERS.items():
        for i in range(n_per_speaker):
            split = "train" if i % 5 < 3 else ("test" if i % 5 == 3 else "valid")
            audio = wav_bytes(tone(freq * (1 + 0.01 * (i % 3)), 600 + 20 * i, seed=i), 16000)
            rows.append((f"{label}:{i}", "diarized", f"rec{i % 7}", i, label, 0, 600 + 20 * i, 0, split,
                         bytearray(audio)))
    return spark.createDataFrame(rows, "chunk_id string, source string, recording_id string, segment_id long, "
                                       "label string, start_ms long, end_ms long, chunk_index int, split string, "
                                       "audio binary")


def test_features_have_fixed_length(spark):
    assert wav_features(b"junk") is None
    values = wav_features(wav_bytes(tone(440, 50), 16000))
    assert len(values) == N_FEATURES and all(np.isfinite(values))
    short = wav_features(wav_bytes(np.zeros(10, dtype=np.int16), 8000))
    assert len(short) == N_FEATURES


def test_classifier_learns_tones_and_reloads(spark, tmp_uri):
    ds = _tone_dataset(spark).withColumn("features", extract_features(F.col("audio"))).drop("audio").cache()
    model = fit_classifier(ds.filter(F.col("split") == "train"))
    valid = ds.filter(F.col("split") == "valid")
    preds = predict(model, valid).collect()
    accuracy = sum(p.prediction == p.label for p in preds) / len(preds)
    assert accuracy >= 0.95
    assert all(0.0 <= p.p_true <= 1.0 for p in preds)
    path = save_model(model, tmp_uri + "/model")
    again = {p.chunk_id: p.prediction for p in predict(load_model(path), valid).collect()}
    assert again == {p.chunk_id: p.prediction for p in preds}
    unknown = valid.limit(1).withColumn("label", F.lit("zed"))
    assert predict(model, unknown).collect()[0].p_true == 0.0


def test_dataset_round_trip_and_replace(spark, tmp_uri):
    ds = _tone_dataset(spark, 5)
    dest = write_dataset(ds, tmp_uri + "/ds")
    back = read_dataset(spark, dest)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, ds.collect()), key=str)
    assert back.columns == ds.columns
    assert read_dataset(spark, dest, "valid").count() == ds.filter(F.col("split") == "valid").count()
    with pytest.raises(ValueError):
        read_dataset(spark, dest, "holdout")
    write_dataset(ds.filter(F.col("split") == "train"), dest)
    assert read_dataset(spark, dest).count() == ds.filter(F.col("split") == "train").count()
    with pytest.raises(FileNotFoundError):
        read_dataset(spark, tmp_uri + "/nothing")


def test_write_transcripts_rewrites_speakers_only(spark, tmp_uri):
    # Made-up transcript with non-ASCII text and extra fields.
    doc = {"generator": "asr", "sentences": [
        {"index": 0, "start_time": 1.25, "end_time": 2.0, "text": "Grüß dich 👍", "speaker_name": "old"},
        {"index": 1, "start_time": 2.5, "end_time": 3.0, "text": "ja", "speaker_name": None, "x": [1, 2]}],
        "annotations": None}
    content = json.dumps(doc, ensure_ascii=False)
    files = spark.createDataFrame([("file:/d/s1/transcript.json", content)], "path string, content string")
    successes = spark.createDataFrame(
        [("s1", "file:/d/s1/transcript.json", "file:/d/s1/transcript-annotated.json", "store://r/run/abc.json")],
        "session_id string, transcript_path string, annotated_transcript_path string, "
        "stored_annotated_transcript_uri string")
    labels = spark.createDataFrame([("s1", 0, "ana"), ("s1", 1, None)],
                                   "session_id string, sentence_index int, speaker_name string")
    status = write_transcripts(successes, labels, files, tmp_uri).collect()
    assert [s.status for s in status] == ["written"]
    with open(physical_uri("file:/d/s1/transcript-annotated.json", tmp_uri)) as fh:
        text = fh.read()
    assert "Grüß dich 👍" in text and '\n    "generator"' in text
    written = json.loads(text)
    assert [s["speaker_name"] for s in written["sentences"]] == ["ana", None]
    assert written["sentences"][1]["x"] == [1, 2] and written["generator"] == "asr"
    with open(physical_uri("store://r/run/abc.json", tmp_uri)) as fh:
        assert fh.read() == text


def test_feature_batches_stay_small(spark):
    """However many chunks a task has, a worker holds few at a time. The audio is silence made up for the test."""
    @F.pandas_udf("long")
    def batch_bytes(audio: pd.Series) -> pd.Series:
        return pd.Series([sum(map(len, audio))] * len(audio))

    chunks = spark.range(0, 400, 1, 1).select(F.concat(F.lit(wav_bytes(np.zeros(32_000, np.int16), 16_000)), F.col("id").cast("string").cast("binary")).alias("audio"))
    rows = chunks.select(extract_features(F.col("audio")).alias("features"), batch_bytes("audio").alias("n")).collect()
    assert len(rows) == 400 and all(len(r.features) == 64 for r in rows)
    assert max(r.n for r in rows) < 8_000_000
