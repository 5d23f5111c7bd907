"""A model trained on made-up tone clips labels made-up recordings, published and fetched through a store."""

import json
from datetime import datetime

import numpy as np
import pytest

from councilvox.plans import pinned_data, recorded_sessions, training_data
from councilvox.sinks.packages import PackageStore
from councilvox.sinks.transcripts import physical_uri
from councilvox.streaming.sessions import RECORD_SCHEMA
from tests.conftest import rows_of
from tests.helpers import tone, wav_bytes

RATE = 16000
VOICES = {"ana": 350.0, "bo": 1200.0, "cy": 3100.0}
FILES = "path string, modification_time timestamp_ntz, length long, content "
EARLY, LATE = datetime(2024, 6, 1), datetime(2025, 6, 1)


def _spoken(turns, end_ms):
    """Each (label, start, end, ...) turn in its voice, up to ``end_ms``."""
    samples = np.zeros(RATE * end_ms // 1000, np.int16)
    for i, (label, start, end, *_) in enumerate(turns):
        piece = samples[RATE * start // 1000:RATE * end // 1000]
        piece[:] = tone(VOICES[label], end - start, seed=i)[:len(piece)]
    return wav_bytes(samples, RATE)


@pytest.fixture(scope="module")
def clips():
    """Labelled clips of several recordings; the last ones came later."""
    return [(f"file:/data/training-data/diarized/rec{i}/{label}/{i:04d}.wav", EARLY if i < 9 else LATE, bytearray(wav_bytes(tone(freq * (1 + 0.01 * (i % 3)), 900, seed=i), RATE)))
            for label, freq in VOICES.items() for i in range(12)]


@pytest.fixture(scope="module")
def annotations():
    spoken = {"monologues": [{"speaker": {"id": "ana"}, "start": 0, "end": 1.5}, {"speaker": {"id": "bo"}, "start": 1.5, "end": 3}]}
    return [("file:/data/gecko/annotations/long.json", EARLY, json.dumps(spoken)), ("file:/data/gecko/annotations/cut.json", LATE, '{"monologues": [')]


@pytest.fixture(scope="module")
def tables(spark, clips, annotations, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    audio = clips + [("file:/data/gecko/audio/long.wav", EARLY, bytearray(_spoken([("ana", 0, 1500), ("bo", 1500, 3000)], 3000)))]
    spark.createDataFrame([(p, t, len(c), c) for p, t, c in audio], FILES + "binary").write.parquet(f"{folder}/audio_files.parquet")
    spark.createDataFrame([(p, t, len(c), c) for p, t, c in annotations], FILES + "string").write.parquet(f"{folder}/annotation_files.parquet")
    # (voice, start, end, hand label): the last sentence of s1 lies beyond its recording, one of s2 is too short.
    sessions = {
        "s1": ([("ana", 0, 1500, "ANA "), ("bo", 1600, 4200, "ana"), ("cy", 4300, 6000, "nobody"), ("cy", 6000, 8000, "cy")], 6200),
        "s2": ([("bo", 0, 900, " "), ("cy", 1000, 1300, "cy"), ("cy", 1400, 3000, None)], 3000), "lost": ([("ana", 0, 900, None)], None),
        "broken": ([("ana", 0, 900, None)], 0), "silent": ([("ana", 0, 900, None)], None), "old": ([("ana", 0, 900, None)], 900)}
    records, transcripts, recordings = [], [], []
    for name, (turns, end) in sessions.items():
        path, start = f"file:/data/transcripts/{name}/transcript.json", datetime(2018 if name == "old" else 2021, 6, 1)
        records.append((name, ("e", "Council", start), "velmora" if name == "s1" else "corvane", 0, start, path, None if name == "silent" else f"file:/data/audio/{name}.wav", None, start))
        content = json.dumps({"sentences": [{"index": i, "start_time": s / 1000, "end_time": e / 1000, "text": "x", "speaker_name": hand} for i, (_, s, e, hand) in enumerate(turns)]})
        transcripts.append((path, start, len(content), content))
        if end is not None:
            data = _spoken(turns, end) if end else b"RIFF"
            recordings.append((f"file:/data/audio/{name}.wav", start, len(data), bytearray(data)))
    spark.createDataFrame(records, RECORD_SCHEMA).write.parquet(f"{folder}/meeting_sessions.parquet")
    spark.createDataFrame(transcripts, FILES + "string").write.parquet(f"{folder}/transcript_files.parquet")
    spark.createDataFrame(recordings, FILES + "binary").write.parquet(f"{folder}/session_audio.parquet")
    return folder


def test_recordings_are_labelled_with_the_published_model(spark, tables, tmp_path):
    store, output = str(tmp_path / "store"), str(tmp_path / "output")
    found = {r.session_id: r for r in recorded_sessions.label_recorded_sessions(spark, tables, store_root=store, output_root=output).collect()}
    assert {name: row.error for name, row in found.items()} == {"s1": None, "s2": None, "lost": "missing_audio", "silent": "missing_audio", "broken": "undecodable_audio"}
    counts = {name: tuple(row)[4:] for name, row in found.items()}
    # s1: three sentences are heard; of those, two have a hand label of a known speaker, one of them a wrong one.
    assert counts["s1"] == (4, 3, 2, 1) and counts["s2"] == (3, 2, 0, 0) and counts["lost"] == (None,) * 4
    versions = PackageStore(spark, store).versions().where("message like '%eval acc%'").collect()
    assert [(v.top_hash, v.model_name) for v in versions] == [(found["s1"].model_hash, "council-voices")]
    written = {}
    for name in ("s1", "s2"):
        with open(physical_uri(found[name].annotated_transcript_path, f"{output}/files")) as file:
            written[name] = [sentence["speaker_name"] for sentence in json.load(file)["sentences"]]
    assert written == {"s1": ["ana", "bo", "cy", None], "s2": ["bo", None, "cy"]}
    assert not (tmp_path / "output/files/file/data/transcripts/broken").exists()


def _files(spark, tables):
    listed = [spark.read.parquet(f"{tables}/{name}.parquet").selectExpr("path", "modification_time", "length", "cast(content as binary) content") for name in ("annotation_files", "audio_files")]
    return listed[0].union(listed[1])


def test_dataset_of_a_version_ignores_later_changes(spark, tables, clips, tmp_path):
    store, files = PackageStore(spark, str(tmp_path / "store")), _files(spark, tables)
    first = pinned_data.publish_folders(store, files.where("modification_time < '2025-01-01'"))
    latest = pinned_data.publish_folders(store, files)
    assert first != latest
    early = str(tmp_path / "early")
    for name in ("annotation_files", "audio_files"):
        spark.read.parquet(f"{tables}/{name}.parquet").where("modification_time < '2025-01-01'").write.parquet(f"{early}/{name}.parquet")
    for top_hash, folder in ((first, early), (None, tables)):
        pinned = pinned_data.prepare_pinned_dataset(spark, store.root, top_hash)
        assert {r.top_hash for r in pinned.select("top_hash").distinct().collect()} == {top_hash or latest}
        assert rows_of(pinned.drop("top_hash")) == rows_of(training_data.prepare_training_data(spark, folder))


def test_unknown_version_or_repeated_key_writes_nothing(spark, tables, tmp_path):
    store, files = PackageStore(spark, str(tmp_path / "store")), _files(spark, tables)
    with pytest.raises(ValueError):
        pinned_data.publish_folders(store, files.union(files.limit(1)))
    assert store.versions().count() == 0
    pinned_data.publish_folders(store, files)
    with pytest.raises(LookupError):
        pinned_data.prepare_pinned_dataset(spark, store.root, "0" * 64, dest=str(tmp_path / "dataset"))
    assert not (tmp_path / "dataset").exists()
