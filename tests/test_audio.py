import re
import struct

import numpy as np
import pytest

from councilvox.sources import audio
from councilvox.plans import training_data as jobs
from councilvox.sources.tables import read_table
from tests.helpers import wav_bytes

REC = re.compile(r"/gecko/audio/([^/]+)\.wav$")
CLIP = re.compile(r"/training-data/diarized/([^/]+)/([^/]+)/([^/]+\.wav)$")


def _kind(path):
    m = REC.search(path)
    if m:
        return "recording", m.group(1), None
    m = CLIP.search(path)
    if m and not m.group(3).startswith((".", "_")):
        return "clip", m.group(1), m.group(2)
    return None, None, None


def _decode(content: bytes):
    """Independent header reader: (reason, rate, channels, duration_ms)."""
    if len(content) == 0:
        return "empty", None, None, None
    if content[:4] != b"RIFF" or content[8:12] != b"WAVE":
        return "not_wav", None, None, None
    pos, fmt, data = 12, None, None
    while pos + 8 <= len(content):
        cid, size = content[pos:pos + 4], struct.unpack("<I", content[pos + 4:pos + 8])[0]
        if cid == b"fmt " and fmt is None:
            fmt = struct.unpack("<HHIIHH", content[pos + 8:pos + 24])
        if cid == b"data":
            data = (pos + 8, size)
            break
        pos += 8 + size + (size % 2)
    if fmt is None or fmt[0] != 1 or fmt[5] != 16 or fmt[1] not in (1, 2):
        return "unsupported", None, None, None
    if data is None or data[0] + data[1] > len(content):
        return "truncated", None, None, None
    return None, fmt[2], fmt[1], (1000 * data[1]) // (fmt[2] * fmt[1] * 2)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_read_and_validate_audio_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    good, bad = set(), set()
    for r in read_table(spark, folder, "audio_files").collect():
        kind, rec, label = _kind(r.path)
        if kind is None:
            continue
        reason, rate, ch, dur = _decode(bytes(r.content))
        if reason:
            bad.add((r.path, kind, rec, reason, r.length))
        else:
            good.add((r.path, kind, rec, label, rate, ch, dur, r.length))
    assert {tuple(r) for r in jobs.read_audio(spark, folder).collect()} == good
    assert {tuple(r) for r in jobs.validate_audio(spark, folder).collect()} == bad


def _listing(spark, files):
    return spark.createDataFrame([(p, None, len(c), bytearray(c)) for p, c in files],
                                 "path string, modification_time timestamp_ntz, length long, content binary")


def test_hand_made_audio_cases(spark):
    base = "file:/x/training-data/diarized/r1"
    sine = (np.arange(8000) % 100).astype(np.int16)
    with_list = wav_bytes(sine[:1600], 16000)
    with_list = with_list[:12] + b"LIST" + struct.pack("<I", 5) + b"abcde\x00" + with_list[12:]
    # Metadata chunks larger than the first header window before fmt and data.
    big_meta = wav_bytes(sine[:3200], 16000)
    big_meta = (big_meta[:12] + b"JUNK" + struct.pack("<I", 9000) + bytes(9000)
                + big_meta[12:36] + b"LIST" + struct.pack("<I", 20001) + bytes(20002) + big_meta[36:])
    files = [
        (f"{base}/ana/0001.wav", wav_bytes(sine, 8000)),
        (f"{base}/ana/0002.wav", b""),
        (f"{base}/ana/0003.wav", b"not a wav at all"),
        (f"{base}/ana/0004.wav", wav_bytes(bytes(100), 8000, bits=8)),
        (f"{base}/ana/0005.wav", wav_bytes(sine[:10], 8000, declared=5000)),
        (f"{base}/bo/0001.wav", wav_bytes(np.zeros(0), 8000)),
        (f"{base}/bo/0002.wav", wav_bytes(np.zeros(32000), 16000, channels=2)),
        (f"{base}/bo/0003.wav", with_list),
        (f"{base}/bo/0004.wav", big_meta),
        (f"{base}/bo/_tmp-1.wav", wav_bytes(sine, 8000)),
        (f"{base}/bo/.hidden.wav", wav_bytes(sine, 8000)),
        (f"{base}/notes-0.txt", b"notes"),
        ("file:/x/gecko/audio/r9.wav", wav_bytes(sine, 8000)),
    ]
    df = _listing(spark, files)
    good = {r.path[len("file:/x/"):]: (r.kind, r.label, r.duration_ms) for r in audio.read_audio(df).collect()}
    assert good == {
        "training-data/diarized/r1/ana/0001.wav": ("clip", "ana", 1000),
        "training-data/diarized/r1/bo/0001.wav": ("clip", "bo", 0),
        "training-data/diarized/r1/bo/0002.wav": ("clip", "bo", 1000),
        "training-data/diarized/r1/bo/0003.wav": ("clip", "bo", 100),
        "training-data/diarized/r1/bo/0004.wav": ("clip", "bo", 200),
        "gecko/audio/r9.wav": ("recording", None, 1000),
    }
    bad = {r.path.rsplit("/", 2)[-2] + "/" + r.path.rsplit("/", 1)[-1]: r.reason
           for r in audio.validate_audio(df).collect()}
    assert bad == {"ana/0002.wav": "empty", "ana/0003.wav": "not_wav", "ana/0004.wav": "unsupported",
                   "ana/0005.wav": "truncated"}
    clips = {r.audio_path.rsplit("/", 2)[-2] + "/" + r.audio_path.rsplit("/", 1)[-1]: r.segment_id
             for r in audio.read_labeled_clips(df).collect()}
    # Ranks count unreadable clips too, so their ids leave gaps.
    assert clips == {"ana/0001.wav": 0, "bo/0001.wav": 5, "bo/0002.wav": 6, "bo/0003.wav": 7, "bo/0004.wav": 8}


def test_labeled_clip_ids_brute_force(spark, sf001):
    clips = {}
    for r in read_table(spark, sf001, "audio_files").select("path").collect():
        kind, rec, label = _kind(r.path)
        if kind == "clip":
            clips.setdefault(rec, []).append(r.path)
    rank = {p: i for rec, paths in clips.items() for i, p in enumerate(sorted(paths, key=lambda s: s.encode()))}
    got = jobs.read_labeled_clips(spark, sf001).collect()
    assert got and all(r.segment_id == rank[r.audio_path] for r in got)


def test_folder_listing_feeds_the_same_readers(spark, tmp_path):
    from councilvox.sources.files import list_binary_files

    clip_dir = tmp_path / "training-data" / "diarized" / "rec1" / "ana"
    clip_dir.mkdir(parents=True)
    (clip_dir / "0001.wav").write_bytes(wav_bytes(np.zeros(1600, dtype=np.int16), 16000))
    (clip_dir / "0002.wav").write_bytes(wav_bytes(np.zeros(10, dtype=np.int16), 16000, declared=4000))
    (clip_dir / "0003.wav").write_bytes(b"")
    listing = list_binary_files(spark, str(tmp_path))
    assert listing.columns == ["path", "modification_time", "length", "content"]
    good = audio.read_audio(listing).collect()
    assert [(r.kind, r.label, r.duration_ms) for r in good] == [("clip", "ana", 100)]
    # binaryFile leaves out empty files, so only the truncated one is reported.
    assert [r.reason for r in audio.validate_audio(listing).collect()] == ["truncated"]


def test_stored_inventory_refreshes_only_changes(spark, tmp_path):
    from datetime import datetime

    base = "file:/x/training-data/diarized/r1/ana"
    t0, t1 = datetime(2021, 1, 1), datetime(2021, 2, 1)
    one = wav_bytes(np.zeros(1600, dtype=np.int16), 16000)
    two = wav_bytes(np.zeros(3200, dtype=np.int16), 16000)
    schema = "path string, modification_time timestamp_ntz, length long, content binary"
    first = spark.createDataFrame([(f"{base}/0001.wav", t0, len(one), bytearray(one)),
                                   (f"{base}/0002.wav", t0, len(one), bytearray(one))], schema)
    store = str(tmp_path / "inventory")
    inv = audio.refresh_inventory(first, store)
    assert sorted(r.duration_ms for r in inv.collect()) == [100, 100]
    # 0002 changes, 0001 disappears, 0003 is new.
    second = spark.createDataFrame([(f"{base}/0002.wav", t1, len(two), bytearray(two)),
                                    (f"{base}/0003.wav", t1, len(one), bytearray(one))], schema)
    inv = audio.refresh_inventory(second, store)
    got = {r.path.rsplit("/", 1)[-1]: r.duration_ms for r in inv.collect()}
    assert got == {"0002.wav": 200, "0003.wav": 100}
    assert sorted(map(tuple, audio.readable_audio(inv).collect())) == sorted(
        map(tuple, audio.read_audio(second).collect()))
