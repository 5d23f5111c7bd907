"""Property tests: random inputs against brute-force versions of the same rules."""

import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from councilvox.functions.chunks import explode_chunks
from councilvox.functions.hashing import set_hash
from councilvox.functions.ranking import row_number_within

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _brute_chunks(start, end, min_ms, max_ms):
    out, k = [], 0
    if start is None or end is None:
        return out
    while start + k * max_ms < end:
        s, e = start + k * max_ms, min(end, start + (k + 1) * max_ms)
        if e - s >= min_ms:
            out.append((k, s, e))
        k += 1
    return out


intervals = st.lists(st.tuples(st.one_of(st.none(), st.integers(-5000, 20000)),
                               st.one_of(st.none(), st.integers(-5000, 30000))), min_size=1, max_size=25)


@SETTINGS
@given(rows=intervals, min_ms=st.integers(0, 2500), max_ms=st.integers(1, 4000))
def test_chunks_follow_the_rule(spark, rows, min_ms, max_ms):
    df = spark.createDataFrame([(i, s, e) for i, (s, e) in enumerate(rows)], "id int, s long, e long")
    got = sorted((r.id, r.chunk_index, r.s, r.e) for r in explode_chunks(df, "s", "e", min_ms, max_ms).collect())
    expected = sorted((i, k, a, b) for i, (s, e) in enumerate(rows) for k, a, b in _brute_chunks(s, e, min_ms, max_ms))
    assert got == expected


def _top_hash(entries):
    buckets = {}
    for key, entry in entries:
        buckets.setdefault(hashlib.sha256(key.encode()).hexdigest()[:2], []).append(entry)
    hashes = [hashlib.sha256("\n".join(sorted(v, key=lambda x: x.encode())).encode()).hexdigest()
              for v in buckets.values()]
    return hashlib.sha256("\n".join(sorted(hashes)).encode()).hexdigest()


keys = st.lists(st.text(alphabet="abcé/ _.-ü0", min_size=1, max_size=12), min_size=1, max_size=40, unique=True)


@SETTINGS
@given(names=keys, parts=st.integers(1, 6))
def test_set_hash_is_order_free(spark, names, parts):
    rows = [("g", n, f"{n}:{len(n)}:x") for n in names]
    df = spark.createDataFrame(rows, "g string, k string, entry string")
    ours = set_hash(df.repartition(parts), ["g"], "entry", "k").collect()
    assert len(ours) == 1 and ours[0].top_hash == _top_hash([(k, e) for _, k, e in rows])
    shuffled = set_hash(df.orderBy(F.rand(parts)).repartition(parts + 1), ["g"], "entry", "k").collect()
    assert shuffled[0].top_hash == ours[0].top_hash


@SETTINGS
@given(groups=st.lists(st.sampled_from(["hot", "hot", "hot", "a", "b", "c"]), min_size=1, max_size=60),
       parts=st.integers(1, 7))
def test_ranking_equals_window(spark, groups, parts):
    df = spark.createDataFrame([(g, f"{(i * 7919) % 101:03d}", i) for i, g in enumerate(groups)],
                               "g string, k string, id int").repartition(parts)
    ours = row_number_within(df, ["g"], ["k", "id"], "rn", num_partitions=parts)
    ref = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy("k", "id")))
    assert sorted(map(tuple, ours.select("id", "rn").collect())) == sorted(map(tuple, ref.select("id", "rn").collect()))


record = st.tuples(st.sampled_from(["s1", "s2", "s3"]), st.integers(0, 3),
                   st.one_of(st.none(), st.sampled_from(["t/a.json", "t/b.json"])),
                   st.one_of(st.none(), st.sampled_from(["a/1.wav", "a/2.wav"])))


@SETTINGS
@given(rows=st.lists(record, min_size=1, max_size=30), cut=st.integers(0, 30))
def test_upsert_is_order_and_batch_free(spark, rows, cut):
    from datetime import datetime

    from councilvox.sources import sessions as sess

    def as_records(part):
        return spark.createDataFrame(
            [(sid, ("e", None, datetime(2021, 1, 1)), "x", 0, datetime(2021, 1, 1), t, a, None,
              datetime(2021, 1, 1, day)) for sid, day, t, a in part],
            "id string, event struct<id: string, body_name: string, event_datetime: timestamp_ntz>, "
            "instance string, session_index int, session_datetime timestamp_ntz, transcript_path string, "
            "audio_path string, video_uri string, exported_at timestamp_ntz")

    def key(r):  # later export, then greater transcript, then greater audio; null lowest
        return (r[1], r[2] is not None, r[2] or "", r[3] is not None, r[3] or "")
    best = {}
    for r in rows:
        if r[0] not in best or key(r) > key(best[r[0]]):
            best[r[0]] = r
    expected = sorted((sid, r[2], r[3]) for sid, r in best.items())
    whole = sess.upsert_sessions(as_records(rows))
    split = sess.upsert_sessions(as_records(rows[cut:] or rows[:1]), sess.upsert_sessions(as_records(rows[:cut] or rows[:1])))
    for df in (whole, split):
        assert sorted((r.session_id, r.transcript_path, r.audio_path) for r in df.collect()) == expected


sentence = st.fixed_dictionaries({
    "index": st.one_of(st.none(), st.integers(0, 4)),
    "start_time": st.one_of(st.none(), st.integers(0, 20).map(lambda x: x / 2)),
    "end_time": st.one_of(st.none(), st.integers(0, 20).map(lambda x: x / 2)),
    "text": st.one_of(st.none(), st.sampled_from(["", "  ", " ", "hi", " a b "])),
})


@SETTINGS
@given(sentences=st.lists(sentence, min_size=1, max_size=15))
def test_sentence_checks_match_brute_force(spark, sentences):
    import json

    from councilvox.sources.transcripts import validate_sentences

    content = json.dumps({"sentences": sentences})
    files = spark.createDataFrame([("file:/d/s/transcript.json", len(content), content)],
                                  "path string, length long, content string")
    expected, seen, last = {}, set(), None
    for i, s in enumerate(sentences):
        st_ms = None if s["start_time"] is None else int(s["start_time"] * 1000 + 0.5)
        en_ms = None if s["end_time"] is None else int(s["end_time"] * 1000 + 0.5)
        text, idx = s["text"], s["index"]
        reason = ("no_start" if st_ms is None else "no_end" if en_ms is None else
                  "negative_duration" if en_ms < st_ms else
                  "no_text" if text is None or not "".join(text.split()) else
                  "repeated_index" if idx is not None and idx in seen else
                  "out_of_order" if last is not None and st_ms < last else None)
        if reason:
            expected[i] = reason
        if idx is not None:
            seen.add(idx)
        if st_ms is not None:
            last = st_ms
    got = {r.sentence_index: r.reason for r in validate_sentences(files).collect()}
    assert got == expected


prediction = st.tuples(st.sampled_from("abcd"), st.sampled_from("abce"), st.integers(0, 10).map(lambda x: x / 10))


@SETTINGS
@given(preds=st.lists(prediction, min_size=1, max_size=40))
def test_metrics_match_brute_force(spark, preds):
    import math

    from councilvox.operators.scoring import evaluate_classifier

    df = spark.createDataFrame([(str(i), t, p, q) for i, (t, p, q) in enumerate(preds)],
                               "chunk_id string, label string, prediction string, p_true double")
    n = len(preds)
    labels = sorted({t for t, _, _ in preds} | {p for _, p, _ in preds})
    true_n = {lab: sum(t == lab for t, _, _ in preds) for lab in labels}
    pred_n = {lab: sum(p == lab for _, p, _ in preds) for lab in labels}
    tp = {lab: sum(t == p == lab for t, p, _ in preds) for lab in labels}
    prec = {lab: tp[lab] / pred_n[lab] if pred_n[lab] else 0.0 for lab in labels}
    rec = {lab: tp[lab] / true_n[lab] if true_n[lab] else 0.0 for lab in labels}
    loss = sum(-math.log(max(q, 1e-15)) for _, _, q in preds) / n
    w = evaluate_classifier(df, "weighted").collect()[0]
    m = evaluate_classifier(df, "macro").collect()[0]
    assert w.n == n
    assert math.isclose(w.accuracy, sum(tp.values()) / n, abs_tol=1e-9)
    assert math.isclose(w.precision, sum(prec[x] * true_n[x] for x in labels) / n, abs_tol=1e-9)
    assert math.isclose(w.recall, w.accuracy, abs_tol=1e-9)
    assert math.isclose(m.precision, sum(prec.values()) / len(labels), abs_tol=1e-9)
    assert math.isclose(m.recall, sum(rec.values()) / len(labels), abs_tol=1e-9)
    assert math.isclose(w.loss, loss, abs_tol=1e-9)


@SETTINGS
@given(paths=st.lists(st.text(alphabet="ab./", min_size=1, max_size=12), min_size=1, max_size=20))
def test_annotated_path_rule_matches_python(spark, paths):
    from councilvox.functions.paths import annotated_path_of, annotated_transcript_path

    df = spark.createDataFrame([(i, p) for i, p in enumerate(paths)], "i int, p string")
    got = {r.i: r.q for r in df.select("i", annotated_transcript_path(F.col("p")).alias("q")).collect()}
    assert [got[i] for i in range(len(paths))] == [annotated_path_of(p) for p in paths]


@SETTINGS
@given(rate=st.sampled_from([8000, 16000]), channels=st.sampled_from([1, 2]), n_frames=st.integers(0, 4000),
       bounds=st.lists(st.tuples(st.integers(0, 400), st.integers(1, 400)), min_size=1, max_size=6),
       seed=st.integers(0, 100))
def test_cut_audio_matches_numpy(spark, rate, channels, n_frames, bounds, seed):
    import io
    import wave

    import numpy as np

    from councilvox.operators.audio_cut import cut_audio
    from tests.helpers import wav_bytes

    frames = np.random.default_rng(seed).integers(-32768, 32767, size=(n_frames, channels), dtype=np.int16)
    data = wav_bytes(frames.reshape(-1), rate, channels=channels)
    files = spark.createDataFrame([("file:/a/x.wav", bytearray(data))], "path string, content binary")
    chunks = spark.createDataFrame([(str(i), "file:/a/x.wav", s, s + d) for i, (s, d) in enumerate(bounds)],
                                   "chunk_id string, audio_path string, start_ms long, end_ms long")
    mono = frames.astype(np.int32).sum(axis=1)
    mono = (np.sign(mono) * (np.abs(mono) // channels)).astype(np.int16) if channels == 2 else frames[:, 0]
    for r in cut_audio(chunks, files).collect():
        s, d = bounds[int(r.chunk_id)]
        first, last = min(s * rate // 1000, n_frames), min((s + d) * rate // 1000, n_frames)
        with wave.open(io.BytesIO(bytes(r.audio))) as w:
            got = np.frombuffer(w.readframes(w.getnframes()), "<i2")
            assert (w.getnchannels(), w.getframerate()) == (1, rate)
        assert r.n_samples == last - first and list(got) == list(mono[first:last])


@SETTINGS
@given(extra=st.lists(st.tuples(st.sampled_from([b"LIST", b"JUNK", b"bext"]), st.integers(0, 30000)),
                      max_size=3),
       before_fmt=st.booleans(), n=st.integers(0, 2000), short=st.integers(0, 50))
def test_wav_headers_over_random_layouts(spark, extra, before_fmt, n, short):
    import struct

    import numpy as np

    from councilvox.sources import audio
    from tests.helpers import wav_bytes
    from tests.test_audio import _decode

    base = wav_bytes(np.zeros(n, dtype=np.int16), 8000)
    blobs = b"".join(cid + struct.pack("<I", size) + bytes(size + (size & 1)) for cid, size in extra)
    fmt, data = base[12:36], base[36:]
    body = blobs + fmt + data if before_fmt else fmt + blobs + data
    content = (base[:12] + body)[:max(12, len(base[:12] + body) - short)]
    files = spark.createDataFrame([("file:/x/training-data/diarized/r/a/0001.wav", len(content), bytearray(content))],
                                  "path string, length long, content binary")
    inv = audio.audio_inventory(files).collect()[0]
    reason, rate, ch, dur = _decode(content)
    if len(blobs) + 24 > 4096 + 65536:
        return  # beyond both header windows by construction
    assert inv.reason == reason and inv.duration_ms == dur
