import hashlib
import json

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from councilvox.functions.ranking import row_number_within
from councilvox.operators import examples
from councilvox.operators.examples import SPLIT_SUMMARY_SQL
from councilvox.plans import training_data as jobs
from councilvox.sources.tables import read_table

SEG_DDL = ("source string, recording_id string, segment_id long, label string, start_ms long, end_ms long, "
           "audio_path string")


def _md5(s):
    return hashlib.md5(s.encode()).hexdigest()


def test_chunk_counts_by_duration(spark):
    durations = [0, 499, 500, 2000, 2499, 2500]
    segs = spark.createDataFrame([("diarized", "r", i, "a", 0, d, "p") for i, d in enumerate(durations)], SEG_DDL)
    chunks = examples.expand_labeled_clips(segs).collect()
    counts = [sum(1 for c in chunks if c.segment_id == i) for i in range(len(durations))]
    assert counts == [0, 0, 1, 1, 1, 2]
    for c in chunks:
        assert c.chunk_id == f"diarized:r:{c.segment_id}:{c.chunk_index}"
        assert 500 <= c.end_ms - c.start_ms <= 2000


def _brute_chunks(segments, source, min_ms=500, max_ms=2000):
    out = set()
    for rec, seg, label, s, e, path in segments:
        k = 0
        while s + k * max_ms < e:
            cs, ce = s + k * max_ms, min(e, s + (k + 1) * max_ms)
            if ce - cs >= min_ms:
                out.add((f"{source}:{rec}:{seg}:{k}", source, rec, seg, label, cs, ce, k, path))
            k += 1
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_combined_chunks_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    pairs = {r.recording_id: r.audio_path for r in jobs.pair_annotations(spark, folder).collect()}
    ann = []
    for r in read_table(spark, folder, "annotation_files").collect():
        rec = r.path.rsplit("/", 1)[-1][:-len(".json")]
        try:
            doc = json.loads(r.content)
        except ValueError:
            continue
        if rec not in pairs or not isinstance(doc, dict) or not isinstance(doc.get("monologues"), list):
            continue
        for i, m in enumerate(doc["monologues"]):
            label = (m.get("speaker") or {}).get("id")
            s, e = m.get("start"), m.get("end")
            if not label or s is None or e is None:
                continue
            s, e = int(s * 1000 + 0.5), int(e * 1000 + 0.5)
            if e > s:
                ann.append((rec, i, label, s, e, pairs[rec]))
    clips = [(r.recording_id, r.segment_id, r.label, r.start_ms, r.end_ms, r.audio_path)
             for r in jobs.read_labeled_clips(spark, folder).collect()]
    expected = _brute_chunks(ann, "annotation") | _brute_chunks(clips, "diarized")
    got = jobs.combine_examples(spark, folder).collect()
    assert len(got) == len(expected)
    assert {tuple(r) for r in got} == expected


def test_combine_keeps_duplicates_and_fills_missing(spark):
    a = spark.createDataFrame([("x", 1)], "k string, v int")
    b = spark.createDataFrame([("x", 1, "extra")], "k string, v int, w string")
    rows = examples.combine_examples(a, b).collect()
    assert sorted((r.k, r.v, r.w or "") for r in rows) == [("x", 1, ""), ("x", 1, "extra")]


def _chunks_for(spark, n_recordings):
    rows = [("diarized", f"r{i}", 0, "a", 0, 1000, "p") for i in range(n_recordings)]
    return examples.expand_labeled_clips(spark.createDataFrame(rows, SEG_DDL))


def test_split_counts_for_small_recording_sets(spark):
    with pytest.raises(ValueError):
        examples.split_dataset(_chunks_for(spark, 2))
    for n, expected in [(3, (1, 1, 1)), (5, (3, 1, 1))]:
        splits = [r.split for r in examples.split_dataset(_chunks_for(spark, n)).collect()]
        assert (splits.count("train"), splits.count("test"), splits.count("valid")) == expected


def _brute_split(recordings, seed=42):
    ranked = sorted(recordings, key=lambda r: (_md5(f"{seed}:{r}"), r))
    n = len(ranked)
    out = {}
    for i, r in enumerate(ranked, 1):
        out[r] = "train" if 10 * i <= 6 * n else ("test" if 10 * i <= 8 * n else "valid")
    return out


def test_split_and_equalize_brute_force(spark, sf001):
    chunks = [r.asDict() for r in jobs.combine_examples(spark, sf001).collect()]
    split_of = _brute_split({c["recording_id"] for c in chunks})
    got = {r.chunk_id: r.split for r in jobs.split_dataset(spark, sf001).collect()}
    assert got == {c["chunk_id"]: split_of[c["recording_id"]] for c in chunks}
    groups = {}
    for c in chunks:
        groups.setdefault((split_of[c["recording_id"]], c["label"]), []).append(c["chunk_id"])
    smallest = {}
    for (split, _), ids in groups.items():
        smallest[split] = min(smallest.get(split, len(ids)), len(ids))
    expected = set()
    for (split, _), ids in groups.items():
        expected |= set(sorted(ids, key=lambda i: (_md5(f"42:{i}"), i))[:smallest[split]])
    eq = jobs.equalize_splits(spark, sf001).collect()
    assert {r.chunk_id for r in eq} == expected


def test_summary_matches_sql_and_counts(spark, sf001):
    split = jobs.split_dataset(spark, sf001)
    con = duckdb.connect()
    con.register("split_chunks", split.toPandas())
    expected = sorted(con.execute(SPLIT_SUMMARY_SQL).fetchall())
    got = sorted(tuple(r) for r in examples.dataset_split_summary(split).collect())
    assert got == expected
    assert sum(r[2] for r in got) == split.count()


def test_label_coverage_compares_exactly(spark):
    rows = [("c1", "train", "ana"), ("c2", "valid", "ana "), ("c3", "valid", "ana"), ("c4", "test", "Bo"),
            ("c5", "test", "Bo")]
    ds = spark.createDataFrame(rows, "chunk_id string, split string, label string")
    got = sorted(tuple(r) for r in examples.check_label_coverage(ds).collect())
    assert got == [("test", "Bo", 2), ("valid", "ana ", 1)]


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_row_number_within_matches_window(spark, parts):
    # One hot group holding most rows, plus many small ones.
    data = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 37).cast("string")))
        .alias("g"), F.md5(F.col("id").cast("string")).alias("k"), "id").repartition(parts)
    ours = row_number_within(data, ["g"], ["k", "id"], "rn", num_partitions=parts + 2)
    ref = data.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy("k", "id")))
    assert sorted(map(tuple, ours.select("id", "rn").collect())) == sorted(map(tuple, ref.select("id", "rn").collect()))
    glob = row_number_within(data, [], ["k", "id"], "rn")
    assert sorted(r.rn for r in glob.collect()) == list(range(1, 5001))


def test_row_number_within_keeps_null_groups(spark):
    data = spark.createDataFrame([(None, "b", 1), (None, "a", 2), ("x", "c", 3)], "g string, k string, id int")
    got = sorted((r.id, r.rn) for r in row_number_within(data, ["g"], ["k", "id"], "rn").collect())
    assert got == [(1, 2), (2, 1), (3, 1)]


def test_repartitioning_changes_nothing(spark, sf001):
    from councilvox.sources import audio

    files = read_table(spark, sf001, "audio_files")
    ann = read_table(spark, sf001, "annotation_files")

    def dataset(audio_files, annotation_files):
        inventory = audio.audio_inventory(audio_files)
        from councilvox.operators import assets
        chunks = examples.combine_examples(
            examples.expand_annotations(annotation_files, assets.pair_annotations(annotation_files, inventory)),
            examples.expand_labeled_clips(audio.labeled_clips(inventory)))
        split = examples.split_dataset(chunks)
        return sorted(map(tuple, split.collect())), sorted(map(tuple, examples.equalize_splits(split).collect()))

    assert dataset(files, ann) == dataset(files.repartition(7), ann.repartition(3))
