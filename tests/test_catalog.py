import hashlib
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from councilvox.operators import catalog as cat
from councilvox.operators.catalog import LATEST_MODEL_VERSIONS_SQL
from councilvox.plans import catalog as jobs
from councilvox.sinks.packages import PackageStore
from councilvox.sources.tables import read_table

VERSION_DDL = ("package string, top_hash string, pushed_at timestamp_ntz, message string, instance string, "
               "model_name string")


def _sha(b):
    return hashlib.sha256(b).hexdigest()


def _top_hash(entries):
    buckets = {}
    for key, size, sha in entries:
        buckets.setdefault(_sha(key.encode())[:2], []).append(f"{key}:{size}:{sha}")
    bucket_hashes = [_sha("\n".join(sorted(v, key=lambda s: s.encode())).encode()) for v in buckets.values()]
    return _sha("\n".join(sorted(bucket_hashes)).encode())


def test_model_manifest_and_hash_brute_force(spark, sf001):
    files = read_table(spark, sf001, "package_files").collect()
    expected = {}
    for r in files:
        head, _, rel = r.path.partition("/trained-speaker-model/")
        run_id, top, name = head.rsplit("/", 1)[-1], rel.split("/")[0], rel.rsplit("/", 1)[-1]
        if "/" in rel and (top == "runs" or top.startswith("checkpoint-")):
            continue
        if name.startswith((".", "_")):
            continue
        expected.setdefault(run_id, []).append(("trained-speaker-model/" + rel, r.length, _sha(bytes(r.content))))
    got = jobs.build_model_manifest(spark, sf001).collect()
    assert {(r.run_id, r.logical_key, r.size, r.sha256) for r in got} == {
        (k, *e) for k, v in expected.items() for e in v}
    hashes = {r.run_id: r for r in jobs.manifest_hash(spark, sf001).collect()}
    for run_id, entries in expected.items():
        assert hashes[run_id].top_hash == _top_hash(entries)
        assert hashes[run_id].n_files == len(entries)
        assert hashes[run_id].total_bytes == sum(e[1] for e in entries)


def test_model_manifest_edge_cases(spark):
    base = "file:/m/run1/trained-speaker-model"
    names = ["runs/x", "checkpoint-1/y", "checkpoint-z", "sub/runs/w", "eval/runs/s.json", ".gitkeep",
             "_tmp", "config.json"]
    files = spark.createDataFrame([(f"{base}/{n}", 1, bytearray(b"x")) for n in names],
                                  "path string, length long, content binary")
    keys = sorted(r.logical_key for r in cat.build_model_manifest(files).collect())
    assert keys == ["trained-speaker-model/checkpoint-z", "trained-speaker-model/config.json",
                    "trained-speaker-model/eval/runs/s.json", "trained-speaker-model/sub/runs/w"]


def test_hash_ignores_order_and_partitioning(spark, sf001):
    manifest = jobs.build_manifest(spark, sf001)
    a = cat.manifest_hash(manifest, []).collect()[0].top_hash
    b = cat.manifest_hash(manifest.repartition(7).orderBy(F.rand(3)), []).collect()[0].top_hash
    c = cat.manifest_hash(manifest.filter(F.col("size") > 0), []).collect()[0].top_hash
    assert a == b
    entries = [(r.logical_key, r.size, r.sha256) for r in manifest.collect()]
    assert a == _top_hash(entries)
    assert len(entries) == manifest.filter(F.col("size") > 0).count() or a != c


def test_build_manifest_rejects_duplicate_keys(spark):
    files = spark.createDataFrame([("file:/r/diarized/a/x.wav", 1, bytearray(b"1")),
                                   ("file:/r/diarized/a/x.wav", 1, bytearray(b"2"))],
                                  "path string, length long, content binary")
    manifest = cat.build_manifest(files, "file:/r/diarized")
    with pytest.raises(ValueError):
        cat.check_unique_keys(manifest, ["logical_key"])


def _versions(spark):
    rows = [("p", "h1", datetime(2020, 1, 1, 1), "m1", "x", None),
            ("p", "h2", datetime(2020, 1, 1, 2), "m2", None, None),
            ("p", "h3", datetime(2020, 1, 1, 3), "m3", "x", None),
            ("q", "h9", datetime(2020, 1, 1, 4), "other", None, None)]
    return spark.createDataFrame(rows, VERSION_DDL)


def test_list_versions_counts(spark):
    v = _versions(spark)
    assert [r.top_hash for r in cat.list_versions(v, "p", 2).collect()] == ["h3", "h2"]
    assert [r.rank for r in cat.list_versions(v, "p", 10).collect()] == [1, 2, 3]
    assert len(cat.list_versions(v, "p", 0).collect()) == 3
    assert cat.list_versions(v, "nope", 3).count() == 0
    assert cat.list_versions(v, "p", 1).collect()[0].line == "hash: h3 -- message: 'm3'"


def test_list_versions_matches_sql(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW package_versions AS SELECT * FROM read_parquet('{sf001}/package_versions.parquet')")
    expected = con.execute(LATEST_MODEL_VERSIONS_SQL).fetchall()
    got = [tuple(r) for r in jobs.list_versions(spark, sf001).collect()]
    assert sorted(got) == sorted(expected)


def test_version_metrics_and_best_models(spark):
    msgs = [("a", 1, "2021-03-04T05:06:07 -- initial storage before eval", "x"),
            ("b", 2, "2021-03-04T05:06:07 -- eval acc: 0.50000, pre: 0.40000, rec: 0.50000, loss: 1.20000", "x"),
            ("c", 3, "2021-03-04T05:06:07 -- eval acc: 0.50000, pre: 0.10000, rec: 0.50000, loss: 1.00000", "x"),
            ("d", 4, "not a date -- eval acc: 0.90000, pre: 0.9, rec: 0.9, loss: 0.1", None),
            ("e", 5, "From commit: abc", "y"),
            ("f", 6, "2021-03-04T05:06:07 -- eval acc: 0.20000, pre: 0.1, rec: 0.2, loss: 3", "y")]
    rows = [(cat.MODEL_PACKAGE, h, datetime(2020, 1, 1, i), m, inst, "n") for h, i, m, inst in msgs]
    metrics = cat.version_metrics(spark.createDataFrame(rows, VERSION_DDL))
    by_hash = {r.top_hash: r for r in metrics.collect()}
    assert by_hash["a"].stage == "initial" and by_hash["a"].accuracy is None
    assert by_hash["a"].training_start == datetime(2021, 3, 4, 5, 6, 7)
    assert by_hash["b"].stage == "evaluated" and by_hash["b"].loss == pytest.approx(1.2)
    assert by_hash["d"].training_start is None and by_hash["d"].stage == "evaluated"
    assert by_hash["e"].stage == "other"
    best = {r.instance: r.top_hash for r in cat.best_models(metrics).collect()}
    assert best == {"x": "c", "y": "f"}


def test_resolve_and_snapshot_errors(spark, sf001):
    versions = read_table(spark, sf001, "package_versions")
    with pytest.raises(LookupError):
        cat.resolve_model(versions, "no-such-instance")
    with pytest.raises(LookupError):
        cat.resolve_model(versions, "velmora", "0" * 64)
    entries = read_table(spark, sf001, "package_entries")
    with pytest.raises(LookupError):
        cat.read_snapshot(versions, entries, cat.DATA_PACKAGE, "0" * 64)
    with pytest.raises(LookupError):
        cat.read_snapshot(versions, entries, "unknown/package")
    pinned = versions.filter(F.col("package") == cat.MODEL_PACKAGE).select("top_hash").first().top_hash
    row = cat.resolve_model(versions, "velmora", pinned).collect()[0]
    assert row.source == "pinned" and row.top_hash == pinned


def test_publish_read_and_pull_round_trip(spark, sf001, tmp_uri):
    store_root = tmp_uri + "/store"
    published = jobs.publish_snapshot(spark, sf001, store_root=store_root, instance="velmora").collect()
    expected = {r.run_id: r.top_hash for r in jobs.manifest_hash(spark, sf001).collect()}
    assert {r.top_hash for r in published} == set(expected.values())
    store = PackageStore(spark, store_root)
    again = jobs.publish_snapshot(spark, sf001, store_root=store_root).collect()
    assert [r.top_hash for r in again] == [r.top_hash for r in published]
    assert store.versions().count() == 2 * len(published)
    snap = cat.read_snapshot(store.versions(), store.entries(), cat.MODEL_PACKAGE, published[0].top_hash)
    manifest = jobs.build_model_manifest(spark, sf001).filter(F.col("run_id") == list(expected)[0])
    assert {(r.logical_key, r.size, r.sha256) for r in snap.collect()} == {
        (r.logical_key, r.size, r.sha256) for r in manifest.collect()}
    dest = tmp_uri + "/pulled"
    listing = jobs.pull_snapshot(store.versions(), store.entries(), dest, cat.MODEL_PACKAGE,
                                 published[0].top_hash, None, cat.MODEL_FOLDER).collect()
    for r in listing:
        with open(f"{dest}/{r.relative_key}", "rb") as fh:
            assert _sha(fh.read()) == r.sha256
    statuses = spark.read.parquet(dest + "/_fetch_status/*").collect()
    assert {s.status for s in statuses} == {"written"}


def test_dry_run_publishes_nothing(spark, sf001, tmp_uri):
    store_root, dump = tmp_uri + "/store", tmp_uri + "/manifest"
    row = jobs.upload_training_data(spark, sf001, dry_run=True, store_root=store_root, manifest_dest=dump).collect()[0]
    assert row.dry_run and row.n_files == jobs.build_manifest(spark, sf001).count()
    assert PackageStore(spark, store_root).versions().count() == 0
    written = spark.read.json(dump)
    assert sorted(map(tuple, written.select("logical_key", "size", "sha256").collect())) == sorted(
        map(tuple, jobs.build_manifest(spark, sf001).collect()))
    real = jobs.upload_training_data(spark, sf001, commit="abc", store_root=store_root).collect()[0]
    assert real.top_hash == row.top_hash and not real.dry_run
    versions = PackageStore(spark, store_root).versions().collect()
    assert [v.message for v in versions] == ["From commit: abc"]


def test_publish_dry_run_and_single_writer(spark, sf001, tmp_uri):
    store_root = tmp_uri + "/store"
    dry = jobs.publish_snapshot(spark, sf001, store_root=store_root, dry_run=True).collect()
    expected = {r.top_hash for r in jobs.manifest_hash(spark, sf001).collect()}
    assert {r.top_hash for r in dry} == expected
    store = PackageStore(spark, store_root)
    assert store.versions().count() == 0 and store.entries().count() == 0
    lock = store._lock()
    try:
        with pytest.raises(RuntimeError):
            jobs.publish_snapshot(spark, sf001, store_root=store_root)
    finally:
        from councilvox.functions.storage import delete_own
        delete_own(spark, lock)
    assert store.versions().count() == 0
    jobs.publish_snapshot(spark, sf001, store_root=store_root)
    assert store.versions().count() == len(expected)
