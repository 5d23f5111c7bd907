from datetime import datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from councilvox.plans import sessions as jobs
from councilvox.sources import sessions as sess
from councilvox.sources.sessions import CURRENT_SESSIONS_SQL
from councilvox.sources.tables import read_table
from tests.conftest import rows_of

RECORD_DDL = ("id string, event struct<id: string, body_name: string, event_datetime: timestamp_ntz>, "
              "instance string, session_index int, session_datetime timestamp_ntz, transcript_path string, "
              "audio_path string, video_uri string, exported_at timestamp_ntz")


def _duck(path: str, sql: str, table: str = "meeting_sessions") -> list[tuple]:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}/{table}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_upsert_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    got = rows_of(jobs.upsert_sessions(spark, folder))
    expected = sorted(_duck(folder, CURRENT_SESSIONS_SQL), key=lambda t: tuple((x is not None, x) for x in t))
    assert got == expected


def test_upsert_is_order_and_batch_independent(spark, sf001):
    records = read_table(spark, sf001, "meeting_sessions")
    whole = rows_of(sess.upsert_sessions(records))
    first = records.filter(F.col("exported_at") < "2022-01-01")
    second = records.filter(~(F.col("exported_at") < "2022-01-01"))
    merged = sess.upsert_sessions(second, sess.upsert_sessions(first))
    assert rows_of(merged) == whole
    again = sess.upsert_sessions(records, sess.upsert_sessions(records))
    assert rows_of(again) == whole
    assert rows_of(sess.upsert_sessions(records.repartition(5))) == whole


def test_tie_on_export_time_prefers_greater_paths(spark):
    ts = datetime(2021, 5, 1)
    ev = ("e", None, ts)
    rows = [("s1", ev, "x", 0, ts, None, "a", None, ts),
            ("s1", ev, "x", 0, ts, "t2", None, None, ts),
            ("s1", ev, "x", 0, ts, "t1", "z", None, ts),
            ("s1", ev, "x", 0, ts, "t9", None, None, datetime(2020, 1, 1))]
    out = sess.upsert_sessions(spark.createDataFrame(rows, RECORD_DDL)).collect()
    assert len(out) == 1 and out[0].transcript_path == "t2"


def test_sessions_table_merge_keeps_snapshots(spark, sf001, tmp_uri):
    table = sess.SessionsTable(spark, tmp_uri + "/sessions")
    assert table.read() is None
    records = read_table(spark, sf001, "meeting_sessions")
    table.merge(records.limit(5))
    final = table.merge(records)
    assert rows_of(final) == rows_of(sess.upsert_sessions(records))


def test_scan_bounds_are_half_open(spark):
    ev = ("e", None, datetime(2021, 1, 1))
    start, end = datetime(2021, 1, 1), datetime(2022, 1, 1)
    rows = [("a", ev, "velmora", 0, start, None, None, None, start),
            ("b", ev, "velmora", 0, end, None, None, None, start),
            ("c", ev, "Velmora", 0, datetime(2021, 6, 1), None, None, None, start),
            ("d", ev, "velmora ", 0, datetime(2021, 6, 1), None, None, None, start)]
    current = sess.upsert_sessions(spark.createDataFrame(rows, RECORD_DDL))
    assert [r.session_id for r in sess.scan_sessions(current, "velmora", start, end).collect()] == ["a"]
    assert {r.session_id for r in sess.scan_sessions(current, "velmora", None, None).collect()} == {"a", "b"}


def test_attach_and_missing_assets_brute_force(spark, sf001):
    current = {r.session_id: r for r in jobs.current_sessions(spark, sf001).collect()}
    files = {r.path: r.length for r in read_table(spark, sf001, "transcript_files").select("path", "length").collect()}
    attached = {r.session_id: r for r in jobs.attach_assets(spark, sf001).collect()}
    assert set(attached) == set(current)
    for sid, s in current.items():
        a = attached[sid]
        expected_path = s.transcript_path if s.transcript_path in files else None
        assert a.transcript_path == expected_path
        assert a.transcript_length == (files[expected_path] if expected_path else None)
        assert a.has_audio == (s.audio_path is not None)
    expected = set()
    for sid, s in current.items():
        if s.transcript_path is None:
            expected.add((sid, "no_transcript_path", None))
        elif s.transcript_path not in files:
            expected.add((sid, "transcript_not_found", s.transcript_path))
        if s.audio_path is None:
            expected.add((sid, "no_audio_path", None))
    named = {s.transcript_path for s in current.values()}
    for p in files:
        if p not in named:
            expected.add((p.split("/")[-2], "orphan_transcript", p))
    got = {tuple(r) for r in jobs.missing_assets(spark, sf001).collect()}
    assert got == expected
