"""Physical-plan checks for the properties the jobs rely on at scale."""

import contextlib
import io
import re

from pyspark.sql import functions as F

from councilvox.operators.audio_cut import cut_audio
from councilvox.plans import sessions
from councilvox.sources.tables import read_table


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<.*>)", plan)


def test_listing_scans_prune_contents(spark, sf001):
    plan = plan_of(sessions.attach_assets(spark, sf001))
    assert "struct<path:string,length:bigint>" in read_schemas(plan)
    assert all("content" not in s for s in read_schemas(plan))
    plan = plan_of(sessions.missing_assets(spark, sf001))
    assert all("content" not in s for s in read_schemas(plan))


def test_scan_filter_reaches_parquet(spark, sf001):
    files = read_table(spark, sf001, "transcript_files").filter(F.col("path").startswith("file:/data/"))
    plan = plan_of(files.select("path"))
    assert "PushedFilters: [IsNotNull(path), StringStartsWith(path,file:/data/)]" in plan


def test_audio_bytes_are_never_broadcast(spark, sf001):
    chunks = spark.createDataFrame([("c0", "file:/data/gecko/audio/x.wav", 0, 600)],
                                   "chunk_id string, audio_path string, start_ms long, end_ms long")
    plan = plan_of(cut_audio(chunks, read_table(spark, sf001, "audio_files")))
    assert "ShuffledHashJoin" in plan
    broadcast_ids = re.findall(r"BroadcastExchange \((\d+)\)", plan)
    assert not broadcast_ids


def test_session_reduction_is_partial_then_final(spark, sf001):
    plan = plan_of(sessions.current_sessions(spark, sf001))
    assert plan.count("SortAggregate") >= 2 or plan.count("HashAggregate") >= 2
