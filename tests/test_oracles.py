"""Each query with a DuckDB statement of its result is compared with it."""

import math
from datetime import datetime

import duckdb
import pytest

from councilvox.operators import assets
from councilvox.operators import catalog as cat_ops
from councilvox.plans import catalog, sessions
from councilvox.sources import annotations, transcripts
from councilvox.sources.sessions import CURRENT_SESSIONS_SQL
from councilvox.plans import training_data

TABLES = ["meeting_sessions", "transcript_files", "annotation_files", "audio_files", "package_files",
          "package_versions", "package_entries"]

CASES = [
    ("upsert_sessions", sessions.upsert_sessions, CURRENT_SESSIONS_SQL),
    ("scan_sessions", sessions.scan_sessions, sessions.SESSIONS_IN_RANGE_SQL),
    ("attach_assets", sessions.attach_assets, sessions.ATTACHED_ASSETS_SQL),
    ("missing_assets", sessions.missing_assets, sessions.MISSING_ASSETS_SQL),
    ("assign_output_paths", sessions.assign_output_paths, sessions.OUTPUT_PATHS_SQL),
    ("capture_outcomes", sessions.capture_outcomes, sessions.OUTCOMES_SQL),
    ("run_summary", sessions.run_summary, sessions.RUN_SUMMARY_SQL),
    ("error_breakdown", sessions.error_breakdown, sessions.ERROR_BREAKDOWN_SQL),
    ("read_transcripts", sessions.read_transcripts, transcripts.SENTENCES_SQL),
    ("read_annotations", training_data.read_annotations, annotations.INTERVALS_SQL),
    ("build_model_manifest", catalog.build_model_manifest, cat_ops.MODEL_MANIFEST_SQL),
    ("build_manifest", catalog.build_manifest, cat_ops.CLIP_FOLDER_MANIFEST_SQL),
    ("version_metrics", catalog.version_metrics, cat_ops.VERSION_METRICS_SQL),
    ("read_snapshot", catalog.read_snapshot, cat_ops.LATEST_DATA_SNAPSHOT_SQL),
    ("list_versions", catalog.list_versions, cat_ops.LATEST_MODEL_VERSIONS_SQL),
    ("best_models", catalog.best_models, cat_ops.BEST_MODELS_SQL),
    ("results_table", sessions.results_table, sessions.RESULTS_SQL),
    ("errors_table", sessions.errors_table, sessions.ERRORS_SQL),
    ("validate_transcripts", sessions.validate_transcripts, transcripts.QUARANTINE_SQL),
    ("validate_annotations", training_data.validate_annotations, annotations.ANNOTATION_PROBLEMS_SQL),
    ("unmatched_annotations", training_data.unmatched_annotations, assets.UNMATCHED_RECORDINGS_SQL),
]


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return value


def _sorted(rows):
    rows = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(rows, key=lambda t: tuple((x is not None, str(type(x)), x) for x in t))


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    result = duck(folder).execute(sql)
    names = [c[0] for c in result.description]
    expected = _sorted(result.fetchall())
    df = job(spark, folder)
    assert df.columns == names
    assert _sorted(df.collect()) == expected
