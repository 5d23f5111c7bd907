"""Pairing sessions and recordings with the files they need, and reporting gaps.

All pairings are equi-joins on a path or a recording id. Only narrow listing
columns (path, length) take part; file contents are pruned at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.paths import strip_json_suffix, transcript_session_id
from ..sources.annotations import parse_annotations, read_annotations_with_path, usable_segment


# Recording ids on one side only (annotation file or recording audio), as DuckDB SQL.
UNMATCHED_RECORDINGS_SQL = r"""
WITH ann AS (
    SELECT regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.json$', '') AS recording_id, path AS a_path
    FROM annotation_files),
rec AS (
    SELECT regexp_extract(path, '/gecko/audio/([^/]+)\.wav$', 1) AS recording_id, path AS r_path
    FROM audio_files WHERE regexp_matches(path, '/gecko/audio/([^/]+)\.wav$'))
SELECT recording_id, CASE WHEN r_path IS NULL THEN 'no_audio' ELSE 'no_annotation' END AS side,
       coalesce(a_path, r_path) AS path
FROM ann FULL OUTER JOIN rec USING (recording_id)
WHERE a_path IS NULL OR r_path IS NULL
"""


def attach_assets(current: DataFrame, transcript_files: DataFrame) -> DataFrame:
    """Each current session with its transcript file (if listed) and audio path."""
    listed = transcript_files.select(F.col("path").alias("_tpath"), F.col("length").alias("transcript_length"))
    joined = current.join(listed, current["transcript_path"] == listed["_tpath"], "left")
    return joined.select(
        "session_id", "event_id", "instance", "session_datetime",
        F.col("_tpath").alias("transcript_path"), "transcript_length",
        F.col("_tpath").isNotNull().alias("has_transcript"),
        "audio_path", F.col("audio_path").isNotNull().alias("has_audio"))


def missing_assets(current: DataFrame, transcript_files: DataFrame) -> DataFrame:
    """Sessions lacking a transcript file or audio path, and transcript files no session names."""
    listed = transcript_files.select(F.col("path").alias("_tpath"))
    s = current.select("session_id", "transcript_path", "audio_path")
    with_file = s.join(listed, s["transcript_path"] == listed["_tpath"], "left")
    problems = with_file.select(
        "session_id",
        F.explode(F.array(
            F.when(F.col("transcript_path").isNull(),
                   F.struct(F.lit("no_transcript_path").alias("problem"), F.lit(None).cast("string").alias("path"))),
            F.when(F.col("transcript_path").isNotNull() & F.col("_tpath").isNull(),
                   F.struct(F.lit("transcript_not_found").alias("problem"), F.col("transcript_path").alias("path"))),
            F.when(F.col("audio_path").isNull(),
                   F.struct(F.lit("no_audio_path").alias("problem"), F.lit(None).cast("string").alias("path"))),
        )).alias("p")).filter(F.col("p").isNotNull()).select("session_id", "p.problem", "p.path")
    named = s.select(F.col("transcript_path").alias("path")).filter(F.col("path").isNotNull())
    orphans = (transcript_files.select("path").join(named, "path", "left_anti")
               .select(transcript_session_id(F.col("path")).alias("session_id"),
                       F.lit("orphan_transcript").alias("problem"), "path"))
    return problems.unionByName(orphans)


def pair_annotations(annotation_files: DataFrame, inventory: DataFrame) -> DataFrame:
    """Readable annotation files matched with their recording's readable audio.

    ``inventory`` is the audio inventory (``sources.audio.audio_inventory``)."""
    rows = read_annotations_with_path(annotation_files)
    counts = (rows.groupBy("path", "recording_id")
              .agg(F.count_if(usable_segment(F.col("label"), F.col("start_ms"), F.col("end_ms")))
                   .alias("n_segments")))
    readable_files = parse_annotations(annotation_files).filter("readable").select("path", "recording_id")
    ann = (readable_files.join(counts, ["path", "recording_id"], "left")
           .select("recording_id", F.col("path").alias("annotation_path"),
                   F.coalesce("n_segments", F.lit(0)).cast("long").alias("n_segments")))
    recordings = (inventory
                  .filter((F.col("kind") == "recording") & F.col("reason").isNull())
                  .select("recording_id", F.col("path").alias("audio_path"), "duration_ms"))
    return ann.join(recordings, "recording_id", "inner").select(
        "recording_id", "annotation_path", "audio_path", "duration_ms", "n_segments")


def unmatched_annotations(annotation_files: DataFrame, inventory: DataFrame) -> DataFrame:
    """Recording ids with an annotation file but no recording audio, or the reverse."""
    ann = annotation_files.select(strip_json_suffix(F.col("path")).alias("recording_id"),
                                  F.col("path").alias("a_path"))
    rec = (inventory.filter(F.col("kind") == "recording")
           .select("recording_id", F.col("path").alias("r_path")))
    both = ann.join(rec, "recording_id", "full_outer")
    return (both.filter(F.col("a_path").isNull() | F.col("r_path").isNull())
            .select("recording_id",
                    F.when(F.col("r_path").isNull(), "no_audio").otherwise("no_annotation").alias("side"),
                    F.coalesce("a_path", "r_path").alias("path")))
