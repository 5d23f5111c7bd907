"""Who speaks how long, and who speaks over whom."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import same_speaker

BIN_MS = 60_000

# Pairs of monologues of different speakers that share time, as DuckDB SQL over a table intervals (the rows of read_annotations).
OVERLAPS_SQL = r"""
WITH spoken AS (
    SELECT *, lower(regexp_replace(label, '^[\s\x{85}\p{Z}]+|[\s\x{85}\p{Z}]+$', '', 'g')) AS speaker
    FROM intervals WHERE label != '' AND end_ms > start_ms)
SELECT a.recording_id, a.segment_id AS first_segment_id, b.segment_id AS second_segment_id, a.label AS first_label, b.label AS second_label,
       b.start_ms AS overlap_start_ms, least(a.end_ms, b.end_ms) AS overlap_end_ms
FROM spoken a JOIN spoken b ON a.recording_id = b.recording_id AND a.speaker != b.speaker
     AND (a.start_ms, a.segment_id) < (b.start_ms, b.segment_id) AND b.start_ms < a.end_ms
"""


def speaker_airtime(successes: DataFrame, annotated: DataFrame) -> DataFrame:
    """Milliseconds and sentences per session and speaker.

    ``successes`` has session_id and transcript_path; ``annotated`` has the labelled sentences of the files: path,
    start_ms, end_ms, speaker_name. Sentences without a speaker are left out.
    """
    spoken = (annotated.where("speaker_name is not null").groupBy("path", "speaker_name")
              .agg(F.sum(F.col("end_ms") - F.col("start_ms")).alias("speaking_ms"), F.count("*").alias("n_sentences")))
    return (successes.select("session_id", F.col("transcript_path").alias("path")).join(spoken, "path")
            .select("session_id", "speaker_name", "speaking_ms", "n_sentences"))


def overlapping_speech(monologues: DataFrame, bin_ms: int = BIN_MS) -> DataFrame:
    """Pairs of monologues of one recording in which one speaker comes in while another still talks.

    ``monologues`` are rows of ``read_annotations``. The second of a pair starts later, or has the
    greater segment_id. Each monologue is listed in every stretch of ``bin_ms`` that it touches and compared only with those that start
    in one of these, so the work grows with the speech, not with the square of a recording's length.
    """
    spoken = monologues.where("label != '' and end_ms > start_ms").select(
        "recording_id", "segment_id", "label", "start_ms", "end_ms", same_speaker(F.col("label")).alias("speaker"))
    bin_of = lambda ms: F.floor(ms / bin_ms)
    first = spoken.withColumn("bin", F.explode(F.sequence(bin_of(F.col("start_ms")), bin_of(F.col("end_ms") - 1)))).alias("a")
    second = spoken.withColumn("bin", bin_of(F.col("start_ms"))).alias("b")
    comes_in = F.struct("b.start_ms", "b.segment_id") > F.struct("a.start_ms", "a.segment_id")
    return (first.join(second, ["recording_id", "bin"]).where(comes_in & (F.col("b.start_ms") < F.col("a.end_ms")) & (F.col("a.speaker") != F.col("b.speaker")))
            .select("recording_id", F.col("a.segment_id").alias("first_segment_id"), F.col("b.segment_id").alias("second_segment_id"),
                    F.col("a.label").alias("first_label"), F.col("b.label").alias("second_label"),
                    F.col("b.start_ms").alias("overlap_start_ms"), F.least("a.end_ms", "b.end_ms").alias("overlap_end_ms")))
