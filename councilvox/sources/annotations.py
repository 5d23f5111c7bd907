"""Hand annotations of whole recordings: one labelled interval per monologue.

A file is readable when its content is a JSON object whose ``monologues`` is an
array; it is parsed with a declared schema, so a corrupt file becomes a report
row rather than a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.paths import strip_json_suffix
from .transcripts import parse_list, seconds_to_ms

MONOLOGUE_SCHEMA = T.StructType([
    T.StructField("speaker", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("color", T.StringType()),
        T.StructField("name", T.StringType()),
    ])),
    T.StructField("start", T.DoubleType()),
    T.StructField("end", T.DoubleType()),
    T.StructField("terms", T.ArrayType(T.StructType([
        T.StructField("start", T.DoubleType()),
        T.StructField("end", T.DoubleType()),
        T.StructField("text", T.StringType()),
        T.StructField("type", T.StringType()),
    ]))),
])

# Labelled intervals of the readable annotation files, as DuckDB SQL over annotation_files.
INTERVALS_SQL = r"""
WITH parsed AS (
    SELECT path, from_json(content::JSON -> 'monologues',
        '[{"speaker": {"id": "VARCHAR"}, "start": "DOUBLE", "end": "DOUBLE", "terms": ["JSON"]}]') AS monologues
    FROM annotation_files
    WHERE json_valid(content) AND json_type(content) = 'OBJECT' AND json_type(content, '$.monologues') = 'ARRAY')
SELECT regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.json$', '') AS recording_id,
       (i - 1)::BIGINT AS segment_id, monologues[i].speaker.id AS label,
       round(monologues[i]."start" * 1000)::BIGINT AS start_ms, round(monologues[i]."end" * 1000)::BIGINT AS end_ms,
       coalesce(len(monologues[i].terms), 0)::INTEGER AS n_terms
FROM parsed, range(1, len(monologues) + 1) AS r(i)
"""

# Unreadable annotation files and monologues that cannot become segments, as DuckDB SQL.
ANNOTATION_PROBLEMS_SQL = "WITH intervals AS (" + INTERVALS_SQL + r""")
SELECT regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.json$', '') AS recording_id,
       NULL::BIGINT AS segment_id, 'invalid_json' AS reason
FROM annotation_files
WHERE NOT coalesce(json_valid(content) AND json_type(content) = 'OBJECT'
                   AND json_type(content, '$.monologues') = 'ARRAY', false)
UNION ALL
SELECT recording_id, segment_id,
       CASE WHEN label IS NULL OR label = '' THEN 'no_label' ELSE 'empty_interval' END
FROM intervals
WHERE label IS NULL OR label = '' OR NOT coalesce(end_ms > start_ms, false)
"""

INTERVAL_COLUMNS = ["recording_id", "segment_id", "label", "start_ms", "end_ms", "n_terms"]


def parse_annotations(files: DataFrame) -> DataFrame:
    """``path, recording_id, monologues, readable`` per annotation file."""
    return (files.select("path", "content")
            .withColumn("recording_id", strip_json_suffix(F.col("path")))
            .withColumn("monologues", parse_list(F.col("content"), "monologues", MONOLOGUE_SCHEMA))
            .withColumn("readable", F.col("monologues").isNotNull()))


def read_annotations_with_path(files: DataFrame) -> DataFrame:
    exploded = (parse_annotations(files).filter("readable")
                .select("path", "recording_id", F.posexplode("monologues").alias("pos", "m")))
    return exploded.select(
        "path", "recording_id",
        F.col("pos").cast("long").alias("segment_id"),
        F.col("m.speaker.id").alias("label"),
        seconds_to_ms(F.col("m.start")).alias("start_ms"),
        seconds_to_ms(F.col("m.end")).alias("end_ms"),
        F.when(F.col("m.terms").isNull(), F.lit(0)).otherwise(F.size(F.col("m.terms"))).cast("int")
        .alias("n_terms"),
    )


def read_annotations(files: DataFrame) -> DataFrame:
    """One row per monologue of each readable file; labels kept exactly as written,
    zero-length and overlapping monologues kept."""
    return read_annotations_with_path(files).select(*INTERVAL_COLUMNS)


def usable_segment(label: F.Column, start_ms: F.Column, end_ms: F.Column) -> F.Column:
    """A monologue becomes a training segment: non-empty label and ``end > start``."""
    return (label.isNotNull() & (label != "") & start_ms.isNotNull() & end_ms.isNotNull()
            & (end_ms > start_ms))


def validate_annotations(files: DataFrame) -> DataFrame:
    """Unreadable files (``invalid_json``) and monologues that cannot become segments
    (``no_label`` before ``empty_interval``)."""
    parsed = parse_annotations(files)
    bad_files = (parsed.filter(~F.col("readable"))
                 .select("recording_id", F.lit(None).cast("long").alias("segment_id"),
                         F.lit("invalid_json").alias("reason")))
    rows = read_annotations(files)
    reason = (F.when(F.col("label").isNull() | (F.col("label") == ""), "no_label")
              .when(~F.coalesce(F.col("end_ms") > F.col("start_ms"), F.lit(False)), "empty_interval"))
    bad_rows = (rows.withColumn("reason", reason).filter(F.col("reason").isNotNull())
                .select("recording_id", "segment_id", "reason"))
    return bad_files.unionByName(bad_rows)
