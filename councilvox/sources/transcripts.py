"""Transcript files: parsing into sentence rows, quarantine of unreadable files,
and checks of sentence timing and text.

A file is readable when its content is a JSON object whose ``sentences`` is an
array. Parsing uses a declared schema with ``from_json`` (no inference, JVM-side),
so a corrupt file yields a quarantine row instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.paths import transcript_session_id

SENTENCE_SCHEMA = T.StructType([
    T.StructField("index", T.IntegerType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("start_time", T.DoubleType()),
    T.StructField("end_time", T.DoubleType()),
    T.StructField("text", T.StringType()),
    T.StructField("speaker_index", T.IntegerType()),
    T.StructField("speaker_name", T.StringType()),
])

SENTENCE_COLUMNS = ["session_id", "sentence_index", "index", "start_ms", "end_ms", "text",
                    "speaker_name", "confidence"]

# Sentence rows of the readable transcript files, as DuckDB SQL over transcript_files.
SENTENCES_SQL = r"""
WITH parsed AS (
    SELECT path, from_json(content::JSON -> 'sentences',
        '[{"index": "INTEGER", "confidence": "DOUBLE", "start_time": "DOUBLE", "end_time": "DOUBLE",
           "text": "VARCHAR", "speaker_name": "VARCHAR"}]') AS sentences
    FROM transcript_files
    WHERE json_valid(content) AND json_type(content) = 'OBJECT' AND json_type(content, '$.sentences') = 'ARRAY')
SELECT regexp_extract(path, '([^/]+)/transcript\.json$', 1) AS session_id, (i - 1)::INTEGER AS sentence_index,
       sentences[i].index AS index, round(sentences[i].start_time * 1000)::BIGINT AS start_ms,
       round(sentences[i].end_time * 1000)::BIGINT AS end_ms, sentences[i].text AS text,
       sentences[i].speaker_name AS speaker_name, sentences[i].confidence AS confidence
FROM parsed, range(1, len(sentences) + 1) AS r(i)
"""

# Unreadable transcript files with the reason, as DuckDB SQL over transcript_files.
QUARANTINE_SQL = r"""
SELECT path, nullif(regexp_extract(path, '([^/]+)/transcript\.json$', 1), '') AS session_id,
       CASE WHEN regexp_matches(content, '^\s*$') THEN 'empty' ELSE 'invalid_json' END AS reason, length
FROM transcript_files
WHERE NOT coalesce(json_valid(content) AND json_type(content) = 'OBJECT'
                   AND json_type(content, '$.sentences') = 'ARRAY', false)
"""

# Content that is empty or only white space (Unicode-aware, no-break space included).
_BLANK = r"(?U)^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]*$"


def seconds_to_ms(col: F.Column) -> F.Column:
    """Seconds to whole milliseconds, rounded half up; null where there is no such number."""
    return F.round(col * F.lit(1000.0)).try_cast("long")


# Spark's reader would otherwise accept single-quoted strings and NaN.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_list(content: F.Column, name: str, element: T.StructType) -> F.Column:
    """The array ``name`` of a JSON object, null unless ``content`` is exactly one object that has it.

    The text is read as the first of two elements of an array, which rejects text that
    is cut short, joined to another object or followed by anything. Elements are parsed
    one by one, so one that is no object is a struct of nulls and spoils no other.
    """
    marked = T.ArrayType(T.StructType([T.StructField(name, T.ArrayType(T.StringType())),
                                       T.StructField("_end", T.IntegerType())]))
    parsed = F.from_json(F.concat(F.lit("["), content, F.lit(',{"_end":1}]')), marked, STRICT_JSON)

    def only_element(both: F.Column) -> F.Column:
        one = (F.size(both) == 2) & F.get(both, F.lit(0))["_end"].isNull() & (F.get(both, F.lit(1))["_end"] == 1)
        return F.when(one, F.get(both, F.lit(0))[name])

    # As a lambda's argument the text is parsed once.
    texts = F.get(F.transform(F.array(parsed), only_element), F.lit(0))
    return F.transform(texts, lambda text: F.from_json(text, element, STRICT_JSON))


def parse_transcripts(files: DataFrame) -> DataFrame:
    """``path, session_id, length, sentences, readable`` for each transcript file."""
    return (files.select("path", "length", "content")
            .withColumn("session_id", transcript_session_id(F.col("path")))
            .withColumn("sentences", parse_list(F.col("content"), "sentences", SENTENCE_SCHEMA))
            .withColumn("readable", F.col("sentences").isNotNull()))


def sentences_with_path(files: DataFrame) -> DataFrame:
    """Sentence rows of readable files, with the file's ``path`` kept for file-level checks."""
    exploded = (parse_transcripts(files).filter("readable")
                .select("path", "session_id", F.posexplode("sentences").alias("pos", "s")))
    return exploded.select(
        "path", "session_id",
        F.col("pos").cast("int").alias("sentence_index"),
        F.col("s.index").alias("index"),
        seconds_to_ms(F.col("s.start_time")).alias("start_ms"),
        seconds_to_ms(F.col("s.end_time")).alias("end_ms"),
        F.col("s.text").alias("text"),
        F.col("s.speaker_name").alias("speaker_name"),
        F.col("s.confidence").alias("confidence"),
    )


def read_transcripts(files: DataFrame) -> DataFrame:
    """One row per sentence of every readable transcript file.

    ``sentence_index`` is the 0-based place in the file's array; ``index`` is the
    file's own value. Times become milliseconds; text and names are copied exactly.
    """
    return sentences_with_path(files).select(*SENTENCE_COLUMNS)


def validate_transcripts(files: DataFrame) -> DataFrame:
    """Unreadable transcript files with the reason: ``empty`` or ``invalid_json``."""
    bad = parse_transcripts(files).filter(~F.col("readable"))
    reason = F.when(F.col("content").rlike(_BLANK), "empty").otherwise("invalid_json")
    # content is only needed for the blank test; re-attach it from the scan.
    return (bad.withColumn("reason", reason)
            .select("path", "session_id", "reason", "length"))


def validate_sentences(files: DataFrame) -> DataFrame:
    """Sentences whose timing or text cannot support speaker labelling, with the first reason.

    Reasons in order: ``no_start``, ``no_end``, ``negative_duration``, ``no_text``,
    ``repeated_index`` (an earlier element of the file has the same index) and
    ``out_of_order`` (start before the closest earlier element that has a start).
    The file-order checks use windows over one file's sentences, a bounded group,
    and only narrow columns are shuffled.
    """
    s = sentences_with_path(files)
    narrow = s.select(
        "path", "session_id", "sentence_index", "index", "start_ms", "end_ms",
        (F.col("text").isNull()
         | F.regexp_replace(F.col("text"), r"(?U)[\s\x{00A0}\x{2007}\x{202F}]", "").eqNullSafe(""))
        .alias("blank"))
    in_file = Window.partitionBy("path").orderBy("sentence_index")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    same_index = Window.partitionBy("path", "index").orderBy("sentence_index")
    flagged = (narrow
               .withColumn("prev_start", F.last("start_ms", ignorenulls=True).over(earlier))
               .withColumn("index_rank", F.row_number().over(same_index)))
    reason = (F.when(F.col("start_ms").isNull(), "no_start")
              .when(F.col("end_ms").isNull(), "no_end")
              .when(F.col("end_ms") < F.col("start_ms"), "negative_duration")
              .when(F.col("blank"), "no_text")
              .when(F.col("index").isNotNull() & (F.col("index_rank") > 1), "repeated_index")
              .when(F.col("start_ms") < F.col("prev_start"), "out_of_order"))
    return (flagged.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("session_id", "sentence_index", "reason"))
