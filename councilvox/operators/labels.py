"""Speaker labels as people write them: which ones mean the same speaker."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"

# Every distinct label with its preferred spelling, as DuckDB SQL over tables clips(label), monologues(label) and sentences(speaker_name).
PREFERRED_LABELS_SQL = r"""
WITH uses AS (
    SELECT label, 1 AS c, 0 AS m, 0 AS s FROM clips UNION ALL SELECT label, 0, 1, 0 FROM monologues
    UNION ALL SELECT speaker_name, 0, 0, 1 FROM sentences),
counted AS (
    SELECT label, lower(regexp_replace(nfc_normalize(label), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS speaker,
           sum(c)::BIGINT AS n_clips, sum(m)::BIGINT AS n_monologues, sum(s)::BIGINT AS n_sentences
    FROM uses GROUP BY label)
SELECT label, first_value(label) OVER (PARTITION BY speaker ORDER BY n_clips + n_monologues + n_sentences DESC, label) AS preferred,
       n_clips, n_monologues, n_sentences
FROM counted WHERE speaker != ''
"""


def speaker_of(labels: DataFrame) -> DataFrame:
    """``label, speaker`` for distinct labels: the label in Unicode form NFC, without outer white space, in lower case.

    Spark has no Unicode normalisation, so Python sees each distinct label once.
    """
    def normalized(batches):
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "speaker": [unicodedata.normalize("NFC", label).strip(WHITE_SPACE).lower() for label in batch["label"]]})

    return labels.select("label").mapInPandas(normalized, "label string, speaker string")


def reconcile_labels(clips: DataFrame, monologues: DataFrame, sentences: DataFrame) -> DataFrame:
    """Every distinct label as written, the spelling to use for its speaker, and how often it is used.

    Labels are the column ``label`` of ``clips`` and ``monologues`` and ``speaker_name`` of
    ``sentences``; null and blank ones are left out. ``preferred`` is the spelling with most uses, of equals the first in code point order.
    """
    names = ["n_clips", "n_monologues", "n_sentences"]
    uses = None
    for table, column, name in ((clips, "label", "n_clips"), (monologues, "label", "n_monologues"), (sentences, "speaker_name", "n_sentences")):
        one = table.groupBy(F.col(column).alias("label")).agg(F.count("*").alias("n")).where("label is not null")
        one = one.select("label", *[(F.col("n") if other == name else F.lit(0)).cast("long").alias(other) for other in names])
        uses = one if uses is None else uses.unionByName(one)
    counted = uses.groupBy("label").agg(*[F.sum(name).alias(name) for name in names]).checkpoint()
    spelled = counted.join(speaker_of(counted), "label").where("speaker != ''")
    most = F.min(F.struct((-(F.col("n_clips") + F.col("n_monologues") + F.col("n_sentences"))).alias("order"), "label"))
    preferred = spelled.groupBy("speaker").agg(most["label"].alias("preferred"))
    return spelled.join(preferred, "speaker").select("label", "preferred", *names)
