"""Cutting time intervals into fixed-length chunks.

A segment ``[s, e)`` gives chunk ``k = 0, 1, ...`` covering
``[s + k*max_ms, min(e, s + (k+1)*max_ms))`` while its start is before ``e``;
a chunk is kept when it lasts at least ``min_ms``. Only the last chunk of a
segment can be shorter than ``max_ms``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MIN_MS = 500
DEFAULT_MAX_MS = 2000


def explode_chunks(df: DataFrame, start_col: str, end_col: str,
                   min_ms: int = DEFAULT_MIN_MS, max_ms: int = DEFAULT_MAX_MS) -> DataFrame:
    """One row per kept chunk of each row's ``[start, end)``.

    Rows with a null bound or ``end <= start`` give no chunks. The chunk bounds
    replace ``start_col`` and ``end_col``; ``chunk_index`` is added. The generator
    is a narrow transformation (no shuffle) and stays inside whole-stage codegen.
    """
    if max_ms <= 0 or min_ms < 0:
        raise ValueError("max_ms must be positive and min_ms non-negative")
    s, e = F.col(start_col), F.col(end_col)
    valid = df.filter(s.isNotNull() & e.isNotNull() & (e > s))
    last_k = F.floor((e - s - 1) / F.lit(max_ms)).cast("int")
    exploded = valid.withColumn("chunk_index", F.explode(F.sequence(F.lit(0), last_k)))
    k = F.col("chunk_index").cast("long")
    chunk_start = s + k * max_ms
    chunk_end = F.least(e, s + (k + 1) * max_ms)
    out = (exploded
           .withColumn("_cs", chunk_start)
           .withColumn("_ce", chunk_end)
           .filter(F.col("_ce") - F.col("_cs") >= min_ms)
           .withColumn(start_col, F.col("_cs"))
           .withColumn(end_col, F.col("_ce"))
           .drop("_cs", "_ce"))
    return out
