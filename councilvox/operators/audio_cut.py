"""Cutting each chunk's audio out of its source file.

Chunk offsets are gathered per file (``collect_list`` - one file's chunks, bounded
by its duration) and joined to the file once, so a file's bytes are shuffled at
most once and never copied onto every chunk. A chunk of a mono recording is a new
header and a range of the file's bytes, so such files never leave the JVM. Only
stereo files and those with an unusual header pass through Python, once for each
file, which turns them into plain mono files.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import cap_arrow_batches, ship_package
from ..functions.wav import PLAIN_HEADER_BYTES, decode_mono, encode_wav, is_plain_mono, little_endian, plain_header


@F.pandas_udf(T.BinaryType())
def as_plain_mono(content: pd.Series) -> pd.Series:
    """Each file as mono 16-bit audio behind a 44-byte header; null if it cannot be read."""
    decoded = (decode_mono(bytes(c)) if c is not None else None for c in content)
    return pd.Series([encode_wav(*d) if d is not None else None for d in decoded], dtype=object)


def frame_at(ms: Column) -> Column:
    """The frame of a file of ``rate`` and ``n_frames`` in which ``ms`` falls, kept within the file."""
    return F.greatest(F.lit(0), F.least(F.floor(ms.cast("long") * F.col("rate") / 1000), F.col("n_frames")))


def cut_audio(chunks: DataFrame, audio_files: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row per chunk: the ``carry`` columns, then ``chunk_id, sample_rate, n_samples,
    audio, error``.

    ``chunks`` needs ``chunk_id, audio_path, start_ms, end_ms``. A chunk whose file
    is missing or cannot be decoded gets ``error = 'unreadable_audio'``. One beyond
    the end of its file has no samples.
    """
    ship_package()
    cap_arrow_batches()
    carry = [c for c in chunks.columns if c in (carry or []) and c != "chunk_id"]
    fields = list(dict.fromkeys(carry + ["chunk_id", "start_ms", "end_ms"]))
    offsets = (chunks.groupBy("audio_path")
               .agg(F.collect_list(F.struct(*fields)).alias("chunks")))
    files = audio_files.select(F.col("path").alias("audio_path"), "content")
    # Build the hash table on the per-file offsets and stream file contents past
    # it: audio bytes are shuffled once and never broadcast or sorted.
    joined = offsets.hint("shuffle_hash").join(files, "audio_path", "left").select("content", "chunks")
    plain = F.coalesce(is_plain_mono(F.col("content")), F.lit(False))
    mono = F.when(plain, F.col("content")).otherwise(as_plain_mono(F.when(~plain, F.col("content"))))
    pieces = (joined.select("chunks", mono.alias("mono"))
              .select("mono", little_endian(F.col("mono"), 24, 4).alias("rate"),
                      F.floor(little_endian(F.col("mono"), 40, 4) / 2).alias("n_frames"), F.explode("chunks").alias("chunk"))
              .withColumn("first", frame_at(F.col("chunk.start_ms")))
              .withColumn("n_samples", F.greatest(F.lit(0), frame_at(F.col("chunk.end_ms")) - F.col("first"))))
    samples = F.substring("mono", (PLAIN_HEADER_BYTES + 1 + 2 * F.col("first")).cast("int"), (2 * F.col("n_samples")).cast("int"))
    readable = F.col("mono").isNotNull()
    return pieces.select(
        *[F.col("chunk")[c].alias(c) for c in [*carry, "chunk_id"]],
        F.col("rate").cast("int").alias("sample_rate"),
        F.when(readable, F.col("n_samples")).alias("n_samples"),
        F.when(readable, F.concat(plain_header(F.col("rate"), 2 * F.col("n_samples")), samples)).alias("audio"),
        F.when(~readable, "unreadable_audio").alias("error"))
