"""RIFF/WAVE helpers that run on executors inside Arrow-batched pandas UDFs.

Only header bytes cross into Python for listing; sample data crosses only when a
chunk's audio is cut or featurised.
"""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import ship_package

# Bytes of each file that the first pass of the header parser sees. Canonical headers
# are 44 bytes; files whose chunk list runs on are read further by a second pass.
HEADER_WINDOW = 4096

HEADER_SCHEMA = T.StructType([
    T.StructField("audio_format", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("sample_rate", T.LongType()),
    T.StructField("bits_per_sample", T.IntegerType()),
    T.StructField("data_offset", T.LongType()),
    T.StructField("data_bytes", T.LongType()),
    T.StructField("resume_at", T.LongType()),
])
_HEADER_TYPES = {"audio_format": "Int32", "channels": "Int32", "sample_rate": "Int64",
                 "bits_per_sample": "Int32", "data_offset": "Int64", "data_bytes": "Int64",
                 "resume_at": "Int64"}


def walk_chunks(buf: bytes, base: int, start: int, out: dict) -> dict:
    """Walk RIFF chunks in ``buf`` (file bytes from offset ``base``) from file offset ``start``.

    Fills ``fmt `` fields and the data chunk into ``out``; ``resume_at`` is the
    file offset of the chunk header to go on with when the walk reached the end of
    ``buf`` without finding the data chunk; that is the ``fmt `` chunk's own if ``buf``
    ends within it.
    """
    pos = start
    while pos + 8 <= base + len(buf):
        rel = pos - base
        chunk_id = buf[rel:rel + 4]
        size = struct.unpack_from("<I", buf, rel + 4)[0]
        body = pos + 8
        if chunk_id == b"fmt " and out["audio_format"] is None and size >= 16:
            if body + 16 > base + len(buf):
                break
            fmt, ch, rate, _, _, bits = struct.unpack_from("<HHIIHH", buf, body - base)
            out.update(audio_format=fmt, channels=ch, sample_rate=rate, bits_per_sample=bits)
        elif chunk_id == b"data":
            out.update(data_offset=body, data_bytes=size, resume_at=None)
            return out
        pos = body + size + (size & 1)
    out["resume_at"] = pos
    return out


def parse_header(buf: bytes) -> dict:
    """Walk the RIFF chunks of ``buf`` (the first bytes of a file).

    Missing pieces are None. ``data_offset`` is the byte position of the first
    sample and ``data_bytes`` the size the data chunk declares.
    """
    out = dict.fromkeys(HEADER_SCHEMA.fieldNames())
    if len(buf) < 12 or buf[:4] != b"RIFF" or buf[8:12] != b"WAVE":
        return out
    return walk_chunks(buf, 0, 12, out)


@F.pandas_udf(HEADER_SCHEMA)
def wav_header(head: pd.Series) -> pd.DataFrame:
    """Vectorised :func:`parse_header` over a column of leading file bytes."""
    rows = [parse_header(bytes(b) if b is not None else b"") for b in head]
    return pd.DataFrame(rows, columns=HEADER_SCHEMA.fieldNames()).astype(_HEADER_TYPES)


@F.pandas_udf(HEADER_SCHEMA)
def wav_header_continued(part: pd.Series, start: pd.Series) -> pd.DataFrame:
    """Continue chunk walks at ``start`` with the file bytes ``part`` read from there."""
    rows = []
    for b, pos in zip(part, start):
        out = dict.fromkeys(HEADER_SCHEMA.fieldNames())
        if b is not None and len(b) and not pd.isna(pos):
            out = walk_chunks(bytes(b), int(pos), int(pos), out)
        rows.append(out)
    return pd.DataFrame(rows, columns=HEADER_SCHEMA.fieldNames()).astype(_HEADER_TYPES)


def header_of(content: Column) -> Column:
    """Parsed header struct of a binary file column.

    Reads the first ``HEADER_WINDOW`` bytes; only files whose chunk list runs past
    them pass the rest of their bytes to a second pass, which walks on to the data
    chunk or the end of the file. Both work on the same row, so the file column is
    scanned once.
    """
    ship_package()
    first = wav_header(F.substring(content, 1, HEADER_WINDOW))
    resume = first["resume_at"]
    length = F.octet_length(content)
    unfinished = resume.isNotNull() & (resume < length)
    part = F.substring(content, F.when(unfinished, resume + 1).otherwise(F.lit(1)).cast("int"),
                       F.when(unfinished, length).otherwise(F.lit(0)))
    second = wav_header_continued(part, resume)
    def pick(name: str) -> Column:
        return F.coalesce(first[name], second[name])
    return F.struct(*[pick(n).alias(n) for n in HEADER_SCHEMA.fieldNames()
                      if n not in ("data_offset", "data_bytes", "resume_at")],
                    F.when(first["data_offset"].isNotNull(), first["data_offset"])
                    .otherwise(second["data_offset"]).alias("data_offset"),
                    F.when(first["data_offset"].isNotNull(), first["data_bytes"])
                    .otherwise(second["data_bytes"]).alias("data_bytes"))


def is_riff_wave(content: Column) -> Column:
    """True when the bytes start with a RIFF WAVE header (JVM-side check)."""
    return ((F.substring(content, 1, 4) == F.lit(bytearray(b"RIFF")))
            & (F.substring(content, 9, 4) == F.lit(bytearray(b"WAVE"))))


# A canonical header: RIFF, one 16-byte "fmt " chunk, then the data chunk's id and size.
PLAIN_HEADER_BYTES = 44


def little_endian(content: Column, offset: int, size: int) -> Column:
    """The unsigned number of ``size`` bytes at ``offset`` of a binary column."""
    digits = [F.hex(F.substring(content, offset + i + 1, 1)) for i in reversed(range(size))]
    return F.conv(F.concat(*digits), 16, 10).cast("long")


def little_endian_bytes(value: Column) -> Column:
    """``value`` as an unsigned 32-bit number's four bytes."""
    digits = F.lpad(F.hex(value.cast("long")), 8, "0")
    return F.unhex(F.concat(*[F.substring(digits, i, 2) for i in (7, 5, 3, 1)]))


def is_plain_mono(content: Column) -> Column:
    """True for readable mono 16-bit PCM files with a canonical header, whose frames start at byte 44."""
    rate, data_bytes = little_endian(content, 24, 4), little_endian(content, 40, 4)
    return (is_riff_wave(content)
            & (F.substring(content, 13, 4) == F.lit(bytearray(b"fmt "))) & (little_endian(content, 16, 4) == 16)
            & (F.substring(content, 37, 4) == F.lit(bytearray(b"data")))
            & (little_endian(content, 20, 2) == 1) & (little_endian(content, 22, 2) == 1)
            & (little_endian(content, 34, 2) == 16) & (rate > 0) & (rate < 1 << 31)
            & (data_bytes + PLAIN_HEADER_BYTES <= F.octet_length(content)))


def plain_header(rate: Column, data_bytes: Column) -> Column:
    """The canonical header of a mono 16-bit PCM file, as :func:`encode_wav` writes it."""
    def fixed(text: bytes) -> Column:
        return F.lit(bytearray(text))
    return F.concat(fixed(b"RIFF"), little_endian_bytes(data_bytes + 36), fixed(b"WAVEfmt " + struct.pack("<IHH", 16, 1, 1)),
                    little_endian_bytes(rate), little_endian_bytes(rate * 2), fixed(struct.pack("<HH", 2, 16) + b"data"),
                    little_endian_bytes(data_bytes))


def encode_wav(samples: np.ndarray, sample_rate: int) -> bytes:
    """A mono 16-bit PCM WAV file holding ``samples``."""
    data = samples.astype("<i2").tobytes()
    header = struct.pack("<4sI4s4sIHHIIHH4sI", b"RIFF", 36 + len(data), b"WAVE", b"fmt ", 16,
                         1, 1, sample_rate, sample_rate * 2, 2, 16, b"data", len(data))
    return header + data


def usable_rate(rate: int) -> bool:
    """A sample rate that a 32-bit signed number holds; 0 and larger ones come from broken headers."""
    return 0 < rate < 1 << 31


def decode_mono(content: bytes) -> tuple[np.ndarray, int] | None:
    """Samples of a 16-bit PCM WAV as int16 mono, channels averaged toward zero.

    Returns None when the file is not readable: not RIFF WAVE, another format,
    or a data chunk that declares more bytes than the file holds.
    """
    head = parse_header(content)
    if (head["audio_format"] != 1 or head["bits_per_sample"] != 16 or head["channels"] not in (1, 2)
            or head["data_offset"] is None or not usable_rate(head["sample_rate"])):
        return None
    start, size = head["data_offset"], head["data_bytes"]
    if start + size > len(content):
        return None
    channels = head["channels"]
    usable = size - size % (2 * channels)
    frames = np.frombuffer(content, dtype="<i2", count=usable // 2, offset=start)
    if channels == 2:
        total = frames[0::2].astype(np.int32) + frames[1::2].astype(np.int32)
        frames = (np.sign(total) * (np.abs(total) // 2)).astype(np.int16)
    return frames.astype(np.int16), int(head["sample_rate"])
