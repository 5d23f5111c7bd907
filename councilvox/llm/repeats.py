"""Removing passages that a corpus has already had.

A byte is removed if it lies in a string of ``length`` bytes that also starts earlier.
Sorting every suffix of the corpus would settle that, but the sorted suffixes alone take
several times the corpus' own size. Only equality over ``length`` bytes matters here, so a
sample of places stands for all, as sampled suffixes do in induced sorting:

* The anchor of a string is the place of its smallest hash of ``KEY`` bytes. Equal strings
  have equal anchors, and the strings around one anchor form one short section.
* Anchors whose sections are all equal are settled whole: all but the earliest are removed.
* Around other repeated anchors, where passages begin, end or vary, the earliest of each
  kind of section is cut into pieces by the distance to the anchor. What the strings of a
  piece share takes the anchor's part, so only pieces at a change are cut into single strings.

Positions and hashes are grouped by Spark's sort and aggregation, which spill to disk and
combine equal ones before they are shuffled. No step holds all places of an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import own_columns, prepare_workers, stored

KEY = 24
FACTOR = 0x9E3779B97F4A7C15
MIX = 0xD6E8FEB86659FD93
# Bytes looked at at once; longer texts are cut into overlapping stretches.
STRETCH = 1 << 20
PLACE_BITS = np.uint64(22)
# Strings in a piece of a section that varies.
PIECE = 8


@cache
def _powers_below(factor: int, bits: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full((1 << bits) - 1, factor, np.uint64))])


def powers(factor: int, n: int) -> np.ndarray:
    """``factor`` to the power of 0, 1, ... n - 1, modulo 2 to the 64."""
    # A stretch has few more than 2 ** 20 bytes, so a worker keeps few and small tables.
    return _powers_below(factor, max(n.bit_length(), 16))[:n]


@cache
def inverse_of(factor: int) -> int:
    return pow(factor, -1, 1 << 64)


def prefix_hashes(data: np.ndarray, factor: int) -> np.ndarray:
    """Running sums of bytes times powers of ``factor``: the hash of any section is a difference of two."""
    terms = (data.astype(np.uint64) + np.uint64(1)) * powers(factor, len(data))
    return np.concatenate([[np.uint64(0)], np.cumsum(terms)])


def section_hashes(sums: np.ndarray, factor: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the sections [start, end), equal for equal bytes wherever they stand."""
    inverse = powers(inverse_of(factor), len(sums))
    mixed = (sums[end] - sums[start]) * inverse[start]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(MIX)
    return mixed ^ mixed >> np.uint64(29)


def sections(length: int, sums: np.ndarray) -> tuple[np.ndarray, ...]:
    """(start, end, anchor) of every section: the strings of ``length`` bytes that share an anchor.

    The strings starting in [start, end - length] are those of the section.
    """
    at = np.arange(len(sums) - KEY)
    # A place in the low bits makes the leftmost of equal keys the smallest. Doubling covers any width.
    best = section_hashes(sums, FACTOR, at, at + KEY) >> PLACE_BITS << PLACE_BITS | at.astype(np.uint64)
    width, span = length - KEY + 1, 1
    while span < width:
        step = min(span, width - span)
        best = np.minimum(best[:-step], best[step:])
        span += step
    best = (best & (np.uint64(1) << PLACE_BITS) - np.uint64(1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], best[1:] != best[:-1]]))
    last = np.concatenate([first[1:], [len(best)]]) - 1
    return first, last + length, best[first]


def stretches(data: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of a long text that overlap so that every string lies in one."""
    for offset in range(0, max(len(data) - length + 1, 0), STRETCH):
        yield offset, data[offset:offset + STRETCH + length - 1]


def in_batches(pieces: Iterator[tuple[np.ndarray, ...]], names: list[str], rows: int = 100_000) -> Iterator[pa.RecordBatch]:
    """Arrow batches of about ``rows`` rows from many small groups of columns."""
    waiting, size = [], 0
    for piece in pieces:
        waiting.append(piece)
        size += len(piece[0])
        if size >= rows:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*waiting)], names)
            waiting, size = [], 0
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*waiting)], names)


def pieces_of(start: np.ndarray, end: np.ndarray, anchor: np.ndarray, length: int, width: int) -> tuple[np.ndarray, ...]:
    """(start, end, anchor, group) of the sections' strings in groups of ``width`` distances to the anchor."""
    nearest, farthest = anchor - (end - length), anchor - start
    counts = farthest // width - nearest // width + 1
    row = np.repeat(np.arange(len(start)), counts)
    group = (nearest // width)[row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = anchor[row] - np.minimum(farthest[row], (group + 1) * width - 1)
    last = anchor[row] - np.maximum(nearest[row], group * width)
    return first, last + length, anchor[row], group


def _find_pieces(length: int, width: int):
    """Hashes of what all strings of a piece share (``key``) and of the whole piece, for all sections or the ``open`` ones."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            given = batch["open"] if "open" in batch.schema.names else [None] * len(batch)
            for doc_id, version, text, known in zip(batch["doc_id"].to_pylist(), batch["version"].to_pylist(), batch["text"].to_pylist(), given):
                if known is not None:
                    fields = known.values.flatten()
                    places = np.stack([field.to_numpy().astype(np.int64) for field in fields])
                for offset, data in stretches(np.frombuffer(text.encode(), np.uint8), length):
                    sums = prefix_hashes(data, FACTOR)
                    if known is None:
                        start, end, anchor = sections(length, sums)
                    else:
                        start, n, anchor = places[:, places[0] // STRETCH == offset // STRETCH]
                        start, end, anchor = start - offset, start - offset + n, anchor - offset
                    if not len(start):
                        continue
                    start, end, anchor, group = pieces_of(start, end, anchor, length, width)
                    near = anchor - group * width
                    key = section_hashes(sums, FACTOR, near, near - width + 1 + length) + group.astype(np.uint64) * np.uint64(MIX)
                    # The piece's bytes and where its anchor stands: equal only for equal surroundings.
                    whole = section_hashes(prefix_hashes(data, FACTOR + 2), FACTOR + 2, start, end)
                    whole += (anchor - start).astype(np.uint64) * np.uint64(MIX) + (end - start).astype(np.uint64)
                    yield (np.full(len(start), doc_id), np.full(len(start), version), start + offset, (end - start).astype(np.int32), anchor + offset,
                           key.view(np.int64), whole.view(np.int64))

    return lambda batches: in_batches(pieces(batches), ["doc_id", "version", "start", "n", "anchor", "key", "section"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            data = np.frombuffer(text.encode(), np.uint8)
            change = np.zeros(len(data) + 1, np.int64)
            for span in spans or ():
                change[span["start"]] += 1
                change[span["start"] + span["n"]] -= 1
            gone = np.cumsum(change[:-1]) > 0
            n_spans = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
            out.append((len(data), int(gone.sum()), n_spans, data[~gone].tobytes()))
        columns = list(zip(*out)) or [()] * 4
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """(doc_id, version, start, n): stretches of bytes that lie in strings of ``length`` bytes that also start earlier.

    Texts of one ``doc_id`` are told apart by ``version``.
    """
    place = F.struct("doc_id", "version", "start")
    piece = ["doc_id", "version", "start", "n", "anchor"]
    removed, still_open = [], None
    for width in (length - KEY + 1, PIECE, 1):
        looked_at = texts.where(F.octet_length("text") >= length) if still_open is None else texts.join(still_open, ["doc_id", "version"])
        found = looked_at.mapInArrow(_find_pieces(length, width), "doc_id long, version long, start long, n int, anchor long, key long, section long")
        if still_open is not None:
            found = stored(found, "repeats")
        # Single strings with one key are equal; two hashes tell them apart.
        keys = ["key"] if width > 1 else ["key", "section"]
        repeated = (found.groupBy(*keys).agg(F.min(place).alias("first"), F.max(place).alias("last"),
                                             (F.min("section") == F.max("section")).alias("settled"))
                    .where(F.col("first") < F.col("last")).select(*keys, "first", "settled"))
        known = stored(found.join(repeated, keys).where(~F.col("settled") | (place > F.col("first")))
                       .select(*piece, "key", "section", "settled"), "repeats")
        removed.append(known.where("settled"))
        if width > 1:
            # Of equal pieces that vary around what they share, again only the earliest is still open.
            varying = known.where(~F.col("settled"))
            firsts = varying.groupBy("key", "section").agg(F.min(place).alias("first"))
            placed = stored(varying.join(firsts, ["key", "section"]).select(*piece, (place > F.col("first")).alias("settled")), "repeats")
            removed.append(placed.where("settled"))
            still_open = placed.where(~F.col("settled")).groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "n", "anchor")).alias("open"))
    return reduce(DataFrame.union, [spans.select("doc_id", "version", "start", "n") for spans in removed])


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Every row of ``docs`` without what the corpus had before: doc_id, n_bytes, n_removed, n_spans, kept (UTF-8 bytes).

    Documents go by ``doc_id``, null first, and different texts of one id or of none by a
    hash. Strings never cross documents and are judged on the input. Null texts are empty; texts shorter than ``length`` stay whole. Rows that
    repeat an id and its text are one document and get the same result each. ``docs`` may
    hold any other columns; an empty table gives an empty result.
    """
    if length <= KEY:
        raise ValueError(f"length must be more than {KEY}")
    prepare_workers(docs.sparkSession)
    texts = own_columns(docs, ["doc_id", "text"]).select(
        F.col("doc_id").cast("long").alias("given_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # No id goes by the lowest number, and by a negative hash before texts that have that number.
    lowest, digest = F.lit(-(1 << 63)), F.xxhash64("text")
    version = F.when(F.col("given_id").isNull(), digest.bitwiseOR(lowest)).otherwise(digest.bitwiseAND(F.lit((1 << 63) - 1)))
    texts = texts.select("given_id", F.coalesce("given_id", lowest).alias("doc_id"), version.alias("version"), "text")
    spans = (repeated_spans(texts.drop("given_id"), length).groupBy("doc_id", "version")
             .agg(F.collect_set(F.struct("start", "n")).alias("spans")))
    return (texts.join(spans, ["doc_id", "version"], "left").select(F.col("given_id").alias("doc_id"), "text", "spans")
            .mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size, what was removed from it, and a digest of what is left."""
    left = remove_repeats(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
