"""Dropping lines that many documents share, by a minimal perfect hash.

Long lines are hashed, and what matters about each line seen in several documents goes
into an index: in how many documents it stands, and the last of them. The index is cut
into shards. In each, a minimal perfect hash gives every line a place of its own in
plain arrays, so a line costs 20 bytes and a few bits, whatever its length. Documents are then
read once more and look their lines up in the arrays; lines are never joined.

The hash has levels of bits. At each level, a key whose bit no other key wants keeps it;
the others go on to the next level. A key's place is the number of bits set before its own.
"""

from __future__ import annotations

import io
import uuid
from collections import OrderedDict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import work_dir
from ..sinks.files import read_bytes, write_bytes_atomic
from ..sources.tables import read_table
from .common import own_columns, prepare_workers, stored

SPACE = b" \t\n\v\f\r"
SHARD_LINES = 1_000_000
# What a worker keeps of the index between lookups, and how much text it looks up at once.
KEPT_BYTES = 128 * 1024 * 1024
BLOCK_BYTES = 32 * 1024 * 1024
NO_ID = -(1 << 63)


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """The 16-byte hash of a line without white space around it and A-Z in lower case; None for a short line."""
    import xxhash

    key = line.strip(SPACE)
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode()) < min_chars):
        return None
    return xxhash.xxh3_128_digest(key.lower())


def _distinct_lines(min_chars: int):
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, holders = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                keys = {line_key(line, min_chars) for line in text.encode().split(b"\n")} - {None}
                found += keys
                holders += [doc_id] * len(keys)
            pairs = np.frombuffer(b"".join(found), "<i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(holders, pa.int64())], ["high", "low", "doc_id"])

    return hashes


def bit_of(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    """The bit that each key wants at a level; both halves count, so keys that meet once part later."""
    mixed = low * np.uint64(2 * level + 0x9E3779B97F4A7C15) ^ high * np.uint64(4 * level + 0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return ((mixed ^ mixed >> np.uint64(29)) % np.uint64(size)).astype(np.int64)


def perfect_hash(high: np.ndarray, low: np.ndarray) -> list[np.ndarray]:
    """The levels of a minimal perfect hash over distinct keys, each an array of bits."""
    levels = []
    while len(low):
        at = bit_of(high, low, len(levels), 2 * len(low))
        alone = np.bincount(at, minlength=2 * len(low)) == 1
        levels.append(alone)
        high, low = high[~alone[at]], low[~alone[at]]
    return levels


class LineIndex:
    """One shard: for any key its place, and what stands there."""

    def __init__(self, levels: list[np.ndarray], fingerprints: np.ndarray, counts: np.ndarray, last: np.ndarray):
        self.levels, self.fingerprints, self.counts, self.last = levels, fingerprints, counts, last
        self.before = np.cumsum(np.concatenate([[0], *levels]), dtype=np.uint32)

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray, counts: np.ndarray, last: np.ndarray) -> LineIndex:
        index = cls(perfect_hash(high, low), np.zeros(len(low), np.uint64), np.zeros(len(low), np.uint32), np.zeros(len(low), np.int64))
        place = index.places(high, low)
        index.fingerprints[place], index.counts[place], index.last[place] = low, np.minimum(counts, 0xFFFFFFFF), last
        return index

    def places(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Each key's place; a key that was not indexed gets any place, or -1."""
        places, rest, passed = np.full(len(low), -1, np.int64), np.arange(len(low)), 0
        for level, bits in enumerate(self.levels):
            at = bit_of(high[rest], low[rest], level, len(bits))
            here = bits[at]
            places[rest[here]] = self.before[passed + at[here]]
            rest, passed = rest[~here], passed + len(bits)
        return places

    def look_up(self, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of documents of each key, 0 if it was not indexed, and the last of them."""
        if not len(self.counts):
            return np.zeros(len(low), np.uint32), np.zeros(len(low), np.int64)
        places = self.places(high, low)
        known = (places >= 0) & (self.fingerprints[places] == low)
        return np.where(known, self.counts[places], 0), self.last[places]

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, sizes=np.array([len(bits) for bits in self.levels], np.int64), bits=np.packbits(np.concatenate([np.zeros(0, bool), *self.levels])),
                 fingerprints=self.fingerprints, counts=self.counts, last=self.last)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> LineIndex:
        found = np.load(io.BytesIO(data))
        ends = np.cumsum(found["sizes"])
        bits = np.unpackbits(found["bits"]).astype(bool)[:ends[-1] if len(ends) else 0]
        return cls(np.split(bits, ends[:-1]) if len(ends) else [], found["fingerprints"], found["counts"], found["last"])

    @property
    def size(self) -> int:
        return self.before.nbytes + self.before.size + self.fingerprints.nbytes + self.counts.nbytes + self.last.nbytes


_KEPT: OrderedDict[str, LineIndex] = OrderedDict()


def shard_at(path: str) -> LineIndex:
    """A shard's arrays; those used last stay in this worker as long as they fit."""
    if path not in _KEPT:
        _KEPT[path] = LineIndex.from_bytes(read_bytes(path))
        while len(_KEPT) > 1 and sum(index.size for index in _KEPT.values()) > KEPT_BYTES:
            _KEPT.popitem(last=False)
    _KEPT.move_to_end(path)
    return _KEPT[path]


def index_lines(texts: DataFrame, min_chars: int) -> list[str]:
    """Write the index of all lines that several of the (doc_id, text) rows hold; returns the path of each shard.

    A key belongs to the shard that its first half gives modulo their number.
    """
    spark = texts.sparkSession
    lines = texts.mapInArrow(_distinct_lines(min_chars), "high long, low long, doc_id long")
    shared = stored(lines.groupBy("high", "low").agg(F.count("*").alias("n"), F.max("doc_id").alias("last")).where("n > 1"), "line-index")
    n_shards = -(-shared.count() // SHARD_LINES)
    folder = work_dir(spark, "line-index")

    def build(table: pa.Table) -> pa.Table:
        high, low, n, last = (table[name].to_numpy() for name in ("high", "low", "n", "last"))
        # A name of its own for each attempt: a repeated task never touches the file of another.
        path = f"{folder}/{uuid.uuid4().hex}.npz"
        write_bytes_atomic(path, LineIndex.build(high.view(np.uint64), low.view(np.uint64), n, last).to_bytes())
        return pa.table({"shard": table["shard"][:1], "path": [path]})

    sharded = shared.withColumn("shard", F.pmod("high", F.lit(max(n_shards, 1))))
    written = stored(sharded.groupBy("shard").applyInArrow(build, "shard long, path string"), "line-index")
    paths = dict(written.collect())
    empty = f"{folder}/empty.npz"
    if len(paths) < n_shards:
        write_bytes_atomic(empty, LineIndex.build(*[np.zeros(0, np.uint64)] * 3, np.zeros(0, np.int64)).to_bytes())
    return [paths.get(shard, empty) for shard in range(n_shards)]


def _drop_lines(shards: list[str], min_chars: int, min_documents: int):
    def dropped(keys: list[bytes], holders: list[int]) -> np.ndarray:
        """Whether each line goes: it stands in enough documents, and this one is not the last."""
        pairs = np.frombuffer(b"".join(keys), "<i8").reshape(-1, 2)
        shard = pairs[:, 0] % max(len(shards), 1)
        gone = np.zeros(len(keys), bool)
        for number in np.unique(shard).tolist() if shards else ():
            rows = np.flatnonzero(shard == number)
            high, low = (np.ascontiguousarray(pairs[rows, k]).view(np.uint64) for k in (0, 1))
            n, last = shard_at(shards[number]).look_up(high, low)
            gone[rows] = (n >= min_documents) & (last != np.array(holders, np.int64)[rows])
        return gone

    def block(doc_ids: list, texts: list[bytes]) -> pa.RecordBatch:
        keys, holders, places = [], [], []
        for at, text in enumerate(texts):
            for number, line in enumerate(text.split(b"\n")):
                key = line_key(line, min_chars)
                if key is not None:
                    keys.append(key)
                    holders.append(doc_ids[at])
                    places.append((at, number))
        gone: dict[int, set[int]] = {}
        for k in np.flatnonzero(dropped(keys, holders)).tolist():
            gone.setdefault(places[k][0], set()).add(places[k][1])
        kept = [b"\n".join([line for number, line in enumerate(text.split(b"\n")) if number not in gone[at]]) if at in gone else text
                for at, text in enumerate(texts)]
        return pa.RecordBatch.from_arrays(
            [pa.array([None if d == NO_ID else d for d in doc_ids], pa.int64()), pa.array([text.count(b"\n") + 1 for text in texts], pa.int64()),
             pa.array([len(gone.get(at, ())) for at in range(len(texts))], pa.int64()), pa.array([text.decode() for text in kept], pa.string())],
            ["doc_id", "n_lines", "n_dropped", "kept"])

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, texts, size = [], [], 0
        for batch in batches:
            doc_ids += batch["doc_id"].to_pylist()
            texts += [text.encode() for text in batch["text"].to_pylist()]
            size += batch.nbytes
            if size >= BLOCK_BYTES:
                yield block(doc_ids, texts)
                doc_ids, texts, size = [], [], 0
        if doc_ids:
            yield block(doc_ids, texts)

    return drop


def drop_common_lines(docs: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """Every row of ``docs`` without the lines that many documents share: doc_id, n_lines (before), n_dropped, kept (the text left).

    Lines are compared without ASCII white space around them and without regard to A-Z or
    a-z. Those of at least ``min_chars`` characters that stand in at least
    ``min_documents`` documents stay only in the document of the largest ``doc_id`` that has
    them, there as often as they stand. Every row is a document of its own: rows that repeat
    the largest id all keep the line. A row without an id comes before all others. Null and empty texts are one
    empty line. Texts are never cut, however long. Other columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    prepare_workers(docs.sparkSession)
    texts = own_columns(docs, ["doc_id", "text"]).select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(_drop_lines(index_lines(texts, min_chars), min_chars, min_documents), "doc_id long, n_lines long, n_dropped long, kept string")


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of lines, how many of them were dropped, and a digest of what is left."""
    left = drop_common_lines(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
