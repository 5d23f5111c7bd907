"""Mining phrases whose words keep together more than chance would have it.

Words of a language are numbered by frequency, so that common pairs of neighbours lie close
together in a square table. The table is cut into tiles. A tile with many pairs is
counted in an array with a cell for every possible pair; pairs of all other tiles are
sorted and counted in runs. Only frequent pairs go on: they are numbered by frequency in turn, and a pair
of overlapping phrases is a phrase one word longer, counted the same way. A phrase cannot
be frequent unless both of its parts are, so nothing is missed.

Texts are kept in blocks of numbers. Each block counts its own pairs and Spark adds them up. The
frequent ones go into sorted arrays, in which every block looks up the new numbers of its pairs.
"""

from __future__ import annotations

import io
import uuid
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import work_dir
from ..functions.ranking import row_number_within
from ..sinks.files import read_bytes, write_bytes_atomic
from ..sources.tables import read_table
from .common import discard, own_columns, prepare_workers, small_side, stored

BREAKS = b".,;:!?\n\v\f\r"
# A byte that UTF-8 never has stands between pieces of text.
BREAK = b"\xff"
BLOCK_BYTES = 4_000_000
TILE = 1024                 # words on each side of a tile
DENSE_SHARE = 1 / 16        # pairs for each cell from which on a tile is counted densely
SHARD_PAIRS = 1_000_000     # frequent pairs in a file, 12 bytes each
KEPT_SHARDS = 8             # files that a worker keeps between lookups


def pack(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32, all lowest bytes first, which compresses well."""
    return np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts of one language, each word as its number in the block's own list, 0 being a break."""
    unified = bytes.maketrans(BREAKS, b"." * len(BREAKS))
    word = pa.struct([("word", pa.string()), ("n", pa.int64())])

    def start() -> tuple[defaultdict, list]:
        known: defaultdict[bytes, int] = defaultdict(count(1).__next__)
        known[BREAK] = 0
        return known, []

    def block(lang: str) -> pa.RecordBatch:
        known, texts = open_blocks[lang]
        numbers = np.concatenate(texts)
        counts = np.bincount(numbers, minlength=len(known))
        words = pa.StructArray.from_arrays([pa.array([w.decode() for w in known if w != BREAK], pa.string()), pa.array(counts[1:])], fields=list(word))
        return pa.RecordBatch.from_arrays([pa.array([uuid.uuid4().int >> 65], pa.int64()), pa.array([lang]), pa.array([pack(numbers)], pa.binary()),
                                           pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words)], ["block", "lang", "numbers", "words"])

    open_blocks, size = defaultdict(start), 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            data = text.encode()
            found = data.lower().translate(unified).replace(b".", b" \xff ").split()
            found.append(BREAK)
            known, texts = open_blocks[lang]
            texts.append(np.fromiter(map(known.__getitem__, found), np.uint32, len(found)))
            size += len(data)
            if size >= BLOCK_BYTES:
                yield from map(block, open_blocks)
                open_blocks, size = defaultdict(start), 0
    yield from map(block, open_blocks)


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(left, right, n) of each distinct pair of numbers below 2**32."""
    pairs = left.astype(np.uint64)
    pairs <<= np.uint64(32)
    pairs |= right
    parts = []
    if len(pairs):
        across = int(right.max()) // TILE + 1
        tile = (left // TILE).astype(np.int64)
        tile *= across
        tile += right // TILE
        # Numbers go by frequency, so dense tiles have small ones; a table of all tiles may be too large.
        near = tile < len(tile)
        sizes = np.bincount(tile[near])
        for dense in np.flatnonzero(sizes >= TILE * TILE * DENSE_SHARE).tolist():
            inside = tile == dense
            found, top, side = pairs[inside], dense // across * TILE, dense % across * TILE
            cells = np.bincount(((found >> np.uint64(32)).astype(np.int64) - top) * TILE + (found & np.uint64(0xFFFFFFFF)).astype(np.int64) - side)
            used = np.flatnonzero(cells)
            parts.append((used // TILE + top, used % TILE + side, cells[used]))
            pairs, tile = pairs[~inside], tile[~inside]
        del tile, near
    pairs.sort()
    first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])[:len(pairs)])
    n, pairs = np.diff(first, append=len(pairs)), pairs[first]
    parts.append(((pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64), n))
    return tuple(np.concatenate(column) for column in zip(*parts))


def _count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, ids in zip(batch["lang"], batch["ids"]):
            ids = unpack(ids.as_py())
            both = (ids[:-1] > 0) & (ids[1:] > 0)
            left, right, n = count_pairs(ids[:-1][both], ids[1:][both])
            for at in range(0, len(n), 1 << 17):
                part = slice(at, at + (1 << 17))
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(n[part])), *(pa.array(column[part]) for column in (left, right, n))], ["lang", "left", "right", "n"])


def _renumber_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers within a block become those within the language; 0 for words that are not frequent."""
    for batch in batches:
        for at in range(batch.num_rows):
            numbers, found = unpack(batch["numbers"][at].as_py()), batch["found"][at].values
            new = np.zeros(int(numbers.max(initial=0)) + 1, np.uint32)
            if found is not None and len(found):
                new[found.field("place").to_numpy()] = found.field("id").to_numpy()
            yield pa.RecordBatch.from_arrays([batch["lang"].slice(at, 1), pa.array([pack(new[numbers])], pa.binary())], ["lang", "ids"])


def index_pairs(ranked: DataFrame) -> dict[str, list[str]]:
    """Write the numbers of frequent pairs as sorted arrays; returns the files of each language, the most frequent pairs first."""
    folder = work_dir(ranked.sparkSession, "phrases")

    def build(table: pa.Table) -> pa.Table:
        pairs, out = table["left"].to_numpy() << 32 | table["right"].to_numpy(), io.BytesIO()
        order = np.argsort(pairs)
        np.savez(out, pairs=pairs[order], ids=table["id"].to_numpy()[order].astype(np.uint32))
        # A name of its own for each attempt: a repeated task never touches the file of another.
        path = f"{folder}/{uuid.uuid4().hex}.npz"
        write_bytes_atomic(path, out.getvalue())
        return pa.table({"lang": table["lang"][:1], "shard": table["shard"][:1], "path": [path]})

    sharded = ranked.select("lang", "left", "right", "id", F.floor(F.col("id") / SHARD_PAIRS).alias("shard"))
    written = stored(sharded.groupBy("lang", "shard").applyInArrow(build, "lang string, shard long, path string"), "phrases")
    files = defaultdict(list)
    for lang, _, path in sorted(written.collect()):
        files[lang].append(path)
    return dict(files)


@lru_cache(maxsize=KEPT_SHARDS)
def shard_at(path: str) -> tuple[np.ndarray, np.ndarray]:
    """The sorted pairs of one file and their numbers; those used last stay in this worker."""
    found = np.load(io.BytesIO(read_bytes(path)))
    return found["pairs"], found["ids"]


def _renumber_pairs(files: dict[str, list[str]]):
    """Each place gets the number of the frequent pair that starts there, else 0. Blocks without such pairs have nothing longer either."""
    def renumber(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                ids = unpack(batch["ids"][at].as_py()).astype(np.int64)
                places = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
                pairs, new = ids[places] << 32 | ids[places + 1], np.zeros(len(ids), np.uint32)
                for path in files.get(batch["lang"][at].as_py(), ()):
                    known, numbers = shard_at(path)
                    match = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
                    hit = known[match] == pairs
                    new[places[hit]] = numbers[match[hit]]
                    places, pairs = places[~hit], pairs[~hit]
                if new.any():
                    yield pa.RecordBatch.from_arrays([batch["lang"].slice(at, 1), pa.array([pack(new)], pa.binary())], ["lang", "ids"])

    return renumber


BLOCK = "lang string, ids binary"


def frequent_phrases(texts: DataFrame, longest: int, min_count: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``min_count`` times, from (lang, text) rows, and the words of each language.

    The first has lang, size, id, left, right (ids of the phrases without their last and first word), phrase, last
    (its last word) and n; the second lang and total.
    """
    numbered = stored(texts.mapInArrow(_number_words, "block long, lang string, numbers binary, words array<struct<word:string,n:long>>"), "phrases", large_rows=True)
    words = stored(numbered.select("lang", F.inline("words")).groupBy("lang", "word").agg(F.sum("n").alias("n")), "phrases")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    nothing = F.lit(0).cast("long")
    level = stored(row_number_within(words.where(F.col("n") >= min_count), ["lang"], [-F.col("n"), "word"], "id")
                   .select("lang", F.lit(1).alias("size"), "id", nothing.alias("left"), nothing.alias("right"), F.col("word").alias("phrase"), F.col("word").alias("last"), "n"), "phrases")
    found = (numbered.select("block", "lang", F.posexplode("words.word").alias("place", "phrase")).join(small_side(level.select("lang", "phrase", "id")), ["lang", "phrase"])
             .groupBy("block").agg(F.collect_list(F.struct((F.col("place") + 1).alias("place"), "id")).alias("found")))
    blocks = stored(numbered.select("block", "lang", "numbers").join(found, "block", "left").select("lang", "numbers", "found").mapInArrow(_renumber_words, BLOCK), "phrases", large_rows=True)
    discard(numbered)
    every = level
    for size in range(2, longest + 1):
        frequent = stored(blocks.mapInArrow(_count_neighbours, "lang string, left long, right long, n long")
                          .groupBy("lang", "left", "right").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count), "phrases")
        ranked = stored(row_number_within(frequent, ["lang"], [-F.col("n"), "left", "right"], "id"), "phrases")
        start = level.select("lang", F.col("id").alias("left"), F.col("phrase").alias("start"))
        end = level.select("lang", F.col("id").alias("right"), "last")
        level = stored(ranked.join(start, ["lang", "left"]).join(end, ["lang", "right"])
                       .select("lang", F.lit(size).alias("size"), "id", "left", "right", F.concat_ws(" ", "start", "last").alias("phrase"), "last", "n"), "phrases")
        every = every.union(level)
        if size < longest:
            longer = stored(blocks.mapInArrow(_renumber_pairs(index_pairs(ranked)), BLOCK), "phrases", large_rows=True)
            discard(blocks)
            blocks = longer
        discard(frequent, ranked)
    discard(blocks)
    return every, totals


def score_phrases(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """(lang, size, id, phrase, a, l, r, n, score) of phrases of several words by their weakest cut.

    Cut in two, a phrase of ``a`` occurrences scores 1000 a n / (l r), rounded down, its parts having
    ``l`` and ``r`` occurrences and the language ``n`` words. Products are exact up to 38 digits.
    """
    several = phrases.where("size > 1").withColumn("words", F.split("phrase", " "))
    cuts = several.select("lang", "size", "id", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.withColumn("first", F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ")).withColumn("rest", F.array_join(F.slice("words", F.col("cut") + 1, F.col("size")), " "))
    first, rest = (phrases.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)) for part, name in (("first", "l"), ("rest", "r")))
    scored = cuts.drop("words").join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).join(F.broadcast(totals.withColumnRenamed("total", "n")), "lang")
    score = F.expr("(cast(a as decimal(19, 0)) * n * 1000) div (cast(l as decimal(19, 0)) * r)")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    return (scored.groupBy("lang", "size", "id", "phrase", "a", "n").agg(weakest)
            .select("lang", "size", "id", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"))


def mine_collocations(docs: DataFrame, longest: int = 5, min_count: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much their words keep together: lang, rank, phrase, a, l, r, n, score.

    Texts are split at ``.,;:!?`` and line ends, then at spaces and tabs; A-Z are lower-cased.
    Phrases of 2 to ``longest`` words with at least ``min_count`` occurrences are scored by ``score_phrases``. A phrase that
    never occurs outside of a longer one is left out. Ties go by more occurrences, then by the phrase in code point order.
    Documents without a language form one, ``und``; null and empty texts have no words; texts are
    read whole, repeated rows count each, other columns are ignored, and an empty table gives an empty result.
    """
    prepare_workers(docs.sparkSession)
    texts = own_columns(docs, ["lang", "text"]).select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    phrases, totals = frequent_phrases(texts, longest, min_count)
    # If a longer phrase holds all occurrences of one, so does one that is a single word longer.
    longer = phrases.where("size > 2").select("lang", (F.col("size") - 1).alias("size"), F.explode(F.array("left", "right")).alias("id"), F.col("n").alias("longer"))
    longer = longer.groupBy("lang", "size", "id").agg(F.max("longer").alias("longer"))
    scored = score_phrases(phrases, totals).join(longer, ["lang", "size", "id"], "left").where("longer is null or longer < a")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return mine_collocations(read_table(spark, tables_dir, "documents"))
