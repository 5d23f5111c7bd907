"""Quality rules by tokeniser fertility.

A public vocabulary cuts ordinary prose of its languages into pieces of a usual
length. Texts of symbols, broken encodings or random strings fall into many short
pieces or single bytes, and repeated ones use few different pieces. Each measure has
a band per language, taken from all documents of that language; a document outside
any band is rejected.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import own_columns, prepare_workers, small_side, stored

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
REMEMBERED_WORDS = 1_000_000
WINDOW = 8

# Texts whose number of words has the same power of two below it.
LENGTH_CLASS = "cast(floor(log2(greatest(n_words, 1))) as int)"
MEASURES = ["chars_per_token", "byte_share", "token_entropy"]
SCHEMA = ("doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, chars_per_token double, byte_share double, token_entropy double")


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside runs of ``window`` words that occur more than once, the first occurrence included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(n, np.uint64)
    for k in range(window):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n]
    order = np.argsort(runs, kind="stable")
    equal = runs[order[1:]] == runs[order[:-1]]
    if not equal.any():
        return 0
    change = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(np.concatenate([order[1:][equal], order[:-1][equal]]))
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    return int((np.cumsum(change) > 0).sum())


class PieceCounter:
    """Pieces of words by a SentencePiece model; it never joins characters across white space."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.get_piece_size())])
        self.known: dict[bytes, bytes] = {}

    def pieces(self, words: list[bytes]) -> np.ndarray:
        new = list(set(words).difference(self.known))
        if new:
            for word, ids in zip(new, self.model.encode([word.decode() for word in new], num_threads=1)):
                self.known[word] = np.array(ids, "<u4").tobytes()
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4")

    def measures(self, words: list[bytes], word_chars: int) -> tuple[float, float, float]:
        """Characters per token, share of byte tokens, and entropy of tokens relative to the most it could be."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        ids = self.pieces(words)
        if not len(ids):
            return 0.0, 0.0, 0.0
        counts = np.bincount(ids)
        shares = counts[counts > 0] / len(ids)
        entropy = float(-(shares * np.log2(shares)).sum()) / math.log2(len(ids)) if len(ids) > 1 else 1.0
        return word_chars / len(ids), float(self.is_byte[ids].mean()), entropy


_COUNTERS: dict[str, PieceCounter] = {}


def measure_text(text: str | None, counter: PieceCounter) -> tuple:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, and the three measures of one text."""
    text = text or ""
    words = text.encode().split()
    word_chars = len(text) - sum(map(text.count, SPACES))
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (len(words), word_chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), *counter.measures(words, word_chars))


def measure_documents(docs: DataFrame, model: str) -> DataFrame:
    """One row of counts and measures per row of ``docs``; null texts have no words."""
    prepare_workers(docs.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model not in _COUNTERS:
            _COUNTERS[model] = PieceCounter(model)
        for batch in batches:
            if batch.num_rows:
                rows = zip(*[measure_text(text, _COUNTERS[model]) for text in batch["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["lang"], *map(pa.array, rows)],
                                                 [field.split()[0] for field in SCHEMA.split(", ")])

    texts = own_columns(docs, ["doc_id", "lang", "text"]).select(
        F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("text").cast("string"))
    return texts.mapInArrow(measure, SCHEMA)


def usual_bands(measured: DataFrame, width: float, min_docs: int = 100) -> DataFrame:
    """Per language and length class the lowest and highest accepted value of each measure.

    A band reaches ``width`` times the distance between the quartiles beyond them. Short
    texts vary more, so texts of similar length (the same power of two of words) are
    compared; a class of fewer than ``min_docs`` documents has the band of its language.
    """
    aggregates = []
    for name in MEASURES:
        low, high = F.percentile_approx(name, 0.25, 1000), F.percentile_approx(name, 0.75, 1000)
        spread = F.greatest(high - low, F.lit(0.01))
        aggregates += [(low - width * spread).alias(f"{name}_low"), (high + width * spread).alias(f"{name}_high")]
    worded = measured.where("n_words > 0")
    whole = worded.groupBy("lang").agg(*aggregates).withColumn("class", F.lit(-1))
    classes = (worded.groupBy("lang", F.expr(LENGTH_CLASS).alias("class")).agg(F.count("*").alias("n"), *aggregates)
               .where(F.col("n") >= min_docs).drop("n"))
    return whole.unionByName(classes)


def judge_fertility(docs: DataFrame, model: str, min_words: int = 20, max_repeated: float = 0.3, width: float = 2.0) -> DataFrame:
    """Counts, measures and verdict of every row of ``docs``.

    ``base_failed`` is true for texts of fewer than ``min_words`` words or with more than
    ``max_repeated`` of them in repeated passages; ``kept`` is true if that is false and
    all measures lie in the bands of the document's ``lang``. A null ``lang`` is a language
    of its own. Null and empty texts fail. Repeated rows each keep their row; other columns
    of ``docs`` are ignored; an empty table gives an empty result.
    """
    measured = stored(measure_documents(docs, model), "fertility")
    usual = F.lit(True)
    for name in MEASURES:
        usual = usual & F.col(name).between(F.col(f"{name}_low"), F.col(f"{name}_high"))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > F.lit(Decimal(str(max_repeated))) * F.col("n_words"))
    bands = stored(usual_bands(measured, width), "fertility").withColumnRenamed("lang", "_lang")
    own = bands.where("class >= 0").select("_lang", "class")
    classed = measured.join(small_side(own), F.col("lang").eqNullSafe(F.col("_lang")) & (F.expr(LENGTH_CLASS) == F.col("class")), "left")
    placed = classed.withColumn("place", F.coalesce("class", F.lit(-1))).drop("_lang", "class")
    return (placed.join(small_side(bands), F.col("lang").eqNullSafe(F.col("_lang")) & (F.col("place") == F.col("class")), "left")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(False)))
            .select(*measured.columns, "base_failed", "kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts, and whether the quality rules keep it."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    judged = judge_fertility(read_table(spark, tables_dir, "documents"), model)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *MEASURES)
