"""Grouping spelling variants of words.

Words are near if one inserted, deleted or replaced character turns one into the other. They
are found by asymmetric chunks. One word is cut into disjoint chunks; a single edit leaves
all but one of them as they are. The other word is as long or one longer, and contributes what it
has at the places where those chunks can stand: where they were, or one further on. A join on
equal pieces brings near words together, and their distance is then checked.

Two chunks would do, but thousands of words share a beginning or an ending. So both are
cut once more: of the four, the three that an edit spares are compared together.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import own_columns, prepare_workers, stored

RUNS = re.compile("[A-Za-zÀ-ÿ]+")
CHUNKS = 4
# Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 500_000


def _count_runs(min_chars: int):
    def table(counts: Counter) -> pa.RecordBatch:
        long_enough = [(word, n) for word, n in counts.items() if len(word) >= min_chars]
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in long_enough], pa.string()), pa.array([n for _, n in long_enough], pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                # Only A to Z: bytes beyond ASCII are left as they are.
                counts.update(RUNS.findall((text or "").encode().lower().decode()))
            if len(counts) >= COUNTED_WORDS:
                yield table(counts)
                counts = Counter()
        yield table(counts)

    return count


def count_words(docs: DataFrame, min_chars: int) -> DataFrame:
    """(word, n) of all letter runs of at least ``min_chars`` characters in the column ``text``."""
    prepare_workers(docs.sparkSession)
    texts = own_columns(docs, ["text"]).select(F.col("text").cast("string"))
    return texts.mapInArrow(_count_runs(min_chars), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def without_one_chunk(word: Column, longer_by: int) -> Column:
    """What is left of a word without each chunk in turn, as hashes.

    With ``longer_by`` 1 the chunks are those of a word one character shorter, and the one left
    out is a character longer, so that what follows it stands one further on.
    """
    length = F.length(word) - longer_by
    cut = lambda k: F.floor(length * k / CHUNKS).cast("int")
    return F.array(*[F.xxhash64(length, F.lit(k), F.substring(word, F.lit(1), cut(k)), F.substring(word, cut(k + 1) + longer_by + 1, F.length(word)))
                     for k in range(CHUNKS)])


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): both directions of every pair of (word, n) rows within one edit. Words must be distinct and longer than ``CHUNKS``."""
    word = F.col("word")
    chunked = words.select("word", "n", F.explode(without_one_chunk(word, 0)).alias("key"))
    grams = chunked.withColumn("longer", F.lit(False)).union(words.select("word", "n", F.explode(without_one_chunk(word, 1)).alias("key"), F.lit(True)))
    grams = grams.select("key", "longer", F.col("word").alias("near"), F.col("n").alias("near_n"))
    # Words of equal length meet twice; one order is enough.
    pairs = chunked.join(grams, "key").where(F.col("longer") | (F.col("word") < F.col("near"))).where(F.levenshtein("word", "near", 1) == 1)
    pairs = stored(pairs.select("word", "n", "near", "near_n").distinct(), "spelling")
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): the last word that the forms lead to. Every step doubles the distance looked ahead."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, min_chars: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """Words of the column ``text`` with the more usual spelling of each: word, form, root, n, n_near, form_n.

    Words are runs of Latin letters, A to Z in lower case, of at least ``min_chars``
    characters that occur ``min_count`` times or more (``n``). ``n_near`` counts the words within one edit. The
    most frequent of these (of equals, the first in code point order) is a word's ``form`` if it occurs at
    least ``times`` times as often, else null. ``root`` is where the forms lead in the end, or the word itself. Null and
    empty texts have no words; texts are read whole, repeated rows count each, other columns are ignored, and an
    empty table gives an empty result.
    """
    if times < 2 or min_chars <= CHUNKS:
        raise ValueError(f"times must be at least 2, min_chars more than {CHUNKS}")
    words = stored(count_words(docs, min_chars).where(F.col("n") >= min_count), "spelling")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    found = stored(near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
                   .select("word", "n_near", F.when(-F.col("best.order") >= times * F.col("n"), F.col("best")).alias("best")), "spelling")
    forms = found.where("best is not null").select("word", F.col("best.near").alias("form"))
    return (words.join(found, "word", "left").join(follow_forms(forms), "word", "left")
            .select("word", F.col("best.near").alias("form"), F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), (-F.col("best.order")).alias("form_n")))
