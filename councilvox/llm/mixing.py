"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words. Where the target exceeds the source,
every document is taken once for certain; what is then missing is drawn: each
document gets a random number, its odds are divided by its odds of being included,
and the smallest ranks are taken until the words are reached. Random numbers are
hashes of the document's id, or of its text if it has none, so reruns agree.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.ranking import row_number_within
from ..sources.tables import read_table
from .common import own_columns, small_side, stored

# Ranked documents that one task adds up; larger sources are ranked in slices.
SLICE_ROWS = 50_000
# After the first draw, smaller and smaller gaps are filled with documents that still fit.
FILLS = 3


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: float) -> DataFrame:
    """(source, source_size, n_docs, target) for documents given as (source, size).

    Sources in code point order, null last, have the ``weights`` in turn and share
    ``share`` times all words. No target exceeds ``max_repeats`` times its source;
    what is over goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    ranked = row_number_within(totals, [], [F.col("source").isNull(), "source"], "place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = stored(ranked.withColumn("weight", weight), "sources")
    cap = F.col("source_size") * max_repeats
    level = 0.0
    while True:
        # Only sums reach the driver. The level can only rise, so this ends.
        full = cap < F.col("weight") * level
        words, used, left = sources.agg(F.sum("source_size"), F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        new = (share * (words or 0) - (used or 0)) / left if left else level
        if new <= level or math.isclose(new, level, rel_tol=1e-12):
            break
        level = new
    return sources.select("source", "source_size", "n_docs", F.least(cap.cast("double"), F.col("weight") * level).alias("target"))


def draw_words(docs: DataFrame) -> DataFrame:
    """Add ``drawn`` to (source, n_docs, wanted, rank, doc_id, size, ...): whether the draw takes the document.

    Per source the smallest ranks are taken as long as their sizes fit into
    ``wanted``. Running totals come from slices of the rank's range, so no task
    holds a whole source.
    """
    slices = F.ceil(F.col("n_docs") / SLICE_ROWS)
    sliced = docs.withColumn("slice", F.floor(F.col("rank") * slices))
    in_slice = Window.partitionBy("source", "slice").orderBy("rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (sliced.where("wanted > 0").groupBy("source", "slice").agg(F.sum("open_size").alias("words"))
              .select(F.col("source").alias("_source"), F.col("slice").alias("_slice"),
                      F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before")))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("slice") == F.col("_slice"))
    total = F.coalesce("before", F.lit(0)) + F.col("within")
    return (sliced.withColumn("within", F.sum("open_size").over(in_slice)).join(before, same, "left")
            .withColumn("drawn", F.col("drawn") | (F.col("open_size").isNotNull() & (total <= F.col("wanted"))))
            .drop("slice", "within", "before", "_source", "_slice"))


def prefer_longer() -> Column:
    """A preference for texts with more context: the odds grow with the logarithm of the text's length."""
    return F.log2(F.length("text") + 2) / 10


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float = 1.5, max_repeats: int = 2,
                preference: Column | None = None, seed: int = 0, keep: Sequence[str] = ()) -> DataFrame:
    """How often each document is taken so that the sources reach their target sizes.

    Returns a row per row of ``docs``: doc_id, source, size (its words), source_size,
    target (of its source) and copies. ``preference`` multiplies a document's odds of
    being drawn. Columns named in ``keep`` come along, to tell rows apart. Null texts have size 0 and null sources form one source. Repeated rows
    count each; where they tie and only some are drawn, any of the equal rows is. An
    empty table gives an empty result; other columns of ``docs`` are ignored.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    base = docs if preference is None else docs.withColumn("_liking", preference)
    sized = stored(own_columns(base, ["doc_id", "source", "text", "_liking", *keep]).select(
        *keep, F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("luck_key"), F.col("doc_id").cast("long"), F.col("source").cast("string"), words.alias("size"),
        F.coalesce(F.col("_liking").cast("double"), F.lit(1.0)).alias("liking")), "mix")
    targets = source_targets(sized, weights, share, max_repeats).withColumnRenamed("source", "_source")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    certain = F.floor(F.col("ratio") + 1e-9)
    luck = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "luck_key"), 11) + 0.5) / float(1 << 53)
    chance = F.least(F.greatest(F.col("ratio") - F.col("certain"), F.lit(1e-9)), F.lit(1 - 1e-9))
    odds = F.col("luck") / (1 - F.col("luck")) / (F.col("chance") / (1 - F.col("chance")) * F.col("liking"))
    drawn = (sized.join(small_side(targets), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
             .withColumn("ratio", ratio).withColumn("certain", certain).withColumn("luck", luck)
             .withColumn("chance", chance).withColumn("odds", odds)
             # Odds of 0 to infinity become a rank of 0 to 1 in the same order. What all documents of a source
             # share is taken out of them first, so that ranks spread evenly over the slices of every source.
             .withColumn("spread", F.col("odds") * F.col("chance") / (1 - F.col("chance")))
             .withColumn("rank", F.least(F.col("spread") / (1 + F.col("spread")), F.lit(1 - 1e-12)))
             .withColumn("missing", F.col("target") - F.col("certain") * F.col("source_size"))
             .withColumn("drawn", F.lit(False))
             .select(*keep, "doc_id", "source", "size", "source_size", "n_docs", "target", "certain", "rank", "missing", "drawn"))
    for _ in range(FILLS):
        used = (drawn.groupBy("source").agg(F.sum(F.when(F.col("drawn"), F.col("size"))).alias("used"))
                .withColumnRenamed("source", "_source"))
        wanted = F.col("missing") - F.coalesce("used", F.lit(0))
        fits = ~F.col("drawn") & (F.col("size") > 0) & (F.col("size") <= F.col("wanted"))
        open_now = (drawn.join(small_side(used), F.col("source").eqNullSafe(F.col("_source")))
                    .withColumn("wanted", wanted).drop("_source", "used")
                    .withColumn("open_size", F.when(fits, F.col("size"))))
        drawn = stored(draw_words(open_now).drop("wanted", "open_size"), "mix")
    return drawn.select(*keep, "doc_id", "source", "size", "source_size", "target",
                        (F.col("certain") + F.col("drawn").cast("int")).cast("int").alias("copies"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its source's target and how many of its words the mix takes."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"), weights=(3, 1, 2), share=1.5, max_repeats=2, preference=prefer_longer())
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
