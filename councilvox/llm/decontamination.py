"""Finding benchmark passages in a corpus by a prefix-filtered set join.

Every benchmark item is cut into windows of consecutive words. A document contains
a window only if it has all of its words, so it is enough to look for the one that
is rarest in the corpus: that word is the window's prefix. Documents' words are
joined with the prefixes, the place of the word says where the window would have to
start, and only there are the words compared in full. All steps are DataFrame
operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import ascii_lower, own_columns, small_side, stored

# What separates words: all ASCII characters but digits and lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_slots(lowered: Column) -> Column:
    """The words of a lower-cased text; an empty slot at either end where it starts or ends with a separator."""
    return F.split(lowered, SEPARATORS)


def count_words(slots: Column) -> Column:
    ends = (slots[0] == "").cast("int") + ((F.size(slots) > 1) & (F.element_at(slots, -1) == "")).cast("int")
    return F.coalesce(F.size(slots) - ends, F.lit(0)).cast("long")


def item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """(item_id, window, length): every run of ``window_words`` words, or the whole of a shorter item."""
    words = F.filter(word_slots(ascii_lower(F.col("text"))), lambda word: word != "")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))
    return (own_columns(items, ["item_id", "text"]).select(F.col("item_id").cast("string"), words.alias("words"))
            .where(F.size("words") > 0)
            .select("item_id", F.explode(F.transform(starts, lambda at: F.slice("words", at, window_words))).alias("window"))
            .select("item_id", F.array_join("window", " ").alias("window"), F.size("window").alias("length"))
            .distinct())


def rarest_words(windows: DataFrame, corpus_words: DataFrame) -> DataFrame:
    """(word, offset, window, length): each window's rarest word and where in the window it stands."""
    places = (windows.select("window", "length").distinct()
              .select("window", "length", F.posexplode(F.split("window", " ")).alias("offset", "word")))
    wanted = places.select("word").distinct()
    counts = corpus_words.join(small_side(wanted), "word").groupBy("word").count()
    return (places.join(counts, "word", "left")
            .groupBy("window", "length")
            .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "offset")).alias("first"))
            .where("first.count > 0")
            .select("first.word", "first.offset", "window", "length"))


def covered_words(hits: Column) -> Column:
    """How many positions the (start, length) windows in ``hits`` cover together."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))

    def add(done: Column, hit: Column) -> Column:
        end = F.greatest(done["end"], hit["start"] + hit["length"])
        return F.struct(end.alias("end"), (done["total"] + end - F.greatest(done["end"], hit["start"])).alias("total"))

    return F.aggregate(F.array_sort(hits), start, add, lambda done: done["total"].cast("long"))


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window_words: int = 10) -> DataFrame:
    """Which documents contain passages of which items.

    Returns a row per row of ``docs``: doc_id, text_key (equal for equal texts), n_words,
    n_hit (words inside any occurrence of a window) and item_ids (sorted strings). Null
    and empty texts have no words; items without words match nothing and a null item_id
    is not listed. Repeated rows each keep their row. Both tables may hold any other
    columns; without items no document is hit.
    """
    texts = own_columns(docs, ["doc_id", "text"]).select("doc_id", F.col("text").cast("string"))
    # Results depend on the text alone: equal texts share them, and doc_id need not be unique.
    key = F.concat_ws("-", F.xxhash64("text"), F.hash("text"), F.length("text"))
    keyed = texts.select("doc_id", "text", key.alias("text_key"))
    windows = stored(item_windows(items, window_words), "item-windows")
    slots = word_slots(ascii_lower(F.col("text")))
    prefixes = stored(rarest_words(windows, keyed.select(F.explode(slots).alias("word"))), "item-windows")
    start = F.col("place") - F.col("offset")
    candidates = (keyed.select("text_key", F.posexplode(slots).alias("place", "word"))
                  .join(small_side(prefixes), "word").where(start >= 0)
                  .groupBy("text_key")
                  .agg(F.collect_set(F.struct(start.alias("start"), "length", "window")).alias("candidates")))

    def confirmed(words: Column) -> Column:
        return F.filter("candidates", lambda c: F.array_join(F.slice(words, c["start"] + 1, c["length"]), " ") == c["window"])

    # As a lambda's argument the text is split once, not for every candidate.
    split_once = F.array(word_slots(ascii_lower(F.col("text"))))
    hits = stored(keyed.join(candidates, "text_key")
                  .select("text_key", F.transform(split_once, confirmed)[0].alias("hits"))
                  .where(F.size("hits") > 0).dropDuplicates(["text_key"]), "passages")
    found = (hits.select("text_key", F.explode(F.array_distinct(F.transform("hits", lambda h: h["window"]))).alias("window"))
             .join(small_side(windows), "window")
             .groupBy("text_key").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids")))
    covered = hits.select("text_key", covered_words(F.transform(
        "hits", lambda h: F.struct(h["start"].alias("start"), h["length"].alias("length")))).alias("n_hit"))
    counted = keyed.select("doc_id", "text_key", count_words(slots).alias("n_words"))
    return (counted.join(covered.join(found, "text_key"), "text_key", "left")
            .select("doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with how many of its words lie in benchmark passages, and of how many items."""
    found = find_benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
