"""Toxicity by class-conditional Kneser-Ney language models.

Two models of how words are spelled are learned, one from toxic and one from ordinary
texts. Both interpolate counts of character runs with absolute discounting and share
the counts they back off to, which come from the words of all texts, labelled or not.
So a rare expression is judged by the parts it shares with known ones. A word's
evidence is its log-likelihood under the toxic model less that under the ordinary one;
a text is scored by the mean over its words and over its strongest few, since one insult
makes a long text toxic. A logistic curve over both turns them into a probability.

Texts are kept as numbers of words in blocks, each with a list of its own words. Runs are
counted, and words judged, in tables with a row per distinct run or word of the corpus;
only the evidence of a block's own words goes back to it.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import discard, own_columns, prepare_workers, small_side, stored

LETTERS = re.compile(r"[^\W\d_]+")
LONGEST = 24            # letters in a row that are judged as one word
ORDER = 6               # longest run of characters counted
STEP = 4                # characters judged together in longer rows of letters
SHARED = 1              # runs up to this length are also counted over all texts; longer ones would make known insults look ordinary
DISCOUNT = 0.75
STRONGEST = 3
BLOCK_CHARACTERS = 8_000_000
BROADCAST_RUNS = 2_000_000
CALIBRATION_ROWS = 20_000


def split_words(text: str | None) -> list[str]:
    """The lower-cased words of a text, each between spaces.

    Some scripts put no spaces between words. Of longer rows of letters, windows stand for words:
    ``STEP`` characters with what comes before them, so that each is judged once, in its context.
    """
    found = LETTERS.findall((text or "").lower())
    if max(map(len, found), default=0) <= LONGEST:
        return [f" {word} " for word in found]
    words = []
    for word in found:
        spelled = f" {word} "
        if len(word) <= LONGEST:
            words.append(spelled)
        else:
            words += [spelled[at:at + ORDER - 1 + STEP] for at in range(0, len(spelled) - ORDER + 1, STEP)]
    return words


def pack(numbers: np.ndarray) -> bytes:
    """Differences of the numbers, all low bytes first and all high bytes last, which compresses well."""
    return np.diff(numbers.astype("<u4", copy=False), prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()
    return np.cumsum(steps, dtype=np.uint32)


BLOCKS = "block long, doc_ids array<long>, sizes array<int>, numbers binary, words array<struct<word:string,toxic:long,ordinary:long>>"


def _number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts, each text as the sorted numbers of its words in the block's list."""
    word = pa.struct([("word", pa.string()), ("toxic", pa.int64()), ("ordinary", pa.int64())])

    def block() -> pa.RecordBatch:
        sizes = np.array([len(found) for found in texts], np.int32)
        ordinary, toxic = by_class = np.zeros((2, len(known)), np.int64)
        for label, found in zip(labels, texts):
            if label in (0, 1):
                np.add.at(by_class[label], found, 1)
        numbers = np.concatenate(texts)
        words = pa.StructArray.from_arrays([pa.array(list(known), pa.string()), pa.array(toxic), pa.array(ordinary)], fields=list(word))
        whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        return pa.RecordBatch.from_arrays([pa.array([uuid.uuid4().int >> 65]), whole(pa.array(doc_ids, pa.int64())), whole(pa.array(sizes)),
                                           pa.array([pack(numbers)], pa.binary()), whole(words)], ["block", "doc_ids", "sizes", "numbers", "words"])

    def start() -> tuple[list, list, list, defaultdict]:
        return [], [], [], defaultdict(count().__next__)

    (doc_ids, labels, texts, known), characters = start(), 0
    for batch in batches:
        for doc_id, text, label in zip(*(batch[name].to_pylist() for name in ("doc_id", "text", "toxic"))):
            words = split_words(text)
            doc_ids.append(doc_id)
            labels.append(label)
            texts.append(np.sort(np.fromiter(map(known.__getitem__, words), np.uint32, len(words))))
            characters += len(text or "")
            if characters >= BLOCK_CHARACTERS:
                yield block()
                (doc_ids, labels, texts, known), characters = start(), 0
    if doc_ids:
        yield block()


def longest_runs(word: Column) -> Column:
    """For each judged character of a word or window: the longest run counted that ends there."""
    first = F.when(word.startswith(" "), 2).otherwise(ORDER)
    return F.transform(F.sequence(first, F.length(word)),
                       lambda end: F.substring(word, F.greatest(end - ORDER + 1, F.lit(1)), F.least(end, F.lit(ORDER))))


def count_runs(words: DataFrame) -> DataFrame:
    """(run, toxic, ordinary, shared) from distinct (word, toxic, ordinary) rows.

    The longest runs count by occurrence. Shorter ones only matter where longer ones are unknown, so they
    count by the distinct characters before them, in the texts of a class or in all.
    """
    names = ["toxic", "ordinary", "shared"]
    sums = [F.sum(name).alias(name) for name in names]
    longest = words.select(F.explode(longest_runs(F.col("word"))).alias("run"), "toxic", "ordinary", F.lit(1).alias("shared")).groupBy("run").agg(*sums)
    # Every ending of a run but the last character alone, which nothing is known to precede.
    endings = F.transform(F.sequence(F.lit(2), F.length("run")), lambda n: F.right(F.col("run"), n))
    every = longest.select(F.explode(endings).alias("run"), *names).groupBy("run").agg(*sums)
    counted = F.when((F.length("run") == ORDER) | F.col("run").startswith(" "), F.struct("run", *names))
    preceded = F.struct(F.expr("substring(run, 2)").alias("run"), *[(F.col(name) > 0).cast("long").alias(name) for name in names])
    return every.select(F.inline(F.array_compact(F.array(counted, preceded)))).groupBy("run").agg(*sums)


def run_evidence(runs: DataFrame) -> DataFrame:
    """(run, evidence): log-likelihood of a run's last character after the others under the toxic model less that under the ordinary one."""
    same_context = Window.partitionBy(F.expr("left(run, length(run) - 1)"))
    columns = []
    for name in ("toxic", "ordinary", "shared"):
        total, kinds = F.sum(name).over(same_context), F.sum((F.col(name) > 0).cast("int")).over(same_context)
        # A run's discounted share of its context, and what the context leaves to shorter runs.
        columns += [(F.greatest(F.col(name) - DISCOUNT, F.lit(0.0)) / F.greatest(total, F.lit(1))).alias(f"{name}_share"),
                    F.when(total > 0, F.least(DISCOUNT * kinds / total, F.lit(1.0))).otherwise(1.0).alias(f"{name}_rest")]
    shares = stored(runs.select("run", *columns), "toxicity")
    # A class's chance of the character is known + open * shared, built up from the shortest run.
    shorter = runs.sparkSession.createDataFrame([("", 1 / 256, 0.0, 1.0, 0.0, 1.0)], "ending string, shared double, toxic_known double, "
                                                  "toxic_open double, ordinary_known double, ordinary_open double")
    judged, tables = [], [shares]
    for order in range(1, ORDER + 1):
        chances = [(F.col("shared_share") + F.col("shared_rest") * F.col("shared") if order <= SHARED else F.col("shared")).alias("shared")]
        for name in ("toxic", "ordinary"):
            share, rest = (F.col(f"{name}_share"), F.col(f"{name}_rest")) if order > 1 else (F.lit(0.0), F.lit(1.0))
            chances += [(share + rest * F.col(f"{name}_known")).alias(f"{name}_known"), (rest * F.col(f"{name}_open")).alias(f"{name}_open")]
        found = stored(shares.where(F.length("run") == order).withColumn("ending", F.expr("substring(run, 2)"))
                       .join(shorter, "ending").select("run", *chances), "toxicity")
        tables.append(found)
        judged.append(found if order == ORDER else found.where(F.col("run").startswith(" ")))
        shorter = found.withColumnRenamed("run", "ending")
    every = judged[0]
    for found in judged[1:]:
        every = every.union(found)
    chance = lambda name: F.log(F.col(f"{name}_known") + F.col(f"{name}_open") * F.col("shared"))
    evidence = stored(every.select("run", (chance("toxic") - chance("ordinary")).alias("evidence")), "toxicity")
    discard(*tables)
    return evidence


def _judge_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(batch.num_rows):
            of_word = np.zeros(len(batch["places"][at].values or ()))
            if len(of_word):
                of_word[batch["places"][at].values.field("place").to_numpy()] = batch["places"][at].values.field("evidence").to_numpy()
            values = of_word[unpack(batch["numbers"][at].as_py())]
            mean, strongest = [], []
            for own in np.split(values, np.cumsum(batch["sizes"][at].values.to_numpy())[:-1]):
                mean.append(float(own.mean()) if len(own) else 0.0)
                top = np.partition(own, -STRONGEST)[-STRONGEST:] if len(own) > STRONGEST else own
                strongest.append(float(top.sum()) / STRONGEST)
            yield pa.RecordBatch.from_arrays([batch["doc_ids"][at].values, pa.array(mean, pa.float64()), pa.array(strongest, pa.float64())],
                                             ["doc_id", "mean", "strongest"])


def text_evidence(texts: DataFrame) -> DataFrame:
    """(doc_id, mean, strongest) from (doc_id, text, toxic): evidence per word over the whole text and over its strongest words.

    Rows without a label only add to the shared counts.
    """
    blocks = stored(texts.select("doc_id", "text", "toxic").mapInArrow(_number_words, BLOCKS), "toxicity", large_rows=True)
    words = stored(blocks.select(F.inline("words")).groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")), "toxicity")
    runs = run_evidence(count_runs(words))
    # Each shuffle ends in a table of its own, so that its files are gone before the next one.
    judged = stored(words.select("word", F.explode(longest_runs(F.col("word"))).alias("run")).join(small_side(runs, BROADCAST_RUNS), "run")
                    .groupBy("word").agg(F.sum("evidence").alias("evidence")), "toxicity")
    discard(words, runs)
    found = stored(blocks.select("block", F.posexplode("words.word").alias("place", "word")).join(judged, "word").select("block", "place", "evidence"), "toxicity")
    discard(judged)
    # Lists are gathered before they meet the texts' numbers, so that a task never holds both for several blocks.
    places = stored(found.groupBy("block").agg(F.collect_list(F.struct("place", "evidence")).alias("places")), "toxicity", large_rows=True)
    discard(found)
    evidence = stored(blocks.select("block", "doc_ids", "sizes", "numbers").join(places, "block", "left").select("doc_ids", "sizes", "numbers", "places")
                      .mapInArrow(_judge_texts, "doc_id long, mean double, strongest double"), "toxicity")
    discard(blocks, places)
    return evidence


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Weights (bias first) of a logistic curve by Newton's method; all zero without both classes."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(x.shape[1])
    if len(set(labels.tolist())) < 2:
        return weights
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(weights)), x.T @ (labels - p) - penalty * weights)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, calibration_rows: int = CALIBRATION_ROWS) -> DataFrame:
    """(doc_id, score) for every row of ``docs``, the score from 0 to 1.

    ``labels`` has doc_id and toxic (0 or 1). Only labels of rows where ``learn_from`` (a
    condition on doc_id) holds are used: three quarters of them for the models, the rest,
    ``calibration_rows`` at most, for the curve. Null and empty texts have no evidence and
    get the curve's value for that. Contradicting labels of one document count as toxic.
    Without labels of both classes every score is 0.5. Repeated rows each keep their row;
    extra columns are ignored; an empty table gives an empty result.
    """
    prepare_workers(docs.sparkSession)
    texts = own_columns(docs, ["doc_id", "text"]).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    usable = (own_columns(labels, ["doc_id", "toxic"]).where(learn_from & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic")))
    for_curve = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    evidence = text_evidence(texts.join(small_side(usable.where(~for_curve)), "doc_id", "left"))
    sample = evidence.join(small_side(usable.where(for_curve)), "doc_id").orderBy(F.xxhash64("doc_id", F.lit(1))).limit(calibration_rows)
    known = sample.select("mean", "strongest", "toxic").toPandas()
    bias, mean, strongest = fit_logistic(known[["mean", "strongest"]].to_numpy(), known["toxic"].to_numpy()).tolist()
    return evidence.select("doc_id", (1 / (1 + F.exp(-(bias + mean * F.col("mean") + strongest * F.col("strongest"))))).alias("score"))


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by id, whose labels are never learned from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(3)) == 1


def document_toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """Every document's toxicity, and whether it reaches the threshold."""
    scored = score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), ~held_out(F.col("doc_id")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
