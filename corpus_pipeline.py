"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Every stage takes (session, documents, tables folder) and returns the documents that
stay; the last returns what it wrote. Each result is stored and read back before the
next stage, so a lost executor repeats no more than a part of one stage. Stages number
the rows and decide about each one by itself, so rows without a ``doc_id``, or with one that others
have too, are treated like any other. Null and empty texts are texts without words. Extra columns
stay with their rows; an empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from councilvox.llm.common import small_side, stored
from councilvox.llm.decontamination import find_benchmark_passages
from councilvox.llm.mixing import mix_sources, prefer_longer
from councilvox.llm.simhash import near_duplicates
from councilvox.llm.token_ids import token_output
from councilvox.llm.toxicity import held_out, score_toxicity
from councilvox.sources.tables import read_table

TOXIC_FROM = 0.7
ROW = "_pipeline_row"
FILE, PLACE = "_pipeline_file", "_pipeline_place"


def number_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, always the same.

    A row read from a file is numbered by its place there, so texts are not copied. Other rows, and
    those made several times from one place, are written once with numbers, which could differ when computed again.
    """
    try:
        placed = docs.select("*", F.col("_metadata.file_path").alias(FILE), F.col("_metadata.row_index").alias(PLACE))
    except AnalysisException:
        placed = None
    if placed is None or not placed.groupBy(FILE, PLACE).count().where("count > 1").isEmpty():
        return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "pipeline")
    files = stored(placed.select(FILE).distinct().withColumn("_number", F.row_number().over(Window.orderBy(FILE)).cast("long")), "pipeline")
    return placed.join(F.broadcast(files), FILE).withColumn(ROW, F.shiftleft("_number", 40) + F.col(PLACE)).drop(FILE, PLACE, "_number")


def keep_rows(numbered: DataFrame, others: DataFrame) -> DataFrame:
    """The numbered rows whose number is not the ``doc_id`` of one of ``others``, without their numbers."""
    gone = small_side(stored(others.select(F.col("doc_id").alias(ROW)), "pipeline"))
    return numbered.join(gone, ROW, "left_anti").drop(ROW)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold. Empty texts are not toxic."""
    numbered = number_rows(docs)
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    known = numbered.select("doc_id", ROW).join(labels, "doc_id").select(F.col(ROW).alias("doc_id"), "toxic")
    scores = score_toxicity(numbered.withColumn("doc_id", F.col(ROW)), known, F.lit(True))
    return keep_rows(numbered, scores.where(F.col("score") >= TOXIC_FROM))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, or without one. Texts without words are one group."""
    numbered = number_rows(docs)
    groups = near_duplicates(numbered.withColumn("doc_id", F.col(ROW)), shingle_words=3, max_bits=2)
    linked = stored(groups.select(F.col("doc_id").alias(ROW), "component_id").join(numbered.select("doc_id", ROW), ROW), "pipeline")
    first = linked.groupBy("component_id").agg(F.min(F.struct("doc_id", ROW))[ROW].alias("first"))
    others = linked.join(first, "component_id").where(F.col(ROW) != F.col("first"))
    return keep_rows(numbered, others.select(F.col(ROW).alias("doc_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    numbered = number_rows(docs)
    found = find_benchmark_passages(numbered.withColumn("doc_id", F.col(ROW)), read_table(spark, tables_dir, "benchmark"))
    return keep_rows(numbered, found.where("n_hit > 0"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    numbered = number_rows(docs)
    mixed = mix_sources(numbered, weights=(3, 1, 2), share=1.5, max_repeats=2, preference=prefer_longer(), keep=[ROW])
    copies = mixed.where("copies > 0").select(ROW, "copies")
    times = F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_time")
    return numbered.join(small_side(stored(copies, "pipeline")), ROW).select(*docs.columns, times).drop("_time")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents' token ids in packed files and describe each document in them."""
    return token_output(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing", mix),
    ("token output", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "pipeline")
    return docs
