"""Every stage on small made-up documents, some without an id and some that share one."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = ["harbour", "meeting", "lamp", "river", "seven", "green", "window", "paper", "cloud", "stone", "market", "bridge", "garden", "letter"]


def _prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """documents, labels and benchmark; the insults are invented words."""
    rng, folder = random.Random(2), str(tmp_path_factory.mktemp("tables"))
    rows = []
    for i in range(400):
        text = _prose(rng, rng.randint(30, 60))
        rows.append((i, text + " grubzor zworxil grubzen" if i % 4 == 0 else text, f"s{i % 3}", "kept"))
    question = _prose(rng, 25)
    rows += [(None, "you grubzor zworxil " + _prose(rng, 30), "s0", "toxic"), (1, "such a grubzen zworxil grubzor " + _prose(rng, 30), "s0", "toxic"),
             (None, _prose(rng, 20) + " " + question, "s1", "leak"), (2, question.upper(), "s1", "leak"), (None, rows[3][1], None, "copy"),
             (3, rows[5][1], "s2", "copy"), (None, None, None, "empty"), (9001, "", "s1", "empty")]
    spark.createDataFrame(rows, "doc_id long, text string, source string, word string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", question), ("q2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _rows(df):
    return Counter(tuple(r) for r in df.select("doc_id", "text", "source", "word").collect())


def test_rows_of_files_are_numbered_without_a_copy(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    numbered, twice = corpus_pipeline.number_rows(docs), corpus_pipeline.number_rows(docs.withColumn("k", F.explode(F.array(F.lit(1), F.lit(2)))))
    assert set(docs.inputFiles()) <= set(numbered.inputFiles()) and _rows(numbered) == _rows(docs)
    assert [df.select(corpus_pipeline.ROW).distinct().count() for df in (numbered, twice)] == [docs.count(), 2 * docs.count()]


def test_toxic_rows_go_whatever_their_id(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    left = _rows(corpus_pipeline.drop_toxic(spark, docs, tables))
    ordinary = _rows(docs.where("text is null or not text rlike 'grubz|zworx'"))
    assert left == ordinary
    assert corpus_pipeline.drop_toxic(spark, docs.limit(0), tables).count() == 0


def test_one_row_of_each_group_stays(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    left = _rows(corpus_pipeline.drop_near_duplicates(spark, docs, tables))
    texts = Counter(row[1] or "" for row in left.elements())
    assert set(texts) == {row[1] or "" for row in _rows(docs)} and set(texts.values()) == {1}


def test_rows_with_benchmark_passages_go(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert _rows(corpus_pipeline.drop_contaminated(spark, docs, tables)) == _rows(docs.where("word != 'leak'"))


def test_mix_keeps_columns_and_repeats_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    mixed, given = _rows(corpus_pipeline.mix(spark, docs, tables)), _rows(docs)
    assert set(mixed) <= set(given) and all(mixed[row] <= 2 * given[row] for row in mixed)
    words = lambda rows: sum(n * len((row[1] or "").split()) for row, n in rows.items())
    assert words(mixed) == pytest.approx(1.5 * words(given), rel=0.02)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_all_stages_in_a_row(spark, tables):
    left = corpus_pipeline.run(spark, tables)
    clean = spark.read.parquet(f"{tables}/documents.parquet").where("word = 'kept' and doc_id % 4 > 0")
    found = left.agg(F.countDistinct("doc_id"), F.sum("n_tokens")).first()
    assert 0.9 * clean.count() < found[0] <= clean.count() + 2 and found[1] > 0
