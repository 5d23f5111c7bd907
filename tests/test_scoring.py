import math

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from councilvox.operators import scoring

PRED_DDL = "chunk_id string, label string, prediction string, p_true double"


def _preds(spark, truth, pred, p=None):
    p = p or [0.5] * len(truth)
    return spark.createDataFrame([(str(i), t, q, x) for i, (t, q, x) in enumerate(zip(truth, pred, p))], PRED_DDL)


def test_metrics_of_the_worked_example(spark):
    df = _preds(spark, list("aaabbc"), list("aabbab"), [0.9, 0.8, 0.1, 0.7, 0.2, 0.0])
    w = scoring.evaluate_classifier(df, "weighted").collect()[0]
    m = scoring.evaluate_classifier(df, "macro").collect()[0]
    assert w.n == 6 and w.accuracy == pytest.approx(0.5)
    assert w.precision == pytest.approx(0.444444, abs=1e-6)
    assert w.recall == pytest.approx(0.5)
    assert m.precision == pytest.approx(0.333333, abs=1e-6)
    assert m.recall == pytest.approx(0.388889, abs=1e-6)
    expected_loss = sum(-math.log(max(p, 1e-15)) for p in [0.9, 0.8, 0.1, 0.7, 0.2, 0.0]) / 6
    assert w.loss == pytest.approx(expected_loss)


def test_metrics_agree_with_mllib_evaluator(spark):
    truth = list("aaabbbccddabcd")
    pred = list("abacbbcddaabcc")
    df = _preds(spark, truth, pred)
    ours = scoring.evaluate_classifier(df).collect()[0]
    index = {x: float(i) for i, x in enumerate(sorted(set(truth) | set(pred)))}
    mapping = F.create_map(*[F.lit(x) for kv in index.items() for x in kv])
    numeric = df.select(mapping[F.col("label")].alias("label"), mapping[F.col("prediction")].alias("prediction"))
    for metric, value in [("accuracy", ours.accuracy), ("weightedPrecision", ours.precision),
                          ("weightedRecall", ours.recall)]:
        assert MulticlassClassificationEvaluator(metricName=metric).evaluate(numeric) == pytest.approx(value)


def test_empty_predictions_give_zeros(spark):
    row = scoring.evaluate_classifier(spark.createDataFrame([], PRED_DDL)).collect()[0]
    assert (row.n, row.accuracy, row.precision, row.recall, row.loss) == (0, 0.0, 0.0, 0.0, 0.0)


def test_confusion_shares_sum_to_one(spark):
    df = _preds(spark, list("aaabbc"), list("aabbab"))
    rows = scoring.confusion_matrix(df).collect()
    assert sum(r.n for r in rows) == 6
    for label in "abc":
        assert sum(r.share for r in rows if r.label == label) == pytest.approx(1.0)
    assert {(r.label, r.prediction, r.n) for r in rows} == {("a", "a", 2), ("a", "b", 1), ("b", "b", 1),
                                                           ("b", "a", 1), ("c", "b", 1)}


SENT_DDL = "session_id string, sentence_index int, start_ms long, end_ms long, text string, speaker_name string"
SCORE_DDL = "session_id string, sentence_index int, chunk_index int, label string, score double"


def test_annotate_ties_short_sentences_and_confidence(spark):
    sentences = spark.createDataFrame([("s", 0, 0, 1000, "tie", "old"), ("s", 1, 1000, 1100, "short", "old"),
                                       ("s", 2, 2000, 6000, "two chunks", None),
                                       ("s", 3, 7000, 8000, "weak", None)], SENT_DDL)
    scores = spark.createDataFrame([
        ("s", 0, 0, "b", 0.5), ("s", 0, 0, "a", 0.5),
        ("s", 2, 0, "a", 0.9), ("s", 2, 0, "b", 0.1), ("s", 2, 1, "a", 0.2), ("s", 2, 1, "b", 0.8),
        ("s", 3, 0, "a", 0.3), ("s", 3, 0, "b", 0.3), ("s", 3, 0, "c", 0.4)], SCORE_DDL)
    out = {r.sentence_index: (r.speaker_name, r.score) for r in
           scoring.annotate_transcripts(sentences, scores, 0.0).collect()}
    assert out[0] == ("a", 0.5)
    assert out[1] == (None, None)
    assert out[2][0] == "a" and out[2][1] == pytest.approx(0.55)
    assert out[3][0] == "c"
    strict = {r.sentence_index: r.speaker_name for r in
              scoring.annotate_transcripts(sentences, scores, 0.45).collect()}
    assert strict == {0: "a", 1: None, 2: "a", 3: None}


def test_annotation_agreement_counts_hand_labels_only(spark):
    hand = spark.createDataFrame([("s", 0, 0, 1, "t", "Ana "), ("s", 1, 0, 1, "t", "bo"), ("s", 2, 0, 1, "t", None),
                                  ("s", 3, 0, 1, "t", "cy")], SENT_DDL)
    annotated = spark.createDataFrame([("s", 0, "ana"), ("s", 1, "cy"), ("s", 2, "bo"), ("s", 3, None)],
                                      "session_id string, sentence_index int, speaker_name string")
    loose = scoring.annotation_agreement(hand, annotated).collect()[0]
    assert (loose.n_labelled, loose.n_annotated, loose.n_agree) == (3, 2, 1)
    assert loose.agreement == pytest.approx(1 / 3)
    assert scoring.annotation_agreement(hand, annotated, exact=True).collect()[0].n_agree == 0


def test_sentence_scores_in_rows_equal_long_ones(spark):
    """Scores given in one row for each sentence and block of labels choose the speaker that single rows choose."""
    sentences = spark.createDataFrame([("s", i, 0, 4000, "hello", None) for i in range(4)],
                                      "session_id string, sentence_index int, start_ms long, end_ms long, text string, speaker_name string")
    blocks = [("s", 0, ["b", "a"], [[0.25, 0.25], [0.5, 0.25]]), ("s", 0, ["c"], [[0.5], [0.25]]),
              ("s", 1, ["b", "a"], [[0.125, 0.5]]), ("s", 1, ["c"], [[0.375]]), ("s", 2, ["b", "a"], [[0.5, 0.5]])]
    wide = spark.createDataFrame(blocks, "session_id string, sentence_index int, labels array<string>, scores array<array<double>>")
    long = spark.createDataFrame([(s, i, k, label, score) for s, i, labels, chunks in blocks for k, chunk in enumerate(chunks) for label, score in zip(labels, chunk)],
                                 "session_id string, sentence_index int, chunk_index int, label string, score double")
    for least, first in ((0.0, ("b", 0.375)), (0.4, (None, None))):
        found, expected = (sorted(scoring.annotate_transcripts(sentences, scores, least).collect()) for scores in (wide, long))
        assert found == expected
        assert [(r.speaker_name, r.score) for r in found] == [first, ("a", 0.5), ("a", 0.5), (None, None)]
