"""From chunk scores to speaker labels, and from predictions to metrics.

Scores arrive in long form (one row per chunk and candidate label), which is
what a classifier's probability vector becomes after ``posexplode``; every step
here is a partial aggregation followed by a top-1 choice, so no group larger
than one sentence or one label pair is ever gathered. A scorer with very many
labels can give all scores of a sentence in one row instead, which need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.chunks import DEFAULT_MAX_MS, DEFAULT_MIN_MS, explode_chunks

SENTENCE_CHUNK_COLUMNS = ["chunk_id", "session_id", "sentence_index", "chunk_index", "start_ms", "end_ms"]
ANNOTATED_COLUMNS = ["session_id", "sentence_index", "start_ms", "end_ms", "text", "speaker_name", "score"]
LOSS_FLOOR = 1e-15


def sentence_chunks(sentences: DataFrame, min_ms: int = DEFAULT_MIN_MS,
                    max_ms: int = DEFAULT_MAX_MS) -> DataFrame:
    """Chunks of every sentence with both times and ``end > start``."""
    base = sentences.select("session_id", "sentence_index", "start_ms", "end_ms")
    chunks = explode_chunks(base, "start_ms", "end_ms", min_ms, max_ms)
    return (chunks.withColumn("chunk_id", F.concat_ws(":", "session_id", "sentence_index", "chunk_index"))
            .select(*SENTENCE_CHUNK_COLUMNS))


def top_label(label_scores: DataFrame, keys: list[str], score_col: str = "score") -> DataFrame:
    """Per ``keys`` group: the label with the highest score, ties to the smaller label."""
    best = F.min_by(F.struct(F.col("label"), F.col(score_col)),
                    F.struct((-F.col(score_col)).alias("neg"), F.col("label")))
    return label_scores.groupBy(*keys).agg(best.alias("b")).select(
        *keys, F.col("b.label").alias("label"), F.col(f"b.{score_col}").alias(score_col))


def top_label_of_rows(scores: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` group: the label with the highest mean score over its chunks, ties to the smaller label.

    ``labels`` lists a row's labels and ``scores`` has an array of their scores for each chunk. A group's
    labels may be spread over several rows. Only the best label of each row is shuffled.
    """
    none = F.transform("labels", lambda _: F.lit(0.0))
    sums = F.aggregate("scores", none, lambda total, chunk: F.zip_with(total, chunk, lambda a, b: a + b))
    best = F.array_min(F.zip_with("labels", sums, lambda label, total: F.struct((-total).alias("neg"), label.alias("label"))))
    return (scores.select(*keys, best.alias("best"), F.size("scores").alias("n"))
            .groupBy(*keys).agg(F.min("best").alias("best"), F.max("n").alias("n"))
            .select(*keys, F.col("best.label").alias("label"), (-F.col("best.neg") / F.col("n")).alias("score")))


def annotate_transcripts(sentences: DataFrame, chunk_scores: DataFrame,
                         min_confidence: float = 0.0) -> DataFrame:
    """Every sentence with the label of highest mean chunk probability.

    ``chunk_scores``: ``session_id, sentence_index, chunk_index, label, score``, or
    ``session_id, sentence_index, labels, scores`` (see :func:`top_label_of_rows`).
    The speaker is null when the sentence has no chunk or the best mean is below
    ``min_confidence``; existing names are replaced and all sentences are kept.
    """
    keys = ["session_id", "sentence_index"]
    if "scores" in chunk_scores.columns:
        best = top_label_of_rows(chunk_scores, keys)
    else:
        # Every chunk has a score for every label, so one aggregation reads the scores once.
        best = top_label(chunk_scores.groupBy(*keys, "label").agg(F.avg("score").alias("score")), keys)
    keep = best.filter(F.col("score") >= F.lit(min_confidence))
    out = sentences.drop("speaker_name").join(keep, keys, "left")
    return out.select("session_id", "sentence_index", "start_ms", "end_ms", "text",
                      F.col("label").alias("speaker_name"), "score")


def evaluate_classifier(predictions: DataFrame, average: str = "weighted") -> DataFrame:
    """Accuracy, precision, recall and log loss of ``label, prediction, p_true`` rows.

    Per label over true and predicted labels, precision is correct over predicted
    (0 when never predicted) and recall correct over true. ``weighted`` averages
    by true-label count; ``macro`` averages plainly.
    """
    if average not in ("weighted", "macro"):
        raise ValueError("average must be 'weighted' or 'macro'")
    loss = -F.log(F.greatest(F.coalesce(F.col("p_true"), F.lit(0.0)), F.lit(LOSS_FLOOR)))
    pairs = predictions.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("c"),
                                                           F.sum(loss).alias("ls"))
    true_n = pairs.groupBy("label").agg(F.sum("c").alias("t"), F.sum("ls").alias("lsum"))
    pred_n = pairs.groupBy(F.col("prediction").alias("label")).agg(F.sum("c").alias("p"))
    correct = (pairs.filter(F.col("label").eqNullSafe(F.col("prediction")))
               .select("label", F.col("c").alias("tp")))
    # A chunk without a prediction counts as a miss of its label, not as a label of its own.
    pred_n = pred_n.filter(F.col("label").isNotNull())
    per_label = (true_n.join(pred_n, "label", "full_outer").join(correct, "label", "left")
                 .fillna(0, ["t", "p", "tp", "lsum"])
                 .withColumn("prec", F.coalesce(F.try_divide("tp", "p"), F.lit(0.0)))
                 .withColumn("rec", F.coalesce(F.try_divide("tp", "t"), F.lit(0.0))))
    total = F.sum("t")
    if average == "weighted":
        precision = F.try_divide(F.sum(F.col("prec") * F.col("t")), total)
        recall = F.try_divide(F.sum(F.col("rec") * F.col("t")), total)
    else:
        precision, recall = F.avg("prec"), F.avg("rec")
    return per_label.agg(
        F.coalesce(total, F.lit(0)).cast("long").alias("n"),
        F.coalesce(F.try_divide(F.sum("tp").cast("double"), total), F.lit(0.0)).alias("accuracy"),
        F.coalesce(precision, F.lit(0.0)).cast("double").alias("precision"),
        F.coalesce(recall, F.lit(0.0)).cast("double").alias("recall"),
        F.coalesce(F.try_divide(F.sum("lsum"), total), F.lit(0.0)).cast("double").alias("loss"))


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Chunks per true and predicted label, with the share of the true label's chunks."""
    pairs = predictions.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    totals = pairs.groupBy("label").agg(F.sum("n").alias("_t"))
    return (pairs.join(totals, "label")
            .select("label", "prediction", "n", (F.col("n") / F.col("_t")).alias("share")))


def normalized_label(col: F.Column) -> F.Column:
    """A speaker label compared loosely: trimmed and lower-cased (hand labels vary in both)."""
    return F.lower(F.trim(col))


def annotation_agreement(hand_labels: DataFrame, annotated: DataFrame, exact: bool = False) -> DataFrame:
    """Per session: how many hand-labelled sentences the annotation run labelled the same way.

    ``hand_labels`` and ``annotated`` both hold ``session_id, sentence_index,
    speaker_name``; only sentences with a hand label count. Labels are compared
    trimmed and case-folded unless ``exact``. This is held-out accuracy of a
    labelling run on the sentences people already labelled.
    """
    norm = (lambda c: c) if exact else normalized_label
    keys = ["session_id", "sentence_index"]
    truth = hand_labels.filter(F.col("speaker_name").isNotNull()).select(
        *keys, norm(F.col("speaker_name")).alias("truth"))
    guess = annotated.select(*keys, norm(F.col("speaker_name")).alias("guess"))
    joined = truth.join(guess, keys, "left")
    return joined.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_labelled"),
        F.count("guess").alias("n_annotated"),
        F.count_if(F.col("guess") == F.col("truth")).alias("n_agree"),
    ).withColumn("agreement", F.col("n_agree") / F.col("n_labelled"))
