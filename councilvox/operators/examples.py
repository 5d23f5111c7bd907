"""Training examples: chunking labelled intervals, splitting by recording and
balancing labels.

Splitting and balancing only move chunk offsets; audio is attached last, so
dropped chunks are never cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.chunks import DEFAULT_MAX_MS, DEFAULT_MIN_MS, explode_chunks
from ..functions.hashing import DEFAULT_SEED, seeded_md5
from ..functions.ranking import row_number_within
from ..sources.annotations import read_annotations, usable_segment

CHUNK_COLUMNS = ["chunk_id", "source", "recording_id", "segment_id", "label", "start_ms",
                 "end_ms", "chunk_index", "audio_path"]
SPLIT_COLUMNS = CHUNK_COLUMNS[:-1] + ["split"]
SPLITS = ("train", "test", "valid")

# Per split and label: chunk count, milliseconds, recordings and sources, as DuckDB
# SQL over a table ``split_chunks`` with the split_dataset columns.
SPLIT_SUMMARY_SQL = """
SELECT split, label, count(*) AS n_chunks, sum(end_ms - start_ms) AS total_ms,
       count(DISTINCT recording_id) AS n_recordings, count(DISTINCT source) AS n_sources
FROM split_chunks GROUP BY split, label
"""


def chunk_id(*parts: F.Column | str) -> F.Column:
    return F.concat_ws(":", *[F.col(p) if isinstance(p, str) else p for p in parts])


def chunk_segments(segments: DataFrame, min_ms: int = DEFAULT_MIN_MS,
                   max_ms: int = DEFAULT_MAX_MS) -> DataFrame:
    """Labelled segments (source, recording_id, segment_id, label, start_ms, end_ms,
    audio_path) to labelled chunks with ``chunk_id = source:recording:segment:index``."""
    chunks = explode_chunks(segments, "start_ms", "end_ms", min_ms, max_ms)
    return (chunks.withColumn("chunk_id", chunk_id("source", "recording_id", "segment_id", "chunk_index"))
            .select(*CHUNK_COLUMNS))


def expand_annotations(annotation_files: DataFrame, pairs: DataFrame,
                       min_ms: int = DEFAULT_MIN_MS, max_ms: int = DEFAULT_MAX_MS) -> DataFrame:
    """Chunks of the usable monologues of paired recordings (``pairs`` from pair_annotations)."""
    rows = read_annotations(annotation_files)
    usable = rows.filter(usable_segment(F.col("label"), F.col("start_ms"), F.col("end_ms")))
    paired = usable.join(pairs.select("recording_id", "audio_path"), "recording_id", "inner")
    return chunk_segments(paired.withColumn("source", F.lit("annotation")), min_ms, max_ms)


def expand_labeled_clips(clips: DataFrame, min_ms: int = DEFAULT_MIN_MS,
                         max_ms: int = DEFAULT_MAX_MS) -> DataFrame:
    """Chunks of each readable clip from its start (``clips`` from read_labeled_clips)."""
    return chunk_segments(clips, min_ms, max_ms)


def combine_examples(*frames: DataFrame) -> DataFrame:
    """Union by column name; duplicates kept, columns missing on one side are null."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def recording_splits(chunks: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """``recording_id, split`` for every distinct recording of ``chunks``.

    Recordings are ranked by ``md5('<seed>:<recording_id>')`` then id; rank r of n
    is train when 10r <= 6n, test when 10r <= 8n, else valid. Fewer than three
    recordings is an error. The ranking is distributed (no single-task window)
    and its result is materialised, so ``n`` costs no second pass over chunks.
    """
    recordings = chunks.select("recording_id").distinct()
    ranked = row_number_within(recordings, by=[], order=[seeded_md5(seed, F.col("recording_id")),
                                                          F.col("recording_id")], name="r")
    n = ranked.count()
    if n < 3:
        raise ValueError(f"need at least three recordings to split, found {n}")
    r = F.col("r") * 10
    split = F.when(r <= 6 * n, "train").when(r <= 8 * n, "test").otherwise("valid")
    return ranked.select("recording_id", split.alias("split"))


def split_dataset(chunks: DataFrame, seed: int = DEFAULT_SEED, keep_audio_path: bool = False) -> DataFrame:
    """Every chunk with the split of its whole recording.

    Each recording gets exactly one split row, checked on the (small) split
    table, so no recording can span two splits.
    """
    splits = recording_splits(chunks, seed)
    check_one_split_per_recording(splits)
    out = chunks.join(splits, "recording_id", "inner")
    cols = SPLIT_COLUMNS + (["audio_path"] if keep_audio_path else [])
    return out.select(*cols)


def check_one_split_per_recording(splits: DataFrame) -> None:
    """Raise when a recording has more than one split row."""
    if splits.groupBy("recording_id").count().filter(F.col("count") > 1).limit(1).collect():
        raise ValueError("a recording appears in more than one split")


def check_recordings_disjoint(dataset: DataFrame) -> None:
    """Raise when any recording of a finished dataset appears in more than one split."""
    leaks = (dataset.groupBy("recording_id").agg(F.countDistinct("split").alias("n"))
             .filter(F.col("n") > 1).limit(1).collect())
    if leaks:
        raise ValueError("a recording appears in more than one split")


def equalize_splits(dataset: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Keep, per split and label, the first m chunks by ``md5('<seed>:<chunk_id>')``, then
    ``chunk_id``, where m is the split's smallest label count.

    The counts are broadcast: there is one for each split, and three splits at most.
    """
    counts = dataset.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n"))
    smallest = counts.groupBy("split").agg(F.min("n").alias("m"))
    ranked = row_number_within(dataset, by=["split", "label"],
                               order=[seeded_md5(seed, F.col("chunk_id")), F.col("chunk_id")], name="_r")
    return (ranked.join(F.broadcast(smallest), "split", "inner").filter(F.col("_r") <= F.col("m"))
            .select(*dataset.columns))


def dataset_split_summary(dataset: DataFrame) -> DataFrame:
    """Chunks, milliseconds, recordings and sources per split and label."""
    return dataset.groupBy("split", "label").agg(
        F.count(F.lit(1)).alias("n_chunks"),
        F.sum(F.col("end_ms") - F.col("start_ms")).cast("long").alias("total_ms"),
        F.countDistinct("recording_id").alias("n_recordings"),
        F.countDistinct("source").alias("n_sources"))


def check_label_coverage(dataset: DataFrame) -> DataFrame:
    """Labels present in test or valid with no train chunk of exactly that label."""
    train_labels = dataset.filter(F.col("split") == "train").select("label").distinct()
    held_out = (dataset.filter(F.col("split") != "train")
                .groupBy("split", "label").agg(F.count(F.lit(1)).alias("n_chunks")))
    return held_out.join(train_labels, held_out["label"].eqNullSafe(train_labels["label"]), "left_anti")
