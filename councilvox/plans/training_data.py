"""Jobs that turn labelled audio into a chunked, split training dataset.

Each job reads the audio listing's ``content`` column at most twice: once to
build the narrow audio inventory (header fields and decode status, checkpointed
and shared by every later step of the job) and, when chunk audio is needed, once
to cut it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import work_dir
from ..functions.chunks import DEFAULT_MAX_MS, DEFAULT_MIN_MS
from ..functions.hashing import DEFAULT_SEED
from ..operators import assets, examples, labels, speech
from ..operators.audio_cut import cut_audio as cut_chunks
from ..sinks.datasets import DATASET_COLUMNS, current_version
from ..sinks.datasets import read_dataset as read_dataset_from
from ..sinks.datasets import write_dataset as write_dataset_to
from ..sources import annotations, audio
from ..sources.tables import read_table
from ..sources.transcripts import read_transcripts


class ArchiveAudio:
    """The annotation files, the audio listing and its inventory for one job."""

    def __init__(self, spark: SparkSession, tables_dir: str, inventory_path: str | None = None):
        self.spark = spark
        self.annotation_files = read_table(spark, tables_dir, "annotation_files")
        self.audio_files = read_table(spark, tables_dir, "audio_files")
        self.inventory_path = inventory_path
        self._inventory: DataFrame | None = None

    @classmethod
    def of(cls, annotation_files: DataFrame, audio_files: DataFrame) -> ArchiveAudio:
        """The same over listings that are no tables of an archive folder."""
        self = cls.__new__(cls)
        self.spark, self.inventory_path, self._inventory = audio_files.sparkSession, None, None
        self.annotation_files, self.audio_files = annotation_files, audio_files
        return self

    @property
    def inventory(self) -> DataFrame:
        """The audio inventory: refreshed incrementally in ``inventory_path`` when one is
        given, otherwise built once for this job."""
        if self._inventory is None:
            if self.inventory_path:
                self._inventory = audio.refresh_inventory(self.audio_files, self.inventory_path)
            else:
                self._inventory = audio.inventory_once(self.audio_files)
        return self._inventory

    def pairs(self) -> DataFrame:
        return assets.pair_annotations(self.annotation_files, self.inventory)

    def clips(self) -> DataFrame:
        return audio.labeled_clips(self.inventory)

    def annotation_chunks(self, min_ms: int, max_ms: int) -> DataFrame:
        return examples.expand_annotations(self.annotation_files, self.pairs(), min_ms, max_ms)

    def clip_chunks(self, min_ms: int, max_ms: int) -> DataFrame:
        return examples.expand_labeled_clips(self.clips(), min_ms, max_ms)

    def combined(self, min_ms: int, max_ms: int) -> DataFrame:
        return examples.combine_examples(self.annotation_chunks(min_ms, max_ms), self.clip_chunks(min_ms, max_ms))

    def split(self, seed: int, min_ms: int = DEFAULT_MIN_MS, max_ms: int = DEFAULT_MAX_MS,
              equalize: bool = False, keep_audio_path: bool = False) -> DataFrame:
        out = examples.split_dataset(self.combined(min_ms, max_ms), seed, keep_audio_path=keep_audio_path)
        return examples.equalize_splits(out, seed) if equalize else out


def read_audio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable recordings and clips with format and duration."""
    return audio.read_audio(read_table(spark, tables_dir, "audio_files"))


def validate_audio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recordings and clips that cannot be decoded, with the reason."""
    return audio.validate_audio(read_table(spark, tables_dir, "audio_files"))


def read_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One labelled interval per monologue of each readable annotation file."""
    return annotations.read_annotations(read_table(spark, tables_dir, "annotation_files"))


def validate_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable annotation files and monologues that cannot become segments."""
    return annotations.validate_annotations(read_table(spark, tables_dir, "annotation_files"))


def read_labeled_clips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One whole-duration segment per readable labelled clip."""
    return ArchiveAudio(spark, tables_dir).clips()


def pair_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable annotation files matched with their recording's readable audio."""
    return ArchiveAudio(spark, tables_dir).pairs()


def unmatched_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotations without recording audio and recordings without annotations (by path only)."""
    paths = audio.classify_audio(read_table(spark, tables_dir, "audio_files").select("path"))
    return assets.unmatched_annotations(read_table(spark, tables_dir, "annotation_files"),
                                        paths.filter(F.col("kind").isNotNull()))


def expand_annotations(spark: SparkSession, tables_dir: str, min_ms: int = DEFAULT_MIN_MS,
                       max_ms: int = DEFAULT_MAX_MS) -> DataFrame:
    """Chunks of the annotated intervals of paired recordings."""
    return ArchiveAudio(spark, tables_dir).annotation_chunks(min_ms, max_ms)


def expand_labeled_clips(spark: SparkSession, tables_dir: str, min_ms: int = DEFAULT_MIN_MS,
                         max_ms: int = DEFAULT_MAX_MS) -> DataFrame:
    """Chunks of each readable labelled clip."""
    return ArchiveAudio(spark, tables_dir).clip_chunks(min_ms, max_ms)


def combine_examples(spark: SparkSession, tables_dir: str, min_ms: int = DEFAULT_MIN_MS,
                     max_ms: int = DEFAULT_MAX_MS) -> DataFrame:
    """Annotation chunks and clip chunks in one table, duplicates kept."""
    return ArchiveAudio(spark, tables_dir).combined(min_ms, max_ms)


def split_dataset(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED,
                  min_ms: int = DEFAULT_MIN_MS, max_ms: int = DEFAULT_MAX_MS) -> DataFrame:
    """Every chunk with the split of its whole recording (no recording in two splits)."""
    return ArchiveAudio(spark, tables_dir).split(seed, min_ms, max_ms)


def equalize_splits(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Split chunks, down-sampled so every label of a split has its rarest label's count."""
    return ArchiveAudio(spark, tables_dir).split(seed, equalize=True)


def dataset_split_summary(spark: SparkSession, tables_dir: str, equalize: bool = False,
                          seed: int = DEFAULT_SEED) -> DataFrame:
    """Chunks and milliseconds of audio per split and speaker label."""
    return examples.dataset_split_summary(ArchiveAudio(spark, tables_dir).split(seed, equalize=equalize))


def check_label_coverage(spark: SparkSession, tables_dir: str, equalize: bool = False,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """Labels of test or valid that train never has."""
    return examples.check_label_coverage(ArchiveAudio(spark, tables_dir).split(seed, equalize=equalize))


def cut_audio(spark: SparkSession, tables_dir: str, min_ms: int = DEFAULT_MIN_MS,
              max_ms: int = DEFAULT_MAX_MS) -> DataFrame:
    """The mono WAV audio of every combined chunk, cut from its source file."""
    inputs = ArchiveAudio(spark, tables_dir)
    return cut_chunks(inputs.combined(min_ms, max_ms), inputs.audio_files).select(
        "chunk_id", "sample_rate", "n_samples", "audio", "error")


def build_dataset(spark: SparkSession, tables_dir: str | None = None, min_ms: int = DEFAULT_MIN_MS,
                  max_ms: int = DEFAULT_MAX_MS, seed: int = DEFAULT_SEED, equalize: bool = False,
                  inputs: ArchiveAudio | None = None) -> DataFrame:
    """Split (and optionally equalised) chunks with their audio, not yet written.

    Splitting and equalising move only chunk offsets; audio is cut last, so
    dropped chunks are never cut. ``inputs`` stand for the tables in ``tables_dir``.
    """
    inputs = inputs or ArchiveAudio(spark, tables_dir)
    split = inputs.split(seed, min_ms, max_ms, equalize, keep_audio_path=True)
    cut = cut_chunks(split, inputs.audio_files, carry=examples.SPLIT_COLUMNS)
    return cut.filter(F.col("error").isNull()).select(*DATASET_COLUMNS)


def prepare_training_data(spark: SparkSession, tables_dir: str, min_ms: int = DEFAULT_MIN_MS,
                          max_ms: int = DEFAULT_MAX_MS, seed: int = DEFAULT_SEED,
                          equalize: bool = False, dest: str | None = None,
                          inventory_path: str | None = None) -> DataFrame:
    """Build, store and read back the chunked train/test/valid dataset with audio.

    Unreadable audio and annotation files add no rows; they are reported under
    ``_reports`` in the written version's folder. Fewer than three recordings
    raises before anything is written. With ``inventory_path`` the audio inventory
    is kept there and refreshed incrementally across runs.
    """
    dest = dest or work_dir(spark, "dataset")
    inputs = ArchiveAudio(spark, tables_dir, inventory_path)
    write_dataset_to(build_dataset(spark, tables_dir, min_ms, max_ms, seed, equalize, inputs), dest)
    reports = current_version(spark, dest) + "/_reports"
    audio.undecodable_audio(inputs.inventory).write.parquet(f"{reports}/unreadable_audio")
    annotations.validate_annotations(inputs.annotation_files).write.parquet(f"{reports}/unreadable_annotations")
    return read_dataset_from(spark, dest)


def write_dataset(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Write the prepared dataset partitioned by split and read it back."""
    dest = dest or work_dir(spark, "dataset")
    write_dataset_to(build_dataset(spark, tables_dir), dest)
    return read_dataset_from(spark, dest)


def read_dataset(spark: SparkSession, tables_dir: str, split: str | None = None,
                 path: str | None = None) -> DataFrame:
    """A stored prepared dataset, all splits or one (prepared first when no path is given)."""
    if path is None:
        path = work_dir(spark, "dataset")
        write_dataset_to(build_dataset(spark, tables_dir), path)
    return read_dataset_from(spark, path, split)


def audio_inventory(spark: SparkSession, tables_dir: str, inventory_path: str | None = None) -> DataFrame:
    """Refresh the stored audio inventory (every recording and clip with its header fields
    and decode status) at ``inventory_path`` (a new one in the work folder when None)."""
    path = inventory_path or work_dir(spark, "audio-inventory")
    return audio.refresh_inventory(read_table(spark, tables_dir, "audio_files"), path)


def reconcile_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every speaker label in clips, annotations and transcripts with the spelling to use for its speaker."""
    inputs = ArchiveAudio(spark, tables_dir)
    return labels.reconcile_labels(audio.readable_audio(inputs.inventory).where("kind = 'clip'"), annotations.read_annotations(inputs.annotation_files),
                                   read_transcripts(read_table(spark, tables_dir, "transcript_files")))


def overlapping_speech(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where one speaker comes in while another is still talking in the annotated recordings."""
    return speech.overlapping_speech(read_annotations(spark, tables_dir))
