"""Audio files: what they are (whole recordings or labelled clips), whether they
decode, and their format and duration.

Only the first bytes of each file go through the header parser, and the listing
keeps no sample data, so later steps never carry audio they do not need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import row_number_within
from ..functions.wav import header_of, is_riff_wave

# Layout of the archive's audio (regular expressions over the file URI):
# whole annotated recordings and diarized, labelled clips.
RECORDING_PATTERN = r"/gecko/audio/([^/]+)\.wav$"
CLIP_PATTERN = r"/training-data/diarized/([^/]+)/([^/]+)/([^/]+\.wav)$"

AUDIO_COLUMNS = ["path", "kind", "recording_id", "label", "sample_rate", "channels",
                 "duration_ms", "size"]


def classify_audio(files: DataFrame) -> DataFrame:
    """Add ``kind`` ('recording', 'clip' or null), ``recording_id`` and ``label`` by path."""
    path = F.col("path")
    rec_id = F.regexp_extract(path, RECORDING_PATTERN, 1)
    clip_rec = F.regexp_extract(path, CLIP_PATTERN, 1)
    clip_name = F.regexp_extract(path, CLIP_PATTERN, 3)
    is_rec = path.rlike(RECORDING_PATTERN)
    is_clip = path.rlike(CLIP_PATTERN) & ~clip_name.startswith(".") & ~clip_name.startswith("_")
    return (files
            .withColumn("kind", F.when(is_rec, "recording").when(is_clip, "clip"))
            .withColumn("recording_id", F.when(is_rec, rec_id).when(is_clip, clip_rec))
            .withColumn("label", F.when(is_clip, F.regexp_extract(path, CLIP_PATTERN, 2))))


def with_decode_status(files: DataFrame) -> DataFrame:
    """Add the header ``h`` and ``reason``, which is null when the audio in ``content`` can be decoded."""
    h = F.col("h")
    supported = ((h.audio_format == 1) & (h.bits_per_sample == 16) & h.channels.isin(1, 2)
                 & h.sample_rate.between(1, (1 << 31) - 1))
    fits = h.data_offset.isNotNull() & (h.data_offset + h.data_bytes <= F.col("length"))
    reason = (F.when(F.col("length") == 0, "empty")
              .when(h.isNull(), "not_wav")
              .when(h.audio_format.isNotNull() & ~F.coalesce(supported, F.lit(False)), "unsupported")
              .when(h.audio_format.isNull() & h.data_offset.isNotNull(), "unsupported")
              .when(~fits | h.audio_format.isNull(), "truncated"))
    return (files.withColumn("h", F.when(is_riff_wave(F.col("content")), header_of(F.col("content"))))
            .withColumn("reason", reason))


def duration_ms(h: F.Column) -> F.Column:
    """Whole milliseconds of audio that a parsed header promises."""
    return F.floor(F.try_divide(F.lit(1000) * h.data_bytes, h.sample_rate * h.channels * 2)).cast("long")


def audio_inventory(files: DataFrame) -> DataFrame:
    """Recordings and clips with their header fields and decode status.

    Columns: path, kind, recording_id, label, length, sample_rate, channels,
    duration_ms, data_offset, reason (null when readable). Building it reads the
    ``content`` column of every listed file once, so a job builds it once and
    reuses it (see :func:`inventory_once`).
    """
    keep = ["path", "length", "content"] + (["modification_time"] if "modification_time" in files.columns else [])
    classified = classify_audio(files.select(*keep)).filter(F.col("kind").isNotNull())
    with_header = with_decode_status(classified)
    h, reason = F.col("h"), F.col("reason")
    stamp = [F.col("modification_time")] if "modification_time" in files.columns else []
    return with_header.select(
        "path", *stamp, "kind", "recording_id", "label", "length",
        h.sample_rate.try_cast("int").alias("sample_rate"), h.channels.alias("channels"),
        F.when(reason.isNull(), duration_ms(h)).alias("duration_ms"),
        h.data_offset.alias("data_offset"), "reason")


def readable_audio(inventory: DataFrame) -> DataFrame:
    """Readable rows of an :func:`audio_inventory`, in listing columns."""
    return (inventory.filter(F.col("reason").isNull())
            .withColumn("size", F.col("length")).select(*AUDIO_COLUMNS))


def undecodable_audio(inventory: DataFrame) -> DataFrame:
    """Rows of an :func:`audio_inventory` that cannot be decoded, with the reason."""
    return (inventory.filter(F.col("reason").isNotNull())
            .select("path", "kind", "recording_id", "reason", "length"))


def labeled_clips(inventory: DataFrame) -> DataFrame:
    """Whole-duration segments of the readable clips of an :func:`audio_inventory`.

    ``segment_id`` is the 0-based rank of the clip's path (byte order) among all
    clip paths of its recording, readable or not, so ids are stable when a clip
    becomes unreadable. Ranking is exact and spreads a recording with very many
    clips over many tasks.
    """
    clips = inventory.filter(F.col("kind") == "clip").select("path", "recording_id", "label", "duration_ms",
                                                             "reason")
    ranked = row_number_within(clips, by=["recording_id"], order=["path"], name="rank")
    return (ranked.filter(F.col("reason").isNull())
            .select(F.lit("diarized").alias("source"), "recording_id",
                    (F.col("rank") - 1).alias("segment_id"), "label",
                    F.lit(0).cast("long").alias("start_ms"),
                    F.col("duration_ms").alias("end_ms"),
                    F.col("path").alias("audio_path")))


def read_audio(files: DataFrame) -> DataFrame:
    """Readable recordings and clips: kind, recording, label, format and duration."""
    return readable_audio(audio_inventory(files))


def validate_audio(files: DataFrame) -> DataFrame:
    """Recordings and clips that cannot be decoded, with the first reason that applies:
    ``empty``, ``not_wav``, ``unsupported`` or ``truncated``."""
    return undecodable_audio(audio_inventory(files))


def read_labeled_clips(files: DataFrame) -> DataFrame:
    """One segment per readable clip, covering its whole duration (see :func:`labeled_clips`)."""
    return labeled_clips(audio_inventory(files))


def inventory_once(files: DataFrame) -> DataFrame:
    """The audio inventory computed in one pass and materialised with a reliable
    checkpoint: narrow rows that later steps reuse without reading audio again."""
    from ..config import checkpoint_root

    checkpoint_root(files.sparkSession)
    return audio_inventory(files).checkpoint(eager=True)


_LISTING_KEY = ["path", "modification_time", "length"]


def refresh_inventory(files: DataFrame, inventory_path: str) -> DataFrame:
    """Bring a stored inventory up to date with a listing and return it.

    Only files that are new or changed since the last refresh (by path,
    modification time and length) have their headers parsed; unchanged rows are
    carried over and files no longer listed are dropped. Each refresh writes a
    fresh snapshot folder, so a failed refresh leaves the previous one readable.
    With a ``binaryFile`` listing (``sources.files``), audio that did not change
    is not even read.
    """
    from ..functions import storage

    spark = files.sparkSession
    keys = files.select(*_LISTING_KEY)
    previous_path = storage.latest_committed(spark, inventory_path, "snapshot=")
    if previous_path is None:
        merged = audio_inventory(files)
    else:
        previous = spark.read.parquet(previous_path)
        changed = keys.join(previous.select(*_LISTING_KEY), _LISTING_KEY, "left_anti").select("path")
        fresh = audio_inventory(files.join(changed, "path", "left_semi"))
        kept = previous.join(keys, _LISTING_KEY, "left_semi")
        merged = kept.unionByName(fresh)
    target = storage.next_snapshot(spark, inventory_path, "snapshot=")
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
