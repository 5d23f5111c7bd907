"""Session export records and the current-sessions table built from them.

The export is dirty: records repeat, arrive late, and the same session is
exported again with changed fields. The current table keeps one row per
session: the record with the latest ``exported_at``; ties go to the greater
``transcript_path``, then ``audio_path`` (null lowest). The reduction is a
``max`` over a struct, which Spark evaluates as a partial (map-side) aggregate,
so merging is order- and batch-independent and a repeated batch changes nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import storage

# Columns of the current-sessions table, in order.
CURRENT_COLUMNS = [
    "session_id", "event_id", "body_name", "event_datetime", "instance", "session_index",
    "session_datetime", "transcript_path", "audio_path", "video_uri", "exported_at",
]

# Order of preference between records of one session: later export first, then
# the greater transcript and audio paths; the remaining fields only make the
# choice deterministic when records differ elsewhere.
_PREFERENCE = [
    "exported_at", "transcript_path", "audio_path", "event_id", "body_name",
    "event_datetime", "instance", "session_index", "session_datetime", "video_uri",
]

# The current sessions of the export, as DuckDB SQL over the raw table.
CURRENT_SESSIONS_SQL = """
SELECT id AS session_id, event.id AS event_id, event.body_name AS body_name,
       event.event_datetime AS event_datetime, instance, session_index, session_datetime,
       transcript_path, audio_path, video_uri, exported_at
FROM meeting_sessions
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY exported_at DESC, transcript_path DESC NULLS LAST, audio_path DESC NULLS LAST,
             event.id DESC NULLS LAST, event.body_name DESC NULLS LAST,
             event.event_datetime DESC NULLS LAST, instance DESC NULLS LAST, session_index DESC NULLS LAST,
             session_datetime DESC NULLS LAST, video_uri DESC NULLS LAST) = 1
"""


def flatten_records(records: DataFrame) -> DataFrame:
    """Export records with the ``event`` struct flattened, in table column order."""
    return records.select(
        F.col("id").alias("session_id"),
        F.col("event.id").alias("event_id"),
        F.col("event.body_name").alias("body_name"),
        F.col("event.event_datetime").alias("event_datetime"),
        "instance", "session_index", "session_datetime", "transcript_path", "audio_path",
        "video_uri", "exported_at",
    )


def latest_per_session(rows: DataFrame) -> DataFrame:
    """Reduce flattened rows to one per ``session_id`` by the preference order."""
    rest = [c for c in CURRENT_COLUMNS if c not in _PREFERENCE and c != "session_id"]
    best = F.max(F.struct(*[F.col(c) for c in _PREFERENCE + rest])).alias("r")
    return (rows.groupBy("session_id").agg(best)
            .select("session_id", *[F.col(f"r.{c}").alias(c) for c in CURRENT_COLUMNS[1:]]))


def upsert_sessions(records: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Merge raw export ``records`` into ``current`` (or start empty): latest export wins."""
    rows = flatten_records(records)
    if current is not None:
        rows = current.select(*CURRENT_COLUMNS).unionByName(rows)
    return latest_per_session(rows)


def bound_of(value: datetime | str | None) -> datetime | None:
    """A bound given as a datetime or as ISO text, such as ``2021-03-01`` or ``2021-03-01T18:30``."""
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def scan_sessions(current: DataFrame, instance: str | None, start: datetime | str | None,
                  end: datetime | str | None) -> DataFrame:
    """Sessions of one instance with ``start <= session_datetime < end``; None is open.

    The instance is compared exactly (case and spaces count).
    """
    return sessions_between(current.filter(F.col("instance") == F.lit(instance)), start, end)


def sessions_between(current: DataFrame, start: datetime | str | None, end: datetime | str | None) -> DataFrame:
    """Sessions of any instance with ``start <= session_datetime < end``; None is open."""
    start, end = bound_of(start), bound_of(end)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("session_datetime") >= F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (F.col("session_datetime") < F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz"))
    return current.filter(cond).select(
        "session_id", "event_id", "instance", "session_datetime", "transcript_path", "audio_path")


class SessionsTable:
    """A current-sessions table kept as numbered Parquet snapshots in one folder.

    Each merge writes a complete new snapshot and only then becomes visible
    (readers take the highest committed snapshot), so a failed merge leaves the
    previous state readable. One writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _snapshots(self) -> list[int]:
        seqs = []
        for name in storage.list_names(self.spark, self.path):
            if name.startswith("snapshot=") and storage.committed(self.spark, f"{self.path}/{name}"):
                seqs.append(int(name.split("=", 1)[1]))
        return sorted(seqs)

    def read(self) -> DataFrame | None:
        seqs = self._snapshots()
        if not seqs:
            return None
        return self.spark.read.parquet(f"{self.path}/snapshot={seqs[-1]:012d}")

    def merge(self, records: DataFrame) -> DataFrame:
        """Merge raw export records and return the new current table."""
        merged = upsert_sessions(records, self.read())
        return self.write_snapshot(merged)

    def write_snapshot(self, table: DataFrame) -> DataFrame:
        """Write ``table`` as the next snapshot (a fresh folder) and return it as read back."""
        target = storage.next_snapshot(self.spark, self.path, "snapshot=")
        table.write.mode("errorifexists").parquet(target)
        return self.spark.read.parquet(target)
