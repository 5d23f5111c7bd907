"""Writing annotated transcripts: one JSON file per successful session.

Labels are gathered per session (one transcript's sentences, a bounded group)
and joined to the transcript file once. Each file is rewritten in Python with
every sentence's ``speaker_name`` replaced, other fields and order unchanged,
four-space indent and non-ASCII text kept, and written under a temporary name
and then moved, so a retried task leaves one complete file per path.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import cap_arrow_batches, ship_package
from .files import write_bytes_atomic

STATUS_SCHEMA = ("session_id string, annotated_transcript_path string, "
                 "stored_annotated_transcript_uri string, status string")


def physical_uri(uri: str, mirror_root: str | None) -> str:
    """Where a logical URI is written: itself, or its mirror under ``mirror_root``."""
    if not mirror_root:
        return uri
    scheme, sep, rest = uri.partition(":")
    if not sep:
        scheme, rest = "path", uri
    return f"{mirror_root.rstrip('/')}/{scheme}/{rest.lstrip('/')}"


def relabel(content: str, labels: dict[int, str | None]) -> str:
    """The transcript JSON with each sentence's speaker_name set from ``labels``."""
    doc = json.loads(content)
    for i, sentence in enumerate(doc["sentences"]):
        if isinstance(sentence, dict):
            sentence["speaker_name"] = labels.get(i)
    return json.dumps(doc, indent=4, ensure_ascii=False)


def _writer(mirror_root: str | None, log_folder: str | None):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            status = []
            for content, labels, dest, remote in zip(pdf["content"], pdf["labels"],
                                                     pdf["annotated_transcript_path"],
                                                     pdf["stored_annotated_transcript_uri"]):
                try:
                    mapping = {int(x["sentence_index"]): x["speaker_name"] for x in (labels if labels is not None else [])}
                    data = relabel(content, mapping).encode("utf-8")
                    write_bytes_atomic(physical_uri(dest, mirror_root), data)
                    if remote:
                        write_bytes_atomic(physical_uri(remote, mirror_root), data)
                    status.append("written")
                except Exception:
                    status.append("failed")
            if log_folder and status:
                log = pd.DataFrame({"session_id": pdf["session_id"].astype(str), "status": status}).to_parquet(index=False)
                write_bytes_atomic(f"{log_folder}/{uuid.uuid4().hex}.parquet", log)
            yield pd.DataFrame({"session_id": pdf["session_id"],
                                "annotated_transcript_path": pdf["annotated_transcript_path"],
                                "stored_annotated_transcript_uri": pdf["stored_annotated_transcript_uri"],
                                "status": status})
    return write


def write_transcripts(successes: DataFrame, labels: DataFrame, transcript_files: DataFrame,
                      mirror_root: str | None = None, log_folder: str | None = None) -> DataFrame:
    """Write one annotated transcript per success; one status row per success.

    ``successes``: session_id, transcript_path, annotated_transcript_path,
    stored_annotated_transcript_uri. ``labels``: session_id, sentence_index,
    speaker_name. With ``mirror_root`` every URI is written under that folder.
    With ``log_folder`` each batch's session_id and status are stored there as soon
    as its files are written, so a run stopped midway knows what it has done.
    """
    ship_package()
    cap_arrow_batches()
    per_session = (labels.groupBy("session_id")
                   .agg(F.collect_list(F.struct("sentence_index", "speaker_name")).alias("labels")))
    files = transcript_files.select(F.col("path").alias("transcript_path"), "content")
    rows = (successes.select("session_id", "transcript_path", "annotated_transcript_path",
                             "stored_annotated_transcript_uri")
            .join(per_session, "session_id", "left")
            .hint("shuffle_hash")
            .join(files, "transcript_path", "left"))
    return rows.mapInPandas(_writer(mirror_root, log_folder), STATUS_SCHEMA)
