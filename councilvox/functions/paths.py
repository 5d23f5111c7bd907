"""Path rules, as Spark column expressions so that they run inside codegen."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix appended to an annotated transcript's name.
ANNOTATED_SUFFIX = "-annotated.json"


def folder_before(path: Column, file_name: str) -> Column:
    """The folder name just before ``/<file_name>`` at the end of ``path``."""
    pattern = r"([^/]+)/" + file_name.replace(".", r"\.") + "$"
    return F.nullif(F.regexp_extract(path, pattern, 1), F.lit(""))


def transcript_session_id(path: Column) -> Column:
    """Session id of ``.../<session_id>/transcript.json``."""
    return folder_before(path, "transcript.json")


def file_name(path: Column) -> Column:
    """The last path component."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def strip_json_suffix(path: Column) -> Column:
    """File name without a trailing ``.json``."""
    return F.regexp_replace(file_name(path), r"\.json$", "")


def annotated_transcript_path(path: Column) -> Column:
    """Beside the input: drop the last suffix of the last component, add ``-annotated.json``.

    A dot that starts the last component is not a suffix, so ``x/.json`` gives
    ``x/.json-annotated.json`` while ``x/a.b.json`` gives ``x/a.b-annotated.json``.
    """
    stem = F.regexp_replace(path, r"([^/])\.[^./]*$", "$1")
    return F.concat(stem, F.lit(ANNOTATED_SUFFIX))


def annotated_path_of(path: str) -> str:
    """Python twin of :func:`annotated_transcript_path` for a single path."""
    head, sep, last = path.rpartition("/")
    dot = last.rfind(".")
    if dot > 0:
        last = last[:dot]
    return f"{head}{sep}{last}{ANNOTATED_SUFFIX}"


def run_folder_name(run_ts: datetime) -> str:
    """Run folder name: the UTC run time with dashes instead of colons."""
    return run_ts.strftime("%Y-%m-%dT%H-%M-%S")


def run_dir(remote_root: str | None, run_ts: datetime) -> str | None:
    """``<remote_root minus one trailing slash>/<run time>``; None without a root."""
    if not remote_root:
        return None
    root = remote_root[:-1] if remote_root.endswith("/") else remote_root
    return f"{root}/{run_folder_name(run_ts)}"


def stored_transcript_uri(run_directory: str | None, run_ts: datetime, session_id: Column) -> Column:
    """Remote address of an annotated transcript: a stable hash of run time and session."""
    if run_directory is None:
        return F.lit(None).cast("string")
    key = F.concat(F.lit(run_ts.strftime("%Y-%m-%dT%H:%M:%S") + ":"), session_id)
    return F.concat(F.lit(run_directory + "/"), F.sha2(key, 256), F.lit(".json"))


def bound_label(bound: datetime | None) -> str:
    """A date bound as used in report names: colons become dashes, open is ``None``."""
    if bound is None:
        return "None"
    return bound.strftime("%Y-%m-%dT%H-%M-%S")
