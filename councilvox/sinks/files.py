"""Writing named files from executors.

Spark's writers produce part files; annotated transcripts and package objects
need exact names instead. These helpers run inside ``mapInPandas`` and use
``pyarrow.fs``, which reaches local disks, HDFS and object stores alike. Each file
is written under a temporary name first and then moved into place, so a retried
or killed task never leaves a partial file under the final name.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote, urlencode

from pyarrow import fs as pafs

# Hadoop's names of stores that pyarrow knows under another scheme.
SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve(uri: str, options: dict[str, str] | None = None) -> tuple[pafs.FileSystem, str]:
    """The file system of ``uri`` and the path inside it.

    ``uri`` is written as Hadoop writes paths: spaces and accents stand for
    themselves. ``options`` are settings of the store, such as ``region`` or
    ``endpoint_override`` for S3.
    """
    scheme, sep, rest = uri.partition(":")
    if scheme == "file" and sep:
        return pafs.LocalFileSystem(), "/" + rest.lstrip("/")
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    authority, slash, path = rest[2:].partition("/")
    query = f"?{urlencode(options)}" if options else ""
    return pafs.FileSystem.from_uri(f"{SCHEMES.get(scheme, scheme)}://{authority}{slash}{quote(path)}{query}")


def write_bytes_atomic(uri: str, data: bytes, options: dict[str, str] | None = None) -> None:
    """Write ``data`` to ``uri`` via a temporary sibling and a move."""
    filesystem, path = resolve(uri, options)
    parent = path.rsplit("/", 1)[0] if "/" in path else "."
    filesystem.create_dir(parent, recursive=True)
    tmp = f"{parent}/.tmp-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(tmp) as out:
        out.write(data)
    filesystem.move(tmp, path)


def read_bytes(uri: str, options: dict[str, str] | None = None) -> bytes | None:
    """The bytes at ``uri``, or None when there is no such file."""
    filesystem, path = resolve(uri, options)
    info = filesystem.get_file_info(path)
    if info.type != pafs.FileType.File:
        return None
    with filesystem.open_input_stream(path) as src:
        return src.read()


def file_exists(uri: str, options: dict[str, str] | None = None) -> bool:
    filesystem, path = resolve(uri, options)
    return filesystem.get_file_info(path).type == pafs.FileType.File
