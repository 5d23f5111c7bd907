"""Hash expressions: seeded sample order and order-independent set hashes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import ship_package

DEFAULT_SEED = 42
N_BUCKETS_HEX = 2  # entries are bucketed by this many leading hex digits of sha256(key)


def seeded_md5(seed: int, key: Column) -> Column:
    """Lower-case hex md5 of ``'<seed>:<key>'``: a reproducible pseudo-random order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key))


def sha256_hex(col: Column) -> Column:
    """Lower-case hex SHA-256 of a binary or UTF-8 string column."""
    return F.sha2(col, 256)


def sorted_join_hash(values: Column) -> Column:
    """SHA-256 of the values sorted by UTF-8 bytes and joined by newlines."""
    return F.sha2(F.array_join(F.array_sort(values), "\n"), 256)


def _stream_bucket_hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows arrive sorted by (group, bucket, entry); emit one SHA-256 per (group, bucket)."""
    current, digest, first = None, None, True
    for pdf in batches:
        out_g, out_b, out_h = [], [], []
        for g, b, e in zip(pdf["_g"], pdf["_bucket"], pdf["_entry"]):
            if (g, b) != current:
                if current is not None:
                    out_g.append(current[0])
                    out_b.append(current[1])
                    out_h.append(digest.hexdigest())
                current, digest, first = (g, b), hashlib.sha256(), True
            if not first:
                digest.update(b"\n")
            digest.update(e.encode("utf-8"))
            first = False
        if out_g:
            yield pd.DataFrame({"_g": out_g, "_bucket": out_b, "_bucket_hash": out_h})
    if current is not None:
        yield pd.DataFrame({"_g": [current[0]], "_bucket": [current[1]], "_bucket_hash": [digest.hexdigest()]})


def set_hash(entries: DataFrame, group_cols: list[str], entry_col: str, key_col: str) -> DataFrame:
    """Order-independent hash of each group's set of entries, in two levels.

    Entries are bucketed by the first two hex digits of ``sha256(key)``; each
    bucket's hash is the SHA-256 of its entries sorted by UTF-8 bytes and joined
    by newlines, and the group's ``top_hash`` is the SHA-256 of its sorted,
    newline-joined bucket hashes. Bucket hashes are computed by streaming the
    sorted entries through an incremental digest, so no bucket is ever gathered
    into memory, and only the (at most 256) bucket hashes of a group meet at the
    top level.
    """
    ship_package(entries.sparkSession)
    group = F.to_json(F.struct(*[F.col(c) for c in group_cols])) if group_cols else F.lit("{}")
    keyed = entries.select(group.alias("_g"),
                           F.substring(F.sha2(F.col(key_col), 256), 1, N_BUCKETS_HEX).alias("_bucket"),
                           F.col(entry_col).alias("_entry"))
    ordered = (keyed.repartition("_g", "_bucket")
               .sortWithinPartitions("_g", "_bucket", "_entry"))
    buckets = ordered.mapInPandas(_stream_bucket_hashes, "_g string, _bucket string, _bucket_hash string")
    tops = buckets.groupBy("_g").agg(sorted_join_hash(F.collect_list("_bucket_hash")).alias("top_hash"))
    if not group_cols:
        return tops.select("top_hash")
    schema = T.StructType([f for f in entries.schema.fields if f.name in group_cols])
    return tops.select(F.from_json("_g", schema).alias("_k"), "top_hash").select(
        *[F.col(f"_k.{c}").alias(c) for c in group_cols], "top_hash")
