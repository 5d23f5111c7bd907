"""Near duplicates by SimHash, linked by a self-join of a binary trie.

Every document gets a 64-bit fingerprint: bit by bit, what most of its word
shingles' hashes have. Fingerprints within a few differing bits are linked and
documents that can reach each other form a group.

Distinct fingerprints are the leaves of a binary trie. Pairs of its nodes are
walked down together from the root paired with itself; a pair that differs in a
bit uses up some of the error budget and is dropped when that is exceeded. The
top of the trie, 16 levels of counts, is walked on the driver and says which parts
can hold links. Each part is then walked further in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import own_columns, prepare_workers, stored
from .components import connected_components, local_forest

SEED = 42
TOP_BITS = 16
# Fingerprints that one task takes as its own side of the join, at least.
PART_ROWS = 20_000
PARTS = 2_048
FRONTIER = 400_000


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's lower-cased word shingles, repeats included; 0 without words."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    n = max(1, len(words) - shingle_words + 1)
    starts = [0, *(ends[:n - 1] + 1).tolist()]
    stops = ends[len(words) - n:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[i:j], SEED) for i, j in zip(starts, stops)), np.uint64, n)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.uint32) * 2 > n
    return int(np.packbits(majority, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint) of every row, the fingerprint as a signed long."""
    prepare_workers(docs.sparkSession)

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_fingerprint(text, shingle_words) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    texts = own_columns(docs, ["doc_id", "text"]).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(hash_texts, "doc_id long, fingerprint long")


def near_pairs(own: np.ndarray, others: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) with ``own[i]`` and ``others[j]`` at most ``max_bits`` apart.

    Both are sorted, without repeats. A trie node is a range of such an array; pairs
    of nodes go down one bit at a time, many at once, and a pair of single
    fingerprints is settled by counting the bits still to come.
    """
    found = []
    whole = np.array([[0], [len(own)], [0], [len(others)], [0]], np.int64)
    todo = [(63, whole)] if len(own) and len(others) else []
    ones: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def below(bit: int) -> tuple[np.ndarray, np.ndarray]:
        if bit not in ones:
            ones[bit] = tuple(np.concatenate([[0], np.cumsum((side >> np.uint64(bit)) & np.uint64(1))]).astype(np.int32)
                              for side in (own, others))
        return ones[bit]

    while todo:
        bit, nodes = todo.pop()
        a, a_end, b, b_end, _ = nodes
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any():
            i, j = a[single], b[single]
            near = np.bitwise_count(own[i] ^ others[j]) <= max_bits
            found.append((i[near], j[near]))
            nodes = nodes[:, ~single]
        if not nodes.shape[1]:
            continue
        if nodes.shape[1] > FRONTIER:
            half = nodes.shape[1] // 2
            todo += [(bit, nodes[:, :half]), (bit, nodes[:, half:])]
            continue
        a, a_end, b, b_end, used = nodes
        ones_a, ones_b = below(bit)
        a_mid, b_mid = a_end - (ones_a[a_end] - ones_a[a]), b_end - (ones_b[b_end] - ones_b[b])
        children = np.concatenate([
            np.stack([a, a_mid, b, b_mid, used]), np.stack([a_mid, a_end, b_mid, b_end, used]),
            np.stack([a, a_mid, b_mid, b_end, used + 1]), np.stack([a_mid, a_end, b, b_mid, used + 1])], axis=1)
        alive = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= max_bits)
        todo.append((bit - 1, children[:, alive]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def top_of_trie(counts: dict[int, int], max_bits: int) -> list[tuple[int, int, int, int]]:
    """Which parts of the trie must be joined: (prefix, part, slices, own) rows.

    ``counts`` has the number of fingerprints under each 16-bit prefix. A part is the
    highest node that holds few enough fingerprints. ``own`` is 1 where the prefix
    lies in the part and 0 where it only visits it; each pair of parts meets once.
    ``slices`` is how many tasks share a part that is still too large at 16 bits.
    """
    limit = max(PART_ROWS, sum(counts.values()) // PARTS)
    totals = [dict(counts)]
    for _ in range(TOP_BITS):
        up: dict[int, int] = {}
        for prefix, n in totals[-1].items():
            up[prefix >> 1] = up.get(prefix >> 1, 0) + n
        totals.append(up)
    totals.reverse()

    def is_part(depth: int, node: int) -> bool:
        return depth == TOP_BITS or totals[depth][node] <= limit

    met: dict[tuple[int, int], set[tuple[int, int]]] = {}
    todo = [((0, 0), (0, 0), 0)] if counts else []
    while todo:
        a, b, used = todo.pop()
        if is_part(*a) and is_part(*b):
            met.setdefault(min(a, b), set()).add(max(a, b))
            continue
        sides = []
        for depth, node in (a, b):
            if is_part(depth, node):
                sides.append([((depth, node), None)])
            else:
                sides.append([((depth + 1, 2 * node + bit), bit) for bit in (0, 1) if 2 * node + bit in totals[depth + 1]])
        for left, _ in sides[0]:
            for right, _ in sides[1]:
                if a == b and left > right:
                    continue
                # Bits that both prefixes have by now; a part that ended higher up leaves the rest open.
                depth = min(left[0], right[0])
                differing = ((left[1] >> left[0] - depth) ^ (right[1] >> right[0] - depth)).bit_count()
                if differing <= max_bits:
                    todo.append((left, right, differing))
    under: dict[tuple[int, int], list[int]] = {}
    for prefix in counts:
        for depth in range(TOP_BITS + 1):
            node = (depth, prefix >> TOP_BITS - depth)
            if is_part(*node):
                under.setdefault(node, []).append(prefix)
                break
    rows = []
    for number, (part, visitors) in enumerate(sorted(met.items())):
        slices = -(-totals[part[0]][part[1]] // (2 * limit))
        for visitor in visitors | {part}:
            rows += [(prefix, number, slices, int(visitor == part)) for prefix in under[visitor]]
    return rows


def _join_part(max_bits: int):
    def join(part: pd.DataFrame) -> pd.DataFrame:
        values = part["fingerprint"].to_numpy().view(np.uint64)
        others = np.sort(values)
        own = np.sort(values[part["own"].to_numpy() == 1])
        i, j = near_pairs(own, others, max_bits)
        # Links within a task are reduced to one per fingerprint: to the smallest it can reach.
        root = local_forest(np.searchsorted(others, own[i]), j, len(others))
        linked = root != np.arange(len(others))
        return pd.DataFrame({"a": others[linked].view(np.int64), "b": others[root[linked]].view(np.int64)})

    return join


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Edges (a, b) that connect every two of the ``distinct`` fingerprints within ``max_bits``."""
    spark = distinct.sparkSession
    prefix = F.shiftrightunsigned("fingerprint", 64 - TOP_BITS).cast("int")
    # At most 65,536 rows, whatever the number of documents.
    counts = {row[0]: row[1] for row in distinct.groupBy(prefix.alias("prefix")).count().collect()}
    rows = top_of_trie(counts, max_bits)
    plan = spark.createDataFrame(rows, "prefix int, part int, slices int, home int")
    mine = F.pmod(F.xxhash64("fingerprint"), F.col("slices")).cast("int")
    placed = (distinct.select("fingerprint", prefix.alias("prefix")).join(F.broadcast(plan), "prefix")
              .withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
              .select("part", "slice", "fingerprint",
                      F.when((F.col("home") == 1) & (F.col("slice") == mine), 1).otherwise(0).alias("own")))
    return placed.groupBy("part", "slice").applyInPandas(_join_part(max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Groups of documents whose fingerprints link up.

    Returns a row per row of ``docs``: doc_id, fingerprint (long), group (the smallest
    fingerprint of its group) and component_id (the smallest doc_id of its group).
    Texts without words have fingerprint 0 and are linked like any other. Repeated rows
    each keep their row. A null doc_id is never a component's smallest unless it has no
    other. ``docs`` may hold any other columns; an empty table gives an empty result.
    """
    if not 0 <= max_bits <= 8:
        raise ValueError("max_bits must be between 0 and 8")
    members = stored(fingerprints(docs, shingle_words), "simhash")
    distinct = stored(members.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash")
    roots = connected_components(linked_fingerprints(distinct, max_bits), "simhash")
    grouped = (distinct.join(roots, distinct.fingerprint == roots.node, "left")
               .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("group")))
    smallest = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return members.join(grouped.join(smallest, "group").drop("first_id"), "fingerprint")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the smallest document of its group."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
