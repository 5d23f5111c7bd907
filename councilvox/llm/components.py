"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def local_forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 to n-1 linked by pairs (a, b): the smallest node each can reach."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, before[a], low)
        np.minimum.at(root, before[b], low)
        root = np.minimum(root, root[root])
        if (root == before).all():
            return root


def connected_components(edges: DataFrame, job: str) -> DataFrame:
    """``edges`` (a, b: long) to (node, root): each linked node with its component's smallest node.

    Every round points each node's larger neighbours at the smallest one around it,
    then each node's smaller neighbours, so components shrink to stars in a few
    rounds even when they are long chains. Edges stay distributed; a hub's minimum
    is aggregated before the shuffle and its edges are dealt by a plain join.
    """
    def star(links: DataFrame, larger: bool) -> DataFrame:
        if larger:
            links = links.union(links.select("b", "a")).toDF("a", "b")
        low = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        near = links.join(low, "a")
        moved = near.where("b > a").select("b", "low") if larger else near.select("b", "low").union(low)
        return moved.toDF("a", "b").where("a > b").distinct()

    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links = stored(links, job)
    seen = state(links)
    while seen[0]:
        links = stored(star(star(links, True), False), job)
        now = state(links)
        if now == seen:
            break
        seen = now
    return links.toDF("node", "root").union(links.select("b", "b").distinct())
