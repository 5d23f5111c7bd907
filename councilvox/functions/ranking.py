"""Exact row numbers within groups that may be very large.

``Window.partitionBy(g).orderBy(k)`` sends each group to one task, so a group
holding a third of the rows becomes a third of the job on one core. The helper
here range-partitions on ``(g, k)`` instead, so a hot group is spread over many
tasks, numbers rows inside each task, and adds the number of rows the group has
in earlier partitions. Only one small table of per-(partition, group) counts is
aggregated; the result is exact and does not depend on how the input was split.
Callers pass narrow rows (keys and offsets, never audio), since the numbered rows
are checkpointed once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import checkpoint_root

_PID_SHIFT = 33  # monotonically_increasing_id puts the partition id above bit 33


def row_number_within(df: DataFrame, by: Sequence[str], order: Sequence[Column | str],
                      name: str = "row_number", num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its ``by`` group.

    ``order`` must make rows unique within a group (add a key as the last
    tiebreak); ``by`` may be empty for one global numbering.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    by_cols = [F.col(c) for c in by]
    key_names = [f"_ok{i}" for i in range(len(order_cols))]
    keyed = df.select("*", *[c.alias(k) for c, k in zip(order_cols, key_names)])
    sort_keys = by_cols + [F.col(k) for k in key_names]
    checkpoint_root(df.sparkSession)
    # Positions are read twice (counts and rows), so they are materialised once:
    # a reliable checkpoint keeps both reads identical even when the input's row
    # order is not deterministic, and survives the loss of an executor.
    # Without an explicit count adaptive execution may coalesce the range
    # partitions; coalesced partitions are contiguous ranges, so order holds.
    ranged = (keyed.repartitionByRange(num_partitions, *sort_keys) if num_partitions
              else keyed.repartitionByRange(*sort_keys))
    parted = (ranged
              .sortWithinPartitions(*sort_keys)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_pid", F.shiftright(F.col("_mid"), _PID_SHIFT))
              .checkpoint(eager=True))
    # Per (partition, group): first position and row count. At most one row per
    # group per partition, plus one per partition boundary.
    stats = parted.groupBy("_pid", *by).agg(F.min("_mid").alias("_first"),
                                           F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    # Null-safe keys: a null group is a group like any other and loses no rows.
    right = offsets.drop("_n").select(*[F.col(c).alias(f"_r_{c}") for c in ["_pid", *by]], "_first", "_before")
    cond = [parted[c].eqNullSafe(right[f"_r_{c}"]) for c in ["_pid", *by]]
    joined = parted.join(right, on=cond, how="inner")
    ranked = joined.withColumn(name, (F.col("_mid") - F.col("_first") + 1 + F.col("_before")).cast("long"))
    return ranked.drop("_mid", "_pid", "_first", "_before", *key_names, *[f"_r_{c}" for c in ["_pid", *by]])
