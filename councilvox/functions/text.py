"""Text expressions that follow Unicode rather than ASCII."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trimmed(text: Column) -> Column:
    """``text`` without white space at both ends, no-break and other Unicode spaces included."""
    return F.regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def same_speaker(label: Column) -> Column:
    """What labels of one speaker share although people write them with other case or outer spaces."""
    return F.lower(trimmed(label))
