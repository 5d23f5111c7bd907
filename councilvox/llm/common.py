"""What the text operators share.

Words are runs of characters other than ASCII white space, which is how
``bytes.split`` cuts UTF-8 text; ``bytes.lower`` changes only A to Z.
"""

from __future__ import annotations

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import cap_arrow_batches, ship_package, work_dir
from ..functions.storage import delete_own

# Documents can be long; a batch of them must fit beside the model a task holds.
TEXT_BATCH_BYTES = 8 * 1024 * 1024


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable in Python workers and bound what a batch of texts holds."""
    ship_package(spark)
    cap_arrow_batches(spark, TEXT_BATCH_BYTES)


# Spark then deletes a query's shuffle files as soon as it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


# Parquet looks at the size of a page or row group only after 100 rows, and a page is compressed in one piece.
LARGE_ROWS = {"parquet.page.size.row.check.min": "1", "parquet.page.size.row.check.max": "1", "parquet.block.size": str(16 * 1024 * 1024)}

# The folders of the tables that ``stored`` has made.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, job: str, large_rows: bool = False) -> DataFrame:
    """``df`` written once to a new folder of the shared work area and read back.

    Later steps read the files instead of computing ``df`` again, also after an
    executor was lost. So nothing needs the shuffle files behind ``df`` any more, and they
    are deleted at once. The setting holds for this write only: a query whose result is
    collected twice would have to shuffle again.

    With ``large_rows``, for rows of megabytes, the files have pages of single rows and small row groups, so
    that tasks hold a few rows at a time and not a whole file.
    """
    spark = df.sparkSession
    path = work_dir(spark, job)
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.options(**(LARGE_ROWS if large_rows else {})).parquet(path)
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)
    spark.sparkContext._jvm.System.gc()
    table = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables made by ``stored`` that nothing reads any more; any others are left alone."""
    for table in tables:
        path = _FOLDERS.pop(table, None)
        if path is not None:
            delete_own(table.sparkSession, path)


def own_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Only the named columns; a missing one is null, so extra columns can never clash."""
    have = set(df.columns)
    return df.select(*[F.col(f"`{n}`") if n in have else F.lit(None).alias(n) for n in names])


UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """``text`` with only A to Z lower-cased."""
    return F.translate(text, UPPER, LOWER)


def small_side(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """``df`` marked for a broadcast if it has few enough rows, else as it is for a shuffled join."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
