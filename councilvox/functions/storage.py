"""File-system calls through Hadoop's FileSystem API, so they work on any store
Spark can read (local, HDFS, S3, ...)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing any file at ``path``."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        status = fs.getFileStatus(p)
        size = int(status.getLen())
        buf = spark.sparkContext._gateway.new_array(spark.sparkContext._jvm.byte, size)
        stream.readFully(0, buf)
        return bytes(buf).decode("utf-8")
    finally:
        stream.close()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _fs_and_path(spark, src)
    return bool(fs.rename(p, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)))


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created in the same run (never an input path)."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def next_snapshot(spark: SparkSession, path: str, prefix: str) -> str:
    """A fresh ``<path>/<prefix><n>`` folder name, past every existing one (committed or not)."""
    seqs = [int(n[len(prefix):]) for n in list_names(spark, path)
            if n.startswith(prefix) and n[len(prefix):].isdigit()]
    return f"{path.rstrip('/')}/{prefix}{(max(seqs) + 1 if seqs else 0):012d}"


def latest_committed(spark: SparkSession, path: str, prefix: str) -> str | None:
    """The highest-numbered ``<prefix><n>`` folder under ``path`` whose write finished."""
    best = None
    for name in list_names(spark, path):
        rest = name[len(prefix):]
        if name.startswith(prefix) and rest.isdigit() and committed(spark, f"{path.rstrip('/')}/{name}"):
            if best is None or int(rest) > best[0]:
                best = (int(rest), name)
    return f"{path.rstrip('/')}/{best[1]}" if best else None


def committed_children(spark: SparkSession, path: str) -> list[str]:
    """Sub-folders of ``path`` whose Spark write finished."""
    return [f"{path.rstrip('/')}/{n}" for n in list_names(spark, path)
            if committed(spark, f"{path.rstrip('/')}/{n}")]
