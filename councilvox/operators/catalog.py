"""Catalogues of datasets and models: manifests, content hashes, version
listings, parsed evaluation metrics and the best model per instance."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import set_hash, sha256_hex

MODEL_PACKAGE = "meetings/speaker-model"
DATA_PACKAGE = "meetings/speaker-training-data"
MODEL_FOLDER = "trained-speaker-model"

# Message formats written with each model version: the first after training,
# the second with the validation scores.
INITIAL_MESSAGE = "{start} -- initial storage before eval"
EVALUATED_MESSAGE = "{start} -- eval acc: {acc:.5f}, pre: {pre:.5f}, rec: {rec:.5f}, loss: {loss:.5f}"
DATA_MESSAGE = "From commit: {commit}"

_NUMBER = r"([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)"
_EVAL_PATTERN = rf"^eval acc: {_NUMBER}, pre: {_NUMBER}, rec: {_NUMBER}, loss: {_NUMBER}$"

MANIFEST_COLUMNS = ["logical_key", "size", "sha256"]

# Kept files of each local model folder, as DuckDB SQL over package_files.
MODEL_MANIFEST_SQL = r"""
WITH files AS (
    SELECT regexp_extract(path, '^.*/([^/]+)/trained-speaker-model/(.+)$', 1) AS run_id,
           regexp_extract(path, '^.*/([^/]+)/trained-speaker-model/(.+)$', 2) AS rel,
           regexp_extract(path, '([^/]*)$', 1) AS name, length, content
    FROM package_files WHERE regexp_matches(path, '^.*/([^/]+)/trained-speaker-model/(.+)$'))
SELECT run_id, 'trained-speaker-model/' || rel AS logical_key, length AS size, sha256(content) AS sha256
FROM files
WHERE NOT starts_with(name, '.') AND NOT starts_with(name, '_')
  AND NOT (contains(rel, '/') AND (split_part(rel, '/', 1) = 'runs' OR starts_with(split_part(rel, '/', 1), 'checkpoint-')))
"""

# Files of the labelled clip folder file:/data/training-data/diarized, as DuckDB SQL over audio_files.
CLIP_FOLDER_MANIFEST_SQL = r"""
SELECT 'diarized/' || substr(path, length('file:/data/training-data/diarized/') + 1) AS logical_key,
       length AS size, sha256(content) AS sha256
FROM audio_files
WHERE starts_with(path, 'file:/data/training-data/diarized/')
  AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '.')
  AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '_')
"""

# Parsed metrics of the model versions, as DuckDB SQL over package_versions.
VERSION_METRICS_SQL = r"""
WITH v AS (
    SELECT *, CASE WHEN strpos(message, ' -- ') > 0 THEN split_part(message, ' -- ', 1) END AS head,
           CASE WHEN strpos(message, ' -- ') > 0 THEN substr(message, strpos(message, ' -- ') + 4) END AS rest
    FROM package_versions WHERE package = 'meetings/speaker-model'),
m AS (
    SELECT *, regexp_matches(rest, '^eval acc: ([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?), pre: ([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?), rec: ([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?), loss: ([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)$') AS evaluated
    FROM v)
SELECT top_hash, pushed_at,
       CASE WHEN length(head) = 19 THEN try_strptime(head, '%Y-%m-%dT%H:%M:%S') END AS training_start,
       CASE WHEN rest = 'initial storage before eval' THEN 'initial' WHEN evaluated THEN 'evaluated' ELSE 'other' END AS stage,
       CASE WHEN evaluated THEN regexp_extract(rest, 'acc: ([^,]+),', 1)::DOUBLE END AS accuracy,
       CASE WHEN evaluated THEN regexp_extract(rest, 'pre: ([^,]+),', 1)::DOUBLE END AS precision,
       CASE WHEN evaluated THEN regexp_extract(rest, 'rec: ([^,]+),', 1)::DOUBLE END AS recall,
       CASE WHEN evaluated THEN regexp_extract(rest, 'loss: (.+)$', 1)::DOUBLE END AS loss,
       instance, model_name
FROM m
"""

# The best evaluated model version per instance, as DuckDB SQL over package_versions.
BEST_MODELS_SQL = "WITH metrics AS (" + VERSION_METRICS_SQL + r""")
SELECT instance, top_hash, accuracy, pushed_at FROM metrics
WHERE stage = 'evaluated' AND instance IS NOT NULL AND accuracy IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY instance ORDER BY accuracy DESC, pushed_at DESC, top_hash DESC) = 1
"""

# The latest version of the training-data package and its entries, as DuckDB SQL.
LATEST_DATA_SNAPSHOT_SQL = r"""
WITH latest AS (
    SELECT top_hash FROM package_versions WHERE package = 'meetings/speaker-training-data'
    ORDER BY pushed_at DESC, top_hash DESC LIMIT 1)
SELECT DISTINCT e.top_hash, e.logical_key, e.size, e.sha256, e.physical_key
FROM package_entries e JOIN latest USING (top_hash)
"""

# The latest n versions of a package, newest first, as DuckDB SQL over
# package_versions (n = 10, package meetings/speaker-model).
LATEST_MODEL_VERSIONS_SQL = r"""
SELECT CAST(rank AS INTEGER) AS rank, top_hash, pushed_at, message,
       'hash: ' || top_hash || ' -- message: ''' || message || '''' AS line
FROM (SELECT *, row_number() OVER (ORDER BY pushed_at DESC, top_hash DESC) AS rank
      FROM package_versions WHERE package = 'meetings/speaker-model')
WHERE rank <= 10
"""


def _name_ok(path: F.Column) -> F.Column:
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return ~name.startswith(".") & ~name.startswith("_")


def build_manifest(files: DataFrame, root: str, keep_content: bool = False) -> DataFrame:
    """Files under ``root`` as ``<root's last folder>/<relative path>`` with size and SHA-256.

    Names starting with '.' or '_' are left out; two files with one logical key
    are an error.
    """
    root = root.rstrip("/")
    prefix = root.rsplit("/", 1)[-1]
    under = files.filter(F.col("path").startswith(root + "/") & _name_ok(F.col("path")))
    rel = F.substring(F.col("path"), len(root) + 2, 1 << 30)
    extra = [F.col("content")] if keep_content else []
    return under.select(F.concat(F.lit(prefix + "/"), rel).alias("logical_key"),
                        F.col("length").alias("size"), sha256_hex(F.col("content")).alias("sha256"), *extra)


def check_unique_keys(manifest: DataFrame, keys: list[str]) -> None:
    """Raise when two manifest rows share a logical key."""
    dup = manifest.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"duplicate logical key in manifest: {dup[0].asDict()}")


def build_model_manifest(files: DataFrame, folder: str = MODEL_FOLDER, keep_content: bool = False) -> DataFrame:
    """Kept files of every local model folder ``.../<run_id>/<folder>/...``.

    Files under a top-level ``runs/`` or ``checkpoint-*/`` folder (training logs
    and checkpoints) and names starting with '.' or '_' are left out.
    """
    pattern = rf"^.*/([^/]+)/{re.escape(folder)}/(.+)$"
    rel = F.regexp_extract(F.col("path"), pattern, 2)
    top = F.regexp_extract(rel, r"^([^/]+)/", 1)
    keep = (F.col("path").rlike(pattern) & _name_ok(F.col("path"))
            & ~(top == "runs") & ~top.startswith("checkpoint-"))
    extra = [F.col("content")] if keep_content else []
    return files.filter(keep).select(
        F.regexp_extract(F.col("path"), pattern, 1).alias("run_id"),
        F.concat(F.lit(folder + "/"), rel).alias("logical_key"),
        F.col("length").alias("size"), sha256_hex(F.col("content")).alias("sha256"), *extra)


def manifest_hash(manifest: DataFrame, group_cols: list[str]) -> DataFrame:
    """``top_hash, n_files, total_bytes`` per group of a manifest, independent of row order."""
    entries = manifest.withColumn(
        "_entry", F.concat_ws(":", F.col("logical_key"), F.col("size").cast("string"), F.col("sha256")))
    hashes = set_hash(entries, group_cols, "_entry", "logical_key")
    sizes = manifest.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n_files"),
                                              F.sum("size").cast("long").alias("total_bytes"))
    if not group_cols:
        return _join_single(hashes, sizes)
    return hashes.join(sizes, group_cols)


def _join_single(a: DataFrame, b: DataFrame) -> DataFrame:
    key = F.lit(1).alias("_one")
    return a.select("*", key).join(b.select("*", key), "_one").drop("_one")


def list_versions(versions: DataFrame, package: str, n: int = 10) -> DataFrame:
    """The last ``n`` versions of ``package`` (all when n <= 0), newest first, ranked from 1."""
    mine = versions.filter(F.col("package") == package).select("top_hash", "pushed_at", "message")
    order = [F.col("pushed_at").desc(), F.col("top_hash").desc()]
    if n > 0:
        # Top-n first (TakeOrderedAndProject), so only n rows are numbered.
        mine = mine.orderBy(*order).limit(n)
    ranked = mine.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    line = F.format_string("hash: %s -- message: '%s'", F.col("top_hash"), F.col("message"))
    return ranked.select("rank", "top_hash", "pushed_at", "message", line.alias("line"))


def version_metrics(versions: DataFrame, package: str = MODEL_PACKAGE) -> DataFrame:
    """Training start, stage and evaluation metrics parsed from each model version's message."""
    msg = F.col("message")
    has_sep = F.instr(msg, " -- ") > 0
    head = F.when(has_sep, F.substring_index(msg, " -- ", 1))
    rest = F.when(has_sep, F.expr("substr(message, instr(message, ' -- ') + 4)"))
    evaluated = rest.rlike(_EVAL_PATTERN)
    stage = (F.when(rest == "initial storage before eval", "initial")
             .when(evaluated, "evaluated").otherwise("other"))
    # Exactly YYYY-MM-DDTHH:MM:SS, read without any time zone; impossible dates give null.
    start = F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"),
                   head.try_cast("timestamp_ntz"))
    def metric(i: int) -> F.Column:
        return F.when(evaluated, F.regexp_extract(rest, _EVAL_PATTERN, i).try_cast("double"))
    return versions.filter(F.col("package") == package).select(
        "top_hash", "pushed_at", start.alias("training_start"),
        stage.alias("stage"), metric(1).alias("accuracy"), metric(2).alias("precision"),
        metric(3).alias("recall"), metric(4).alias("loss"), "instance", "model_name")


def best_models(metrics: DataFrame) -> DataFrame:
    """Per instance: the evaluated version with the highest accuracy, then latest push, then hash."""
    candidates = metrics.filter((F.col("stage") == "evaluated") & F.col("instance").isNotNull()
                                & F.col("accuracy").isNotNull())
    best = F.max(F.struct("accuracy", "pushed_at", "top_hash")).alias("b")
    return candidates.groupBy("instance").agg(best).select(
        "instance", "b.top_hash", "b.accuracy", "b.pushed_at")


def best_models_at(metrics: DataFrame, events: DataFrame) -> DataFrame:
    """``events`` (with instance and ``at``) plus the top_hash and accuracy of the best model known by then, else null.

    The best of an instance changes only when a version is pushed. So every push gets the time
    until the next one, and an event joins the one push whose time it falls into.
    """
    candidates = metrics.filter((F.col("stage") == "evaluated") & F.col("instance").isNotNull() & F.col("accuracy").isNotNull())
    pushes = candidates.groupBy("instance", F.col("pushed_at").alias("since")).agg(F.max(F.struct("accuracy", "pushed_at", "top_hash")).alias("best"))
    in_time = Window.partitionBy("instance").orderBy("since")
    known = pushes.select(F.col("instance").alias("_instance"), "since", F.lead("since").over(in_time).alias("until"), F.max("best").over(in_time).alias("best"))
    then = (F.col("instance") == F.col("_instance")) & (F.col("at") >= F.col("since")) & (F.col("until").isNull() | (F.col("at") < F.col("until")))
    return events.join(known, then, "left").select(*events.columns, "best.top_hash", "best.accuracy")


def resolve_version(versions: DataFrame, package: str, top_hash: str | None) -> str:
    """The requested hash when it is listed for ``package``, else the package's latest.

    An unknown package or hash is an error, never a fall back.
    """
    mine = versions.filter(F.col("package") == package)
    if top_hash is not None:
        if not mine.filter(F.col("top_hash") == top_hash).limit(1).collect():
            raise LookupError(f"version {top_hash} is not listed for package {package}")
        return top_hash
    latest = mine.orderBy(F.col("pushed_at").desc(), F.col("top_hash").desc()).select("top_hash").limit(1).collect()
    if not latest:
        raise LookupError(f"package {package} has no versions")
    return latest[0].top_hash


def read_snapshot(versions: DataFrame, entries: DataFrame, package: str, top_hash: str | None = None,
                  prefix: str | None = None) -> DataFrame:
    """Entries of one version (latest when no hash), optionally under ``prefix/``."""
    chosen = resolve_version(versions, package, top_hash)
    rows = entries.filter(F.col("top_hash") == chosen)
    if prefix is not None:
        rows = rows.filter(F.col("logical_key").startswith(prefix.rstrip("/") + "/"))
    return (rows.dropDuplicates(["top_hash", "logical_key"])
            .select("top_hash", "logical_key", "size", "sha256", "physical_key"))


def resolve_model(versions: DataFrame, instance: str | None, top_hash: str | None = None,
                  package: str = MODEL_PACKAGE) -> DataFrame:
    """The model version a run uses: the pinned hash, else the instance's best evaluated model.

    One row ``instance, top_hash, source, accuracy``; an unlisted hash or an
    instance without an evaluated model is an error.
    """
    metrics = version_metrics(versions, package)
    spark = versions.sparkSession
    if top_hash is not None:
        rows = (metrics.filter(F.col("top_hash") == top_hash)
                .agg(F.count(F.lit(1)).alias("n"), F.max("accuracy").alias("accuracy")).collect())
        if not rows or rows[0].n == 0:
            raise LookupError(f"model version {top_hash} is not listed for {package}")
        acc = rows[0].accuracy
        return spark.createDataFrame([(instance, top_hash, "pinned", acc)],
                                     "instance string, top_hash string, source string, accuracy double")
    best = best_models(metrics).filter(F.col("instance") == F.lit(instance)).limit(1).collect()
    if not best:
        raise LookupError(f"no evaluated model for instance {instance!r}")
    return spark.createDataFrame([(instance, best[0].top_hash, "best", best[0].accuracy)],
                                 "instance string, top_hash string, source string, accuracy double")
