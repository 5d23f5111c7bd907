"""Training data as published versions: many folders in one version, and datasets rebuilt from exactly one.

A dataset made from the current folders changes whenever someone moves a clip. One made
from a version reads the version's own files from the package store, so it can be built again
at any time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ship_package, work_dir
from ..operators import catalog as cat
from ..sinks.datasets import read_dataset, write_dataset
from ..sinks.files import read_bytes
from ..sinks.packages import PackageStore
from .training_data import ArchiveAudio, build_dataset

TRAINING_FOLDERS = ("file:/data/gecko/annotations", "file:/data/gecko/audio", "file:/data/training-data/diarized")
ANNOTATION_FOLDER = TRAINING_FOLDERS[0]


def publish_folders(store: PackageStore, files: DataFrame, folders: Sequence[str] = TRAINING_FOLDERS,
                    message: str = cat.DATA_MESSAGE.format(commit="unknown"), package: str = cat.DATA_PACKAGE) -> str:
    """Publish all ``files`` (path, length, content) under the ``folders`` as one version and return its hash.

    A logical key starts with its folder's last component. Two files with one key are an
    error, and nothing is published then; so are two folders with one name that share a file's name.
    """
    manifests = [cat.build_manifest(files, folder, keep_content=True) for folder in folders]
    every = manifests[0]
    for manifest in manifests[1:]:
        every = every.unionByName(manifest)
    return store.push(every, package, message).first().top_hash


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, uri in zip(*(batch[name].to_pylist() for name in ("path", "physical_key"))):
            # One file at a time, since each may be a whole recording.
            data = read_bytes(uri)
            if data is None:
                raise FileNotFoundError(f"the store lacks {uri}, the content of {path}")
            yield pa.RecordBatch.from_pydict({"path": [path], "length": pa.array([len(data)], pa.int64()), "content": pa.array([data], pa.binary())})


def version_files(store: PackageStore, top_hash: str, folders: Sequence[str] = TRAINING_FOLDERS, package: str = cat.DATA_PACKAGE) -> DataFrame:
    """The files of a version (path, length, content) under the paths they were published from, read from the store.

    A file whose content the store lacks ends the job: a dataset without it would be another one.
    """
    ship_package(store.spark)
    entries = cat.read_snapshot(store.versions(), store.entries(), package, top_hash)
    path = F.lit(None).cast("string")
    for folder in folders:
        parent, name = folder.rstrip("/").rsplit("/", 1)
        path = F.when(F.startswith("logical_key", F.lit(name + "/")), F.concat(F.lit(parent + "/"), F.col("logical_key"))).otherwise(path)
    wanted = entries.select(path.alias("path"), "physical_key").where("path is not null")
    return wanted.repartition("path").mapInArrow(_fetch, "path string, length long, content binary")


def prepare_pinned_dataset(spark: SparkSession, store_root: str, top_hash: str | None = None,
                           folders: Sequence[str] = TRAINING_FOLDERS, dest: str | None = None) -> DataFrame:
    """Build, store and read back the training dataset of one data version, the latest when ``top_hash`` is None.

    Clip ranks, pairs and splits depend on the version's files alone, whatever the folders hold now. Rows carry
    the version's ``top_hash``. An unknown hash is an error and writes nothing.
    """
    store = PackageStore(spark, store_root)
    chosen = cat.resolve_version(store.versions(), cat.DATA_PACKAGE, top_hash)
    files = version_files(store, chosen, folders)
    annotated = F.col("path").startswith(ANNOTATION_FOLDER + "/")
    inputs = ArchiveAudio.of(files.where(annotated).withColumn("content", F.col("content").cast("string")), files.where(~annotated))
    dest = dest or work_dir(spark, "pinned-dataset")
    write_dataset(build_dataset(spark, inputs=inputs), dest)
    return read_dataset(spark, dest).select(F.lit(chosen).alias("top_hash"), "*")
