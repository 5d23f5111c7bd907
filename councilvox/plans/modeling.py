"""Jobs that train, score, evaluate and publish the speaker classifier."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import work_dir
from ..functions.chunks import DEFAULT_MAX_MS, DEFAULT_MIN_MS
from ..functions.hashing import DEFAULT_SEED
from ..ml.classifier import fit_classifier, load_model, predict, save_model
from ..ml.features import extract_features as features_of
from ..operators import catalog as cat
from ..operators.examples import check_label_coverage
from ..operators.scoring import evaluate_classifier
from ..sinks.datasets import read_dataset
from ..sinks.packages import PackageStore
from ..sources.tables import read_table
from . import training_data

log = logging.getLogger(__name__)
DEFAULT_INSTANCE = "velmora"


def with_features(dataset: DataFrame) -> DataFrame:
    """Dataset rows with ``features`` computed from their audio (audio dropped)."""
    return dataset.withColumn("features", features_of(F.col("audio"))).drop("audio")


def extract_features(spark: SparkSession, tables_dir: str, min_ms: int = DEFAULT_MIN_MS,
                     max_ms: int = DEFAULT_MAX_MS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each chunk of the prepared dataset with its fixed-length feature vector."""
    dataset = training_data.build_dataset(spark, tables_dir, min_ms, max_ms, seed)
    return with_features(dataset).select("chunk_id", "split", "label", "features")


def _prepared(spark: SparkSession, tables_dir: str, dataset_path: str | None) -> str:
    if dataset_path is None:
        dataset_path = work_dir(spark, "dataset")
        training_data.prepare_training_data(spark, tables_dir, dest=dataset_path)
    return dataset_path


def report_missing_labels(dataset: DataFrame, dest: str) -> DataFrame:
    """Write (and log) labels of test or valid that train lacks; returns them."""
    missing = check_label_coverage(dataset.drop("audio"))
    missing.write.mode("errorifexists").parquet(dest)
    written = dataset.sparkSession.read.parquet(dest)
    n = written.count()
    if n:
        log.warning("%d held-out (split, label) pairs have no train chunks; see %s", n, dest)
    return written


def train_model(spark: SparkSession, dataset_path: str, model_dir: str) -> tuple[DataFrame, str]:
    """Fit on the train split of a stored dataset and save the model under ``model_dir``."""
    dataset = read_dataset(spark, dataset_path)
    report_missing_labels(dataset, f"{model_dir}_label_coverage")
    train = with_features(dataset.filter(F.col("split") == "train")).select("label", "features").checkpoint()
    model = fit_classifier(train)
    save_model(model, model_dir)
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("n_train"))
    return counts, model_dir


def train_classifier(spark: SparkSession, tables_dir: str, dataset_path: str | None = None,
                     model_dir: str | None = None) -> DataFrame:
    """Fit and save the classifier; one row per train label with its chunk count."""
    dataset_path = _prepared(spark, tables_dir, dataset_path)
    model_dir = model_dir or f"{work_dir(spark, 'models')}/{cat.MODEL_FOLDER}"
    counts, _ = train_model(spark, dataset_path, model_dir)
    return counts


def score_split(spark: SparkSession, dataset_path: str, model_dir: str, split: str = "valid") -> DataFrame:
    """``chunk_id, label, prediction, p_true`` for one split of a stored dataset."""
    model = load_model(model_dir)
    rows = with_features(read_dataset(spark, dataset_path, split)).select("chunk_id", "label", "features")
    return predict(model, rows).select("chunk_id", "label", "prediction", "p_true")


def score_chunks(spark: SparkSession, tables_dir: str, split: str = "valid",
                 dataset_path: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Predicted label and true-label probability of each chunk of one split."""
    dataset_path = _prepared(spark, tables_dir, dataset_path)
    if model_dir is None:
        model_dir = f"{work_dir(spark, 'models')}/{cat.MODEL_FOLDER}"
        train_model(spark, dataset_path, model_dir)
    return score_split(spark, dataset_path, model_dir, split)


def _publish_folder(spark: SparkSession, store: PackageStore, model_dir: str, model_name: str,
                    message: str, instance: str | None) -> str:
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(model_dir)
             .select("path", "length", "content"))
    manifest = cat.build_model_manifest(files, model_name, keep_content=True)
    pushed = store.push(manifest, cat.MODEL_PACKAGE, message, instance, model_name)
    return pushed.collect()[0].top_hash


def train_and_evaluate(spark: SparkSession, tables_dir: str, dataset_path: str | None = None,
                       model_name: str = cat.MODEL_FOLDER, instance: str | None = DEFAULT_INSTANCE,
                       store_root: str | None = None) -> DataFrame:
    """Train, publish, evaluate on valid, publish again with the scores; return the second hash.

    Publishing before evaluation means a failed evaluation never loses the model.
    """
    start = datetime.now(timezone.utc).replace(microsecond=0, tzinfo=None).isoformat()
    dataset_path = _prepared(spark, tables_dir, dataset_path)
    model_dir = f"{work_dir(spark, 'models')}/{model_name}"
    train_model(spark, dataset_path, model_dir)
    store = PackageStore(spark, store_root or work_dir(spark, "package-store"))
    _publish_folder(spark, store, model_dir, model_name, cat.INITIAL_MESSAGE.format(start=start), instance)
    predictions = score_split(spark, dataset_path, model_dir, "valid")
    valid = read_dataset(spark, dataset_path, "valid").select("chunk_id", "label")
    # Chunks the model could not score count as wrong with p_true 0.
    scored = (valid.join(predictions.select("chunk_id", "prediction", "p_true"), "chunk_id", "left")
              .fillna({"p_true": 0.0}))
    m = evaluate_classifier(scored).collect()[0]
    message = cat.EVALUATED_MESSAGE.format(start=start, acc=m.accuracy, pre=m.precision,
                                           rec=m.recall, loss=m.loss)
    top_hash = _publish_folder(spark, store, model_dir, model_name, message, instance)
    return spark.createDataFrame([(top_hash, m.accuracy, m.precision, m.recall, m.loss)],
                                 "top_hash string, accuracy double, precision double, recall double, loss double")


def prepare_train_evaluate(spark: SparkSession, tables_dir: str, data_top_hash: str | None = None,
                           equalize: bool = False, model_name: str = cat.MODEL_FOLDER,
                           instance: str | None = DEFAULT_INSTANCE, store_root: str | None = None) -> DataFrame:
    """Prepare the dataset of one data version (latest when None), then train and evaluate.

    An unknown data hash is an error and trains nothing.
    """
    cat.resolve_version(read_table(spark, tables_dir, "package_versions"), cat.DATA_PACKAGE, data_top_hash)
    dataset_path = work_dir(spark, "dataset")
    training_data.prepare_training_data(spark, tables_dir, equalize=equalize, dest=dataset_path)
    return train_and_evaluate(spark, tables_dir, dataset_path, model_name, instance, store_root)
