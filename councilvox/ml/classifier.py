"""The speaker classifier: an MLlib pipeline over chunk features.

Stages: ``StringIndexer`` (labels in code-point order, so an arg-max tie goes to
the smaller label), ``StandardScaler`` and multinomial ``LogisticRegression``.
Each optimiser iteration is one distributed aggregation; only coefficients
return to the driver. Scoring is a ``transform`` with the model broadcast to
executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ITER = 30
DEFAULT_REG_PARAM = 0.01


def fit_classifier(train: DataFrame, max_iter: int = DEFAULT_MAX_ITER,
                   reg_param: float = DEFAULT_REG_PARAM) -> PipelineModel:
    """Fit on ``label, features`` rows (features as ``array<double>``)."""
    data = train.filter(F.col("features").isNotNull()).select(
        "label", array_to_vector("features").alias("fv"))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="label", outputCol="label_idx", stringOrderType="alphabetAsc"),
        StandardScaler(inputCol="fv", outputCol="fs", withMean=True, withStd=True),
        LogisticRegression(featuresCol="fs", labelCol="label_idx", family="multinomial",
                           maxIter=max_iter, regParam=reg_param, probabilityCol="probability"),
    ])
    return pipeline.fit(data)


def model_labels(model: PipelineModel) -> list[str]:
    """The model's labels, in probability-vector order."""
    return list(model.stages[0].labels)


def _probabilities(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scaler, lr = model.stages[1], model.stages[2]
    data = rows.withColumn("fv", array_to_vector("features"))
    scored = lr.transform(scaler.transform(data))
    return scored.withColumn("_p", vector_to_array("probability")).drop("fv", "fs", "rawPrediction",
                                                                        "probability", "prediction")


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` plus ``prediction`` (most probable label, ties to the smaller) and ``p_true``
    (probability of the row's ``label``, 0 when the model lacks it)."""
    labels = F.array(*[F.lit(x) for x in model_labels(model)])
    scored = _probabilities(model, rows.filter(F.col("features").isNotNull()))
    best = F.array_position(F.col("_p"), F.array_max(F.col("_p")))
    true_pos = F.array_position(labels, F.col("label"))
    return (scored.withColumn("prediction", F.element_at(labels, best.cast("int")))
            .withColumn("p_true", F.when(true_pos > 0, F.element_at(F.col("_p"), true_pos.cast("int")))
                        .otherwise(F.lit(0.0)))
            .drop("_p"))


def label_scores(model: PipelineModel, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Long-form probabilities: one row per input row and model label (``label, score``)."""
    labels = F.array(*[F.lit(x) for x in model_labels(model)])
    scored = _probabilities(model, rows.filter(F.col("features").isNotNull()))
    exploded = scored.select(*keys, F.posexplode("_p").alias("_i", "score"))
    return exploded.select(*keys, F.element_at(labels, (F.col("_i") + 1).cast("int")).alias("label"), "score")


def save_model(model: PipelineModel, path: str) -> str:
    """Save to a new folder; an existing model at ``path`` is never replaced."""
    model.write().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
