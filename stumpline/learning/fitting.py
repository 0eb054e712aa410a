"""Fit an MLlib model on a training split and evaluate it on the holdout split."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit

from stumpline.sources.scratch import materialize
from stumpline.sources.warehouse import Warehouse, new_load_name

log = logging.getLogger(__name__)

_BINARY_METADATA = {"ml_attr": {"type": "binary"}}


@dataclass(frozen=True)
class HoldoutResult:
    """A model, its holdout predictions and their evaluation metric.

    ``model`` is None if training data was insufficient. ``value`` is None if there were no rows to evaluate.
    """

    model: Model | None
    predictions: DataFrame
    metric: str
    value: float | None


def with_feature_vector(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add the MLlib ``features`` vector, filling nulls with zero and marking booleans as binary attributes."""
    input_cols = {f"_{name}": expr for name, expr in features.items()}
    inputs_df = df.withColumns(input_cols)
    numeric_cols = (
        coalesce(col(name).cast("double"), lit(0.0)).alias(
            name, metadata=_BINARY_METADATA if dtype == "boolean" else None
        )
        for name, dtype in inputs_df.dtypes
        if name in input_cols
    )
    assembler = VectorAssembler(inputCols=list(input_cols), outputCol="features")
    return assembler.transform(inputs_df.select(*df.columns, *numeric_cols)).drop(
        *input_cols
    )


def positive_class_probability() -> Column:
    """Return a binary classifier's predicted probability of label 1."""
    return vector_to_array(col("probability"))[1]


def fit_and_predict(
    examples: DataFrame,
    features: Mapping[str, Column],
    estimator: Estimator,
    output_expr: Column,
    untrained: Column,
) -> tuple[Model | None, DataFrame]:
    """Fit ``label`` on the ``is_training`` rows and add an ``estimate`` column to the holdout rows.

    The estimate is ``output_expr`` evaluated on the model's output. It falls back to ``untrained``
    when the training set has fewer than two distinct labels.
    """
    features_df = materialize(with_feature_vector(examples, features), "examples")
    train_df = features_df.filter("is_training")
    holdout_df = features_df.filter(~col("is_training"))
    if train_df.agg(F.min("label") < F.max("label")).first()[0]:
        model = estimator.fit(train_df)
        _require_convergence(model)
        return model, model.transform(holdout_df).select(
            *examples.columns, output_expr.alias("estimate")
        )
    log.warning("too few training examples; giving the untrained estimate")
    return None, holdout_df.select(*examples.columns, untrained.alias("estimate"))


def _require_convergence(model: Model) -> None:
    if (
        isinstance(model, LogisticRegressionModel)
        and model.summary.totalIterations >= model.getMaxIter()
    ):
        raise ArithmeticError(
            f"the regression did not settle within {model.getMaxIter()} iterations"
        )


def evaluate_predictions(
    model: Model | None, predictions: DataFrame, metric: str, row_metric: Column
) -> HoldoutResult:
    """Compute and log the mean of ``row_metric`` over the predictions."""
    value = predictions.agg(avg(row_metric)).first()[0]
    log.info("held-out %s: %s", metric, value)
    return HoldoutResult(model, predictions, metric, value)


def append_model_report(
    warehouse: Warehouse, model_name: str, result: HoldoutResult
) -> None:
    """Append a model's holdout metric to the warehouse's model reports table."""
    report = warehouse.spark.range(0, 1, numPartitions=1).select(
        lit(model_name).alias("model"),
        lit(result.model is not None).alias("trained"),
        lit(result.metric).alias("metric"),
        lit(result.value).cast("double").alias("value"),
    )
    warehouse.model_reports.write(report, new_load_name())
