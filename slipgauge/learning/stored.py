"""Persist fitted models and their evaluation metrics in the warehouse."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from slipgauge.learning.predictor import Predictor
from slipgauge.session import checkpoint
from slipgauge.sources.warehouse import Version, Warehouse


def train_and_publish(
    predictor: Predictor, examples: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Fit a model, publish it with its metrics, and return the examples with predictions."""
    examples = checkpoint(examples)
    weighted_examples = predictor.pool(examples)
    model = predictor.fit(weighted_examples)
    folder = warehouse.draft(predictor.name)
    model.save(warehouse.path(predictor.name, folder))
    warehouse.write(
        f"{predictor.name}Quality",
        predictor.assess(model, weighted_examples),
        label=folder,
    )
    warehouse.publish(predictor.name, Version(folder))
    return predictor.predict(model, examples).drop(*predictor.inputs)


def predict_with_stored_model(
    predictor: Predictor, examples: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Apply the stored model to new examples, which may be unlabelled."""
    model = PipelineModel.load(warehouse.location(predictor.name))
    return predictor.predict(model, examples).drop(*predictor.inputs)
