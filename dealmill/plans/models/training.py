"""Shared model utilities: the train/holdout split, deterministic sums and model persistence."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dealmill.session import run_concurrently
from dealmill.sources.scratch import materialize
from dealmill.sources.tables import open_tables

HOLDOUT_MODULUS = 5


def is_held_out(id_column: str) -> Column:
    """Return whether a row is held out for evaluation. Unlike a random split, this is deterministic across runs."""
    return col(id_column) % HOLDOUT_MODULUS == 0


def exact_sum(value: Column) -> Column:
    """Sum values at nine decimal places. Unlike a floating-point sum, the result is independent of row order."""
    return F.sum(value.cast("decimal(18,9)")).cast("double")


def publish_model(
    output: str | None,
    name: str,
    model: PipelineModel | None,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    **model_tables: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Publish a model, ``<name>_predictions`` and ``<name>_quality`` as a single version.

    ``evaluate`` computes the quality metrics from the predictions. ``model_tables`` are additional tables that belong to
    the model. ``model`` is None if there was no training data. Returns the published predictions and quality tables.
    """
    spark = predictions.sparkSession
    tables = open_tables(spark, output)
    path = tables.new_folder(f"{name}_model") if model else None

    def predict() -> dict[str, DataFrame]:
        materialized = materialize(predictions)
        return {
            f"{name}_predictions": materialized,
            f"{name}_quality": evaluate(materialized),
        }

    results = run_concurrently(
        spark, {"results": predict, "model": lambda: model and model.save(path)}
    )["results"]
    published = tables.publish({**results, **model_tables}, **{f"{name}_model": path})
    return published[f"{name}_predictions"], published[f"{name}_quality"]


def load_model(spark: SparkSession, location: str, name: str) -> PipelineModel:
    """Load the latest model published under ``name`` at ``location``."""
    path = open_tables(spark, location).marks.get(f"{name}_model")
    if path is None:
        raise KeyError(f"There is no {name} model at {location}.")
    return PipelineModel.load(path)
