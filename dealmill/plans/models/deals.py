"""Linear models that predict a deal's sell-out probability and impute missing list prices."""

from __future__ import annotations

from functools import partial

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan,
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    isnotnull,
    lit,
    log,
    percentile_approx,
    try_divide,
    var_samp,
    zeroifnull,
)

from dealmill.functions.dates import MICROS_PER_HOUR, epoch_micros
from dealmill.plans.models.tags import (
    EFFECT_COLUMNS,
    fit_tag_effects,
    get_tagged_deals,
    with_tag_effects,
)
from dealmill.plans.models.training import exact_sum, is_held_out, publish_model
from dealmill.sources.scratch import materialize
from dealmill.sources.tables import Tables, open_tables

# Smoothing priors: each tag effect is shrunk as if the tag had this many extra deals with the mean label.
SELL_OUT_PRIOR = 20
MARKUP_PRIOR_WEIGHT = 2
# Ridge (L2) penalties. They are divided by the training row count, so they matter less as the catalog grows.
SELL_OUT_REGULARIZATION = 10
MARKUP_REGULARIZATION = 1
# Huber loss threshold: log markup errors above this are penalised linearly instead of quadratically.
HUBER_DELTA = 0.3
HUBER_ITERATIONS = 2


def sell_out_model(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train a logistic regression for sell-out probability, and score the held-out deals.

    Publishes the ``sell_out`` model and its ``sell_out_tags`` (see ``tags``). Metrics are the area under the ROC curve,
    the mean predicted probability and the actual sell-out rate.
    """
    is_training = ~is_held_out("id")
    deals = build_sell_out_inputs(open_tables(spark, source)).where(
        col("status").isin("live", "expired", "sold out")
    )
    deals = materialize(
        deals.withColumn("label", (col("status") == "sold out").cast("double"))
    )
    training_count, residual = _compute_count_and_residual(deals.where(is_training))

    model = None
    artifacts = {}
    held_out = deals.where(~is_training)
    probability = lit(0.5)
    if training_count:
        artifacts["sell_out_tags"] = fit_tag_effects(
            deals.where(is_training), residual, lit(1), SELL_OUT_PRIOR
        )
        deals = materialize(
            with_tag_effects(deals, artifacts["sell_out_tags"], is_training)
        )
        reg_param = SELL_OUT_REGULARIZATION / training_count
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=reg_param, maxIter=6, tol=0.01
        )
        model = _fit_pipeline(
            regression, deals.where(is_training), list(_sell_out_features())
        )
        held_out = model.transform(deals.where(~is_training))
        probability = F.round("prediction", 6)
    predictions = held_out.select(
        "id", (col("label") == 1).alias("sold_out"), probability.alias("probability")
    )
    return publish_model(
        output, "sell_out", model, predictions, _evaluate_sell_out_model, **artifacts
    )[0]


def list_price_model(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate the list price for held-out deals and for deals that are missing one.

    Fits a robust regression on the log markup over the sale price to limit the influence of outliers. If other deals
    for the item have a list price, their mean is blended with the prediction by inverse-variance weighting. Publishes
    the ``list_price`` model with its ``list_price_tags`` and ``item_list_prices``, and reports the mean absolute log
    error against a baseline that applies the median markup to every deal.
    """
    is_training = isnotnull("label") & ~is_held_out("id")
    deals = materialize(
        build_list_price_inputs(open_tables(spark, source)).withColumn(
            "label", _log_markup()
        )
    )
    training = deals.where(is_training)
    to_score = deals.where(~is_training)
    training_count, residual = _compute_count_and_residual(training)

    model = None
    artifacts = {}
    scored = to_score.withColumn("estimate", col("sale_price").cast("double"))
    if training_count:
        tag_effects = fit_tag_effects(
            training, residual, _huber_weight(residual), MARKUP_PRIOR_WEIGHT
        )
        training = materialize(with_tag_effects(training, tag_effects, is_training))
        regression = LinearRegression(
            solver="normal",
            weightCol="weight",
            regParam=MARKUP_REGULARIZATION / training_count,
        )
        weighted = training.withColumn("weight", _huber_weight(residual))
        for _ in range(HUBER_ITERATIONS):
            model = _fit_pipeline(regression, weighted, ["price_level"])
            weight = _huber_weight(col("label") - col("prediction")).alias("weight")
            weighted = model.transform(training).select(*training.columns, weight)
        item_prices = _aggregate_item_list_prices(
            weighted, model.stages[-1].summary.meanSquaredError
        )
        artifacts = {"list_price_tags": tag_effects, "item_list_prices": item_prices}
        scored = estimate_list_prices(to_score, model, tag_effects, item_prices)
    predictions = scored.select("id", "sale_price", "list_price", "estimate")
    return publish_model(
        output,
        "list_price",
        model,
        predictions,
        partial(_evaluate_list_price_model, training),
        **artifacts,
    )[0]


def estimate_list_prices(
    inputs: DataFrame,
    model: PipelineModel,
    tag_effects: DataFrame,
    item_prices: DataFrame,
) -> DataFrame:
    """Add ``estimate`` to ``build_list_price_inputs`` rows using a published model, its tag effects and item prices."""
    predicted_log_price = col("price_level") + col("prediction")
    correction = zeroifnull(col("trust") * (col("known_level") - predicted_log_price))
    estimate = greatest(F.round(exp(predicted_log_price + correction), 2), lit(0.01))
    predictions = model.transform(with_tag_effects(inputs, tag_effects))
    return predictions.join(item_prices, "id_items", "left").withColumn(
        "estimate", estimate
    )


def build_sell_out_inputs(catalog: Tables) -> DataFrame:
    """Return all deals with the ``sell_out`` model's input columns, except those added by ``with_tag_effects``."""
    features = [expr.alias(name) for name, expr in _sell_out_features().items()]
    return get_tagged_deals(catalog).select("id", "status", "tags", *features)


def build_list_price_inputs(catalog: Tables) -> DataFrame:
    """Return deals that have a positive sale price, with the columns required by ``estimate_list_prices``."""
    deals = get_tagged_deals(catalog).where(col("sale_price") > 0)
    return deals.select(
        "id",
        "id_items",
        "sale_price",
        "list_price",
        "tags",
        log("sale_price").alias("price_level"),
    )


def _log_markup() -> Column:
    """Return ``log(list_price / sale_price)``, or null unless both prices are positive."""
    return log("list_price") - log("sale_price")


def _compute_count_and_residual(training: DataFrame) -> tuple[int, Column]:
    """Return the training row count and an expression for the label minus the training mean."""
    row_count, label_sum = training.agg(count("*"), exact_sum(col("label"))).first()
    return row_count, col("label") - (label_sum / row_count if row_count else 0)


def _huber_weight(residual: Column) -> Column:
    """Return the sample weight that makes weighted least squares minimise the Huber loss."""
    return HUBER_DELTA / greatest(F.abs(residual), lit(HUBER_DELTA))


def _sell_out_features() -> dict[str, Column]:
    hours = (
        epoch_micros(col("timestamp_expires")) - epoch_micros(col("timestamp_inserted"))
    ) / MICROS_PER_HOUR
    # The arctangent preserves the order of markups while bounding the influence of outliers.
    features = {
        "markup": atan(_log_markup()),
        "price_level": log("sale_price"),
        "duration": log(hours),
    }
    return {
        **{name: coalesce(expr, lit(0.0)) for name, expr in features.items()},
        **{
            f"{name}_unknown": expr.isNull().cast("double")
            for name, expr in features.items()
        },
    }


def _fit_pipeline(
    regression: Estimator, training: DataFrame, feature_cols: list[str]
) -> PipelineModel:
    assembler = VectorAssembler(
        inputCols=[*feature_cols, *EFFECT_COLUMNS], outputCol="features"
    )
    return Pipeline(stages=[assembler, regression]).fit(training)


def _aggregate_item_list_prices(
    training: DataFrame, model_variance: float
) -> DataFrame:
    """Return each item's weighted mean log list price and ``trust``, its 0-1 blend weight against the regression."""
    log_price = log("list_price")
    weight = col("weight")
    mean_log_price = (exact_sum(weight * log_price) / exact_sum(weight)).alias(
        "known_level"
    )
    item_stats = materialize(
        training.where(isnotnull("id_items"))
        .groupBy("id_items")
        .agg(
            mean_log_price,
            var_samp(log_price).alias("variance"),
            exact_sum(weight).alias("deals"),
        )
    )
    variance_of_mean = item_stats.agg(avg("variance")).scalar() / col("deals")
    blend_weight = try_divide(lit(model_variance), variance_of_mean + model_variance)
    return item_stats.select("id_items", "known_level", blend_weight.alias("trust"))


def _evaluate_sell_out_model(predictions: DataFrame) -> DataFrame:
    labelled = predictions.withColumn("label", col("sold_out").cast("double"))
    return labelled.agg(
        count("*").alias("held_out"),
        lit(
            BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
                labelled
            )
        ).alias("area_under_roc"),
        avg("probability").alias("mean_probability"),
        avg("label").alias("sold_out_share"),
    )


def _evaluate_list_price_model(
    training: DataFrame, predictions: DataFrame
) -> DataFrame:
    median_markup = training.agg(percentile_approx("label", 0.5)).scalar()
    errors = predictions.where(col("list_price") > 0).select(
        F.abs(log("estimate") - log("list_price")).alias("own"),
        F.abs(log("sale_price") + median_markup - log("list_price")).alias("baseline"),
    )
    return errors.agg(
        count("*").alias("held_out"),
        avg("own").alias("error"),
        avg("baseline").alias("baseline_error"),
    )
