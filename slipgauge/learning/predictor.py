"""Train, apply and evaluate a linear model on a DataFrame of examples.

Examples have a boolean ``held_out`` column and a label that is null where it is not known yet.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    FeatureHasher,
    SQLTransformer,
    VarianceThresholdSelector,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    expr,
    floor,
    sqrt,
    try_divide,
)
from pyspark.sql.types import NumericType

from slipgauge.session import checkpoint

# When computing ROC AUC, probabilities that agree to this many decimal places count as tied.
_AUC_DECIMAL_PLACES = 4


@dataclass(frozen=True)
class Predictor:
    """A logistic (``binary``) or linear ridge regression of ``label`` on ``inputs``.

    String inputs are categorical. Numeric inputs should have roughly unit scale, because one
    ``ridge`` penalty applies to all coefficients. It is divided by the number of examples, so it
    weakens as the data grow while still regularising rare categories. Null inputs contribute
    nothing.

    Categories are hashed, so no vocabulary is collected and unseen values need none. There are
    ``slots_per_category`` hash buckets per category seen in training, so at any cardinality only
    about one category in that many collides. Each numeric input has its own coefficient.
    """

    name: str
    inputs: tuple[str, ...]
    label: str
    output: str
    binary: bool
    ridge: float
    slots_per_category: int = 64

    def pool(self, examples: DataFrame) -> DataFrame:
        """Aggregate identical labelled examples into one row, with their count as ``weight``."""
        labelled = examples.dropna(subset=self.label)
        groups = labelled.groupBy(
            "held_out", *self.inputs, col(self.label).alias("label")
        )
        return checkpoint(groups.agg(count("*").cast("double").alias("weight")))

    def fit(self, weighted_examples: DataFrame) -> PipelineModel:
        """Fit a model on the weighted examples that are not held out.

        With no examples, or only one distinct label, the model predicts a constant: that label or,
        for a probability, the positive rate smoothed with a pseudocount of 0.5 per class.
        """
        train_df = weighted_examples.where("NOT held_out").fillna(0, self.inputs)
        numeric_cols = [
            n
            for n in self.inputs
            if isinstance(weighted_examples.schema[n].dataType, NumericType)
        ]
        categorical_cols = [name for name in self.inputs if name not in numeric_cols]
        num_examples, min_label, max_label, *cardinalities = train_df.agg(
            F.sum("weight"),
            F.min("label"),
            F.max("label"),
            *map(approx_count_distinct, categorical_cols),
        ).first()
        if min_label == max_label:
            num_examples = num_examples or 0
            label = float(min_label or 0)
            constant = (
                (num_examples * label + 0.5) / (num_examples + 1)
                if self.binary
                else label
            )
            statement = f"SELECT *, double({constant}) AS prediction FROM __THIS__"
            return PipelineModel([SQLTransformer(statement=statement)])

        num_buckets = self.slots_per_category * max(sum(cardinalities), 1)
        params = {
            "regParam": self.ridge / num_examples,
            "standardization": False,
            "tol": 1e-4,
        }
        regression = LogisticRegression() if self.binary else LinearRegression()
        stages = [
            FeatureHasher(
                inputCols=categorical_cols, outputCol="hashed", numFeatures=num_buckets
            ),
            VarianceThresholdSelector(featuresCol="hashed", outputCol="used_slots"),
            VectorAssembler(
                inputCols=[*numeric_cols, "used_slots"], outputCol="features"
            ),
            regression.setParams(weightCol="weight", **params),
        ]
        return Pipeline(stages=stages).fit(train_df)

    def predict(self, model: PipelineModel, examples: DataFrame) -> DataFrame:
        """Add the ``output`` column: the positive-class probability or the predicted value."""
        predictions = model.transform(examples.fillna(0, self.inputs))
        has_probability = "probability" in predictions.columns
        estimate = (
            vector_to_array(col("probability"))[1]
            if has_probability
            else col("prediction")
        )
        return predictions.select(*examples.columns, estimate.alias(self.output))

    def assess(self, model: PipelineModel, weighted_examples: DataFrame) -> DataFrame:
        """Evaluate the model on weighted examples, returning one row per ``held_out`` value."""
        predictions = self.predict(model, weighted_examples).withColumnRenamed(
            self.output, "estimate"
        )
        return _compute_auc(predictions) if self.binary else _compute_rmse(predictions)


def _weighted_mean(expression: str) -> Column:
    return expr(f"sum(weight * ({expression})) / sum(weight)")


def _summarise_predictions(predictions: DataFrame, *metrics: Column) -> DataFrame:
    return predictions.groupBy("held_out").agg(
        F.sum("weight").cast("bigint").alias("examples"),
        _weighted_mean("label").alias("mean_label"),
        _weighted_mean("estimate").alias("mean_estimate"),
        *metrics,
    )


def _compute_auc(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC from a fixed-size histogram of the predicted probabilities."""
    score_bin = floor(col("estimate") * 10**_AUC_DECIMAL_PLACES).alias("level")
    histogram = predictions.groupBy("held_out", score_bin).agg(
        _weighted_mean("label").alias("label"),
        _weighted_mean("estimate").alias("estimate"),
        F.sum("weight").alias("weight"),
    )
    positives = expr("weight * label")
    negatives = expr("weight * (1 - label)")
    cumulative_window = Window.partitionBy("held_out").orderBy("level")
    negatives_below = F.sum(negatives).over(cumulative_window) - negatives / 2
    auc = try_divide(F.sum("wins"), F.sum(positives) * F.sum(negatives))
    ranked = histogram.withColumn("wins", positives * negatives_below)
    return _summarise_predictions(ranked, auc.alias("area_under_roc"))


def _compute_rmse(predictions: DataFrame) -> DataFrame:
    """Compute the RMSE of the model and of a baseline that always predicts the training mean."""
    training_mean = (
        predictions.where("NOT held_out").select(_weighted_mean("label")).scalar()
    )
    return _summarise_predictions(
        predictions.withColumn("baseline", training_mean),
        sqrt(_weighted_mean("pow(estimate - label, 2)")).alias("rmse"),
        sqrt(_weighted_mean("pow(baseline - label, 2)")).alias("baseline_rmse"),
    )
