"""A generalized linear model over feature expressions, persisted between training and scoring."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, when

from chartlake.scratch import materialize


@dataclass(frozen=True)
class Regression:
    """Predicts `label` from `features`. `family` is `binomial` for probabilities, else `gaussian`.

    Fitting converges to a unique optimum in a few iterations, so the model does not depend on how
    the examples are partitioned. With no training data it predicts the `untrained` default.
    """

    family: str
    untrained: float

    def train(self, examples: DataFrame, location: str) -> None:
        """Fit the model and save it to `location`, which must not already exist."""
        examples = materialize(examples.select("features", col("label").cast("double")))
        PipelineModel([self._fitted(examples)]).save(location)

    def predict(self, examples: DataFrame, location: str) -> DataFrame:
        """Add a `prediction` column using the model saved at `location`."""
        return PipelineModel.load(location).transform(examples)

    def _fitted(self, examples: DataFrame) -> Transformer:
        count, min_label, max_label = examples.agg(
            F.count("*"), F.min("label"), F.max("label")
        ).first()
        if min_label != max_label:
            # Regularization has the weight of one example, so it only matters for small datasets.
            estimator = GeneralizedLinearRegression(
                family=self.family, regParam=1 / count, tol=1e-5
            )
            return estimator.fit(examples)
        constant = ((min_label or 0) * count + self.untrained) / (count + 1)
        return SQLTransformer(
            statement=f"SELECT *, {constant!r}D AS prediction FROM __THIS__"
        )


def assemble_features(*values: Column) -> Column:
    """Build the `features` vector, filling nulls with 0 so that no example is dropped."""
    imputed = [coalesce(value.cast("double"), lit(0.0)) for value in values]
    return array_to_vector(array(*imputed)).alias("features")


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip `value` to [`lower`, `upper`], preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)
