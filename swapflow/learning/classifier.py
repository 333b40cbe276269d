"""Train, save and apply a logistic regression over named feature expressions.

Features should be centered so that 0 is a typical value, because nulls are imputed with 0.
"""

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, log1p

from swapflow.functions.columns import ColumnOrName, as_column
from swapflow.storage.warehouse import Warehouse

Features = Mapping[str, Column]


def log_scale(value: ColumnOrName, typical: float = 0.0) -> Column:
    """Return `log1p` of the absolute value, shifted so that `typical` maps to 0."""
    return log1p(F.abs(as_column(value).cast("double"))) - log1p(lit(typical))


def _feature_vector(features: Features) -> Column:
    values = [coalesce(value.cast("double"), lit(0.0)) for value in features.values()]
    return array_to_vector(array(*values)).alias("features")


def train_classifier(
    df: DataFrame,
    features: Features,
    warehouse: Warehouse,
    model_name: str,
    penalty: float,
) -> str:
    """Fit a model to the binary `label` in `df`, save it as a new version, and return its path.

    One all-zero example per class is added as a prior. This keeps every probability strictly
    between 0 and 1, even if the training data is empty or contains only one class.
    """
    zero_vector = _feature_vector(dict.fromkeys(features, lit(0)))
    prior = df.sparkSession.range(2, numPartitions=1).select(
        col("id").alias("label"), zero_vector
    )
    training_df = df.select("label", _feature_vector(features)).union(prior)
    model = LogisticRegression(family="binomial", regParam=penalty, tol=1e-4).fit(
        training_df
    )

    path = warehouse.path(
        "models", model_name, f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
    )
    model.save(path)
    return path


def with_probability(
    df: DataFrame, features: Features, model_path: str, output_col: str
) -> DataFrame:
    """Score `df` with the saved model, adding the positive-class probability as `output_col`."""
    model = LogisticRegressionModel.load(model_path)
    scored = model.transform(df.select("*", _feature_vector(features)))
    return scored.select(
        *df.columns, vector_to_array(col("probability"))[1].alias(output_col)
    )
