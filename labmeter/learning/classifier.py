"""A persisted logistic regression model over named numeric features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Classifier:
    """A model saved at ``path``. Training and scoring share no other state, so they can be separate jobs."""

    path: str
    features: Sequence[str]

    def train(self, train_df: DataFrame, label_col: str) -> None:
        """Fit the model to the boolean column ``label_col`` and save it.

        One all-zero example per class is added as a prior, so that a lab with empty or single-class
        training data still gets a model with finite odds.
        """
        observed_df = train_df.select(F.col(label_col).cast("double"), *self.features)
        zero_features = [F.lit(0.0)] * len(self.features)
        prior_df = train_df.sparkSession.range(2, numPartitions=1).select(
            "id", *zero_features
        )
        estimator = LogisticRegression(labelCol=label_col, regParam=1e-3, tol=1e-4)
        estimator.fit(self._with_vector(observed_df.union(prior_df))).save(self.path)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability``, the saved model's predicted probability of the positive class."""
        predictions = LogisticRegressionModel.load(self.path).transform(
            self._with_vector(df)
        )
        return predictions.select(
            *df.columns, vector_to_array(F.col("probability"))[1].alias("probability")
        )

    def _with_vector(self, df: DataFrame) -> DataFrame:
        return df.withColumn("features", array_to_vector(F.array(*self.features)))
