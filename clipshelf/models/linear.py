"""Linear models over a few numeric features and categorical features of any cardinality.

Each categorical column is target-encoded as one feature, its *effect*: the category's mean label minus the
global mean, shrunk towards zero for rare categories. Encodings are stored as tables and applied with joins, so
only a few coefficients are ever held on one node, and fitting takes a few passes over the data.
"""

from dataclasses import dataclass
from typing import Literal

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when, zeroifnull

from clipshelf.functions.numbers import is_finite
from clipshelf.operators.joins import lookup
from clipshelf.operators.lineage import cached
from clipshelf.sources import files
from clipshelf.sources.workspace import Workspace


@dataclass(frozen=True)
class LinearModel:
    """Generalized linear model of the ``label`` column. A ``binomial`` model predicts the probability that it is 1.

    ``prior_rows`` is the smoothing strength: the row count at which a category's effect is shrunk by half.
    """

    name: str
    family: Literal["gaussian", "binomial"]
    numbers: tuple[str, ...]
    categories: tuple[str, ...]
    prior_rows: int = 30

    def fit_and_score(self, workspace: Workspace, examples: DataFrame) -> DataFrame:
        """Train on the examples that are not ``held_out``, save the model, and use it to score all examples.

        If there is no training data, no model is saved and every ``prediction`` is 0.
        """
        training_df = examples.filter("not held_out")
        (global_mean,) = training_df.agg(avg("label")).first()
        if global_mean is None:
            return examples.withColumn("prediction", lit(0.0))
        model_dir = files.next_numbered_path(
            workspace.spark, f"{workspace.store}/{self.name}/model="
        )
        for column in self.categories:
            effect = F.sum(col("label") - global_mean) / (count("*") + self.prior_rows)
            training_df.groupBy(column).agg(
                effect.alias(f"{column}_effect")
            ).write.parquet(f"{model_dir}/{column}")
        with cached(
            self._with_features(training_df, model_dir).select("features", "label")
        ) as features_df:
            regression = GeneralizedLinearRegression(
                family=self.family, regParam=1e-4, tol=1e-3
            )
            regression.fit(features_df).save(f"{model_dir}/coefficients")
        return self.score(examples, model_dir)

    def score(self, df: DataFrame, model_dir: str) -> DataFrame:
        """Add a ``prediction`` from the saved model. It is finite even for unseen categories and missing values."""
        model = GeneralizedLinearRegressionModel.load(f"{model_dir}/coefficients")
        return model.transform(self._with_features(df, model_dir)).select(
            *df.columns, "prediction"
        )

    def _with_features(self, df: DataFrame, model_dir: str) -> DataFrame:
        features = {}
        for column in self.numbers:
            is_known = is_finite(column)
            features[f"{column}_value"] = when(is_known, col(column)).otherwise(0.0)
            features[f"{column}_is_known"] = is_known
        for category_col in self.categories:
            df = lookup(
                df,
                df.sparkSession.read.parquet(f"{model_dir}/{category_col}"),
                [category_col],
            )
            features[f"{category_col}_effect"] = zeroifnull(f"{category_col}_effect")
        return VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(df.withColumns(features))
