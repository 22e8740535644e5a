"""Logistic regression that handles nulls, unseen categories and high-cardinality columns.

Every category is hashed into a sparse vector, so rare categories get a weight instead of being dropped.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.concurrency import run_in_parallel
from clickledger.operators.frames import create_literal_df, union_by_name
from clickledger.sources.scratch import materialize

HASHED_FEATURES_SETTING = "spark.clickledger.hashedFeatures"
DEFAULT_HASHED_FEATURES = 1 << 17

# L2 penalty expressed as an equivalent number of rows. Shrinks rare categories towards the average.
_PRIOR_STRENGTH = 20.0

_VECTOR, _CHANCES = "_vector", "_chances"


@dataclass(frozen=True)
class Features:
    """A model's categorical and numeric input features. Numeric features should have roughly unit scale."""

    categories: Mapping[str, Column]
    numbers: Mapping[str, Column]

    def columns(self) -> dict[str, Column]:
        """Return the hasher's input columns, including a categorical null indicator for every feature."""
        all_features = {**self.categories, **self.numbers}
        return {
            **{
                f"_category_{name}": value.cast("string")
                for name, value in self.categories.items()
            },
            **{
                f"_number_{name}": value.cast("double")
                for name, value in self.numbers.items()
            },
            **{
                f"_no_{name}": F.when(value.isNull(), "")
                for name, value in all_features.items()
            },
        }


@dataclass(frozen=True)
class Classifier:
    """One logistic regression per target, all sharing the same hashed features."""

    features: Features
    hasher: FeatureHasher
    models: Sequence[LogisticRegressionModel]

    @classmethod
    def fit(cls, df: DataFrame, features: Features, *targets: Column) -> "Classifier":
        """Fit one logistic regression per boolean target, excluding rows where any target is null."""
        spark = df.sparkSession
        feature_columns = features.columns()
        labels = {
            f"_outcome_{index}": target.cast("int")
            for index, target in enumerate(targets)
        }
        train_df = (
            df.withColumns(feature_columns | labels)
            .select(*feature_columns, *labels)
            .dropna(subset=list(labels))
        )
        # Add a featureless row per class so that an absent class gets a low probability instead of causing an error.
        dummy_df = create_literal_df(
            spark, (dict.fromkeys(labels, label_value) for label_value in (0, 1))
        )
        num_features = int(
            spark.conf.get(HASHED_FEATURES_SETTING, str(DEFAULT_HASHED_FEATURES))
        )
        hasher = FeatureHasher(
            numFeatures=num_features, inputCols=list(feature_columns), outputCol=_VECTOR
        )
        encoded_df = materialize(
            hasher.transform(union_by_name(train_df, dummy_df)).select(_VECTOR, *labels)
        )
        make_estimator = partial(
            LogisticRegression,
            featuresCol=_VECTOR,
            probabilityCol=_CHANCES,
            predictionCol="",
            rawPredictionCol="",
            regParam=_PRIOR_STRENGTH / encoded_df.count(),
            standardization=False,
            tol=1e-4,
        )
        fit_actions = (
            partial(make_estimator(labelCol=label).fit, encoded_df) for label in labels
        )
        return cls(features, hasher, run_in_parallel(spark, *fit_actions))

    def score(self, df: DataFrame, *output_columns: str) -> DataFrame:
        """Add a predicted probability column for each target, named by `output_columns`."""
        scored_df = self.hasher.transform(df.withColumns(self.features.columns()))
        for name, model in zip(output_columns, self.models, strict=True):
            scored_df = (
                model.transform(scored_df)
                .withColumn(name, vector_to_array(F.col(_CHANCES))[1])
                .drop(_CHANCES)
            )
        return scored_df.select(*df.columns, *output_columns)


def normalize_category(column: str) -> Column:
    """Trim and lowercase a categorical column."""
    return F.lower(F.trim(column))


def log_scale(value: Column | str) -> Column:
    """Apply asinh, a log-like transform that handles zero, negative and very large values."""
    return F.asinh(value)
