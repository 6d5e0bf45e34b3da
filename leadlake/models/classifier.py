"""Calibrated binary classifier shared by the lead models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.sources.scratch import cached

_NUM_HASH_FEATURES = 256


def predict_probability(
    train_df: DataFrame,
    scoring_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Fit a logistic regression on ``train_df`` and add ``probability`` to ``scoring_df``.

    The model predicts whether the boolean ``label`` is true. ``numeric_cols`` must not contain
    nulls. ``categorical_cols`` are hashed, so null and unseen values need no vocabulary.
    Regularization decreases as the training set grows. If either class is missing from the
    training set, every row gets the Laplace-smoothed positive rate.
    """
    hasher = FeatureHasher(
        inputCols=list(categorical_cols),
        categoricalCols=list(categorical_cols),
        outputCol="hashed",
        numFeatures=_NUM_HASH_FEATURES,
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, "hashed"], outputCol="features"
    )

    def encode_features(df: DataFrame) -> DataFrame:
        return assembler.transform(hasher.transform(df))

    with cached(
        encode_features(train_df).select("features", F.col("label").cast("double"))
    ) as examples:
        num_examples, num_positives = examples.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if num_positives in (0, num_examples):
            return scoring_df.withColumn(
                "probability", F.lit((num_positives + 1) / (num_examples + 2))
            )
        model = LogisticRegression(
            regParam=10 / num_examples, maxIter=30, tol=1e-4
        ).fit(examples)
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return model.transform(encode_features(scoring_df)).select(
        *scoring_df.columns, probability
    )
