"""Logistic regression on named columns, shared by the classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from footfall.runtime import create_scratch_folder

_HASHED_FEATURES = 4096
# L2 regularization strength, as an equivalent number of rows. It only matters for rare categories.
_PRIOR_STRENGTH = 5.0


def fit_and_score(
    train_df: DataFrame, test_df: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Fit on ``train_df`` and add the probability of boolean ``label_col`` to ``test_df`` as ``score``.

    Numeric columns should be roughly unit scale. String columns are categorical, and nulls are
    treated as missing. If the training data lacks either class, every row gets the Laplace-smoothed
    positive rate.
    """
    num_rows, num_positives = train_df.selectExpr(
        "count(*)", f"count_if({label_col})"
    ).first()
    if num_positives in (0, num_rows):
        return test_df.withColumn("score", lit((num_positives + 1) / (num_rows + 2)))

    hash_features = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=_HASHED_FEATURES
    ).transform
    estimator = LogisticRegression(
        regParam=_PRIOR_STRENGTH / num_rows, standardization=False, maxIter=30
    )
    model = estimator.fit(
        hash_features(train_df).withColumn("label", expr(f"double({label_col})"))
    )
    score = vector_to_array(col("probability"))[1].alias("score")
    # A fitted model's training summary references the SparkSession, which cannot be serialized to
    # tasks once it has observed metrics. Saving and reloading the model drops the summary.
    path = f"{create_scratch_folder(test_df.sparkSession, 'model')}/logistic"
    model.write().session(test_df.sparkSession).save(path)
    reloaded_model = (
        LogisticRegressionModel.read().session(test_df.sparkSession).load(path)
    )
    return reloaded_model.transform(hash_features(test_df)).select(
        *test_df.columns, score
    )
