"""A view-probability model: logistic regression on impression features, with MLlib.

Features are categorical: placement category, agent label, creative format
and UTC hour of the impression.  Each is indexed (unseen and missing values
get their own index) and one-hot encoded; optional crossed pairs can be
added.  Training and scoring are distributed MLlib stages, and L2
regularisation keeps rare categories from overfitting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("category", "cleanUA", "ad_format", "hour")
CROSSES: tuple[tuple[str, str], ...] = ()
MISSING = "(none)"


def with_feature_columns(df: DataFrame, features: Sequence[str] = FEATURES,
                         crosses: Sequence[tuple[str, str]] = CROSSES) -> tuple[DataFrame, list[str]]:
    """Feature columns as non-null strings, plus crossed pairs; returns the frame and column names."""
    cols = {f"f_{f}": F.coalesce(F.col(f).cast("string"), F.lit(MISSING)) for f in features}
    for a, b in crosses:
        cols[f"f_{a}_x_{b}"] = F.concat_ws("|", cols[f"f_{a}"], cols[f"f_{b}"])
    return df.withColumns(cols), list(cols)


def fit_view_model(train: DataFrame, feature_cols: Sequence[str], label: str = "label",
                   reg_param: float = 0.01) -> PipelineModel:
    indexed = [f"{c}_idx" for c in feature_cols]
    encoded = [f"{c}_vec" for c in feature_cols]
    stages = [
        StringIndexer(inputCols=list(feature_cols), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol=label, regParam=reg_param, maxIter=100),
    ]
    return Pipeline(stages=stages).fit(train)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``probability`` of the positive class as a double."""
    scored = model.transform(df)
    return scored.withColumn("probability", vector_to_array("probability").getItem(1)).drop(
        "features", "rawPrediction", "prediction"
    )
