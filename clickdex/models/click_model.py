"""Click probability model: logistic regression on an impression's host, ad, slot and device."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickdex.ads.rates import click_totals
from clickdex.functions.urls import extract_host

_FEATURES = ["host", "ad_id", "slot", "device"]
_PROBABILITY_EPSILON = 1e-9


def _with_features(impressions: DataFrame) -> DataFrame:
    return impressions.withColumn("host", extract_host("referrer"))


def train_click_model(
    impressions: DataFrame, num_features: int = 2**16, prior_precision: float = 4.0
) -> PipelineModel:
    """Train the click model on filtered impressions, which should already be materialized.

    Feature hashing gives the model a fixed size and avoids building a vocabulary. Each coefficient has a
    Gaussian prior with precision ``prior_precision``, which shrinks rare hosts and ads toward the average.
    """
    totals = click_totals(_with_features(impressions), *_FEATURES)
    # Add one featureless pseudo-observation per class to keep the fit finite when all labels are the same.
    prior = impressions.sparkSession.sql("SELECT 1 AS clicked, 1 AS unclicked")
    outcomes = F.stack(F.lit(2), F.lit(1.0), "clicked", F.lit(0.0), "unclicked").alias(
        "label", "weight"
    )
    examples = (
        totals.unionByName(prior, allowMissingColumns=True)
        .select(*_FEATURES, outcomes)
        .filter("weight > 0")
    )
    hasher = FeatureHasher(
        inputCols=_FEATURES,
        categoricalCols=["slot"],
        outputCol="features",
        numFeatures=num_features,
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=prior_precision / (impressions.count() + 2),
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression]).fit(examples)


def score_impressions(model: PipelineModel, impressions: DataFrame) -> DataFrame:
    """Add a click ``probability`` column, strictly between 0 and 1. Null and unseen feature values are allowed."""
    probability = vector_to_array(F.col("probability"))[1]
    clipped = F.least(
        F.greatest(probability, F.lit(_PROBABILITY_EPSILON)),
        F.lit(1 - _PROBABILITY_EPSILON),
    )
    return model.transform(_with_features(impressions)).select(
        *impressions.columns, clipped.alias("probability")
    )


def backtest(impressions: DataFrame, split_ts: int, model_path: str) -> DataFrame:
    """Train on materialized impressions before ``split_ts``, save the model, and score the later ones."""
    train_click_model(impressions.filter(F.col("ts") < split_ts)).save(model_path)
    # Reload the model: a newly trained one references its session, which Spark cannot always serialize for executors.
    scored = score_impressions(
        PipelineModel.load(model_path), impressions.filter(F.col("ts") >= split_ts)
    )
    return scored.select(
        "impression_id", (F.col("clicks") > 0).alias("clicked"), "probability"
    )
