"""Predict a trip's outcome from its first snapshot.

A run is a trip id on one UTC day. Runs before `split_day` form the training set. The rest are
returned with predicted and actual outcomes, so the model can be evaluated on held-out days.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    struct,
)

from railpulse.functions.delays import is_major_delay
from railpulse.functions.times import ingestion_date
from railpulse.operators.filters import filter_not_null
from railpulse.reports.running import RUN_KEY
from railpulse.scratch import materialize

# Some delays in the feed are off by a whole day. To limit the influence of these outliers, features
# grow logarithmically beyond the first scale, and residuals beyond the second are downweighted.
FEATURE_SCALE_SEC = 600
ERROR_SCALE_SEC = 60
REWEIGHTING_ITERATIONS = 3

PENALTY = 0.001
MAX_ITERATIONS = 25


def trip_end_delay_model(trips: DataFrame, split_day: date) -> DataFrame:
    """Predict the max delay in a run's last snapshot with a linear model of the change in delay.

    If there is no training data, predict no change from the first snapshot.
    """
    delay_change = col("end_delay") - col("start_delay").cast("double")
    train_df, test_df = _train_test_split(
        _build_run_features(trips).withColumn("label", delay_change), split_day
    )
    if train_df.isEmpty():
        test_df = test_df.withColumn("prediction", lit(0.0))
    else:
        test_df = _fit_robust_regression(train_df).transform(test_df)
    return test_df.select(
        *RUN_KEY,
        col("end_delay").alias("actual_sec"),
        (col("start_delay") + col("prediction")).alias("predicted_sec"),
    )


def major_delay_risk(trips: DataFrame, split_day: date) -> DataFrame:
    """Estimate the probability that a run starting without a major delay develops one.

    Uses logistic regression, or the smoothed base rate if either class is missing from training.
    """
    runs_df = _build_run_features(trips).filter(~is_major_delay(col("start_delay")))
    runs_df = runs_df.withColumn(
        "label", is_major_delay(col("worst_delay")).cast("double")
    )
    train_df, test_df = _train_test_split(runs_df, split_day)
    num_examples, num_positives = train_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if 0 < num_positives < num_examples:
        model = LogisticRegression(regParam=PENALTY, maxIter=MAX_ITERATIONS).fit(
            train_df
        )
        test_df = model.transform(test_df)
        risk = vector_to_array("probability")[1]
    else:
        risk = lit((num_positives + 1) / (num_examples + 2))
    return test_df.select(
        *RUN_KEY, (col("label") == 1).alias("became_major"), risk.alias("risk")
    )


def _fit_robust_regression(train_df: DataFrame) -> LinearRegressionModel:
    """Fit by iteratively reweighted least squares, downweighting runs with large residuals."""
    regression = LinearRegression(solver="normal", regParam=PENALTY, weightCol="weight")
    scaled_residual = (col("label") - col("prediction")) / ERROR_SCALE_SEC
    predictions_df = train_df.withColumn("prediction", lit(0.0))
    for _ in range(REWEIGHTING_ITERATIONS):
        weighted_df = predictions_df.withColumn("weight", 1 / (1 + scaled_residual**2))
        model = regression.fit(weighted_df.drop("prediction"))
        predictions_df = model.transform(train_df)
    return model


def _build_run_features(trips: DataFrame) -> DataFrame:
    """Build first-snapshot `features` and delay outcomes for runs with at least two snapshots."""
    delay = col("arrival_delay")
    stop_delay = struct("stop_sequence", "arrival_delay")
    snapshot = struct(
        "ingestion_ts",
        F.max(delay).alias("worst"),
        F.min(delay).alias("best"),
        avg(delay).alias("mean"),
        F.min(stop_delay)["arrival_delay"].alias("nearest"),
        F.max(stop_delay)["arrival_delay"].alias("farthest"),
        count("*").alias("calls"),
    )
    first_snapshot = F.min("snapshot")
    last_snapshot = F.max("snapshot")
    delay_features = [
        asinh(first_snapshot[name] / FEATURE_SCALE_SEC)
        for name in ("worst", "best", "mean", "nearest", "farthest")
    ]
    runs_df = (
        filter_not_null(trips, "trip_id", "arrival_delay")
        .groupBy("trip_id", "ingestion_ts")
        .agg(snapshot.alias("snapshot"))
        .groupBy(ingestion_date(), "trip_id")
        .agg(
            count("*").alias("snapshots"),
            array(*delay_features, log(first_snapshot["calls"])).alias("features"),
            first_snapshot["worst"].alias("start_delay"),
            last_snapshot["worst"].alias("end_delay"),
            F.max("snapshot.worst").alias("worst_delay"),
        )
    )
    runs_df = materialize(runs_df.filter(col("snapshots") > 1), "runs")
    return runs_df.withColumn("features", array_to_vector("features"))


def _train_test_split(
    runs_df: DataFrame, split_day: date
) -> tuple[DataFrame, DataFrame]:
    is_training = col("ingestion_date") < lit(split_day)
    return runs_df.filter(is_training), runs_df.filter(~is_training)
