"""Predict an alert's cause from its text, to impute causes that the feed leaves unspecified."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    collect_set,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    unix_micros,
)

from railpulse.functions.times import utc_date
from railpulse.operators.filters import filter_not_null
from railpulse.operators.ordered import max_row_per_key
from railpulse.scratch import materialize

# Range of codes that identify a specific cause; 1 is "unknown" and 2 is "other".
FIRST_CAUSE, LAST_CAUSE = 3, 12

WORD_PATTERN = r"[\p{L}\p{M}]+"
# Feature hashing keeps the model size fixed without dropping any words.
WORD_BUCKETS = 1 << 15
# Smoothing is added to every bucket and most are empty, so keep it small to avoid overwhelming
# the counts for rare causes.
SMOOTHING = 0.005


def predict_alert_causes(alerts: DataFrame, split_date: date) -> DataFrame:
    """Predict the cause of every alert outside the training set using naive Bayes.

    Only the earliest record of each alert is used. The training set consists of alerts with a
    specific cause that were first seen before `split_date`.
    """
    earliest_records = max_row_per_key(
        filter_not_null(alerts, "alert_id").withColumn(
            "age", -unix_micros("ingestion_ts")
        ),
        ["alert_id"],
        ["age", "cause", "header_text", "description_text"],
        F.min("ingestion_ts").alias("first_seen"),
    )
    text = lower(concat_ws(" ", "header_text", "description_text"))
    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    is_labelled = col("cause").between(FIRST_CAUSE, LAST_CAUSE).eqNullSafe(True)
    examples = earliest_records.select(
        "alert_id",
        "cause",
        array_distinct(words).alias("words"),
        (is_labelled & (utc_date("first_seen") < lit(split_date))).alias("is_training"),
    )
    examples = materialize(examples, "alerts")
    train_set = examples.filter("is_training")
    test_set = examples.filter(~col("is_training"))

    causes = sorted(train_set.agg(collect_set("cause")).first()[0])
    if len(causes) > 1:
        hashing_tf = HashingTF(
            numFeatures=WORD_BUCKETS, inputCol="words", outputCol="features"
        )
        labelled = train_set.withColumn(
            "label", array_position(lit(causes), col("cause")) - 1
        )
        model = Pipeline(stages=[hashing_tf, NaiveBayes(smoothing=SMOOTHING)]).fit(
            labelled
        )
        test_set = model.transform(test_set)
        predicted_cause = lit(causes)[col("prediction").cast("int")]
    else:
        predicted_cause = lit(causes[0] if causes else FIRST_CAUSE)
    return test_set.select(
        "alert_id",
        col("cause").alias("given_cause"),
        predicted_cause.alias("predicted_cause"),
    )
