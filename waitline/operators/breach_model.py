"""Logistic regression model for the probability that a provider breaches the standard in a future month."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitline.functions.months import calendar_month_window, lag_months
from waitline.functions.numbers import clip
from waitline.settings import STANDARD, Standard

LEAD_MONTHS = 6

FEATURES = (
    "margin",
    "quarter_margin",
    "year_margin",
    "season_margin",
    "year_breach_share",
    "log_size",
)


def build_breach_examples(
    monthly_df: DataFrame, standard: Standard = STANDARD
) -> DataFrame:
    """Build :data:`FEATURES` per provider and month, labelled with whether it ``breached`` six months later.

    Features use only the current and earlier months. The label is null if the target month was not
    reported. The margin over the standard is asinh-transformed, since being 30 points below it is
    little more informative than being 15 below.
    """
    provider_window = calendar_month_window("provider_code")
    quarter_window = provider_window.rangeBetween(-2, 0)
    year_window = provider_window.rangeBetween(-11, 0)
    margins_df = monthly_df.withColumns(
        {
            "margin": F.asinh(
                (clip("pct_within_18wk", 0.0, 100.0) - standard.target_pct) / 2
            ),
            "in_breach": F.col("pct_within_18wk") < standard.target_pct,
        }
    )
    return margins_df.select(
        "provider_code",
        "month",
        "pct_within_18wk",
        lag_months("in_breach", -LEAD_MONTHS, provider_window).alias("breached"),
        "margin",
        F.avg("margin").over(quarter_window).alias("quarter_margin"),
        F.avg("margin").over(year_window).alias("year_margin"),
        F.coalesce(
            lag_months("margin", 12 - LEAD_MONTHS, provider_window), "margin"
        ).alias("season_margin"),
        F.avg(F.col("in_breach").cast("double"))
        .over(year_window)
        .alias("year_breach_share"),
        F.log("total_waiting").alias("log_size"),
    )


def train(examples_df: DataFrame) -> DataFrame:
    """Fit on the labelled examples and return the model as one row with the intercept and feature weights.

    Fitting requires both classes. With a single class the model always predicts that class, and
    with no labelled examples it predicts a probability of 0.5.
    """
    labelled_df = examples_df.filter("breached IS NOT NULL")
    classes = labelled_df.agg(F.collect_set("breached")).first()[0]
    if len(classes) == 2:
        model = LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-4).fit(
            labelled_df.select(
                array_to_vector(F.array(*FEATURES)).alias("features"),
                F.col("breached").cast("double").alias("label"),
            )
        )
        intercept = model.intercept
        weights = model.coefficients.toArray().tolist()
    else:
        intercept = sum(math.inf if breached else -math.inf for breached in classes)
        weights = [0.0] * len(FEATURES)
    coefficients = {"intercept": float(intercept), **dict(zip(FEATURES, weights))}
    single_row_df = examples_df.sparkSession.range(1, numPartitions=1)
    return single_row_df.select(
        *(F.lit(value).alias(name) for name, value in coefficients.items())
    )


def predict(examples_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Predict each example's breach ``probability`` using a model from :func:`train`."""
    weights = model_df.first()
    log_odds = sum(
        (F.col(name) * weights[name] for name in FEATURES), F.lit(weights.intercept)
    )
    probability = (1 / (1 + F.exp(-log_odds))).alias("probability")
    return examples_df.select(
        "provider_code", "month", "pct_within_18wk", "breached", probability
    )
