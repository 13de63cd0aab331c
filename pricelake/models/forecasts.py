"""Forecast models trained across all symbols and evaluated on a time-based train/test split."""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    lag,
    lead,
    least,
    lit,
    signum,
    tanh,
)

from pricelake.functions.times import date_literal
from pricelake.models.features import (
    feature_vector,
    log_volume,
    weighted_sum,
    with_trailing_means,
)
from pricelake.operators.series import (
    MAX_ABS_LOG_RETURN,
    symbol_date_window,
    clipped_return,
    compute_returns,
)
from pricelake.schemas import BAR_KEY
from pricelake.session import checkpoint

log = logging.getLogger(__name__)

MIN_HISTORY = 20
FORECAST_BARS = 5
VOLATILITY_SPANS = {"week": 5, "month": 20, "quarter": 60, "year": 250}
# Added before taking the log of a mean absolute return, which can be zero.
MOVE_FLOOR = 0.001


def forecast_volatility(warehouse: DataFrame, test_from: date) -> DataFrame:
    """Forecast the mean absolute return over the next five bars for each bar from `test_from` on.

    Returns the `actual` and `predicted` values. The log of the target is regressed on the logs of
    the trailing weekly, monthly, quarterly and yearly means. The log transform weights low- and
    high-volatility symbols equally and puts the forecast near the median outcome, which keeps the
    absolute error low. Training uses only target windows that end before `test_from`. If there are
    none, the forecast falls back to the trailing monthly mean.
    """
    mean_specs = {
        name: ("move", num_bars) for name, num_bars in VOLATILITY_SPANS.items()
    }
    returns = compute_returns(warehouse).withColumn("move", F.abs(clipped_return()))
    cutoff = date_literal(test_from)
    examples = checkpoint(
        with_trailing_means(returns, mean_specs)
        .select(
            *BAR_KEY,
            "history",
            *[F.log(col(name) + MOVE_FLOOR).alias(name) for name in mean_specs],
            avg("move")
            .over(symbol_date_window().rowsBetween(1, FORECAST_BARS))
            .alias("actual"),
            lead("date", FORECAST_BARS).over(symbol_date_window()).alias("known_on"),
        )
        .where((col("history") >= MIN_HISTORY) & col("known_on").isNotNull())
    )
    train_df = examples.where(col("known_on") < cutoff).select(
        feature_vector(list(mean_specs)),
        F.log(col("actual") + MOVE_FLOOR).alias("label"),
    )
    if train_df.isEmpty():
        log.warning(
            "no week ends before %s; forecasting last month's mean move", test_from
        )
        log_prediction = col("month")
    else:
        model = LinearRegression(solver="normal", regParam=1e-3).fit(train_df)
        log_prediction = weighted_sum(
            list(mean_specs), model.coefficients, model.intercept
        )
    predicted = least(
        greatest(exp(log_prediction) - MOVE_FLOOR, lit(0.0)), lit(MAX_ABS_LOG_RETURN)
    )
    return examples.where(col("date") >= cutoff).select(
        *BAR_KEY, "actual", predicted.alias("predicted")
    )


def forecast_direction(warehouse: DataFrame, test_from: date) -> DataFrame:
    """Forecast the next bar's direction for each bar from `test_from` on.

    Returns `probability_up` and the observed label `went_up`. A logistic regression on recent
    returns, volatility and volume is trained on labels known before `test_from`. `base_rate` is the
    smoothed share of positive training labels and serves as the baseline, which the model will not
    beat on random-walk prices. A symbol's last bar has no label yet, so its row is the live forecast.
    """
    returns = compute_returns(warehouse, "volume").withColumns(
        {
            "move": clipped_return(),
            "size": F.abs(clipped_return()),
            "activity": log_volume(),
        }
    )
    mean_specs = {
        "week_move": ("move", FORECAST_BARS),
        "month_move": ("move", MIN_HISTORY),
        "usual_size": ("size", MIN_HISTORY),
        "usual_activity": ("activity", MIN_HISTORY),
    }
    volatility = col("usual_size") + MOVE_FLOOR
    volume_surge = tanh(col("activity") - col("usual_activity"))
    features = {
        "today": col("move") / volatility,
        "yesterday": lag("move").over(symbol_date_window()) / volatility,
        "week": col("week_move") / volatility,
        "month": col("month_move") / volatility,
        "volatility": F.log(volatility),
        "volume_surge": volume_surge,
        "signed_surge": signum("move") * volume_surge,
    }
    cutoff = date_literal(test_from)
    examples = checkpoint(
        with_trailing_means(returns, mean_specs)
        .select(
            *BAR_KEY,
            "history",
            *[feature.alias(name) for name, feature in features.items()],
            (lead("ratio").over(symbol_date_window()) > 1).alias("went_up"),
            lead("date").over(symbol_date_window()).alias("known_on"),
        )
        .where(col("history") >= MIN_HISTORY)
    )
    train_df = examples.where(col("known_on") < cutoff).select(
        feature_vector(list(features)), col("went_up").cast("double").alias("label")
    )
    train_count, positive_count = train_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    base_rate = lit((positive_count + 1) / (train_count + 2))
    if positive_count in (0, train_count):
        log.warning(
            "there are not both rises and falls before %s; using the base rate",
            test_from,
        )
        probability = base_rate
    else:
        model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-5).fit(train_df)
        log_odds = weighted_sum(list(features), model.coefficients, model.intercept)
        probability = 1 / (1 + exp(-log_odds))
    return examples.where(col("date") >= cutoff).select(
        *BAR_KEY,
        probability.alias("probability_up"),
        base_rate.alias("base_rate"),
        "went_up",
    )


def score_direction(forecasts: DataFrame) -> DataFrame:
    """Compute the accuracy and Brier score of `forecast_direction`, and the baseline Brier score."""
    label = col("went_up").cast("double")
    is_correct = (col("probability_up") > 0.5) == col("went_up")
    return forecasts.where(col("went_up").isNotNull()).agg(
        count("*").alias("forecasts"),
        avg(is_correct.cast("double")).alias("accuracy"),
        avg((col("probability_up") - label) ** 2).alias("brier"),
        avg((col("base_rate") - label) ** 2).alias("base_rate_brier"),
    )
