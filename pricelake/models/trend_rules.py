"""Select a moving-average crossover rule for each symbol and backtest it out of sample."""

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, exp, lag, struct, when

from pricelake.functions.times import date_literal
from pricelake.operators.series import symbol_date_window, moving_averages, with_returns

# Relative tolerance for floating-point error when comparing moving averages or growth factors.
CROSSOVER_EPSILON = 1e-9


def select_crossover_rules(
    warehouse: DataFrame,
    test_from: date,
    fast_lengths: Sequence[int] = (5, 10, 20, 50),
    slow_lengths: Sequence[int] = (100, 150, 200),
) -> DataFrame:
    """Return the number of bars held and the growth per symbol and (`fast`, `slow`) length pair.

    A position is held for a bar if the fast average was above the slow one on the previous bar. All
    rules are evaluated on the same bars: those where every lagged average is available. The rule
    with the highest growth before `test_from` is flagged as `chosen`, with ties going to the
    shortest lengths. The grid search takes a single pass over each symbol's history.
    """
    lengths = sorted({*fast_lengths, *slow_lengths})
    lagged_smas = {
        f"sma_{n}": lag(f"sma_{n}").over(symbol_date_window()) for n in lengths
    }
    bars = with_returns(moving_averages(warehouse, lengths)).withColumns(lagged_smas)
    is_train = col("date") < date_literal(test_from)
    signals_sql = ", ".join(
        f"struct({fast} AS fast, {slow} AS slow, sma_{fast} > {1 + CROSSOVER_EPSILON} * sma_{slow} AS held)"
        for fast, slow in product(fast_lengths, slow_lengths)
    )
    held_conditions = {"train": col("held") & is_train, "test": col("held") & ~is_train}
    strategy_returns = {
        name: when(held_conditions[name], col("log_return")).otherwise(0.0)
        for name in held_conditions
    }
    results = (
        bars.where(col(f"sma_{lengths[-1]}").isNotNull())
        .selectExpr("symbol", "date", "log_return", f"inline(array({signals_sql}))")
        .groupBy("symbol", "fast", "slow")
        .agg(
            *[
                count_if(is_held).alias(f"{name}_held")
                for name, is_held in held_conditions.items()
            ],
            *[
                exp(F.sum(log_return)).alias(f"{name}_growth")
                for name, log_return in strategy_returns.items()
            ],
            bool_or(is_train).alias("trained"),
        )
        .where("trained")
        .drop("trained")
    )
    symbol_window = Window.partitionBy("symbol")
    rule = struct("fast", "slow")
    is_best = col("train_growth") >= (1 - CROSSOVER_EPSILON) * F.max(
        "train_growth"
    ).over(symbol_window)
    candidates = results.withColumn("chosen", when(is_best, rule))
    return candidates.withColumn("chosen", rule == F.min("chosen").over(symbol_window))
