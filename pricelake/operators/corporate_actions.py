"""Apply splits, dividends and renames to the stored bars and reconcile the results.

Corporate actions are unioned with each symbol's bars and processed in one window, which avoids
joining every bar to every action. Both are deduplicated per day by then, so the number of calendar
days bounds the size of each window partition.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lag,
    last,
    lit,
    product,
    struct,
    try_divide,
    when,
)

from pricelake.functions.prices import is_price
from pricelake.operators.curation import dedup_latest
from pricelake.operators.graphs import resolve_chains
from pricelake.operators.series import symbol_date_window
from pricelake.operators.skew import skew_aware_join
from pricelake.operators.warehouse import (
    current_bars,
    filter_through_date,
    get_priced_bars,
)
from pricelake.schemas import BAR_KEY, BAR_VALUES, PRICES
from pricelake.session import checkpoint

# Price rounding adds daily noise to the adjustment factor; ratios in this range count as unchanged.
UNCHANGED_FACTOR_BOUNDS = (0.999, 1.001)


def _filter_actions(actions: DataFrame, *action_types: str) -> DataFrame:
    """Return the actions of the given types that have a non-null symbol and date."""
    renamed = actions.withColumnsRenamed({"ticker": "symbol", "ex_date": "date"})
    return renamed.where(col("action_type").isin(*action_types)).dropna(
        subset=list(BAR_KEY)
    )


def get_splits_and_dividends(actions: DataFrame) -> DataFrame:
    """Return the distinct splits and dividends by `symbol` and `date`, regardless of amount."""
    return (
        _filter_actions(actions, "dividend", "split")
        .select(*BAR_KEY, "action_type")
        .distinct()
    )


def get_latest_amounts(actions: DataFrame, action_type: str) -> DataFrame:
    """Return the latest valid `amount` of `action_type` for each symbol and date."""
    valid_actions = _filter_actions(actions, action_type).where(is_price("amount"))
    latest = dedup_latest(
        valid_actions.select(*BAR_KEY, "action_id", "amount"), BAR_KEY, ["action_id"]
    )
    return latest.drop("action_id")


def with_split_factor(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Add `factor`, the cumulative product of all later split ratios, to current bars."""
    is_split = col("amount").isNotNull()
    # A bar on the ex-date is already post-split, so it sorts before that split in descending order.
    desc_window = Window.partitionBy("symbol").orderBy(desc("date"), is_split)
    return (
        bars.unionByName(get_latest_amounts(actions, "split"), allowMissingColumns=True)
        .withColumn("factor", coalesce(product("amount").over(desc_window), lit(1.0)))
        .where(~is_split)
        .drop("amount")
    )


def adjust_for_splits(warehouse: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the current bars with split-adjusted prices and volume."""
    return with_split_factor(
        current_bars(warehouse, *PRICES, "volume"), actions
    ).select(
        *BAR_KEY,
        "factor",
        *[try_divide(name, "factor").alias(name) for name in PRICES],
        (col("volume") * col("factor")).alias("volume"),
    )


def find_adjustment_mismatches(warehouse: DataFrame, actions: DataFrame) -> DataFrame:
    """Find bars whose adjustment factor changes without an action, or is unchanged despite one."""
    bars = (
        get_priced_bars(warehouse, "close")
        .where(is_price("close"))
        .select(*BAR_KEY, (col("adj_close") / col("close")).alias("factor"))
    )
    factor_changes = (
        bars.unionByName(get_splits_and_dividends(actions), allowMissingColumns=True)
        .withColumn("notices_so_far", count("action_type").over(symbol_date_window()))
        .where(col("action_type").isNull())
        .select(
            *BAR_KEY,
            lag("date").over(symbol_date_window()).alias("previous_date"),
            try_divide("factor", lag("factor").over(symbol_date_window())).alias(
                "step"
            ),
            (
                col("notices_so_far") - lag("notices_so_far").over(symbol_date_window())
            ).alias("notices"),
        )
    )
    is_unchanged = col("step").between(*UNCHANGED_FACTOR_BOUNDS)
    has_action = col("notices") > 0
    finding = when(~is_unchanged & ~has_action, "unexplained").when(
        is_unchanged & has_action, "not_applied"
    )
    return factor_changes.withColumn("finding", finding).where(
        col("finding").isNotNull()
    )


def rebuild_adjusted_closes(
    warehouse: DataFrame, actions: DataFrame, as_of: date
) -> DataFrame:
    """Adjust valid closes for splits and dividends up to `as_of` and compare with stored values.

    A split divides all earlier closes by its ratio. A dividend multiplies them by
    (1 - dividend / last close before the ex-date), and is ignored if that factor is not positive.
    Dividends are quoted per share as of the ex-date, so that close is first adjusted for later
    splits up to and including the ex-date. The result can backfill a missing adjusted close, and
    `deviation` identifies stale ones.
    """
    bars = current_bars(filter_through_date(warehouse, as_of), "close", "adj_close")
    timeline = bars.where(is_price("close"))
    for action_type in ("split", "dividend"):
        amounts = get_latest_amounts(actions, action_type).withColumnRenamed(
            "amount", action_type
        )
        timeline = timeline.unionByName(
            filter_through_date(amounts, as_of), allowMissingColumns=True
        )
    # An action takes effect before the bar on its ex-date.
    is_bar = col("close").isNotNull()
    asc_window = Window.partitionBy("symbol").orderBy("date", is_bar)
    desc_window = Window.partitionBy("symbol").orderBy(desc("date"), is_bar.desc())
    shares = coalesce(product("split").over(asc_window), lit(1.0))
    position_value = last(col("close") * col("shares"), ignorenulls=True).over(
        asc_window
    )
    dividend_factor = 1 - col("dividend") * col("shares") / position_value
    action_factor = coalesce(
        1 / col("split"), when(dividend_factor > 0, dividend_factor), lit(1.0)
    )
    rebuilt_adj_close = col("rebuilt_adj_close")
    deviation = when(
        is_price("adj_close"), try_divide("adj_close", rebuilt_adj_close) - 1
    )
    return (
        timeline.withColumn("shares", shares)
        .withColumn("step", action_factor)
        .withColumn(
            "rebuilt_adj_close", col("close") * product("step").over(desc_window)
        )
        .where(is_bar)
        .select(
            *BAR_KEY,
            "close",
            "adj_close",
            rebuilt_adj_close,
            deviation.alias("deviation"),
        )
    )


def _get_renames(actions: DataFrame) -> DataFrame:
    renames = _filter_actions(actions, "rename").where(
        col("new_ticker") != col("symbol")
    )
    return renames.select(*BAR_KEY, "action_id", "new_ticker")


def resolve_rename_chains(actions: DataFrame) -> DataFrame:
    """Apply `resolve_chains` to the latest rename of each ticker."""
    latest_renames = dedup_latest(
        _get_renames(actions), ["symbol"], ["date", "action_id"]
    )
    return resolve_chains(
        latest_renames.select("symbol", "new_ticker").toDF("node", "target")
    )


def _with_next_rename(df: DataFrame, renames: DataFrame) -> DataFrame:
    """Add `rename` from the symbol's first row in `renames` with a later date, or null if none."""
    is_rename = col("rename").isNotNull()
    desc_window = Window.partitionBy("symbol").orderBy(desc("date"), is_rename)
    next_rename = last("rename", ignorenulls=True).over(desc_window)
    timeline = df.unionByName(
        renames.select(*BAR_KEY, "rename"), allowMissingColumns=True
    )
    annotated = timeline.withColumn("_next", next_rename).where(~is_rename)
    return annotated.select(*df.columns, col("_next").alias("rename"))


def _resolve_rename_targets(actions: DataFrame) -> DataFrame:
    """Resolve each rename to its current ticker (`present`) and the number of remaining `hops`.

    Each rename links to the first later rename of its new ticker. Dates strictly increase along a
    chain, so it has no cycles, even if a company reverts to an earlier ticker.
    """
    renames = checkpoint(dedup_latest(_get_renames(actions), BAR_KEY, ["action_id"]))
    new_tickers = renames.select(col("new_ticker").alias("symbol"), "date").distinct()
    next_renames = _with_next_rename(
        new_tickers, renames.withColumn("rename", col("action_id"))
    )
    next_renames = next_renames.withColumnRenamed("symbol", "new_ticker").dropna(
        subset="rename"
    )
    edges = skew_aware_join(renames, next_renames, ["new_ticker", "date"], "inner")
    chain_ends = resolve_chains(
        edges.select("action_id", "rename").toDF("node", "target")
    )
    chains = renames.join(
        chain_ends.withColumnRenamed("node", "action_id"), "action_id", "left"
    ).select(*BAR_KEY, coalesce("end", "action_id").alias("last"), "hops")
    ticker_lookup = renames.select("action_id", "new_ticker").toDF("last", "present")
    return skew_aware_join(chains, ticker_lookup, ["last"], "inner").fillna({"hops": 0})


def stitch_histories(warehouse: DataFrame, actions: DataFrame) -> DataFrame:
    """Map current bars to each company's current ticker, keeping the original in `stored_as`.

    A rename applies only to bars before its ex-date, since the old ticker may later be reassigned
    to another company. If several tickers have a bar for the same company and date, the one with
    the fewest renames to the current ticker is kept, with ties going to the greatest ticker.
    """
    renames = _resolve_rename_targets(actions).withColumn(
        "rename", struct("present", "hops")
    )
    remapped_bars = _with_next_rename(
        current_bars(warehouse, *BAR_VALUES), renames
    ).select(
        coalesce("rename.present", "symbol").alias("symbol"),
        "date",
        *BAR_VALUES,
        col("symbol").alias("stored_as"),
        coalesce(-1 - col("rename.hops"), lit(0)).alias("nearness"),
    )
    return dedup_latest(remapped_bars, BAR_KEY, ["nearness", "stored_as"]).drop(
        "nearness"
    )


def resolve_renames(actions: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return each renamed ticker's current ticker (null on a cycle) and its stored date count."""
    date_counts = warehouse.groupBy(col("symbol").alias("node")).agg(
        count_distinct("date").alias("stored_dates")
    )
    return (
        resolve_rename_chains(actions)
        .join(date_counts, "node", "left")
        .select(
            col("node").alias("ticker"),
            col("end").alias("current_ticker"),
            col("hops").cast("int").alias("hops"),
            col("end").isNull().alias("in_loop"),
            coalesce("stored_dates", lit(0)).alias("stored_dates"),
        )
    )
