"""Backfill gaps in stored price histories without refetching the full histories."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from pricelake.functions.times import timestamp_literal
from pricelake.jobs.reporting import logged
from pricelake.operators import gaps
from pricelake.operators.curation import with_inserted_at
from pricelake.operators.universe import filter_universe, require_symbols
from pricelake.session import checkpoint
from pricelake.sources.providers import Provider
from pricelake.sources.tables import Table


def repair_gaps(
    watchlist: DataFrame,
    provider: Provider,
    calendar: DataFrame,
    warehouse: Table,
    run_time: datetime,
) -> DataFrame:
    """Fetch each range of trading days missing for a watched symbol and append the returned bars.

    Returns every missing day with its outcome. A failed request leaves its days unfilled and does
    not affect other requests. Gaps are recomputed on each run, so reruns do not add duplicates.
    """
    with logged("repair gaps") as metrics:
        watched_df = filter_universe(
            warehouse.read(), require_symbols(watchlist), "symbol"
        )
        missing_df = checkpoint(gaps.find_missing_bars(watched_df, calendar))
        requests_df = (
            missing_df.select(*gaps.REQUEST_KEY)
            .distinct()
            .withColumnRenamed("symbol", "ticker")
        )
        responses_df = provider.ranges(requests_df)
        bars = gaps.select_gap_fill_bars(responses_df, missing_df)
        bars = with_inserted_at(
            bars.withColumn("load_timestamp", timestamp_literal(run_time)), run_time
        )
        appended_df = warehouse.append(
            metrics.watch(bars, f"appended to {warehouse}", bars=count("*"))
        )
        return gaps.classify_repair_outcomes(missing_df, responses_df, appended_df)
