"""Run a job, a stream or a named query from the command line.

Tables are specified as folder paths. Jobs that only read or append also accept
sql:NAME/SCHEMA.TABLE, with connection settings in the environment variables NAME_URL, NAME_USER and
NAME_PASSWORD, or catalog:SCHEMA.TABLE, a named table in the session's catalog.
"""

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricelake import schemas
from pricelake.functions.times import DateRange, utc_now
from pricelake.jobs import (
    daily_run,
    ingest,
    load,
    maintenance,
    publish,
    repair,
    transfer,
)
from pricelake.operators.curation import numbered_preview
from pricelake.operators.landing import DEFAULT_PERIOD, failed_requests
from pricelake.plans import discover_queries
from pricelake.plans.parameters import PREVIEW_ORDER
from pricelake.session import build_session
from pricelake.sources import layouts
from pricelake.sources.catalog import CatalogTable
from pricelake.sources.datasets import Dataset
from pricelake.sources.jdbc import Database, JdbcTable
from pricelake.sources.provider_source import ProviderSource
from pricelake.sources.providers import ClientProvider, Provider
from pricelake.sources.tables import FolderTable, Layout, Table
from pricelake.streaming import payloads, trades
from pricelake.streaming.feeds import FileFeed, TableFeed

SQL_PREFIX = "sql:"
CATALOG_PREFIX = "catalog:"
CLIENT_PREFIX = "call:"
TABLE_PREFIX = "table:"
TABLE_KINDS = {"raw": layouts.RAW, "warehouse": layouts.WAREHOUSE}

# Maps each stream name to its job and the layouts of its output tables, in argument order.
STREAMS = {
    "curated-bars": (payloads.curate_incremental, {"curated": layouts.LIVE_BARS}),
    "load-health": (
        payloads.track_load_health,
        {"ticker_hours": payloads.TICKER_HOURLY_COUNTS, "health": payloads.LOAD_HEALTH},
    ),
    "restatements": (
        payloads.track_restatements,
        {"sightings": payloads.BAR_OBSERVATIONS, "restated": payloads.RESTATED_BARS},
    ),
    "trade-landing": (
        trades.land_trades,
        {"accepted": trades.LANDED_TRADES, "quarantine": trades.LANDED_TRADES},
    ),
    "session-bars": (
        trades.track_session_bars,
        {"counted": trades.COUNTED_TRADES, "bars": trades.SESSION_BARS},
    ),
    "sliding-vwap": (
        trades.track_sliding_vwap,
        {"counted": trades.COUNTED_TRADES, "periods": trades.VWAP_PERIODS},
    ),
    "quote-board": (trades.track_latest_prices, {"board": trades.LATEST_QUOTES}),
}

# An option without a default is required.
OPTIONS = {
    "--raw": {"help": "the table of landed payloads"},
    "--warehouse": {"help": "the table of daily bars"},
    "--target": {"help": "the folder of the table to write or inspect"},
    "--quarantine": {"help": "the folder of the table for rejected rows"},
    "--log": {
        "help": "the folder of the table that logs each request",
        "default": None,
    },
    "--source": {"help": "a warehouse table made elsewhere, as sql:NAME/SCHEMA.TABLE"},
    "--split-by": {
        "help": "the columns along which to cut it",
        "nargs": "+",
        "default": (),
    },
    "--connections": {
        "help": "how many parts to read at once",
        "type": int,
        "default": 8,
    },
    "--view": {"help": "the name of the view", "default": "current_prices"},
    "--where": {"help": "a SQL condition that names tickers, and may limit the date"},
    "--watchlist": {"help": "Parquet with a ticker column"},
    "--ticks": {"help": "Parquet of single trades"},
    "--actions": {"help": "Parquet of corporate actions"},
    "--calendar": {"help": "Parquet of trading days", "default": None},
    "--provider": {
        "help": "a folder with provider_bars and provider_errors, or call:MODULE:FUNCTION"
    },
    "--canary": {"help": "a symbol whose bar shows that the provider is up to date"},
    "--canary-period": {"help": "how old that bar may be, such as 5d", "default": "1d"},
    "--run-date": {"help": "the last day to fetch", "type": date.fromisoformat},
    "--period": {"help": "how much history to fetch", "default": DEFAULT_PERIOD},
    "--patience": {
        "help": "seconds to wait for the provider",
        "type": int,
        "default": 300,
    },
    "--notify": {
        "help": "MODULE:FUNCTION to call with the run's outcome",
        "default": None,
    },
    "--mode": {
        "help": "by default upsert, or append-new for a SQL table",
        "choices": load.LOAD_MODES,
        "default": None,
    },
    "--only-new": {
        "help": "curate only the payloads of the landing day",
        "action": "store_true",
        "default": False,
    },
    "--loaded-since": {
        "help": "curate only the payloads loaded from this day on",
        "type": date.fromisoformat,
        "default": None,
    },
    "--first": {"help": "the first day of the range", "type": date.fromisoformat},
    "--last": {"help": "the last day of the range", "type": date.fromisoformat},
    "--keep-from": {
        "help": "keep all payloads loaded since this day",
        "type": date.fromisoformat,
    },
    "--kind": {"help": "what the table holds", "choices": TABLE_KINDS},
    "--files": {
        "help": "a folder or pattern of Parquet files; for a stream, also table:FOLDER"
    },
    "--job": {"help": "the stream to run", "choices": STREAMS},
    "--every": {
        "help": "keep running, with a batch every '1 minute' or so",
        "default": None,
    },
    "--files-per-batch": {
        "help": "the most files in one batch",
        "type": int,
        "default": None,
    },
    "--retention": {
        "help": "hours after which a stream deletes its own folded deltas",
        "type": lambda hours: timedelta(hours=float(hours)),
        "default": None,
    },
    "--quiet-after": {
        "help": "hours without a change after which a stream folds a day's or year's deltas whole",
        "type": lambda hours: timedelta(hours=float(hours)),
        "default": None,
    },
    "--rows": {"help": "how many rows to show", "type": int, "default": 5},
    "--order-by": {
        "help": "the columns to sort by",
        "nargs": "+",
        "default": PREVIEW_ORDER,
    },
    "--name": {"help": "a query that the list command shows"},
    "--data": {"help": "the folder of input tables"},
}

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]
COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[name] = handler, options
        return handler

    return register


def _open_table(spark: SparkSession, location: str, layout: Layout) -> Table:
    if location.startswith(CATALOG_PREFIX):
        bucket_cols = layout.sort_by[:1] or ["ticker"]
        return CatalogTable(
            spark, location.removeprefix(CATALOG_PREFIX), layout, bucket_by=bucket_cols
        )
    if location.startswith(SQL_PREFIX):
        return _open_sql_table(spark, location, layout)
    return FolderTable(spark, location, layout)


def _open_sql_table(
    spark: SparkSession, location: str, layout: Layout, **read_options
) -> JdbcTable:
    database, _, table_name = location.removeprefix(SQL_PREFIX).partition("/")
    return JdbcTable(
        spark,
        Database.from_environment(database),
        table_name,
        layout.schema,
        **read_options,
    )


def _open_folder_table(
    spark: SparkSession, location: str, layout: Layout
) -> FolderTable:
    if location.startswith((SQL_PREFIX, CATALOG_PREFIX)):
        raise ValueError(f"this job rewrites {location}, which takes a folder table")
    return FolderTable(spark, location, layout)


def _read_parquet(
    spark: SparkSession, path: str | None, schema: StructType
) -> DataFrame:
    if path is None:
        raise ValueError(
            f"this job needs Parquet with the columns {', '.join(schema.names)}"
        )
    return spark.read.schema(schema).parquet(path)


def _load_watchlist_and_provider(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, Provider]:
    if args.provider.startswith(CLIENT_PREFIX):
        provider = ClientProvider(
            pkgutil.resolve_name(args.provider.removeprefix(CLIENT_PREFIX))
        )
    else:
        provider = Dataset(spark, args.provider).provider
    return _read_parquet(spark, args.watchlist, schemas.WATCHLIST), provider


def _load_fetch_inputs(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, Provider, Table]:
    return *_load_watchlist_and_provider(spark, args), _open_table(
        spark, args.raw, layouts.RAW
    )


_FETCH_OPTIONS = ("--watchlist", "--provider", "--raw", "--run-date")
_LOAD_OPTIONS = ("--warehouse", "--mode", "--only-new")
_STREAM_OPTIONS = ("--every", "--files-per-batch", "--retention", "--quiet-after")
_CANARY_OPTIONS = ("--canary", "--canary-period", "--patience")


@command(
    "daily-run",
    *_FETCH_OPTIONS,
    *_CANARY_OPTIONS,
    "--period",
    *_LOAD_OPTIONS,
    "--log",
    "--notify",
)
def _daily_run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check the provider, fetch, land, curate and load; a retry resumes at the failed stage."""
    settings = daily_run.RunSettings(
        canary=args.canary,
        canary_period=args.canary_period,
        mode=args.mode,
        curate_all=not args.only_new,
        period=args.period,
        patience=timedelta(seconds=args.patience),
        notify=pkgutil.resolve_name(args.notify) if args.notify else None,
    )
    inputs = *_load_fetch_inputs(spark, args), _open_table(
        spark, args.warehouse, layouts.WAREHOUSE
    )
    fetch_log = (
        _open_folder_table(spark, args.log, layouts.FETCH_LOG) if args.log else None
    )
    return daily_run.run_elt(args.run_date, *inputs, settings, fetch_log)


@command("land", *_FETCH_OPTIONS, "--period", "--log")
def _land(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fetch and land each watchlist symbol's history or error; with --log, at most once a day."""
    *fetch_inputs, raw = _load_fetch_inputs(spark, args)
    time_args = args.run_date, utc_now(), args.period
    if not args.log:
        return ingest.fetch_and_land(*fetch_inputs, raw, *time_args).drop("data")
    tables = raw, _open_folder_table(spark, args.log, layouts.FETCH_LOG)
    return ingest.logged_fetch(
        *tables, ingest.land_and_log(*fetch_inputs, *tables, *time_args)
    )


@command("refetch", *_FETCH_OPTIONS, "--period")
def _refetch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refetch the symbols whose latest load was unusable."""
    return ingest.refetch_failed(
        *_load_fetch_inputs(spark, args), args.run_date, utc_now(), args.period
    )


@command("failures", "--target", "--first", "--last")
def _failures(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show failed and empty requests in a date range, from the fetch log at --target."""
    fetch_log = _open_folder_table(spark, args.target, layouts.FETCH_LOG)
    return failed_requests(
        fetch_log.scan("logged_at", DateRange(args.first, args.last))
    )


@command("ask", "--provider", "--run-date", "--period", "--where")
def _ask(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Query a call:MODULE:FUNCTION provider, pushing down the ticker and date filters."""
    download = pkgutil.resolve_name(args.provider.removeprefix(CLIENT_PREFIX))
    date_range = DateRange.trailing(args.period, args.run_date)
    return ProviderSource(spark, download, date_range).where(args.where)


@command("repair", "--watchlist", "--provider", "--calendar", "--warehouse")
def _repair(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fill gaps in stored histories by fetching and appending the missing trading days."""
    calendar = _read_parquet(spark, args.calendar, schemas.TRADING_DAYS)
    warehouse = _open_table(spark, args.warehouse, layouts.WAREHOUSE)
    return repair.repair_gaps(
        *_load_watchlist_and_provider(spark, args), calendar, warehouse, utc_now()
    )


@command("import", "--source", "--warehouse", "--split-by", "--connections")
def _import(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally import and verify new runs from a SQL warehouse table."""
    read_options = {"connections": args.connections, "split_by": args.split_by}
    source = _open_sql_table(spark, args.source, layouts.WAREHOUSE, **read_options)
    return transfer.import_runs(
        source, _open_table(spark, args.warehouse, layouts.WAREHOUSE)
    )


@command("serve", "--warehouse", "--view")
def _serve(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Create a view of the current bars alongside a catalog:SCHEMA.TABLE warehouse."""
    warehouse = CatalogTable(
        spark, args.warehouse.removeprefix(CATALOG_PREFIX), layouts.WAREHOUSE
    )
    return spark.table(publish.create_current_bars_view(warehouse, args.view))


@command("preview", "--raw", "--rows", "--order-by")
def _preview(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the first raw rows without truncation, along with the table's row count."""
    raw_df = _open_table(spark, args.raw, layouts.RAW).read()
    numbered_preview(raw_df, args.rows, args.order_by).show(
        args.rows, truncate=False, vertical=True
    )


@command("top-up", *_FETCH_OPTIONS, "--warehouse", "--actions")
def _top_up(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally fetch and land the missing history for each watchlist symbol."""
    warehouse = _open_table(spark, args.warehouse, layouts.WAREHOUSE)
    actions = _read_parquet(spark, args.actions, schemas.CORPORATE_ACTIONS)
    return ingest.top_up(
        *_load_fetch_inputs(spark, args), warehouse, actions, args.run_date, utc_now()
    )


@command("curate", "--raw", "--warehouse", "--mode", "--loaded-since")
def _curate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Parse the landed payloads into bars and load them into the warehouse."""
    warehouse = _open_table(spark, args.warehouse, layouts.WAREHOUSE)
    raw = _open_table(spark, args.raw, layouts.RAW)
    load_range = DateRange(args.loaded_since, date.max) if args.loaded_since else None
    load.loader(warehouse, args.mode)(raw, warehouse, utc_now(), loaded=load_range)


@command("backfill", "--raw", "--warehouse", "--first", "--last")
def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild a date range from the landed payloads."""
    warehouse = _open_folder_table(spark, args.warehouse, layouts.WAREHOUSE)
    date_range = DateRange(args.first, args.last)
    load.backfill(
        _open_table(spark, args.raw, layouts.RAW), warehouse, date_range, utc_now()
    )


@command("quarantine", "--raw", "--target", "--quarantine")
def _quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split all bars into a clean table and a quarantine table."""
    clean = _open_folder_table(spark, args.target, layouts.CLEAN_BARS)
    quarantine = _open_folder_table(spark, args.quarantine, layouts.QUARANTINE)
    load.curate_with_quarantine(
        _open_table(spark, args.raw, layouts.RAW), clean, quarantine
    )


@command("fill-from-ticks", "--ticks", "--watchlist", "--calendar", "--warehouse")
def _fill_from_ticks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append bars aggregated from trades for dates missing from the warehouse."""
    load.fill_from_ticks(
        _read_parquet(spark, args.ticks, schemas.TRADE_TICKS),
        _read_parquet(spark, args.watchlist, schemas.WATCHLIST),
        _read_parquet(spark, args.calendar, schemas.TRADING_DAYS),
        _open_table(spark, args.warehouse, layouts.WAREHOUSE),
        utc_now(),
    )


@command("compact", "--warehouse")
def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the warehouse with one row per symbol and date."""
    maintenance.compact_warehouse(
        _open_folder_table(spark, args.warehouse, layouts.WAREHOUSE)
    )


@command("prune", "--raw", "--target", "--keep-from")
def _prune(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move superseded payloads to the archive table at --target."""
    raw = _open_folder_table(spark, args.raw, layouts.RAW)
    maintenance.prune_raw(
        raw, _open_table(spark, args.target, layouts.RAW), args.keep_from
    )


@command("undo", "--warehouse", "--target", "--first", "--last")
def _undo(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Roll back the runs in a date range, moving their rows to the archive table at --target."""
    warehouse = _open_folder_table(spark, args.warehouse, layouts.WAREHOUSE)
    archive = _open_table(spark, args.target, layouts.WAREHOUSE)
    return maintenance.rollback_runs(
        warehouse, archive, DateRange(args.first, args.last)
    )


@command("purge", "--watchlist", "--raw", "--warehouse")
def _purge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Delete symbols that are not on the watchlist from the raw and warehouse tables."""
    return maintenance.purge_unwatched(
        _read_parquet(spark, args.watchlist, schemas.WATCHLIST),
        _open_folder_table(spark, args.raw, layouts.RAW),
        _open_folder_table(spark, args.warehouse, layouts.WAREHOUSE),
    )


@command("export", "--warehouse", "--target")
def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write each symbol's current history as JSON."""
    documents = _open_folder_table(spark, args.target, layouts.SYMBOL_DOCUMENTS)
    publish.export_documents(
        _open_table(spark, args.warehouse, layouts.WAREHOUSE), documents
    )


@command("mart", "--warehouse", "--watchlist", "--calendar", "--target")
def _mart(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the symbol, date and fact tables for dashboards under --target."""
    mart_layouts = layouts.MART
    publish.publish_mart(
        _open_table(spark, args.warehouse, layouts.WAREHOUSE),
        _read_parquet(spark, args.watchlist, schemas.WATCHLIST),
        _read_parquet(spark, args.calendar, schemas.TRADING_DAYS),
        **{
            name: FolderTable(spark, f"{args.target}/{name}", mart_layouts[name])
            for name in mart_layouts
        },
    )


@command("traded-value", "--warehouse", "--target")
def _traded_value(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write monthly and yearly traded value totals."""
    report = _open_folder_table(spark, args.target, layouts.TRADED_VALUE)
    publish.publish_traded_value(
        _open_table(spark, args.warehouse, layouts.WAREHOUSE), report
    )


@command("bar-versions", "--raw", "--target")
def _bar_versions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the full version history of each bar."""
    history = _open_folder_table(spark, args.target, layouts.BAR_VERSIONS)
    publish.publish_bar_versions(_open_table(spark, args.raw, layouts.RAW), history)


@command("variants", "--raw", "--target")
def _variants(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the payloads as VARIANT values that can be queried by path."""
    variants = _open_folder_table(spark, args.target, layouts.VARIANT_PAYLOADS)
    publish.write_payload_variants(_open_table(spark, args.raw, layouts.RAW), variants)


@command("adopt", "--kind", "--target", "--files")
def _adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add existing Parquet files to a table without copying them."""
    _open_folder_table(spark, args.target, TABLE_KINDS[args.kind]).adopt(args.files)


@command("unused", "--target")
def _unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folders that a table no longer references."""
    for folder in _open_folder_table(
        spark, args.target, Layout(StructType())
    ).unused_folders():
        print(folder)


@command("stream", "--job", "--files", "--target", "--calendar", *_STREAM_OPTIONS)
def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on incoming files, storing its tables and checkpoint under --target."""
    job, table_layouts = STREAMS[args.job]
    tables = {
        name: FolderTable(spark, f"{args.target}/{name}", table_layouts[name])
        for name in table_layouts
    }
    feed_cls = TableFeed if args.files.startswith(TABLE_PREFIX) else FileFeed
    source = args.files.removeprefix(TABLE_PREFIX)
    feed_options = args.files_per_batch, args.every, args.retention, args.quiet_after
    feed = feed_cls(spark, source, f"{args.target}/checkpoint", *feed_options)
    if job is trades.track_session_bars:
        job(feed, _read_parquet(spark, args.calendar, schemas.TRADING_DAYS), **tables)
    else:
        job(feed, **tables)


@command("query", "--name", "--data")
def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query over a folder of tables."""
    queries = discover_queries()
    if args.name not in queries:
        raise ValueError(
            f"there is no query {args.name!r}; the list command shows them all"
        )
    return queries[args.name](spark, args.data)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pricelake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    subparsers.add_parser("list", help="Show the named queries.")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(
                option, required="default" not in OPTIONS[option], **OPTIONS[option]
            )
        subparser.add_argument(
            "--out", help="a new folder for the whole result, instead of a preview"
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command, and show or save its result if it has one."""
    result = COMMANDS[args.command][0](spark, args)
    if result is not None and args.out:
        result.write.parquet(args.out)
    elif result is not None:
        result.show(truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pricelake").setLevel(logging.INFO)
    spark = build_session()
    try:
        run(spark, args)
    finally:
        spark.stop()
