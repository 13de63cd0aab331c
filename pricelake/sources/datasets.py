"""Read-only access to a directory of input tables, and a sandbox in which jobs can write."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricelake import schemas
from pricelake.operators.curation import repartition_payloads
from pricelake.session import create_scratch_dir
from pricelake.sources.layouts import RAW, WAREHOUSE
from pricelake.sources.providers import TableProvider
from pricelake.sources.tables import FolderTable, Layout
from pricelake.streaming.feeds import FileFeed

TABLE_SCHEMAS: dict[str, StructType] = {
    "watchlist": schemas.WATCHLIST,
    "provider_bars": schemas.PROVIDER_BARS,
    "provider_errors": schemas.PROVIDER_ERRORS,
    "raw_payloads": schemas.RAW_PAYLOADS,
    "price_warehouse": schemas.PRICE_WAREHOUSE,
    "trade_ticks": schemas.TRADE_TICKS,
    "corporate_actions": schemas.CORPORATE_ACTIONS,
    "trading_days": schemas.TRADING_DAYS,
    "first_prints": schemas.FIRST_PRINTS,
}


class Dataset:
    """A read-only view of the input tables in a directory.

    Each table is either `<name>`, a `FolderTable` written by this package's jobs, or
    `<name>.parquet`, a plain Parquet file or directory.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.folder = str(data_dir).rstrip("/")

    def paths(self, name: str) -> list[str]:
        table = FolderTable(
            self.spark, f"{self.folder}/{name}", Layout(TABLE_SCHEMAS[name])
        )
        return table.folders() if table.version() else [f"{self.folder}/{name}.parquet"]

    def read(self, name: str) -> DataFrame:
        schema = TABLE_SCHEMAS[name]
        return (
            self.spark.read.schema(schema)
            .parquet(*self.paths(name))
            .select(*schema.names)
        )

    @property
    def watchlist(self) -> DataFrame:
        return self.read("watchlist")

    @property
    def provider(self) -> TableProvider:
        return TableProvider(self.read("provider_bars"), self.read("provider_errors"))

    @property
    def payloads(self) -> DataFrame:
        return repartition_payloads(self.read("raw_payloads"))

    @property
    def warehouse(self) -> DataFrame:
        return self.read("price_warehouse")

    @property
    def ticks(self) -> DataFrame:
        return self.read("trade_ticks")

    @property
    def actions(self) -> DataFrame:
        return self.read("corporate_actions")

    @property
    def calendar(self) -> DataFrame:
        return self.read("trading_days")


class Sandbox(Dataset):
    """A dataset with its own scratch directory, so jobs can write without modifying the inputs."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        super().__init__(spark, data_dir)
        self.scratch = create_scratch_dir(spark)

    def new_table(self, name: str, layout: Layout) -> FolderTable:
        return FolderTable(self.spark, f"{self.scratch}/{name}", layout)

    def raw_table(self) -> FolderTable:
        """Create a writable shallow clone of the raw payloads table, without copying data."""
        return self._adopting("raw_payloads", RAW)

    def warehouse_table(self) -> FolderTable:
        """Create a writable shallow clone of the price warehouse table, without copying data."""
        return self._adopting("price_warehouse", WAREHOUSE)

    def replay(self, name: str, num_batches: int = 3) -> FileFeed:
        """Return a feed that replays a table in approximately `num_batches` micro-batches.

        A table stored in a single directory with enough files is streamed in place. Any other
        table is first copied to the scratch directory and split into enough files.
        """
        paths, df = self.paths(name), self.read(name)
        num_files = len(df.inputFiles())
        if len(paths) == 1 and num_files >= num_batches:
            path = paths[0]
        else:
            path = f"{self.scratch}/{name}_files"
            df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / num_batches)
            ).parquet(path)
            num_files = len(
                self.spark.read.schema(df.schema).parquet(path).inputFiles()
            )
        checkpoint_dir = f"{self.scratch}/{name}_checkpoint"
        return FileFeed(
            self.spark, path, checkpoint_dir, math.ceil(num_files / num_batches)
        )

    def _adopting(self, name: str, layout: Layout) -> FolderTable:
        table = self.new_table(name, layout)
        table.adopt(*self.paths(name))
        return table
