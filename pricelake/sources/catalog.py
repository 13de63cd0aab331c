"""Tables registered in the session catalog, which other tools can query with plain SQL.

Data is stored as bucketed Parquet, so windows, joins and aggregations on the bucket columns need
no shuffle.

Each append writes new partitions, which Spark registers in the catalog only after all their files
are written. Appends are therefore atomic for readers that query the table by name. The receipt
(idempotency key) is encoded in the partition name, so it is committed together with the data.
"""

import hashlib
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from pricelake.functions.times import DateRange
from pricelake.session import checkpoint, create_empty_df
from pricelake.sources.tables import Layout, Receipt, Verifier

# Value format: `<sequence number>-<attempt ID>-<writer ID hash>-<token>`.
APPEND_COLUMN = "append_id"


def quote_identifier(name: str) -> str:
    """Backtick-quote each part of a dotted name for use as a SQL identifier."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


class CatalogTable:
    """A catalog table named `schema.table`. The first append creates the schema and the table.

    Files are stored in `<location>/<table>`, or in the catalog's default location. Each task reads
    a whole bucket, so a large table needs enough `buckets`. If the data is skewed toward one
    symbol, `bucket_by` should include the date. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        layout: Layout,
        location: str | None = None,
        bucket_by: Sequence[str] = ("symbol",),
        buckets: int = 8,
    ) -> None:
        if "." not in name:
            raise ValueError(
                f"write the table {name!r} with its schema, as schema.table"
            )
        self.spark = spark
        self.name = name
        self.layout = layout
        self.location = location
        self.bucket_by = bucket_by
        self.buckets = buckets

    def __repr__(self) -> str:
        return f"CatalogTable({self.name})"

    @property
    def address(self) -> str:
        return f"catalog:{self.name}"

    def check(self) -> None:
        self._exists()

    def create(self) -> None:
        """Create the empty table in the catalog if it does not exist."""
        if self._exists():
            return
        schema_name, _, table_name = self.name.rpartition(".")
        table_schema = self._with_levels(
            create_empty_df(self.spark, self.layout.schema), ""
        ).schema
        sort_clause = (
            f"SORTED BY ({', '.join(self.layout.sort_by)})"
            if self.layout.sort_by
            else ""
        )
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(schema_name)} {self._located('')}"
        )
        self.spark.sql(f"""
            CREATE TABLE {quote_identifier(self.name)} ({table_schema.toNullable().toDDL()}) USING parquet
            PARTITIONED BY ({", ".join(table_schema.names[len(self.layout.schema) :])})
            CLUSTERED BY ({", ".join(self.bucket_by)}) {sort_clause} INTO {self.buckets} BUCKETS
            {self._located(table_name)}""")

    def read(self) -> DataFrame:
        return self._stored().select(*self.layout.schema.names)

    def scan(self, column: str, date_range: DateRange) -> DataFrame:
        df = self._stored().drop(APPEND_COLUMN)
        partition = self.layout.partition
        if partition:
            df = df.where(partition.might_hold(column, date_range))
        return df.where(date_range.covers(column))

    def last_token(self, writer_id: str) -> str | None:
        last_append_id = self._last_append(writer_id)
        return last_append_id and last_append_id.split("-", 3)[3]

    def append(
        self,
        df: DataFrame,
        receipt: Receipt | None = None,
        verify: Verifier | None = None,
    ) -> DataFrame:
        """Append `df`, matching columns by name, and return the rows as stored.

        The write is skipped if `receipt` matches the writer's latest commit. An empty append
        creates no partition, so its receipt is not recorded.
        """
        self.create()
        writer_id, token = receipt or ("", "")
        if receipt and self.last_token(writer_id) == token:
            append_id = self._last_append(writer_id)
        else:
            seq_num = int((self._last_append() or "0").split("-")[0]) + 1
            append_id = f"{seq_num:08d}-{uuid.uuid4().hex[:8]}-{_hash_writer_id(writer_id)}-{token}"
            if verify:
                verify(df := checkpoint(df))
            self._write(self._with_levels(df, append_id))
        appended_df = self._stored().where(col(APPEND_COLUMN) == append_id)
        return appended_df.select(*self.layout.schema.names)

    def _write(self, df: DataFrame) -> None:
        """Rebalance by bucket and insert, so that each task does not write a file per bucket."""
        bucket_id = pmod(F.hash(*self.bucket_by), lit(self.buckets))
        partition_cols = df.columns[len(self.layout.schema) : -1]
        rebalanced_df = df.withColumn("_bucket", bucket_id).hint(
            "rebalance", *partition_cols, "_bucket"
        )
        rebalanced_df.select(*self._stored().columns).write.insertInto(
            quote_identifier(self.name)
        )

    def _with_levels(self, df: DataFrame, append_id: str) -> DataFrame:
        schema = self.layout.schema
        partition = self.layout.partition
        partition_exprs = {partition.name: partition.value()} if partition else {}
        conformed_df = df.select(*schema.names).to(schema)
        return conformed_df.withColumns(
            {**partition_exprs, APPEND_COLUMN: lit(append_id)}
        )

    def _stored(self) -> DataFrame:
        if not self._exists():
            return self._with_levels(
                create_empty_df(self.spark, self.layout.schema), ""
            )
        return self.spark.table(quote_identifier(self.name))

    def _last_append(self, writer_id: str | None = None) -> str | None:
        """Return the latest append ID, optionally for one writer, using only catalog metadata."""
        if not self._exists():
            return None
        partitions = self.spark.sql(
            f"SHOW PARTITIONS {quote_identifier(self.name)}"
        ).collect()
        append_ids = {
            unquote(spec.rpartition(f"{APPEND_COLUMN}=")[2]) for (spec,) in partitions
        }
        matching_ids = (
            x
            for x in append_ids
            if writer_id is None or x.split("-")[2] == _hash_writer_id(writer_id)
        )
        return max(matching_ids, default=None)

    def _located(self, subdir: str) -> str:
        if self.location is None:
            return ""
        path = f"{self.location}/{subdir}".replace("\\", "\\\\").replace("'", "\\'")
        return f"LOCATION '{path}'"

    def _exists(self) -> bool:
        return self.spark.catalog.tableExists(quote_identifier(self.name))


def _hash_writer_id(writer_id: str) -> str:
    return hashlib.sha256(writer_id.encode()).hexdigest()[:16]
