"""Publish derived tables for downstream consumers. Each run overwrites its target table."""

from pyspark.sql import DataFrame

from pricelake.jobs.reporting import log, logged, scan_raw
from pricelake.operators import mart
from pricelake.operators.load_audit import parse_variants
from pricelake.operators.market import traded_value_rollup
from pricelake.operators.revisions import build_bar_versions
from pricelake.operators.warehouse import STORED_ORDER, to_symbol_documents
from pricelake.schemas import BAR_KEY
from pricelake.session import session_setting
from pricelake.sources.catalog import CatalogTable, quote_identifier
from pricelake.sources.tables import FolderTable, Table


class ReferentialIntegrityError(RuntimeError):
    """Raised when a fact does not match exactly one symbol and date row. No facts are published."""


def export_documents(warehouse: Table, documents: FolderTable) -> None:
    """Export each symbol's current history as one JSON line in the payload format."""
    with logged("export"):
        documents.replace(to_symbol_documents(warehouse.read()))
        log.info("the documents are in %s", ", ".join(documents.folders()))


def create_current_bars_view(warehouse: CatalogTable, view_name: str) -> str:
    """Create or replace a view in the table's namespace and return its qualified name.

    The view exposes the current record of each bar with its `copies` count, and reflects later
    appends. It is plain SQL in the catalog, so it can be queried without this package.
    """
    columns = warehouse.layout.schema.names
    key_sql = ", ".join(BAR_KEY)
    value_columns = [name for name in columns if name not in (*BAR_KEY, *STORED_ORDER)]
    select_sql = ", ".join(
        name if name in BAR_KEY else f"bar.{name}" for name in columns
    )
    qualified_name = quote_identifier(
        f"{warehouse.name.rpartition('.')[0]}.{view_name}"
    )
    with logged("serve current bars"):
        warehouse.create()
        warehouse.spark.sql(f"""
            CREATE OR REPLACE VIEW {qualified_name} AS
            SELECT {select_sql}, copies FROM (
                SELECT {key_sql}, max(struct({", ".join([*STORED_ORDER, *value_columns])})) AS bar,
                    count(*) AS copies
                FROM {quote_identifier(warehouse.name)} GROUP BY {key_sql}
            )""")
    return qualified_name


def write_payload_variants(raw: Table, variants: FolderTable) -> None:
    """Write the raw table with its payloads parsed as VARIANT, so any JSON path can be queried."""
    # JSON allows duplicate keys. Without this setting, such payloads would count as unparsed.
    allow_duplicate_keys = session_setting(
        variants.spark, "spark.sql.variant.allowDuplicateKeys", "true"
    )
    with logged("store variants"), allow_duplicate_keys:
        variants.replace(parse_variants(scan_raw(raw)))


def publish_bar_versions(raw: Table, history: FolderTable) -> None:
    """Write every version of each bar with its validity interval (SCD Type 2)."""
    with logged("bar versions"):
        history.replace(build_bar_versions(scan_raw(raw)))


def publish_traded_value(warehouse: Table, report: FolderTable) -> None:
    """Write bar and symbol counts, volume and traded value rolled up by month, year and overall."""
    with logged("traded value"):
        report.replace(traded_value_rollup(warehouse.read()))


def publish_mart(
    warehouse: Table,
    watchlist: DataFrame,
    calendar: DataFrame,
    symbols: FolderTable,
    dates: FolderTable,
    facts: FolderTable,
) -> None:
    """Write the star schema for dashboards. Symbol surrogate keys are stable across runs.

    The fact table is written last, so every dimension key it references is already published.
    """

    def validate_foreign_keys(staged_df: DataFrame) -> None:
        for key, dimension in (("symbol_key", symbols), ("date_key", dates)):
            unique_keys_df = dimension.read().groupBy(key).count().where("count = 1")
            if (
                not staged_df.select(key)
                .distinct()
                .join(unique_keys_df, key, "left_anti")
                .isEmpty()
            ):
                raise ReferentialIntegrityError(
                    f"a fact's {key} does not name exactly one row of {dimension}"
                )

    with logged("publish mart"):
        bars = warehouse.read()
        symbols.update(
            lambda existing_df: mart.build_symbol_dimension(
                bars, watchlist, existing_df
            )
        )
        dates.replace(mart.build_date_dimension(bars, calendar))
        facts.replace(
            mart.build_bar_facts(bars, symbols.read()), verify=validate_foreign_keys
        )
