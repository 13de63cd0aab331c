"""Named queries over a directory of input tables. Each takes `(spark, data_dir)`.

A query binds an operator or job to the tables of a `Dataset` and to the dates in `parameters`. Jobs
write to a `Sandbox`, so the input directory is never modified. For other tables or dates, call the
operator or job directly. `sql/` holds reference SQL implementations of most queries for the tests.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricelake.plans import audits, learning, loading, market, series, streams, trades

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (loading, audits, trades, series, market, learning, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
