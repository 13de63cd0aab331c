"""Spark session setup and shared storage for intermediate results that survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from pricelake.sources.filesystem import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A payload can be several hundred KB, so the default of 4,096 rows per batch could need a GB.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Tables span many directories. Listing a few hundred on the driver is faster than a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the package defaults. `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("pricelake").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pricelake-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty subdirectory of the shared directory, deleted when the application exits."""
    scratch_dir = Folder(spark, get_shared_dir(spark)) / f"pricelake-{uuid.uuid4().hex}"
    scratch_dir.create_temporary()
    return scratch_dir.path


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared directory and return it with its lineage truncated."""
    spark = df.sparkSession
    shared_dir = get_shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)
    return df.checkpoint()


def partitioned_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df`, preserving its partitioning so joins on the same keys do not reshuffle it.

    An adaptive plan does not expose its output partitioning to a checkpoint, so adaptive query
    execution is disabled for this step. As a result, small partitions are not coalesced.
    """
    with session_setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        return checkpoint(df)


def scratch_table(df: DataFrame) -> DataFrame:
    """Materialize `df` as temporary Parquet. Use this instead of `checkpoint` for iterative joins.

    A checkpoint inherits the size estimate of its plan. Joins multiply estimates, so after several
    iterations they have millions of digits and planning stalls. Parquet reports its actual size.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a `with` block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
