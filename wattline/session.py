"""Session settings and shared storage locations."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def configure(spark: SparkSession) -> SparkSession:
    """Fix the session zone to UTC (every instant in the tables is UTC) and keep
    adaptive execution on, with skewed-join splitting, so hot meters or
    contracts are split at run time."""
    spark.conf.set("spark.sql.session.timeZone", UTC)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Where the setting is missing (and no checkpoint folder was set on the
    context), a folder below the session's warehouse folder (shared storage
    on a cluster) becomes the context's checkpoint folder, so later calls
    agree.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        spark.sparkContext.setCheckpointDir(f"{warehouse.rstrip('/')}/_wattline_shared")
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/wattline/{job}/{uuid.uuid4().hex}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the standard tables (``<folder>/<name>.parquet``)."""
    configure(spark)
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable, not local)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_code() -> None:
    """Send this package's functions to Python workers by value.

    Grouped-map functions (``applyInPandas``) then run on executors that do
    not have the package installed, as a cluster without ``--py-files``.
    """
    from pyspark import cloudpickle

    import wattline

    try:
        cloudpickle.register_pickle_by_value(wattline)
    except ValueError:
        pass


def write_partitioned(df: DataFrame, path: str, keys: list[str], mode: str = "overwrite", fmt: str = "parquet",
                      sort: list[str] | None = None, together: bool = False, **options) -> None:
    """Write ``df`` partitioned by ``keys``.

    Rows meet by key, so a usual key gets one file, in the order of ``sort``.
    Adaptive execution splits only partitions that it measures as large, so a
    hot key is written by several tasks. ``together`` says that the rows of a key
    lie in a few tasks already, so they are not moved again.
    """
    d = df if together else df.hint("rebalance", *keys)
    if sort:
        d = d.sortWithinPartitions(*keys, *sort)
    w = d.write.mode(mode).partitionBy(*keys)
    for k, v in options.items():
        w = w.option(k, v)
    w.format(fmt).save(path)


def read_partitioned(like: DataFrame, path: str) -> DataFrame:
    """Read back what was written of ``like``; keys in folder names keep their type, so ``0012`` stays text."""
    return like.sparkSession.read.schema(like.schema).parquet(path)
