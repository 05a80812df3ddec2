"""Shared inputs of the jobs, read from a folder of the standard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.operators.series import clean_series
from wattline.session import read_table


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# Validation sorts the reads of a task some ten times, which takes about 3.5 kB of memory a read.
READS_PER_TASK = 200_000


def series_partitions(reads: DataFrame) -> int | None:
    """Tasks that ``reads`` need; None if they are few enough for one task a core.

    The count comes from the Parquet footers. Adaptive execution would go by
    the compressed size, and give a task millions of reads.
    """
    tasks = -(-reads.count() // READS_PER_TASK)
    return tasks if tasks > reads.sparkSession.sparkContext.defaultParallelism else None


def series(spark: SparkSession, folder: str, channels=None) -> DataFrame:
    """Interval series: one read per (meter_id, channel, ts), newest arrival winning."""
    reads = table(spark, folder, "interval_reads")
    return clean_series(reads, channels=channels, partitions=series_partitions(reads))


def energy_series(spark: SparkSession, folder: str) -> DataFrame:
    """The metered-history channel ('1') of every meter."""
    return series(spark, folder, channels=["1"])
