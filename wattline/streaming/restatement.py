"""Daily usage kept current while late reads and corrections stream in.

The stream's state holds, for each series and four weeks of read times, the
first and the final value of every read. A read that arrives again, late or out of order
only moves these, so neither the order of the files nor their grouping into
batches changes the result, and no read is too late. Each batch writes the
four-week spans that it touched; of a span, the newest batch counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.session import configure, ship_code

READ_SCHEMA = "meter_id string, channel string, ts timestamp, value double, heartbeat_s long, received_ts timestamp"
# ``home`` numbers the four-week span of the reads' own times, which names a part of the state; ``day`` is the day that they cover.
DAY_SCHEMA = ("meter_id string, channel string, home long, day int, reads long, first_kwh double, final_kwh double, "
              "corrected long, last_received long")
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DAY_US = 86_400_000_000
# Each group costs milliseconds however few reads it has, so a week would be too short when years of history come at once.
# Four weeks are still a small state to rewrite for one late read.
HOME_US = 28 * DAY_US

# What the state knows of one read: times in microseconds, values, and the final row's interval in seconds.
_READ = np.dtype([("ts", "i8"), ("first_at", "i8"), ("first", "f8"), ("final_at", "i8"), ("final", "f8"), ("beat", "i8")])


def merged_reads(known: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """One entry per ts: the first value by arrival and the final one; of equal arrivals the greatest value counts."""
    every = np.concatenate([known, rows])
    first = every[np.lexsort((-every["first"], every["first_at"], every["ts"]))]
    final = every[np.lexsort((every["beat"], every["final"], every["final_at"], every["ts"]))]
    change = first["ts"][1:] != first["ts"][:-1]
    out = final[np.append(change, True)]
    for name in ("first_at", "first"):
        out[name] = first[name][np.append(True, change)]
    return out


def _restate(key: tuple, parts: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    reads = np.frombuffer(state.get[0], _READ) if state.exists else np.zeros(0, _READ)
    for part in parts:
        rows = np.zeros(len(part), _READ)
        for name, column in (("ts", "ts"), ("first_at", "at"), ("first", "value"), ("final_at", "at"), ("final", "value"), ("beat", "beat")):
            rows[name] = part[column].to_numpy()
        reads = merged_reads(reads, rows)
    state.update((reads.tobytes(),))
    day = (reads["ts"] - reads["beat"] * 1_000_000) // DAY_US
    days, at = np.unique(day, return_inverse=True)
    last = np.full(len(days), np.iinfo(np.int64).min)
    np.maximum.at(last, at, reads["final_at"])
    total = lambda x: np.bincount(at, x, len(days))
    yield pd.DataFrame({
        "meter_id": key[0], "channel": key[1], "home": key[2], "day": days.astype(np.int32), "reads": np.bincount(at, minlength=len(days)),
        "first_kwh": total(reads["first"]), "final_kwh": total(reads["final"]),
        "corrected": total(reads["first"] != reads["final"]).astype(np.int64), "last_received": last})


def run_daily_restatement(spark: SparkSession, reads_path: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1000) -> int:
    """Bring the usage table in ``out_dir`` up to date with the read files of ``reads_path``.

    Files not yet recorded in ``checkpoint_dir`` are read, ``files_per_batch`` at
    a time, until those present at the start are done; returns the number of
    batches. A restart goes on with the stored state, and a batch that is run
    again overwrites its own folder, so nothing counts twice. Reads without a
    value are ignored. The state lies in RocksDB on the executors' disks and in
    the checkpoint; its number of partitions is that of the first start.
    """
    configure(spark)
    ship_code()
    reads = spark.readStream.schema(READ_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(reads_path)
    reads = reads.where(F.col("value").isNotNull() & ~F.isnan("value")).select(
        "meter_id", "channel", F.floor(F.unix_micros("ts") / HOME_US).alias("home"), F.unix_micros("ts").alias("ts"), "value",
        F.unix_micros("received_ts").alias("at"), F.col("heartbeat_s").alias("beat"))
    days = reads.groupBy("meter_id", "channel", "home").applyInPandasWithState(_restate, DAY_SCHEMA, "reads binary", "update", "NoTimeout")
    # An empty batch, so that the table can be read before any file has come.
    spark.createDataFrame([], DAY_SCHEMA).write.mode("overwrite").parquet(f"{out_dir}/batch=-1")
    batches = []

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")
        batches.append(batch_id)

    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, ROCKSDB)
    try:
        query = (days.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
                 .trigger(availableNow=True).start())
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)
    query.awaitTermination()
    return len(batches)


def read_daily_restatement(spark: SparkSession, out_dir: str) -> DataFrame:
    """The usage table as of the last finished batch, one row per series and day."""
    rows = spark.read.schema(DAY_SCHEMA + ", batch long").parquet(out_dir).repartition("meter_id", "channel")
    newest = F.rank().over(Window.partitionBy("meter_id", "channel", "home").orderBy(F.col("batch").desc()))
    return rows.withColumn("_age", newest).where("_age = 1").groupBy("meter_id", "channel", F.date_from_unix_date("day").alias("day")).agg(
        F.sum("reads").alias("reads"), F.sum("first_kwh").alias("first_kwh"), F.sum("final_kwh").alias("final_kwh"),
        F.sum("corrected").alias("corrected"), F.timestamp_micros(F.max("last_received")).alias("last_received_ts"))
