"""Incremental intake of dropped utility exports with Structured Streaming.

New export files in a drop folder are read as a file stream.  The stream's
checkpoint is the ledger of finished files, so a restart picks up only files
it has not seen.  Each micro-batch is cleaned file by file (every routing,
gating and de-duplication decision stays inside one source file), so the
result does not depend on how files fall into batches, and the batch's
output folder is overwritten whole, so a replayed batch never appends twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import intake as I

DAY_ROW_SCHEMA = (
    "utility string, source_file string, file_modified_ts timestamp, account string, read_date string, "
    "channel string, units string, " + ", ".join(f"{h} double" for h in I.HOURS)
)

BATCH_BYTES = 128 << 20


def clean_batch(batch: DataFrame, out_dir: str, batch_id: int, lb: float = 0.4, ub: float = 0.7) -> None:
    """Clean one micro-batch and overwrite its output, reject and failure folders."""
    series, rejects = I.meter_file_intake(batch, lb, ub, by_file=True)
    written = f"{out_dir}/series/batch_id={batch_id}"
    series.write.mode("overwrite").parquet(written)
    rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects/batch_id={batch_id}")
    files = batch.select("source_file").distinct()
    produced = batch.sparkSession.read.schema(series.schema).parquet(written).select("source_file").distinct().withColumn("_ok", F.lit(True))
    failures = files.join(produced, "source_file", "left").filter(F.col("_ok").isNull()).select(
        "source_file", F.lit("no clean rows").alias("reason"), F.lit(batch_id).alias("batch"))
    failures.write.mode("overwrite").parquet(f"{out_dir}/failures/batch_id={batch_id}")


def run_incremental_intake(spark: SparkSession, drop_dir: str, out_dir: str, checkpoint_dir: str,
                           files_per_batch: int | None = None, lb: float = 0.4, ub: float = 0.7) -> int:
    """Process every export file of ``drop_dir`` not yet recorded in the checkpoint.

    Runs until the files present at start are done (``availableNow``) and
    returns the number of micro-batches run.  Files are taken oldest first,
    ``files_per_batch`` at a time or, when None, as many as hold ``BATCH_BYTES``:
    exports are small, and a batch takes seconds however few it holds.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    stream = (
        spark.readStream.schema(DAY_ROW_SCHEMA)
        .option(*limit)
        .option("latestFirst", "false")
        .parquet(drop_dir)
    )
    batches = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        clean_batch(batch, out_dir, batch_id, lb, ub)
        batches.append(batch_id)

    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return len(batches)


def read_intake(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean series of every batch run so far."""
    return spark.read.parquet(f"{out_dir}/series").select("source_file", "account", "channel", "ts", "value")
