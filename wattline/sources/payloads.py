"""Vendor JSON payloads stored in the file catalogue (``payload_files``).

A body is ``{"account": {market, discocode, accountnumber,
timeseriesdataidr: [{channel, heartbeat, reads: [{t, v}]}],
timeseriesdatascalar: [{start, stop, v}], captag: [{start, stop, v}]},
"transactioninfo": {...}}``.  Numbers may arrive quoted or bare, so every
leaf is declared as text and cast afterwards.  Every array element is read,
with its position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.session import read_partitioned, write_partitioned

from wattline.functions.time import parse_iso
from wattline.functions.values import to_double

PAYLOAD_SCHEMA = (
    "account struct<market: string, discocode: string, accountnumber: string, "
    "timeseriesdataidr: array<struct<channel: string, heartbeat: string, reads: array<struct<t: string, v: string>>>>, "
    "timeseriesdatascalar: array<struct<start: string, stop: string, v: string>>, "
    "captag: array<struct<start: string, stop: string, v: string>>>"
)


def parsed(files: DataFrame) -> DataFrame:
    """file_id, meter_id and the parsed ``account``; bodies that do not parse are dropped."""
    j = files.select("file_id", "meter_id", F.from_json("body", PAYLOAD_SCHEMA).alias("j"))
    return j.filter(F.col("j").isNotNull() & F.col("j.account").isNotNull()).select(
        "file_id", "meter_id", F.col("j.account").alias("account")
    )


def payload_interval_reads(files: DataFrame, drop_null: bool = False) -> DataFrame:
    """One typed row per read of every interval block of every payload."""
    p = parsed(files)
    b = p.select("file_id", "meter_id", F.posexplode("account.timeseriesdataidr").alias("block_pos", "b"))
    r = b.select(
        "file_id", "meter_id", "block_pos", F.col("b.channel").alias("channel"),
        F.col("b.heartbeat").try_cast("long").alias("heartbeat_s"),
        F.posexplode("b.reads").alias("read_pos", "r"),
    )
    out = r.select(
        "file_id", "meter_id", F.col("block_pos").cast("int"), F.col("read_pos").cast("int"), "channel",
        "heartbeat_s", parse_iso(F.col("r.t")).alias("ts"), to_double(F.col("r.v")).alias("value"),
    )
    return out.filter(F.col("value").isNotNull()) if drop_null else out


def payload_scalar_reads(files: DataFrame) -> DataFrame:
    """Billing-period reads of every payload, one per array element."""
    p = parsed(files)
    s = p.select("file_id", "meter_id", F.posexplode("account.timeseriesdatascalar").alias("pos", "s"))
    return s.select(
        "file_id", "meter_id", F.col("pos").cast("int"), parse_iso(F.col("s.start")).alias("start_ts"),
        parse_iso(F.col("s.stop")).alias("stop_ts"), to_double(F.col("s.v")).alias("value"),
    )


def payload_capacity_tags(files: DataFrame) -> DataFrame:
    """Distinct capacity-tag periods (with their value) each meter's payloads carry."""
    p = parsed(files)
    c = p.select("meter_id", F.explode("account.captag").alias("c"))
    return c.select(
        "meter_id", parse_iso(F.col("c.start")).alias("start_ts"), parse_iso(F.col("c.stop")).alias("stop_ts"),
        to_double(F.col("c.v")).alias("tag"),
    ).distinct()


def payload_kind(files: DataFrame) -> DataFrame:
    """Label catalogue rows 'history' or 'forecast'; the read-only flag decides first."""
    tags = F.coalesce(F.col("tags"), F.array().cast("array<string>"))
    kind = (
        F.when(F.col("read_only"), F.lit("history"))
        .when(~F.col("read_only"), F.lit("forecast"))
        .when(F.array_contains(tags, "ingestion"), F.lit("history"))
        .when(F.array_contains(tags, "response"), F.lit("forecast"))
    )
    return files.withColumn("kind", kind)


def latest_payloads(files: DataFrame) -> DataFrame:
    """Each meter's newest history file and newest forecast file.

    Newest = greatest updated_ts, then created_ts, then filename.
    """
    k = payload_kind(files.drop("body")).filter(F.col("kind").isNotNull())
    w = Window.partitionBy("meter_id", "kind").orderBy(
        F.col("updated_ts").desc(), F.col("created_ts").desc(), F.col("filename").desc()
    )
    return k.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(
        "meter_id", "kind", "file_id", "filename", "updated_ts"
    )


def newest_forecast_reads(files: DataFrame) -> DataFrame:
    """Non-null reads of each meter's newest forecast file; a repeated ts keeps the greatest block."""
    newest = latest_payloads(files).filter(F.col("kind") == "forecast").select("file_id")
    chosen = files.join(newest, "file_id", "left_semi")
    r = payload_interval_reads(chosen, drop_null=True).filter(F.col("ts").isNotNull())
    w = Window.partitionBy("meter_id", "ts").orderBy(F.col("block_pos").desc(), F.col("read_pos").desc())
    return r.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def recover_missing_reads(files: DataFrame, missing: DataFrame) -> DataFrame:
    """Values for missing hours out of all history payloads, superseded ones included.

    ``missing`` names the hours (meter_id, ts). The value comes from the newest
    file that has one (greatest updated_ts, then created_ts, filename and file_id),
    and there from the last block and read. ``files`` counts the payloads with a
    value for the hour; ``conflict`` tells whether their values differ.
    """
    history = payload_kind(files).filter(F.col("kind") == "history")
    reads = payload_interval_reads(history, drop_null=True).filter((F.col("channel") == "1") & (F.col("heartbeat_s") == 3600))
    # Only reads of missing hours go on, and they are few.
    found = reads.join(missing.select("meter_id", "ts").distinct(), ["meter_id", "ts"])
    found = found.join(history.select("file_id", "updated_ts", "created_ts", "filename").distinct(), "file_id")
    newest = F.max_by(F.struct("value", "file_id"), F.struct("updated_ts", "created_ts", "filename", "file_id", "block_pos", "read_pos"))
    d = found.groupBy("meter_id", "ts").agg(
        newest.alias("_n"), F.count_distinct("file_id").alias("files"), (F.min("value") != F.max("value")).alias("conflict"))
    return d.select("meter_id", "ts", "_n.*", "files", "conflict")


def export_payload_csv(files: DataFrame, out_dir: str) -> DataFrame:
    """Write each meter's newest forecast as headerless t,v CSV: per block and combined.

    Files land under ``<out_dir>/blocks/meter_id=…/block_pos=…`` and
    ``<out_dir>/combined/meter_id=…``, each sorted by ts.  Returns one row
    per meter and block (block null for the combined file) with row counts
    and first and last ts.
    """
    newest = latest_payloads(files).filter(F.col("kind") == "forecast").select("file_id")
    r = payload_interval_reads(files.join(newest, "file_id", "left_semi"), drop_null=True).filter(
        F.col("ts").isNotNull()
    )
    tv = r.select("meter_id", "block_pos", "ts", F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("t"),
                  F.col("value").alias("v"))
    (
        tv.repartition("meter_id", "block_pos").sortWithinPartitions("ts").select("meter_id", "block_pos", "t", "v")
        .write.mode("overwrite").partitionBy("meter_id", "block_pos").csv(f"{out_dir}/blocks")
    )
    (
        tv.repartition("meter_id").sortWithinPartitions("ts", "block_pos").select("meter_id", "t", "v")
        .write.mode("overwrite").partitionBy("meter_id").csv(f"{out_dir}/combined")
    )
    per_block = r.groupBy("meter_id", "block_pos").agg(
        F.count(F.lit(1)).alias("rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    combined = r.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    ).withColumn("block_pos", F.lit(None).cast("int"))
    return per_block.unionByName(combined)


def recent_files(files: DataFrame, n: int = 50, as_of: str | None = None) -> DataFrame:
    """The ``n`` newest catalogue files, then only CSVs changed in the 3 days before ``as_of``.

    ``as_of`` defaults to the newest updated_ts of the catalogue.
    """
    top = files.select("file_id", "filename", "updated_ts").orderBy(
        F.col("updated_ts").desc(), F.col("file_id").desc()
    ).limit(n)
    if as_of is None:
        ref = files.agg(F.max("updated_ts").alias("_asof"))
    else:
        ref = files.sparkSession.range(1).select(F.lit(as_of).cast("timestamp").alias("_asof"))
    # ``ref`` is one row: join it on a constant key.
    top = top.withColumn("_k", F.lit(1)).join(F.broadcast(ref.withColumn("_k", F.lit(1))), "_k")
    keep = F.lower(F.col("filename")).endswith(".csv") & (
        F.col("updated_ts") > F.col("_asof") - F.expr("INTERVAL 3 DAYS")
    )
    return top.filter(keep).select("file_id", "filename", "updated_ts")


def forecast_repair_and_score(files: DataFrame, series: DataFrame, out_dir: str, shift_hours: int = 6,
                              pairs: int = 160) -> DataFrame:
    """Repair each meter's newest vendor forecast and score it against actual hourly reads.

    ``series`` is the energy channel of every meter; its hourly sums are the
    actuals.  The repaired forecast is written below ``out_dir`` partitioned
    by meter.
    """
    from wattline.functions.time import hour_ending
    from wattline.operators.forecast import repair_clock_shift, score_forecasts

    fc = newest_forecast_reads(files).select("meter_id", "ts", "value")
    actual = series.filter(F.col("value").isNotNull()).groupBy("meter_id", hour_ending(F.col("ts")).alias("ts")).agg(
        F.sum("value").alias("value"))
    repaired = repair_clock_shift(fc, actual, shift_hours)
    write_partitioned(repaired, f"{out_dir}/repaired", ["meter_id"], sort=["ts"])
    stored = read_partitioned(repaired, f"{out_dir}/repaired")
    return score_forecasts(fc, stored, actual, pairs)
