"""Interval series basics: de-duplication, steps, slices, sums and repairs.

A series is the interval reads of one (meter_id, channel), one row per ts.
Each function here works on all series at once; windows are partitioned by
(meter_id, channel), so a series never leaves its partition and the work of
one meter never depends on other meters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.time import (
    HOUR_US,
    add_seconds,
    from_local,
    hour_ending,
    seconds_between,
    to_local,
    wall_hours,
    zone,
)
from wattline.functions.values import nan_to_null

SERIES_KEYS = ("meter_id", "channel")


def series_window(*keys: str) -> Window:
    keys = keys or SERIES_KEYS
    return Window.partitionBy(*keys).orderBy("ts")


def by_series(df: DataFrame, partitions: int | None = None, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """``df`` with every series whole in one of ``partitions`` tasks; None leaves the number to adaptive execution."""
    return df.repartition(*([partitions] if partitions else []), *keys)


def clean_series(reads: DataFrame, channels: Sequence[str] | None = None, keep: str = "last",
                 partitions: int | None = None) -> DataFrame:
    """One read per (meter_id, channel, ts); NaN becomes null.

    ``keep='last'``: greatest ``received_ts`` wins, then the greatest value
    (nulls lowest).  ``keep='first'``: least ``received_ts``, then least value.
    The data is hash partitioned by series once, and every later window on the
    series reuses that partitioning without another shuffle. One channel is
    partitioned by meter, which also serves joins with tables of meters. The
    later windows sort all rows of a task many times over, so large tables need
    a number of ``partitions`` that grows with them.
    """
    if keep not in ("last", "first"):
        raise ValueError("keep must be 'last' or 'first'")
    r = reads
    if channels is not None:
        r = r.filter(F.col("channel").isin(list(channels)))
    r = r.withColumn("value", nan_to_null(F.col("value")))
    if keep == "last":
        order = [F.col("received_ts").desc(), F.col("value").desc_nulls_last()]
    else:
        order = [F.col("received_ts").asc(), F.col("value").asc_nulls_last()]
    w = Window.partitionBy("meter_id", "channel", "ts").orderBy(*order)
    keys = SERIES_KEYS if channels is None or len(set(channels)) != 1 else ("meter_id",)
    return (
        by_series(r, partitions, keys)
        .withColumn("_rn", F.row_number().over(w))
        .filter("_rn = 1")
        .drop("_rn")
    )


def dedupe_timestamps(reads: DataFrame, keep: str = "last", partitions: int | None = None) -> DataFrame:
    """Keep one read per meter, channel and ts: the last or the first arrival."""
    return clean_series(reads, keep=keep, partitions=partitions).select(
        "meter_id", "channel", "ts", "value", "heartbeat_s", "received_ts"
    )


def interval_gaps(series: DataFrame) -> DataFrame:
    """Value step ``vd``, time step ``td`` in hours and the ``gap`` flag.

    The first row of a series has vd 0 and td 1.  ``td`` uses total seconds,
    so reads 25 hours apart give 25; ``gap`` sits on the row after the hole.
    """
    w = series_window()
    prev_ts = F.lag("ts").over(w)
    prev_v = F.lag("value").over(w)
    return (
        series.withColumn("_pts", prev_ts)
        .withColumn("vd", F.when(F.col("_pts").isNull(), F.lit(0.0)).otherwise(F.col("value") - prev_v))
        .withColumn(
            "td",
            F.when(F.col("_pts").isNull(), F.lit(1.0)).otherwise(seconds_between(F.col("ts"), F.col("_pts")) / 3600.0),
        )
        .withColumn("gap", F.col("td") != 1.0)
        .drop("_pts")
    )


def missing_hours(series: DataFrame) -> DataFrame:
    """UTC hours ending without a non-null read, between the first and the last such read of a series.

    Output: meter_id, channel, ts. Only the steps between successive reads are
    looked at, so no grid of hours is built.
    """
    d = series.filter(F.col("value").isNotNull()).select("meter_id", "channel", hour_ending(F.col("ts")).alias("_to"), "ts")
    d = d.withColumn("_from", F.lag("_to").over(series_window()))
    d = d.filter(seconds_between(F.col("_to"), F.col("_from")) > 3600)
    hours = F.sequence(add_seconds(F.col("_from"), 3600), add_seconds(F.col("_to"), -3600), F.expr("INTERVAL 1 HOUR"))
    return d.select("meter_id", "channel", F.explode(hours).alias("ts"))


def derive_read_periods(series: DataFrame, mode: str = "heartbeat") -> DataFrame:
    """Start of the period each read covers.

    ``heartbeat``: ts − heartbeat_s.  ``previous``: the previous ts of the
    series, and ts − heartbeat_s for its first row.
    """
    by_heartbeat = add_seconds(F.col("ts"), -F.col("heartbeat_s"))
    if mode == "heartbeat":
        start = by_heartbeat
    elif mode == "previous":
        start = F.coalesce(F.lag("ts").over(series_window()), by_heartbeat)
    else:
        raise ValueError("mode must be 'heartbeat' or 'previous'")
    return series.withColumn("start_ts", start)


def usage_stats(series: DataFrame) -> DataFrame:
    """Total usage, first and last read, span in days and non-null read count."""
    return series.groupBy("meter_id", "channel").agg(
        F.sum("value").alias("total"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        (seconds_between(F.max("ts"), F.min("ts")) / 86400.0).alias("span_days"),
        F.count("value").alias("reads"),
    )


def slice_series(
    reads: DataFrame,
    start: str,
    stop: str,
    meters: Sequence[str] | None = None,
    channels: Sequence[str] | None = ("1",),
) -> DataFrame:
    """Distinct non-null reads with ``start < ts <= stop``.

    The time range, meter and channel predicates reach the Parquet scan.
    """
    r = reads.filter(
        (F.col("ts") > F.lit(start).cast("timestamp")) & (F.col("ts") <= F.lit(stop).cast("timestamp"))
    )
    if meters is not None:
        r = r.filter(F.col("meter_id").isin(list(meters)))
    if channels is not None:
        r = r.filter(F.col("channel").isin(list(channels)))
    r = r.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    return r.select("meter_id", "channel", "ts", "value").distinct()


def interpolate(df: DataFrame, value: str, good: Column, out: str, keys: Sequence[str] = SERIES_KEYS,
                limit: int | None = None, edges: str = "hold", order: Sequence[str] = ("ts",),
                position: str | None = None) -> DataFrame:
    """Straight-line interpolation by row position over rows where ``good`` is false.

    A bad row between good rows takes the line between its neighbours.  With
    ``edges='hold'`` a trailing bad run repeats the last good value and a
    leading run keeps its raw value; with ``edges='null'`` both stay null.
    ``limit`` fills only the first ``limit`` rows of each bad run (the slope
    still spans the whole run).  Good rows never change.  ``order`` names the
    columns that put a series in the order of time; rows that already lie in
    that order are not sorted again.  ``position`` names the column that numbers
    the rows of a series, if there is one.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    d = df.withColumn("_good", F.coalesce(good, F.lit(False))).withColumn("_pos", F.col(position) if position else F.row_number().over(w))
    d = d.withColumn("_mark", F.when(F.col("_good"), F.struct(F.col("_pos").alias("p"), F.col(value).alias("v"))))
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_prev", F.last("_mark", ignorenulls=True).over(so_far))
    d = d.withColumn("_next", F.expr("lead(_mark) IGNORE NULLS").over(w))
    p, n = F.col("_prev"), F.col("_next")
    line = p["v"] + (n["v"] - p["v"]) * (F.col("_pos") - p["p"]) / (n["p"] - p["p"])
    inner = p.isNotNull() & n.isNotNull()
    if limit is not None:
        inner = inner & (F.col("_pos") - p["p"] <= limit)
    if edges == "hold":
        if limit is not None:
            raise ValueError("limit needs edges='null'")
        filled = (
            F.when(F.col("_good"), F.col(value))
            .when(inner, line)
            .when(p.isNotNull(), p["v"])
            .otherwise(F.col(value))
        )
    elif edges == "null":
        filled = F.when(F.col("_good"), F.col(value)).when(inner, line)
    else:
        raise ValueError("edges must be 'hold' or 'null'")
    return d.withColumn(out, filled).drop("_good", "_pos", "_mark", "_prev", "_next")


def interpolate_flagged(series: DataFrame) -> DataFrame:
    """Replace bad reads (null, negative, or at least 999999) by interpolation."""
    v = F.col("value")
    flag = v.isNull() | (v < 0) | (v >= 999999)
    d = series.withColumn("flag", flag)
    return interpolate(d, "value", ~F.col("flag"), "lin")


def hourly_sums(series: DataFrame, meters: DataFrame | None = None) -> DataFrame:
    """Non-null reads summed per UTC hour ending, per meter, with local wall time.

    Output: meter_id, ts (hour ending, UTC), value, tz, local_ts.
    """
    h = (
        series.filter(F.col("value").isNotNull())
        .withColumn("ts", hour_ending(F.col("ts")))
        .groupBy("meter_id", "ts")
        .agg(F.sum("value").alias("value"))
    )
    if meters is not None:
        z = meters.select("meter_id", F.col("timezone").alias("tz"))
        h = h.join(z, "meter_id", "left")
    else:
        h = h.withColumn("tz", F.lit(None).cast("string"))
    h = h.withColumn("tz", zone(F.col("tz")))
    return h.withColumn("local_ts", to_local(F.col("ts"), F.col("tz")))


def minmax_scale(hourly: DataFrame) -> DataFrame:
    """Scale each meter's hourly sums into [−0.5, 0.5]; a constant series gives −0.5.

    Adds ``lo`` and ``hi`` so that ``(scaled + 0.5)·(hi − lo) + lo`` restores
    the value.
    """
    w = Window.partitionBy("meter_id")
    d = hourly.withColumn("lo", F.min("value").over(w)).withColumn("hi", F.max("value").over(w))
    span = F.col("hi") - F.col("lo")
    return d.withColumn(
        "scaled", F.when(span == 0, F.lit(-0.5)).otherwise((F.col("value") - F.col("lo")) / span - 0.5)
    )


def unscale(scaled: Column, lo: Column, hi: Column) -> Column:
    return (scaled + 0.5) * (hi - lo) + lo


def monthly_zscore(series: DataFrame) -> DataFrame:
    """(value − mean) / sample deviation within meter, UTC year and month."""
    d = series.filter(F.col("value").isNotNull()).withColumn("_y", F.year("ts")).withColumn("_m", F.month("ts"))
    w = Window.partitionBy("meter_id", "_y", "_m")
    d = d.withColumn("mean", F.avg("value").over(w)).withColumn("sd", F.stddev_samp("value").over(w))
    z = F.when(F.col("sd").isNotNull() & (F.col("sd") != 0) & ~F.isnan("sd"), (F.col("value") - F.col("mean")) / F.col("sd"))
    return d.withColumn("z", z).drop("_y", "_m")


def apply_load_growth(zscored: DataFrame, base_year: int = 2023) -> DataFrame:
    """Grow a z-scored series by a linear ramp over three growth years.

    In UTC year base_year + k, k = 1..3, row i (from 0, in ts order) of the
    year's n rows has factor 1 + k·i/n; later years keep the largest factor
    reached, earlier years 1.  Only positive z-scores are scaled.
    """
    d = zscored.withColumn("_y", F.year("ts"))
    wy = Window.partitionBy("meter_id", "_y").orderBy("ts")
    d = d.withColumn("_i", F.row_number().over(wy) - 1).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy("meter_id", "_y"))
    )
    k = F.col("_y") - base_year
    ramp = 1 + k * F.col("_i") / F.col("_n")
    d = d.withColumn("_ramp", F.when((k >= 1) & (k <= 3), ramp))
    peak = F.max("_ramp").over(Window.partitionBy("meter_id"))
    d = d.withColumn(
        "factor",
        F.when(k <= 0, F.lit(1.0)).when(k <= 3, F.col("_ramp")).otherwise(F.coalesce(peak, F.lit(1.0))),
    )
    z = F.col("z")
    grown_z = F.when(z > 0, z * F.col("factor")).otherwise(z)
    grown = F.when(z.isNull(), F.col("value")).otherwise(F.col("mean") + grown_z * F.col("sd"))
    return d.withColumn("grown", grown).drop("_y", "_i", "_n", "_ramp")


_UNITS = {"hour": "HOUR", "day": "DAY", "month": "MONTH", "year": "YEAR"}
_UNIT_SECONDS = {"hour": 3600, "day": 86400, "month": 28 * 86400, "year": 365 * 86400}


def resample_series(series: DataFrame, meters: DataFrame, unit: str = "day", how: str = "sum") -> DataFrame:
    """Sum or average into local hours, days, months or years, labelled by period end.

    A read covers (ts − heartbeat_s, ts] and belongs to the local period that
    holds ts − heartbeat_s.  The label is the instant the local period ends.
    Reads whose heartbeat is not finer than the unit pass unchanged.
    """
    if unit not in _UNITS:
        raise ValueError("unit must be hour, day, month or year")
    if how not in ("sum", "mean"):
        raise ValueError("how must be 'sum' or 'mean'")
    z = meters.select("meter_id", F.col("timezone").alias("tz"))
    d = series.filter(F.col("value").isNotNull()).join(z, "meter_id", "left").withColumn("tz", zone(F.col("tz")))
    finer = F.col("heartbeat_s") < _UNIT_SECONDS[unit]
    if unit == "month":
        finer = F.col("heartbeat_s") < 28 * 86400
    start_local = to_local(add_seconds(F.col("ts"), -F.col("heartbeat_s")), F.col("tz"))
    if unit == "hour":
        # Hours are cut in UTC so that both repeated autumn hours stay apart,
        # and moved by the part of an hour that the zone's offset has.
        start = F.unix_micros(add_seconds(F.col("ts"), -F.col("heartbeat_s")))
        part = F.pmod(F.unix_micros(start_local.cast("timestamp")) - start, F.lit(HOUR_US))
        period_end = F.timestamp_micros((F.floor((start + part) / HOUR_US).cast("long") + 1) * HOUR_US - part)
    else:
        begin = F.date_trunc(_UNITS[unit], start_local).cast("timestamp_ntz")
        end_local = F.timestamp_add(_UNITS[unit], F.lit(1), begin)
        period_end = from_local(end_local, F.col("tz"))
    d = d.withColumn("_label", F.when(finer, period_end).otherwise(F.col("ts")))
    agg = F.sum("value") if how == "sum" else F.avg("value")
    return d.groupBy("meter_id", "channel", F.col("_label").alias("ts")).agg(
        agg.alias("value"), F.count("value").alias("count")
    )


def normalize_dst_days(series: DataFrame, meters: DataFrame) -> DataFrame:
    """Make every local day of an hourly series 24 hours long.

    The skipped spring hour gets a copy of the hour after the jump; the second
    occurrence of the repeated autumn hour is dropped.
    """
    z = meters.select("meter_id", F.col("timezone").alias("tz"))
    d = (
        series.filter(F.col("heartbeat_s") == 3600)
        .join(z, "meter_id", "left")
        .withColumn("tz", zone(F.col("tz")))
        .withColumn("local_ts", to_local(F.col("ts"), F.col("tz")))
    )
    w = Window.partitionBy("meter_id", "channel", "local_ts").orderBy("ts")
    d = d.withColumn("_occ", F.row_number().over(w)).filter("_occ = 1")
    return d.select("meter_id", "channel", F.explode(wall_hours(F.col("ts"), F.col("tz"), F.col("local_ts"))).alias("local_ts"), "value")
