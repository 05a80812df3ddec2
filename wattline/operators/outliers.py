"""Outlier checks on interval series: periodicity deviations and dip/spike episodes.

The periodicity check compares every read with the rolling median of its
weekly slot (same UTC weekday and hour) and flags whole local days with too
many far-off reads.  It walks each series once, in order, in
``applyInArrow``; a group is one meter channel's history, whatever the size
of the fleet.  The episode search compares daily means in windows.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.time import to_local, zone
from wattline.operators.validation import ROUNDING
from wattline.session import ship_code

KEYS = ["meter_id", "channel"]


def array_median(a: Column) -> Column:
    """Median of a numeric array; an even count averages the middle two."""
    s = F.array_sort(a)
    n = F.size(s)
    mid = F.element_at(s, F.floor((n + 1) / 2).cast("int"))
    upper = F.element_at(s, (F.floor(n / 2) + 1).cast("int"))
    return F.when(n == 0, F.lit(None)).when(n % 2 == 1, mid).otherwise((mid + upper) / 2)


def rolling_deviation(values: np.ndarray, half: int) -> np.ndarray:
    """values − their mean over rows −half .. half − 1, cut at the ends.

    As in ``validation.centred_frame``, a frame is the end of one block and the
    beginning of the next, so nothing outside it takes part.
    """
    n, size = len(values), 2 * half
    blocks = np.concatenate([values, np.zeros(-n % size)]).reshape(-1, size)
    upto, rest = blocks.cumsum(1).ravel()[:n], blocks[:, ::-1].cumsum(1)[:, ::-1].ravel()[:n]
    lo, hi = np.maximum(np.arange(n) - half, 0), np.minimum(np.arange(n) + half - 1, n - 1)
    total = np.where(lo // size != hi // size, rest[lo] + upto[hi], np.where(lo % size == 0, upto[hi], rest[lo]))
    off = values - total / (hi - lo + 1)
    return np.where(np.abs(off) <= ROUNDING * np.abs(values), 0.0, off)


def rolling_medians(values: list[float], half: int) -> Iterator[tuple[float, float]]:
    """Median of rows −half .. half − 1, and the median distance from it, for each of ``values``.

    The rows of the frame stay in order while it moves: each step inserts one
    value and removes one. The values nearest to the median then lie side by
    side, so a binary search finds the median distance.
    """
    n = len(values)
    frame = sorted(values[:half - 1])
    for i in range(n):
        if i + half - 1 < n:
            insort(frame, values[i + half - 1])
        if i > half:
            del frame[bisect_left(frame, values[i - half - 1])]
        size = len(frame)
        near = (size + 1) // 2
        med = frame[size // 2] if size % 2 else (frame[size // 2 - 1] + frame[size // 2]) / 2
        # The first of the ``near`` neighbours in order that are closest to the median.
        low, high = 0, size - near
        while low < high:
            mid = (low + high) // 2
            if med - frame[mid] > frame[mid + near] - med:
                low = mid + 1
            else:
                high = mid
        mad = max(abs(frame[low] - med), abs(frame[low + near - 1] - med))
        if size % 2 == 0:
            beyond = [abs(frame[j] - med) for j in (low - 1, low + near) if 0 <= j < size]
            mad = (mad + min(beyond)) / 2
        yield med, mad


def _outlier_days(nr_mads: float, window: int, no_of_occurences: int):
    def run(series: pa.Table) -> pa.Table:
        order = np.argsort(np.asarray(series["ts"]), kind="stable")
        column = lambda name: np.asarray(series[name])[order]
        value, day, slot = column("value"), column("day"), column("slot")
        r = 3600.0 / float(np.median(column("heartbeat_s")))
        resid = rolling_deviation(value, max(1, round(720 * r)))
        deviates = np.zeros(len(value), bool)
        for s in np.unique(slot):
            rows = np.flatnonzero(slot == s)
            here = resid[rows]
            medians = np.array(list(rolling_medians(here.tolist(), max(1, round(window * r / 2)))))
            deviates[rows] = np.abs(here - medians[:, 0]) > nr_mads * medians[:, 1]
        _, at = np.unique(day, return_inverse=True)
        count = np.bincount(at, deviates)[at].astype(np.int64)
        keep = pa.array(count > no_of_occurences * r)
        table = series.take(pa.array(order)).select(["meter_id", "channel", "ts", "day"])
        return table.append_column("deviating", pa.array(count)).filter(keep)
    return run


def periodicity_outliers(series: DataFrame, meters: DataFrame, nr_mads: float = 7.0, window: int = 40,
                         no_of_occurences: int = 12) -> DataFrame:
    """Reads of local days holding more than no_of_occurences·r reads far from their weekly-slot median.

    r is the series' reads per hour. A read's distance from the mean of the 60
    days around it is compared with the median of such distances in its weekly
    slot (UTC weekday and hour) over ``window``·r rows; it deviates if it lies
    more than ``nr_mads`` median distances from it.

    Each series is walked once, in a task that holds one meter channel's reads.
    Infinite reads are left out.
    """
    ship_code()
    tz = meters.select("meter_id", F.col("timezone").alias("_tz"))
    good = series.filter(F.abs("value") < float("inf")).join(tz, "meter_id", "left").select(
        "meter_id", "channel", F.unix_micros("ts").alias("ts"), "value", "heartbeat_s",
        (F.weekday("ts") * 24 + F.hour("ts")).alias("slot"), F.unix_date(F.to_date(to_local(F.col("ts"), zone(F.col("_tz"))))).alias("day"))
    found = good.groupBy(*KEYS).applyInArrow(_outlier_days(nr_mads, window, no_of_occurences),
                                             "meter_id string, channel string, ts long, day int, deviating long")
    return found.select(*KEYS, F.timestamp_micros("ts").alias("ts"), F.date_from_unix_date("day").alias("local_date"), "deviating")


# ---------------------------------------------------------------- episodes


def dip_spike_episodes(series: DataFrame, min_change: float = 20.0, min_days: int = 2, max_days: int = 36,
                       weeks: int = 8) -> DataFrame:
    """Reads inside multi-day level shifts that return to normal, per series.

    Each UTC day's mean is compared with the median of the same weekday in the
    ``weeks`` weeks before and after it, so weekly cycles are no shifts. An
    episode is a run of ``min_days`` to ``max_days`` days that all lie more than
    ``min_change`` percent above (spike) or below (dip) that level, with normal
    days on both sides. Every episode is returned; ``delta_pct``, its mean change
    in percent, is there to filter by strength.

    Returns (meter_id, channel, ts, episode, kind, delta_pct), with the episodes
    of a series numbered from 0. A day whose usual level is 0 or unknown counts
    as normal.
    """
    good = series.filter(F.col("value").isNotNull()).withColumn("_day", F.to_date("ts"))
    days = good.groupBy(*KEYS, "_day").agg(F.avg("value").alias("_mean"))
    near = Window.partitionBy(*KEYS, F.weekday("_day")).orderBy(F.unix_date("_day")).rangeBetween(-7 * weeks, 7 * weeks)
    usual = array_median(F.collect_list("_mean").over(near))  # at most 2 weeks + 1 values
    change = F.when(usual != 0, 100 * (F.col("_mean") - usual) / F.abs(usual))
    days = days.withColumn("_change", F.coalesce(change, F.lit(0.0)))
    days = days.withColumn("_side", F.when(F.abs("_change") > min_change, F.signum("_change")).otherwise(F.lit(0.0)))

    order = Window.partitionBy(*KEYS).orderBy("_day")
    turned = F.coalesce(F.col("_side") != F.lag("_side").over(order), F.lit(True)).cast("int")
    days = days.withColumn("_turn", turned).withColumn("_run", F.sum("_turn").over(order))
    ends = Window.partitionBy(*KEYS)
    runs = (days.withColumn("_runs", F.max("_run").over(ends)).groupBy(*KEYS, "_run", "_side", "_runs")
            .agg(F.min("_day").alias("_from"), F.max("_day").alias("_to"), F.avg("_change").alias("delta_pct")))
    length = F.datediff("_to", "_from") + 1
    # The first and the last run of a series have no known return to normal.
    found = runs.filter((F.col("_side") != 0) & length.between(min_days, max_days) & (F.col("_run") > 1) & (F.col("_run") < F.col("_runs")))
    found = found.withColumn("episode", F.row_number().over(Window.partitionBy(*KEYS).orderBy("_from")) - 1)
    found = found.select(*KEYS, F.explode(F.sequence("_from", "_to")).alias("_day"), "episode",
                         F.when(F.col("_side") > 0, "spike").otherwise("dip").alias("kind"), "delta_pct")
    return good.join(found, [*KEYS, "_day"]).select(*KEYS, "ts", "episode", "kind", "delta_pct")


def outliers_by_load_shape(series: DataFrame, meters: DataFrame) -> DataFrame:
    """Periodicity check for day-seasonal meters, the episode search for all others."""
    shape = meters.select("meter_id", "load_shape_type")
    seasonal = shape.filter(F.col("load_shape_type") == "day_seasonal").select("meter_id")
    per = periodicity_outliers(series.join(seasonal, "meter_id", "left_semi"), meters)
    epi = dip_spike_episodes(series.join(seasonal, "meter_id", "left_anti"))
    a = per.select("meter_id", "channel", "ts", F.lit("periodicity").alias("check"),
                   F.col("deviating").cast("double").alias("score"))
    b = epi.select("meter_id", "channel", "ts", F.lit("episode").alias("check"), F.col("delta_pct").alias("score"))
    return a.unionByName(b)

