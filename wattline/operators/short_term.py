"""Short-term (days ahead) hourly forecasts per meter: features, ridge models, naive repeats.

The hourly load of a meter is scaled into [−0.5, 0.5], made into whole
24-hour local days, and turned into one training example per local
midnight: 24 lagged loads, 24 smoothed weekly lags, weekday and holiday
flags, and the 24 target hours ``gap`` days ahead.  One small ridge model
per meter is fitted in ``applyInPandas`` (a 56 × 56 solve), which is the
only Python step; everything else is built-in window and join work keyed by
meter.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions import tags as T
from wattline.functions.time import from_local, to_local, wall_hours, zone
from wattline.session import cut_lineage, ship_code

ship_code()

LOSS_PROFILE = "load_losses"
# Days whose lags are smoothed into the weekly features.
RBF_DAYS = (3, 10, 17, 24)
RBF_C = 1.0 / math.e
N_FEATURES = 56


# ------------------------------------------------------------------ losses


def voltage_levels(meters: DataFrame) -> DataFrame:
    """meter_id → level: tension_lvl of the latest premise version, 'BTE' read as 'BT'."""
    lvl = T.latest_prop(F.col("tags"), "premise", "tension_lvl")
    return meters.select("meter_id", F.when(lvl == "BTE", F.lit("BT")).otherwise(lvl).alias("level"))


def loss_factors(profiles: DataFrame) -> DataFrame:
    """(level, ts, loss): mean loss per voltage level and UTC hour ending.

    The loss rows keep their hour on a UTC wall clock, so local_ts is read as
    the UTC instant.  The table is bounded by levels × hours of the profile
    table and does not grow with the meter count.
    """
    d = profiles.filter(F.col("profile_id") == LOSS_PROFILE)
    return d.groupBy(F.col("classifier").alias("level"), F.col("local_ts").cast("string").cast("timestamp").alias(
        "ts")).agg(F.avg("value").alias("loss"))


def apply_load_losses(hourly: DataFrame, meters: DataFrame, profiles: DataFrame, value: str = "value") -> DataFrame:
    """value × (1 + loss) of the meter's voltage level at that hour; null without level or loss."""
    d = hourly.join(voltage_levels(meters), "meter_id", "left")
    d = d.join(loss_factors(profiles), ["level", "ts"], "left")
    return d.withColumn(value, F.col(value) * (1 + F.col("loss")))


# ---------------------------------------------------------------- features


def local_days(scaled: DataFrame) -> DataFrame:
    """The scaled load of every local day between a meter's first and last: (meter_id, lo, hi, day, hours).

    ``hours`` has 24 values by wall hour, null where missing.  The second
    repeated autumn hour is dropped and the skipped spring hour copies the hour
    after the jump.  Input: meter_id, ts, tz, local_ts, scaled, lo, hi.
    """
    w = Window.partitionBy("meter_id", "local_ts").orderBy("ts")
    d = scaled.withColumn("_occ", F.row_number().over(w)).filter("_occ = 1")
    d = d.select("meter_id", "lo", "hi", "scaled", F.explode(wall_hours(F.col("ts"), F.col("tz"), F.col("local_ts"))).alias("local_ts"))
    d = d.filter(F.minute("local_ts") == 0)
    hours = F.array(*[F.max(F.when(F.hour("local_ts") == h, F.col("scaled"))) for h in range(24)])
    d = d.groupBy("meter_id", "lo", "hi", F.to_date("local_ts").alias("_day")).agg(hours.alias("_hours"))
    # A day is followed by the days without any read after it.
    after = F.lead("_day").over(Window.partitionBy("meter_id").orderBy("_day"))
    d = d.withColumn("_until", F.coalesce(F.date_sub(after, 1), F.col("_day")))
    d = d.select("*", F.explode(F.sequence("_day", "_until")).alias("day"))
    return d.select("meter_id", "lo", "hi", "day", F.when(F.col("day") == F.col("_day"), F.col("_hours")).alias("hours"))


def build_training_set(days: DataFrame, gap_days: int = 3, holidays: Sequence[str] = ()) -> DataFrame:
    """One example per meter and local midnight: 56 features and 24 targets.

    With lag(k) the load k hours before midnight: hist_i = lag(72 + i);
    rbf_i = Σ_d [lag(24d+i) + c·(lag(24d+i−1) + lag(24d+i+1))] / (4 + 8c) over
    d in 3, 10, 17, 24 with c = 1/e; weekday flags (Monday first) and a
    holiday flag of the instant origin + gap − 1 second; target_h is the load
    24·gap + h hours after midnight.  Origins with a null feature are dropped.

    ``days`` comes from :func:`local_days`; all look-ups go to whole days, so a
    meter's year is 365 rows and a dozen lags.
    """
    w = Window.partitionBy("meter_id").orderBy("day")
    first, last = -max(RBF_DAYS) - 1, gap_days + 1
    used = sorted({-n for d in RBF_DAYS for n in (d, d + 1)} | {-3, -4, gap_days, last})
    name = lambda n: f"_day_{n - first}"
    d = days.select("meter_id", "lo", "hi", F.col("day").cast("timestamp_ntz").alias("local_ts"),
                    *[F.lag("hours", -n).over(w).alias(name(n)) for n in used])

    def at(k: int) -> Column:
        """The load k hours after midnight, before it if k is negative."""
        return F.get(F.col(name(k // 24)), F.lit(k % 24))

    hist = [at(-72 - i) for i in range(24)]
    rbf = []
    for i in range(24):
        parts = [at(-24 * n - i) + RBF_C * (at(-24 * n - i + 1) + at(-24 * n - i - 1)) for n in RBF_DAYS]
        rbf.append((parts[0] + parts[1] + parts[2] + parts[3]) / (4 + 8 * RBF_C))
    d = d.select("meter_id", "local_ts", "lo", "hi", F.array(*hist, *rbf).alias("_lags"),
                 F.array(*[at(24 * gap_days + h) for h in range(1, 25)]).alias("target"))
    probe = F.col("local_ts") + F.make_dt_interval(days=F.lit(gap_days)) - F.expr("INTERVAL 1 SECOND")
    wd = F.weekday(probe)
    flags = [F.when(wd == k, F.lit(1.0)).otherwise(F.lit(0.0)) for k in range(7)]
    hol = F.lit([str(x) for x in holidays]).cast("array<date>") if holidays else F.array().cast("array<date>")
    holiday = F.when(F.array_contains(hol, F.to_date(probe)), F.lit(1.0)).otherwise(F.lit(0.0))
    d = d.withColumn("features", F.concat(F.col("_lags"), F.array(*flags, holiday)))
    d = d.filter(F.forall("features", lambda x: x.isNotNull() & ~F.isnan(x)))
    return d.select("meter_id", F.col("local_ts").alias("origin"), "features", "target", "lo", "hi")


# ------------------------------------------------------------------- ridge


def ridge_fit_predict(alpha: float, train_until: dt.datetime, predict_from: dt.datetime, predict_to: dt.datetime,
                      gap_days: int):
    """A grouped-map function fitting one 24-output ridge model on a meter's examples."""

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"meter_id": pd.Series([], dtype=object),
                              "origin": pd.Series([], dtype="datetime64[ns]"), "h": pd.Series([], dtype="int32"),
                              "ts": pd.Series([], dtype="datetime64[ns]"), "value": pd.Series([], dtype=float)})
        origin = pd.to_datetime(pdf["origin"])
        target_ok = pdf["target"].map(lambda t: t is not None and len(t) == 24 and not any(
            x is None or (isinstance(x, float) and math.isnan(x)) for x in t))
        train = pdf[(origin <= train_until) & target_ok]
        pred = pdf[(origin >= predict_from) & (origin <= predict_to)]
        if train.empty or pred.empty:
            return empty
        x = np.vstack(train["features"].map(lambda a: np.asarray(a, dtype=float)).to_numpy())
        y = np.vstack(train["target"].map(lambda a: np.asarray(a, dtype=float)).to_numpy())
        xm, ym = x.mean(axis=0), y.mean(axis=0)
        xc, yc = x - xm, y - ym
        coef = np.linalg.solve(xc.T @ xc + alpha * np.eye(x.shape[1]), xc.T @ yc)
        intercept = ym - xm @ coef
        xp = np.vstack(pred["features"].map(lambda a: np.asarray(a, dtype=float)).to_numpy())
        yp = xp @ coef + intercept
        lo, hi = float(pdf["lo"].iloc[0]), float(pdf["hi"].iloc[0])
        values = np.clip((yp + 0.5) * (hi - lo) + lo, 0.0, None)
        origins = pd.to_datetime(pred["origin"]).to_numpy()
        hours = np.arange(1, 25)
        out_origin = np.repeat(origins, 24)
        out_h = np.tile(hours, len(origins))
        ts = out_origin + np.timedelta64(gap_days, "D") + out_h.astype("timedelta64[h]")
        return pd.DataFrame({"meter_id": pdf["meter_id"].iloc[0], "origin": out_origin, "h": out_h.astype("int32"),
                             "ts": ts, "value": values.reshape(-1)})

    return fit


RIDGE_SCHEMA = "meter_id string, origin timestamp_ntz, h int, ts timestamp_ntz, value double"


def ridge_forecast(examples: DataFrame, start: str, end: str, gap_days: int = 3, alpha: float = 1.5) -> DataFrame:
    """Fit one ridge model per meter and predict the hours ``gap`` days after each prediction origin.

    Training origins: up to start − gap − 1 day with a full target.
    Prediction origins: start − gap .. end − gap.  Values are unscaled and
    clipped at 0.
    """
    s, e = dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end)
    gap = dt.timedelta(days=gap_days)
    fn = ridge_fit_predict(alpha, s - gap - dt.timedelta(days=1), s - gap, e - gap, gap_days)
    return examples.groupBy("meter_id").applyInPandas(fn, RIDGE_SCHEMA)


# ------------------------------------------------------------------- naive


def last_full_day(hourly: DataFrame, start: str, gap_days: int) -> DataFrame:
    """Per meter: D = the earlier of the local midnight starting its last read's day and start − gap."""
    cut = F.lit(start).cast("timestamp_ntz") - F.make_dt_interval(days=F.lit(gap_days))
    g = hourly.groupBy("meter_id", "tz").agg(F.min("local_ts").alias("first_local"),
                                             F.max("local_ts").alias("last_local"),
                                             F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    last_mid = F.date_trunc("DAY", F.col("last_local")).cast("timestamp_ntz")
    return g.withColumn("last_midnight", last_mid).withColumn("D", F.least(last_mid, cut))


def naive_forecast(hourly: DataFrame, start: str, end: str, gap_days: int = 3, mode: str = "week",
                   bounds: DataFrame | None = None) -> DataFrame:
    """Repeat the last full week (or day) before D on the forecast hours, aligned on wall time.

    Forecast hours run from start + 1 hour to end + 1 day (local wall time).
    Hour t takes the hourly sum at the wall time s in (D − period, D] with
    s ≡ t modulo the period; null where that hour is absent.
    """
    if mode not in ("week", "day"):
        raise ValueError("mode must be 'week' or 'day'")
    period_h = 168 if mode == "week" else 24
    b = bounds if bounds is not None else last_full_day(hourly, start, gap_days)
    first = F.lit(start).cast("timestamp_ntz") + F.expr("INTERVAL 1 HOUR")
    last = F.lit(end).cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")
    g = b.select("meter_id", "D", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).alias("t"))
    hours = (F.unix_seconds(F.col("t").cast("string").cast("timestamp"))
             - F.unix_seconds(F.col("D").cast("string").cast("timestamp"))) / 3600.0
    k = F.ceil(hours / period_h)
    g = g.withColumn("s", F.col("t") - F.make_dt_interval(hours=(k * period_h).cast("int")))
    # A repeated autumn wall hour keeps its later reading.
    src = hourly.groupBy("meter_id", F.col("local_ts").alias("s")).agg(F.max_by("value", "ts").alias("value"))
    return g.join(src, ["meter_id", "s"], "left").select("meter_id", F.col("t").alias("ts"), "value")


# ------------------------------------------------------------- short term


def _week_before(hourly: DataFrame, start: str, end: str, gap_days: int) -> DataFrame:
    """The hours that a naive forecast can repeat for a meter with reads up to end − gap.

    Such a meter's D lies between the earlier of start − gap and end − gap, and start − gap.
    The limits on ``ts`` are a day wider, for any zone, and reach the scan.
    """
    s, e = dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end)
    gap, day = dt.timedelta(days=gap_days), dt.timedelta(days=1)
    first, last = min(s, e) - gap - 8 * day, s - gap
    at = lambda instant, kind: F.lit(str(instant)).cast(kind)
    return hourly.filter((F.col("ts") >= at(first - day, "timestamp")) & (F.col("ts") <= at(last + day, "timestamp"))
                         & (F.col("local_ts") >= at(first, "timestamp_ntz")) & (F.col("local_ts") <= at(last, "timestamp_ntz")))


def short_term_forecast(hourly: DataFrame, examples: DataFrame, meters: DataFrame, profiles: DataFrame, start: str,
                        end: str, gap_days: int = 3, history_days: int = 60, alpha: float = 1.5) -> DataFrame:
    """Tiered forecast per meter: ridge, weekly, daily or none by history length, with network losses.

    No forecast when the hourly data span under a day or the last read's
    local midnight is before end − gap.  Otherwise whole days from the first
    read to D choose ridge (>= ``history_days``), weekly (>= 7) or daily
    (>= 1).  Wall-time forecasts are placed on every real UTC hour of the
    horizon: a repeated autumn hour repeats, a skipped spring hour drops.

    The tiers, one row per meter, are stored, as every branch needs them.
    """
    b = last_full_day(hourly, start, gap_days)
    cut_end = F.lit(end).cast("timestamp_ntz") - F.make_dt_interval(days=F.lit(gap_days))
    span_h = (F.unix_seconds("last_ts") - F.unix_seconds("first_ts")) / 3600.0
    days = F.floor((F.unix_seconds(F.col("D").cast("string").cast("timestamp"))
                    - F.unix_seconds(F.col("first_local").cast("string").cast("timestamp"))) / 86400.0)
    tier = (
        F.when((span_h < 24) | (F.col("last_midnight") < cut_end), F.lit(None))
        .when(days >= history_days, F.lit("ridge"))
        .when(days >= 7, F.lit("week"))
        .when(days >= 1, F.lit("day"))
    )
    b = cut_lineage(b.withColumn("tier", tier.cast("string")).filter(F.col("tier").isNotNull()))
    ridge = ridge_forecast(examples.join(b.filter("tier = 'ridge'").select("meter_id"), "meter_id", "left_semi"),
                           start, end, gap_days, alpha)
    w = Window.partitionBy("meter_id", "ts").orderBy(F.col("origin").desc())
    ridge = ridge.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select("meter_id", "ts", "value")
    recent = _week_before(hourly, start, end, gap_days)
    week = naive_forecast(recent, start, end, gap_days, "week", b.filter("tier = 'week'"))
    day = naive_forecast(recent, start, end, gap_days, "day", b.filter("tier = 'day'"))
    walls = ridge.unionByName(week).unionByName(day).withColumnRenamed("ts", "local_ts")
    tz = b.select("meter_id", "tier", zone(F.col("tz")).alias("tz"))
    first = F.lit(start).cast("timestamp_ntz") + F.expr("INTERVAL 1 HOUR")
    last = F.lit(end).cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")
    grid = tz.select("meter_id", "tier", "tz", F.explode(F.sequence(
        F.date_trunc("HOUR", from_local(first - F.expr("INTERVAL 1 HOUR"), F.col("tz"))),
        from_local(last + F.expr("INTERVAL 1 HOUR"), F.col("tz")), F.expr("INTERVAL 1 HOUR"))).alias("ts"))
    grid = grid.withColumn("local_ts", to_local(F.col("ts"), F.col("tz"))).filter(
        (F.col("local_ts") >= first) & (F.col("local_ts") <= last))
    out = grid.join(walls, ["meter_id", "local_ts"], "left").select("meter_id", "ts", "tier", "value")
    out = apply_load_losses(out, meters, profiles)
    return out.select("meter_id", "ts", "tier", "value")

