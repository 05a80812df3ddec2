"""Long-horizon forecasts by time shifting: horizons, padding, block extension.

Year shifts keep weekdays aligned: blocks of 364 days (52 weeks), with a
371-day block every sixth year so the calendar does not drift.  All
extensions are closed-form ``explode(sequence)`` steps over each series, so
a series is rebuilt in one pass whatever its horizon.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.time import DAY_S, HOUR_US, add_days, add_seconds, from_local, hour_ending, to_local, zone

DAY_US = DAY_S * 1_000_000


def forecast_horizon(series: DataFrame, meters: DataFrame, as_of: str = "2024-03-10", months_forward: int | None = 12,
                     reset_month_day: int = 15, forecast_till: str | None = None,
                     from_start_of_year: bool = False) -> DataFrame:
    """Each meter's forecast start and end instants, both inclusive, in its own zone.

    end = ``forecast_till``, or local midnight on the first of ``as_of``'s
    month plus ``months_forward`` months (one more from ``reset_month_day``
    on).  start = one interval after the last channel-1 read, or local
    1 January of that read's year.
    """
    if (forecast_till is None) == (months_forward is None):
        raise ValueError("give exactly one of forecast_till and months_forward")
    z = meters.select("meter_id", F.col("timezone").alias("tz"))
    last = (
        series.filter(F.col("value").isNotNull())
        .groupBy("meter_id")
        .agg(F.max_by(F.struct("ts", "heartbeat_s"), "ts").alias("_l"))
        .join(z, "meter_id", "left")
        .withColumn("tz", zone(F.col("tz")))
    )
    if from_start_of_year:
        local_last = to_local(F.col("_l.ts"), F.col("tz"))
        start = from_local(F.make_timestamp_ntz(F.year(local_last), F.lit(1), F.lit(1), F.lit(0), F.lit(0),
                                                F.lit(0)), F.col("tz"))
    else:
        start = add_seconds(F.col("_l.ts"), F.col("_l.heartbeat_s"))
    if forecast_till is not None:
        end = F.lit(forecast_till).cast("timestamp")
    else:
        d = dt.date.fromisoformat(as_of)
        months = months_forward + (1 if d.day >= reset_month_day else 0)
        first = F.make_timestamp_ntz(F.lit(d.year), F.lit(d.month), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
        end = from_local(F.timestamp_add("MONTH", F.lit(months), first), F.col("tz"))
    return last.select("meter_id", start.alias("start_ts"), end.alias("end_ts"))


def pad_short_history(series: DataFrame, minimum_days: int = 373, forecast_from: str | None = None) -> DataFrame:
    """Pad short histories backwards by repeating their first weeks.

    P = 7 days if the span is under 35 days, else 28.  need = max(minimum −
    span, first − forecast_from).  The first P of the series is repeated at
    shifts −j·P, j = 1..ceil(need / P).  Each read is exploded once into
    itself and its copies.
    """
    keys = ["meter_id", "channel"]
    w = Window.partitionBy(*keys)
    d = series.withColumn("_first", F.min("ts").over(w)).withColumn("_last", F.max("ts").over(w))
    span_us = F.unix_micros("_last") - F.unix_micros("_first")
    period_us = F.when(span_us < 35 * DAY_US, F.lit(7 * DAY_US)).otherwise(F.lit(28 * DAY_US))
    need = F.lit(minimum_days * DAY_US) - span_us
    if forecast_from is not None:
        need = F.greatest(need, F.unix_micros("_first") - F.unix_micros(F.lit(forecast_from).cast("timestamp")))
    d = d.withColumn("_p", period_us).withColumn("_need", need)
    head = (F.col("_need") > 0) & (F.unix_micros("ts") < F.unix_micros("_first") + F.col("_p"))
    reps = F.ceil(F.col("_need") / F.col("_p")).cast("int")
    js = F.when(head, F.sequence(F.lit(1), reps)).otherwise(F.array().cast("array<int>"))
    targets = F.concat(
        F.array(F.struct(F.col("ts").alias("ts"), F.lit(False).alias("is_copy"))),
        F.transform(js, lambda j: F.struct(F.timestamp_micros(F.unix_micros("ts") - j * F.col("_p")).alias("ts"),
                                           F.lit(True).alias("is_copy"))),
    )
    out = d.select(*keys, "value", F.explode(targets).alias("_t"))
    return out.select(*keys, F.col("_t.ts").alias("ts"), "value", F.col("_t.is_copy").alias("is_copy"))


def block_shift_days(k: Column) -> Column:
    """Shift of block k: 364·k + 7·floor(k / 6) days."""
    return k * 364 + F.floor(k / 6) * 7


def extend_series(series: DataFrame, until: str = "2026-01-01 00:00:00", keys=("meter_id", "channel"),
                  until_col: str | None = None) -> DataFrame:
    """Extend each series forward in weekday-aligned blocks up to ``until``.

    B = the last 364 days.  Block k is B shifted by 364·k + 7·floor(k/6) days;
    at every sixth block the last week of B also fills the extra week.
    Series spanning under 364 days are rejected (no rows).  ``until_col``
    names a per-row horizon column to use instead of ``until``.  Each read
    is exploded once into itself and all its copies, so the series is read
    in a single pass.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys)
    d = series.withColumn("_first", F.min("ts").over(w)).withColumn("_last", F.max("ts").over(w))
    d = d.filter(F.unix_micros("_last") - F.unix_micros("_first") >= 364 * DAY_US)
    stop = F.col(until_col) if until_col else F.lit(until).cast("timestamp")
    # Blocks needed so that their starts pass the horizon.
    kmax = F.greatest(F.ceil((F.unix_micros(stop) - F.unix_micros("_last")) / F.lit(364 * DAY_US)).cast("int") + 1,
                      F.lit(1))
    in_b = F.unix_micros("ts") > F.unix_micros("_last") - 364 * DAY_US
    in_week = F.unix_micros("ts") > F.unix_micros("_last") - 7 * DAY_US
    ks = F.when(in_b, F.sequence(F.lit(1), kmax)).otherwise(F.array().cast("array<int>"))

    def copy(shift_days: Column) -> Column:
        return F.struct(add_days(F.col("ts"), shift_days).alias("ts"), F.lit(True).alias("is_copy"))

    targets = F.concat(
        F.array(F.struct(F.col("ts").alias("ts"), F.lit(False).alias("is_copy"))),
        F.transform(ks, lambda k: copy(block_shift_days(k))),
        F.transform(F.filter(ks, lambda k: (k % 6 == 0) & in_week), lambda k: copy(block_shift_days(k) - 364)),
    )
    out = d.select(*keys, "value", stop.alias("_stop"), F.explode(targets).alias("_t"))
    out = out.filter(~F.col("_t.is_copy") | (F.col("_t.ts") <= F.col("_stop")))
    return out.select(*keys, F.col("_t.ts").alias("ts"), "value", F.col("_t.is_copy").alias("is_copy"))


def _horizon_end(last: Column, years: int) -> Column:
    """23:00 UTC of date(L) + 364 days, plus ``years`` blocks (371 days every sixth)."""
    days = 364 + sum(371 if k % 6 == 0 else 364 for k in range(1, years + 1))
    eod = F.timestamp_micros(F.floor(F.unix_micros(last) / DAY_US).cast("long") * DAY_US + 23 * HOUR_US)
    return add_days(eod, days)


def _history_and_future(validated: DataFrame, years: int, value: str) -> DataFrame:
    """The last 364 days of each series, and a row without value for every hour after them up to the horizon.

    The last read makes the future hours, so everything stays in the series'
    own partition. ``_L`` is the last ts.
    """
    keys = ["meter_id", "channel"]
    # Without an order of its own, the window takes the reads as they lie. The row number picks one of several reads of the last ts.
    w = Window.partitionBy(*keys)
    d = validated.select(*keys, "ts", F.col(value).alias("value"), F.monotonically_increasing_id().alias("_row"))
    d = d.select("*", F.max("ts").over(w).alias("_L"), F.max_by("_row", "ts").over(w).alias("_newest"))
    d = d.withColumn("_last", F.col("_row") == F.col("_newest"))
    start = F.timestamp_micros(F.floor((F.unix_micros("_L") - 364 * DAY_US) / DAY_US).cast("long") * DAY_US)
    first, end = F.col("_L") + F.expr("INTERVAL 1 HOUR"), _horizon_end(F.col("_L"), years)
    future = F.when(F.col("_last") & (first <= end), F.sequence(first, end, F.expr("INTERVAL 1 HOUR")))
    hours = F.concat(F.array(F.lit(None).cast("timestamp")), F.coalesce(future, F.array().cast("array<timestamp>")))
    d = d.filter(F.col("ts") >= start).select(*keys, "_L", F.col("ts").alias("_at"), "value", F.explode(hours).alias("_hour"))
    history = F.col("_hour").isNull()
    return d.select(*keys, "_L", F.coalesce("_hour", "_at").alias("ts"), F.when(history, F.col("value")).alias("value"),
                    history.alias("is_history"))


def seasonal_mean_forecast(validated: DataFrame, years: int = 1, value: str = "lin") -> DataFrame:
    """History of the last 364 days plus a forecast of seasonal means.

    Each future hour takes the mean repaired value of its UTC (month, weekday,
    hour) over the history rows.
    """
    keys = ["meter_id", "channel"]
    # In the order of time, so that every run adds up to the same last digit.
    slot = Window.partitionBy(*keys, F.month("ts"), F.weekday("ts"), F.hour("ts")).orderBy("ts").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    d = _history_and_future(validated, years, value).withColumn("_mean", F.avg("value").over(slot))
    return d.select(*keys, "ts", F.when(F.col("is_history"), F.col("value")).otherwise(F.col("_mean")).alias("value"), "is_history")


def replay_forecast(validated: DataFrame, years: int = 1, value: str = "lin") -> DataFrame:
    """History of the last 364 days plus the same days repeated forward by timestamp.

    A future hour t takes the value at t − 364·n days, n the smallest number
    reaching back to the last read, so weekdays stay aligned.
    """
    keys = ["meter_id", "channel"]
    d = _history_and_future(validated, years, value)
    n = F.ceil((F.unix_micros("ts") - F.unix_micros("_L")) / F.lit(364 * DAY_US)).cast("long")
    d = d.withColumn("_src", F.unix_micros("ts") - F.when(F.col("is_history"), F.lit(0)).otherwise(n) * 364 * DAY_US)
    source = F.max("value").over(Window.partitionBy(*keys, "_src"))
    return d.select(*keys, "ts", F.when(F.col("is_history"), F.col("value")).otherwise(source).alias("value"), "is_history")


def overlay_series(history: DataFrame, forecast: DataFrame) -> DataFrame:
    """History and forecast on one axis; history wins where both exist."""
    h = history.filter(F.col("value").isNotNull()).select("meter_id", "ts", F.col("value").alias("_h"))
    f = forecast.filter(F.col("value").isNotNull()).select("meter_id", "ts", F.col("value").alias("_f"))
    j = h.join(f, ["meter_id", "ts"], "full_outer")
    return j.select(
        "meter_id", "ts", F.coalesce("_h", "_f").alias("value"),
        F.when(F.col("_h").isNotNull(), F.lit("history")).otherwise(F.lit("forecast")).alias("source"),
    )


def interval_time_shift_forecast(series: DataFrame, meters: DataFrame, as_of: str = "2024-03-10",
                                 months_forward: int | None = 12, reset_month_day: int = 15,
                                 forecast_till: str | None = None, from_start_of_year: bool = False,
                                 granularity: str | None = "hour") -> DataFrame:
    """Forecast interval meters to their horizon.

    Null reads are dropped, short histories padded back to a year and a
    week, the series extended in weekday-aligned blocks and cut to
    [start, end], then summed into local ``granularity`` periods (hour, day,
    month or year; None keeps the meter's own interval).  Returns
    meter_id, channel, ts, value with each meter's start_ts and end_ts.
    """
    from wattline.operators.series import resample_series

    good = series.filter(F.col("value").isNotNull())
    hz = forecast_horizon(good, meters, as_of, months_forward, reset_month_day, forecast_till, from_start_of_year)
    padded = pad_short_history(good.select("meter_id", "channel", "ts", "value")).drop("is_copy")
    ext = extend_series(padded.join(hz.select("meter_id", "end_ts"), "meter_id"), until_col="end_ts")
    out = ext.join(hz, "meter_id").filter((F.col("ts") >= F.col("start_ts")) & (F.col("ts") <= F.col("end_ts")))
    if granularity is not None:
        beat = good.groupBy("meter_id", "channel").agg(F.max_by("heartbeat_s", "ts").alias("heartbeat_s"))
        summed = resample_series(out.join(beat, ["meter_id", "channel"]), meters, granularity, "sum")
        out = summed.join(hz, "meter_id")
    return out.select("meter_id", "channel", "ts", "value", "start_ts", "end_ts")


def forecast_summary(forecast: DataFrame) -> DataFrame:
    """Total forecast usage, forecast hours, and the first and last forecast instant per meter and channel."""
    return forecast.groupBy("meter_id", "channel").agg(
        F.sum("value").alias("total"), F.count("value").alias("reads"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"), F.min("start_ts").alias("forecast_start"),
    )


def repair_clock_shift(forecast: DataFrame, actual_hourly: DataFrame, shift_hours: int = 6) -> DataFrame:
    """Move a forecast ``shift_hours`` later and fill the hours it vacates with actuals.

    The vacated hours are the first ``shift_hours`` hours from the forecast's
    first ts; each takes the actual hourly sum of that hour where there is one.
    """
    first = forecast.groupBy("meter_id").agg(F.min("ts").alias("_f0"))
    moved = forecast.select("meter_id", add_seconds(F.col("ts"), shift_hours * 3600).alias("ts"), "value")
    fill = actual_hourly.join(first, "meter_id").filter(
        (F.col("ts") >= F.col("_f0")) & (F.col("ts") < add_seconds(F.col("_f0"), shift_hours * 3600))
    ).select("meter_id", "ts", "value")
    return moved.unionByName(fill)


def _hourly(series: DataFrame) -> DataFrame:
    """Non-null reads of each series summed per UTC hour ending."""
    return series.filter(F.col("value").isNotNull()).groupBy("meter_id", "channel", hour_ending(F.col("ts")).alias("ts")).agg(
        F.sum("value").alias("value"))


def contract_load_curve(series: DataFrame, items: DataFrame) -> DataFrame:
    """Hourly load of each contract revision over its whole term.

    ``series`` is the energy channel of every meter, ``items`` the contract
    revisions with their meters and dates. The term runs from 00:00 UTC of the
    first start date to the end of the last stop date. A term hour within a
    meter's history (padded back to a year if short) takes its value; a later or
    earlier hour takes the value of the nearest hour of the history that lies
    whole blocks of 364 days away, so weekdays line up. ``metered_kwh`` is the
    part from real reads of the hour itself, ``meters`` counts those with a
    value. Hours missing from the history stay missing in all its repeats.

    Each hour of history is sent straight to the term hours that it serves, so no
    grid of hours is built or joined.
    """
    block = F.lit(364 * DAY_US)
    history = pad_short_history(_hourly(series))
    w = Window.partitionBy("meter_id", "channel")
    history = history.withColumn("_first", F.min("ts").over(w)).withColumn("_last", F.max("ts").over(w))
    day_start = lambda date: F.unix_micros(date.cast("timestamp"))
    terms = items.groupBy("contract_uid").agg(day_start(F.min("start_date")).alias("_from"), day_start(F.date_add(F.max("stop_date"), 1)).alias("_to"))
    terms = items.select("contract_uid", "meter_id").distinct().join(terms, "contract_uid")

    at = F.unix_micros("ts")
    ahead, behind = F.floor((F.col("_to") - at) / block), F.floor((F.col("_from") - at) / block) + 1
    repeats = F.when(ahead >= behind, F.sequence(behind, ahead)).otherwise(F.array().cast("array<bigint>"))
    serves = F.filter(repeats, lambda k: (k == 0) | ((k > 0) & (at > F.unix_micros("_last") - block)) | ((k < 0) & (at < F.unix_micros("_first") + block)))
    d = history.join(terms, "meter_id").select("contract_uid", "ts", "value", "is_copy", F.explode(serves).alias("_k"))
    real = (F.col("_k") == 0) & ~F.col("is_copy")
    return d.groupBy("contract_uid", add_days(F.col("ts"), F.col("_k") * 364).alias("ts")).agg(
        F.sum("value").alias("load_kwh"), F.sum(F.when(real, F.col("value")).otherwise(F.lit(0.0))).alias("metered_kwh"),
        F.count(F.lit(1)).alias("meters"))


def forecast_backtest(series: DataFrame, days: int = 28) -> DataFrame:
    """Errors of three forecasts of each series' last ``days`` days, made from the hours before them only.

    'replay' repeats the value 364 days earlier, 'weekly' that of the last known
    week, and 'seasonal_mean' takes the mean of the known year's hours with the
    same UTC month, weekday and hour. Returns one row per series and method with
    at least one hour that has both values: hours, mae, rmse, bias_pct and
    ``best``, the method with the smallest rmse (the first by name of equals).

    Every step works within a series, so the reads are shuffled once.
    """
    if not 0 < days <= 364:
        raise ValueError("days must be in 1..364")
    keys = ["meter_id", "channel"]
    d = _hourly(series)
    d = d.withColumn("_cut", add_days(F.max("ts").over(Window.partitionBy(*keys)), -days))
    known = F.col("ts") <= F.col("_cut")
    last_year = known & (F.col("ts") > add_days(F.col("_cut"), -364))
    slot = Window.partitionBy(*keys, F.month("ts"), F.weekday("ts"), F.hour("ts"))
    d = d.withColumn("_mean", F.avg(F.when(last_year, F.col("value"))).over(slot))

    # Each hour goes to the held-back hours that it tells something about.
    nothing = F.lit(None).cast("double")
    names = ["actual", "replay", "seasonal_mean", "weekly"]

    def to_hour(shift_days: int, **values: Column) -> Column:
        return F.struct(add_days(F.col("ts"), shift_days).alias("ts"), *[values.get(n, nothing).alias(n) for n in names])

    week = known & (F.col("ts") > add_days(F.col("_cut"), -7))
    targets = F.array(
        F.when(~known, to_hour(0, actual=F.col("value"), seasonal_mean=F.col("_mean"))),
        F.when(last_year, to_hour(364, replay=F.col("value"))),
        *[F.when(week, to_hour(7 * k, weekly=F.col("value"))) for k in range(1, -(-days // 7) + 1)])
    d = d.select(*keys, F.explode(F.filter(targets, lambda t: t.isNotNull())).alias("_t")).select(*keys, "_t.*")
    d = d.groupBy(*keys, "ts").agg(*[F.max(n).alias(n) for n in names]).filter(F.col("actual").isNotNull())

    pairs = F.array(*[F.struct(F.lit(n).alias("method"), F.col(n).alias("f")) for n in names[1:]])
    d = d.select(*keys, "actual", F.explode(pairs).alias("_p")).select(*keys, "actual", "_p.*").filter(F.col("f").isNotNull())
    error = F.col("f") - F.col("actual")
    total = F.sum("actual")
    out = d.groupBy(*keys, "method").agg(
        F.count(F.lit(1)).alias("hours"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.when(total != 0, 100 * (F.sum("f") - total) / total).alias("bias_pct"))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("rmse", "method"))
    return out.withColumn("best", rank == 1)


def score_forecasts(original: DataFrame, repaired: DataFrame, actual_hourly: DataFrame, pairs: int = 160) -> DataFrame:
    """Error of the original and the repaired forecast over the first ``pairs`` hours that have both and an actual.

    squared_total_error = (Σ(f − a))², mse = mean((f − a)²); best = 'repaired'
    when its mse is smaller. Meters without such an hour give no row.
    """
    side = lambda d, name: d.filter(F.col("value").isNotNull()).select("meter_id", "ts", F.col("value").alias(name))
    d = side(original, "_o").join(side(repaired, "_r"), ["meter_id", "ts"]).join(side(actual_hourly, "_a"), ["meter_id", "ts"])
    rank = F.row_number().over(Window.partitionBy("meter_id").orderBy("ts"))
    d = d.withColumn("_rank", rank).filter(F.col("_rank") <= pairs)

    def errors(forecast: str, prefix: str) -> list[Column]:
        e = F.col(forecast) - F.col("_a")
        return [F.pow(F.sum(e), 2).alias(f"{prefix}_squared_total_error"), F.avg(e * e).alias(f"{prefix}_mse")]

    d = d.groupBy("meter_id").agg(F.count(F.lit(1)).alias("pairs"), *errors("_o", "orig"), *errors("_r", "rep"))
    return d.withColumn("best", F.when(F.col("rep_mse") < F.col("orig_mse"), F.lit("repaired")).otherwise(F.lit("original")))
