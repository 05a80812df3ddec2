"""Hand-built cases: worked examples, brute-force versions and properties of the operators."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wattline.operators import forecast as FC
from wattline.operators import intake as I
from wattline.operators import notices as N
from wattline.operators import outliers as O
from wattline.operators import profiles as P
from wattline.operators import series as S
from wattline.operators import short_term as ST

T0 = dt.datetime(2023, 1, 2, 1, 0)  # a Monday, 01:00 UTC
READS = "meter_id string, channel string, ts timestamp, value double, heartbeat_s long"


def hourly(spark, values, meter="M1", channel="1", start=T0, step_s=3600):
    rows = [(meter, channel, start + dt.timedelta(seconds=step_s * i), v, step_s) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, READS)


def test_interpolation_worked_case_and_edges(spark):
    d = hourly(spark, [None, 10.0, -1.0, None, 40.0, 999999.999, None])
    out = {r["ts"]: r["lin"] for r in S.interpolate_flagged(d).collect()}
    got = [out[T0 + dt.timedelta(hours=i)] for i in range(7)]
    assert got[0] is None
    assert got[1:5] == [10.0, 20.0, 30.0, 40.0]
    assert got[5:] == [40.0, 40.0]


def test_short_gap_fill_stops_after_limit(spark):
    values = [0.0] + [None] * 9 + [10.0]
    d = hourly(spark, values).withColumn("ok", F.col("value").isNotNull())
    out = S.interpolate(d, "value", F.col("ok"), "f", limit=7, edges="null").orderBy("ts").collect()
    got = [r["f"] for r in out]
    assert got[1:8] == pytest.approx([1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0])
    assert got[8] is None and got[9] is None and got[10] == 10.0


def test_energy_sum_check_threshold_case(spark):
    reads = [("M1", "1", dt.datetime(2023, 1, 1, h), 119.0 / 24, 3600) for h in range(1, 24)]
    reads += [("M1", "1", dt.datetime(2023, 1, 2, 0), 119.0 / 24, 3600)]
    reads += [("M1", "1", dt.datetime(2023, 1, 2, h), 121.0 / 24, 3600) for h in range(1, 24)]
    reads += [("M1", "1", dt.datetime(2023, 1, 3, 0), 121.0 / 24, 3600)]
    series = spark.createDataFrame(reads, READS)
    periods = spark.createDataFrame(
        [("M1", dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 2), 100.0),
         ("M1", dt.datetime(2023, 1, 2), dt.datetime(2023, 1, 3), 100.0)],
        "meter_id string, start_ts timestamp, stop_ts timestamp, value double")
    out = {r["start_ts"].day: r for r in P.energy_sum_check(series, periods).collect()}
    assert not out[1]["flagged"] and out[2]["flagged"]
    assert out[1]["count"] == 24 and out[1]["missing"] == 0


def test_normalize_dst_days_new_york(spark):
    start = dt.datetime(2023, 3, 11, 5, 0)
    d = hourly(spark, [float(i) for i in range(24 * 3)], start=start)
    d2 = hourly(spark, [float(i) for i in range(24 * 3)], start=dt.datetime(2023, 11, 4, 4, 0))
    meters = spark.createDataFrame([("M1", "America/New_York")], "meter_id string, timezone string")
    for series, day in ((d, dt.date(2023, 3, 12)), (d2, dt.date(2023, 11, 5))):
        out = S.normalize_dst_days(series, meters)
        n = out.filter(F.to_date("local_ts") == F.lit(day)).count()
        assert n == 24


def test_spring_copy_takes_the_hour_after_the_jump(spark):
    d = hourly(spark, [float(i) for i in range(24 * 3)], start=dt.datetime(2023, 3, 11, 5, 0))
    meters = spark.createDataFrame([("M1", "America/New_York")], "meter_id string, timezone string")
    out = {r["local_ts"]: r["value"] for r in S.normalize_dst_days(d, meters).collect()}
    assert out[dt.datetime(2023, 3, 12, 2, 0)] == out[dt.datetime(2023, 3, 12, 3, 0)]


def test_resample_conserves_sums(spark):
    values = [float(i % 7) for i in range(24 * 40 * 4)]
    d = hourly(spark, values, step_s=900)
    meters = spark.createDataFrame([("M1", "Europe/Lisbon")], "meter_id string, timezone string")
    for unit in ("hour", "day", "month"):
        out = S.resample_series(d, meters, unit)
        assert out.agg(F.sum("value")).first()[0] == pytest.approx(sum(values))


def test_extend_series_keeps_weekdays_and_leaves_no_gaps(spark):
    values = [float(i % 24) for i in range(24 * 400)]
    d = hourly(spark, values).select("meter_id", "channel", "ts", "value")
    until = "2030-01-01 00:00:00"
    out = FC.extend_series(d, until).toPandas()
    ts = out["ts"].sort_values()
    assert ts.is_unique
    assert (ts.diff().dropna() == pd.Timedelta(hours=1)).all()
    copies = out[out["is_copy"]]
    src = {t: v for t, v in zip(out[~out["is_copy"]]["ts"], out[~out["is_copy"]]["value"])}
    # every copy repeats the value of the same weekday and hour a whole number of weeks back
    for t, v in zip(copies["ts"][:500], copies["value"][:500]):
        k = 1
        while t - pd.Timedelta(days=7 * k) not in src:
            k += 1
        assert src[t - pd.Timedelta(days=7 * k)] == v


def test_pad_short_history_matches_brute_force(spark):
    values = [float(i) for i in range(24 * 20)]
    d = hourly(spark, values).select("meter_id", "channel", "ts", "value")
    out = FC.pad_short_history(d).filter("is_copy").toPandas()
    span = dt.timedelta(hours=len(values) - 1)
    period = dt.timedelta(days=7)
    need = dt.timedelta(days=373) - span
    reps = math.ceil(need / period)
    head = [(T0 + dt.timedelta(hours=i), values[i]) for i in range(len(values))
            if T0 + dt.timedelta(hours=i) < T0 + period]
    want = sorted((t - j * period, v) for j in range(1, reps + 1) for t, v in head)
    got = sorted(zip((t.to_pydatetime() for t in out["ts"]), out["value"]))
    assert got == want


def test_replay_forecast_repeats_by_timestamp(spark):
    values = [float(i) for i in range(24 * 400)]
    d = hourly(spark, values).withColumnRenamed("value", "lin")
    out = FC.replay_forecast(d, years=1).toPandas()
    hist = out[out["is_history"]].set_index("ts")["value"]
    last = hist.index.max()
    fut = out[~out["is_history"]]
    for t, v in zip(fut["ts"][::97], fut["value"][::97]):
        n = math.ceil((t - last) / pd.Timedelta(days=364))
        assert hist.get(t - n * pd.Timedelta(days=364)) == v


def test_scalar_spread_conserves_period_totals(spark):
    zone = "America/New_York"
    start = dt.datetime(2022, 12, 1, 5, 0)
    prof = [("P_X", "Usage", dt.datetime(2022, 1, 1, 1) + dt.timedelta(hours=i), 1.0 + (i % 24) / 10.0)
            for i in range(24 * 800)]
    profiles = spark.createDataFrame(prof, "profile_id string, classifier string, local_ts timestamp_ntz, "
                                           "value double")
    tags = [("metadata", dt.datetime(2020, 1, 1), [("market", "NEPOOL"), ("discocode", "P"),
                                                   ("profileclass", "X")])]
    meters = spark.createDataFrame(
        [("M1", zone, tags)],
        "meter_id string, timezone string, tags array<struct<tag string, version timestamp, "
        "properties array<struct<key string, value string>>>>")
    periods = spark.createDataFrame(
        [("M1", start + dt.timedelta(days=30 * k + 3), start + dt.timedelta(days=30 * (k + 1) + 3),
          100.0 + k, "A", start) for k in range(5)],
        "meter_id string, start_ts timestamp, stop_ts timestamp, value double, read_type string, "
        "received_ts timestamp")
    done = P.complete_partial_months(periods, meters, profiles)
    spread = P.scalar_to_interval(done, meters, profiles)
    sums = spread.groupBy("period_start", "period_stop").agg(F.sum("value").alias("s"))
    check = sums.join(done, (sums.period_start == done.start_ts) & (sums.period_stop == done.stop_ts))
    for r in check.collect():
        assert r["s"] == pytest.approx(r["value"])
    assert done.filter("added").count() == 2


def test_meter_file_intake_rules(spark):
    hours = [f"h{i:02d}" for i in range(1, 25)]
    schema = ("utility string, source_file string, file_modified_ts timestamp, account string, read_date string, "
              "channel string, units string, " + ", ".join(f"{h} double" for h in hours))
    t1, t2 = dt.datetime(2023, 7, 1), dt.datetime(2023, 7, 2)
    full = [1.0] * 24
    gappy = [1.0] + [None] * 9 + [11.0] + [1.0] * 13
    rows = [
        ("U", "a.csv", t1, " 001 ", "7/1/2023", "D 3", "kWh", *full),        # the only energy channel: becomes 1
        ("U", "b.csv", t2, "001", "7/1/2023", "D 3", "KWH", *[2.0] * 24),     # later file wins the day
        ("U", "a.csv", t1, "001", "7/2/2023", "D 3", "kWh", *gappy),
        ("U", "a.csv", t1, "001", "7/3/2023", "D 2", "kW", *full),            # demand: dropped
        ("U", "a.csv", t1, "001", "bad", "D 3", "kWh", *full),                # unparsable date
        ("U", "a.csv", t1, "001", "7/4/2023", "D 3", "kWh", *[None] * 24),    # sparse row
        ("U", "a.csv", t1, "002", "7/1/2023", "D 1", "kWh", *[0.0] * 24),     # all zero: gated out
    ]
    df = spark.createDataFrame(rows, schema)
    series, rejects = I.meter_file_intake(df)
    out = series.orderBy("ts").toPandas()
    assert set(out["account"]) == {"001"} and set(out["channel"]) == {"1"}
    day1 = out[out["ts"] < pd.Timestamp("2023-07-02 00:30")]
    assert (day1["value"] == 2.0).all() and len(day1) == 24
    day2 = out[(out["ts"] > pd.Timestamp("2023-07-02 00:30")) & (out["ts"] < pd.Timestamp("2023-07-03 00:30"))]
    filled = day2["value"].tolist()
    assert filled[1:8] == pytest.approx([2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0])
    assert math.isnan(filled[8]) and math.isnan(filled[9])
    reasons = {r["reason"] for r in rejects.collect()}
    assert {"not kWh", "bad date", "sparse row", "repeated day", "gated channel"} <= reasons
    outcomes = {r["account"]: (r["status"], r["reason"]) for r in I.run_outcomes(df, series).collect()}
    assert outcomes == {"001": ("succeeded", None), "002": ("failed", "gated out")}


def test_notice_layouts(spark):
    # Made-up notices for the test; logins, names and numbers are invented.
    bodies = [
        (1, "a@x", "Hello\nUser Id: log1\nPassword: pw\nCustomer: Acme\nAccount Number(s): \n8300 - 000231\n"
                   "5400 - 000111\n   \nBye"),
        (2, "b@x", "\n".join(["Dear", "x", "SA Number list", "Date", "Customer name: Beta", "s", "p", "n",
                              "Billing and service numbers:", "51000-00031 83000-00231", "0729011 8184427", "End"])),
        (3, "b@x", "\r\n".join(["Dear", "x", "SA Number list", "Date", "Customer name: Gamma", "s", "p", "n",
                                "Billing and service numbers:", "(see table)", "User ID", "Gamma Co",
                                "54000-00305", "6640821", "log3", "Password", "pw", "End"])),
        (4, "b@x", "User ID: log4\nCustomer: Delta\nAccount Number: 7700003062 1200002263\nThanks"),
        (5, "c@x", "Userid: log5\nAccounts on this login:\n9500000488 EPS CO\n1500000352 EPS CO\nteam"),
        (6, "d@x", "Special offer!"),
    ]
    df = spark.createDataFrame([(i, s, b, dt.datetime(2023, 1, 1)) for i, s, b in bodies],
                               "message_id long, sender string, body string, received_ts timestamp")
    out = {r["message_id"]: r for r in N.parse_account_notices(df).collect()}
    assert out[1]["layout"] == "list" and out[1]["accounts"] == ["8300000231", "5400000111"]
    assert out[1]["login"] == "log1" and out[1]["has_password"]
    assert out[2]["layout"] == "paired" and out[2]["accounts"] == ["5100000031_0729011", "8300000231_8184427"]
    assert out[3]["layout"] == "user_block" and out[3]["login"] == "log3"
    assert out[3]["accounts"] == ["5400000305_6640821"]
    assert out[4]["layout"] == "short" and out[4]["accounts"] == ["7700003062", "1200002263"]
    assert out[5]["layout"] == "roster" and out[5]["accounts"] == ["9500000488", "1500000352"]
    assert out[6]["reason"] == "unknown layout"
    granted = N.granted_accounts(N.parse_account_notices(df))
    utilities = {r["account"]: r["utility"] for r in granted.collect()}
    assert utilities["8300000231"] == "NSTAR_NGRID" and utilities["5100000031"] == "CLP"


def test_ridge_matches_augmented_least_squares(spark):
    rng = np.random.default_rng(7)
    n, alpha = 40, 1.5
    x = rng.normal(size=(n, ST.N_FEATURES))
    w = rng.normal(size=(ST.N_FEATURES, 24))
    y = x @ w + 0.3 + rng.normal(scale=0.01, size=(n, 24))
    origins = [dt.datetime(2024, 1, 1) + dt.timedelta(days=i) for i in range(n)]
    rows = [("M1", origins[i], x[i].tolist(), y[i].tolist(), 0.0, 1.0) for i in range(n)]
    ex = spark.createDataFrame(rows, "meter_id string, origin timestamp_ntz, features array<double>, "
                                     "target array<double>, lo double, hi double")
    start = (origins[-3] + dt.timedelta(days=3)).isoformat(sep=" ")
    end = (origins[-1] + dt.timedelta(days=3)).isoformat(sep=" ")
    got = ST.ridge_forecast(ex, start, end, 3, alpha).toPandas().sort_values(["origin", "h"])
    train = [i for i in range(n) if origins[i] <= origins[-3] - dt.timedelta(days=1)]
    xm, ym = x[train].mean(0), y[train].mean(0)
    aug_x = np.vstack([x[train] - xm, math.sqrt(alpha) * np.eye(ST.N_FEATURES)])
    aug_y = np.vstack([y[train] - ym, np.zeros((ST.N_FEATURES, 24))])
    coef = np.linalg.lstsq(aug_x, aug_y, rcond=None)[0]
    pred = x[-3:] @ coef + (ym - xm @ coef)
    want = np.clip(pred + 0.5, 0, None).reshape(-1)
    assert got["value"].to_numpy() == pytest.approx(want, rel=1e-6, abs=1e-9)


def test_naive_week_matches_brute_force(spark):
    values = [float(i) for i in range(24 * 30)]
    rows = [("M1", T0 + dt.timedelta(hours=i), v, "UTC", T0 + dt.timedelta(hours=i)) for i, v in enumerate(values)]
    h = spark.createDataFrame(rows, "meter_id string, ts timestamp, value double, tz string, local_ts timestamp_ntz")
    start, end = "2023-01-28 00:00:00", "2023-01-30 00:00:00"
    got = {r["ts"]: r["value"] for r in ST.naive_forecast(h, start, end, 3, "week").collect()}
    last = T0 + dt.timedelta(hours=len(values) - 1)
    d = min(dt.datetime(last.year, last.month, last.day), dt.datetime(2023, 1, 25))
    src = {T0 + dt.timedelta(hours=i): v for i, v in enumerate(values)}
    t = dt.datetime(2023, 1, 28, 1)
    while t <= dt.datetime(2023, 1, 31):
        s = t
        while s > d:
            s -= dt.timedelta(days=7)
        assert got[t] == src.get(s)
        t += dt.timedelta(hours=1)


def test_planted_episode_is_found(spark):
    base = [10.0 + (i % 24 == 12) for i in range(24 * 60)]
    for i in range(24 * 20, 24 * 25):
        base[i] = 25.0
    out = O.dip_spike_episodes(hourly(spark, base)).toPandas()
    assert len(out) > 0 and set(out["kind"]) == {"spike"}
    flagged = set(out["ts"])
    assert T0 + dt.timedelta(hours=24 * 22) in flagged


def test_array_median(spark):
    df = spark.createDataFrame([([3.0, 1.0, 2.0],), ([4.0, 1.0, 3.0, 2.0],), ([],)], "a array<double>")
    got = [r[0] for r in df.select(O.array_median(F.col("a"))).collect()]
    assert got == [2.0, 2.5, None]


def test_rule_sequence_merges_non_null_results(spark):
    from wattline.operators import rules as R

    d = hourly(spark, [1.0, None, 3.0]).select("meter_id", "channel", "ts", "value")

    def fill_two(x, col):
        return x.select("meter_id", "channel", "ts", F.when(F.col(col).isNull(), F.lit(2.0)).alias("result"))

    out = R.apply_rule_sequence(d, [R.Step("value", "clean", [fill_two])]).orderBy("ts").collect()
    assert [r["clean"] for r in out] == [1.0, 2.0, 3.0]
    assert [r["value"] for r in out] == [1.0, None, 3.0]


def test_drop_sparse_rows_share(spark):
    hours = [f"h{i:02d}" for i in range(1, 25)]
    schema = ("account string, read_date string, channel string, units string, "
              + ", ".join(f"{h} double" for h in hours))
    # 19 of 28 fields null (0.68) stays; 20 of 28 (0.71) goes.
    keep = ("1", "7/1/2023", "D 1", "kWh", *([1.0] * 5 + [None] * 19))
    drop = ("2", "7/1/2023", "D 1", "kWh", *([1.0] * 4 + [None] * 20))
    out = I.drop_sparse_rows(spark.createDataFrame([keep, drop], schema)).select("account").collect()
    assert [r["account"] for r in out] == ["1"]


def test_all_episodes_are_found_in_a_weekly_cycle(spark):
    base = [10.0 + 8 * ((i // 24) % 7 < 5) + (i % 24 == 12) for i in range(24 * 300)]
    for start, factor in ((40, 2.5), (90, 0.3), (140, 2.5), (190, 0.3), (240, 2.5)):
        for i in range(24 * start, 24 * (start + 5)):
            base[i] *= factor
    got = O.dip_spike_episodes(hourly(spark, base)).groupBy("episode", "kind").count().orderBy("episode").collect()
    assert [tuple(r) for r in got] == [(i, ("spike", "dip")[i % 2], 120) for i in range(5)]


def test_repeated_autumn_hour_with_a_gap(spark):
    from wattline.operators import series as S

    # Clocks in New York go back at 06:00 UTC on 5 November 2023; the first of the two hours is missing.
    stamps = [dt.datetime(2023, 11, 5, h) for h in (4, 6, 7)]
    rows = [("M1", "1", t, float(t.hour), 3600) for t in stamps]
    s = spark.createDataFrame(rows, "meter_id string, channel string, ts timestamp, value double, heartbeat_s long")
    meters = spark.createDataFrame([("M1", "America/New_York")], "meter_id string, timezone string")
    got = S.normalize_dst_days(s, meters).select("local_ts").collect()
    assert sorted(r[0].hour for r in got) == [0, 1, 2]


def test_rules_with_a_side_table_see_one_channel(spark):
    from wattline.operators import rules as R

    d = hourly(spark, [1.0, 2.0]).select("meter_id", "channel", "ts", "value")
    both = d.union(d.withColumn("channel", F.lit("other")))
    side = d.select("meter_id").distinct().withColumn("timezone", F.lit("UTC"))

    def count(frame, side_frame):
        return frame.head(1).assign(n=frame["channel"].nunique(), side=len(side_frame))[["channel", "n", "side"]]

    got = R.apply_meter_rule(both, count, "channel string, n long, side long", side=side).collect()
    assert len(got) == 2 and all((r["n"], r["side"]) == (1, 1) for r in got)
