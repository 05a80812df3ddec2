"""Planted cases with answers worked out by hand: contract loads, back-tests, billing periods and flat stretches."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from wattline.operators import forecast as FC
from wattline.operators import outliers as O
from wattline.operators import profiles as P

HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)
T0 = dt.datetime(2023, 1, 2)
SERIES = "meter_id string, channel string, ts timestamp, value double, heartbeat_s long"
PERIODS = "meter_id string, start_ts timestamp, stop_ts timestamp, value double"
TAGGED = ("meter_id string, timezone string, tags array<struct<tag string, version timestamp, "
          "properties array<struct<key string, value string>>>>")


def series(spark, values, start=T0, meter="M"):
    """Hourly reads; None leaves an hour out."""
    return spark.createDataFrame([(meter, "1", start + i * HOUR, v, 3600) for i, v in enumerate(values) if v is not None], SERIES)


def test_contract_hours_before_within_and_after_the_history(spark):
    n = 24 * 380
    values = [float(i) for i in range(n)]
    values[100] = None
    first, last = T0, T0 + (n - 1) * HOUR
    items = [(7, "M", (T0 - 400 * DAY).date(), (T0 + 100 * DAY).date()), (7, "M", (T0 - 400 * DAY).date(), (T0 + 100 * DAY).date()),
             (7, "N", T0.date(), (T0 + 1500 * DAY).date()), (8, "unread", T0.date(), T0.date())]
    items = spark.createDataFrame(items, "contract_uid long, meter_id string, start_date date, stop_date date")
    reads = series(spark, values).union(series(spark, [1000.0] * n, meter="N"))
    got = {r["ts"]: r for r in FC.contract_load_curve(reads, items).collect()}
    assert min(got) == T0 - 400 * DAY + HOUR and max(got) == T0 + 1501 * DAY
    assert {r["contract_uid"] for r in got.values()} == {7}
    for t in [min(got), first - HOUR, first, first + 99 * HOUR, last, last + HOUR, last + 364 * DAY, last + 364 * DAY + HOUR, max(got)]:
        source = t
        while source > last:
            source -= 364 * DAY
        while source < first:
            source += 364 * DAY
        own = values[(source - first) // HOUR]
        assert got[t]["load_kwh"] == own + 1000.0, t
        assert got[t]["metered_kwh"] == (own + 1000.0 if first <= t <= last else 0.0) and got[t]["meters"] == 2
    gap = first + 100 * HOUR
    assert [got[gap + 364 * k * DAY]["load_kwh"] for k in (-1, 0)] == [1000.0, 1000.0]


def test_short_contract_history_is_padded_but_not_metered(spark):
    items = spark.createDataFrame([(1, "M", T0.date(), (T0 + 9 * DAY).date())], "contract_uid long, meter_id string, start_date date, stop_date date")
    got = {r["ts"]: r for r in FC.contract_load_curve(series(spark, [float(i % 168) for i in range(240)], start=T0 + 5 * DAY), items).collect()}
    early = got[T0 + HOUR]  # a week before the history's hour 49
    assert (early["load_kwh"], early["metered_kwh"]) == (49.0, 0.0)
    assert got[T0 + 6 * DAY]["metered_kwh"] == 24.0


def backtest(spark, values):
    return {r["method"]: r for r in FC.forecast_backtest(series(spark, values)).collect()}


def test_backtest_methods_and_the_best_one(spark):
    n, held = 24 * 7 * 60, 24 * 28
    rng = random.Random(1)
    values = [10.0 + i % 168 + rng.random() for i in range(n)]
    values[n - held - 50] = None
    got = backtest(spark, values)
    weekly, replay = [], []
    for i in range(n - held, n):
        back = i
        while back >= n - held:
            back -= 168
        if values[back] is not None:
            weekly.append(values[back] - values[i])
        replay.append(values[i - 364 * 24] - values[i])
    for name, errors in (("weekly", weekly), ("replay", replay)):
        assert got[name]["hours"] == len(errors)
        assert got[name]["mae"] == pytest.approx(statistics.mean(map(abs, errors)))
        assert got[name]["rmse"] == pytest.approx(statistics.mean(e * e for e in errors) ** 0.5)
    assert [m for m, r in got.items() if r["best"]] == [min(got, key=lambda m: got[m]["rmse"])]
    assert got["weekly"]["hours"] == held - 4


def test_backtest_forecasts_ignore_what_follows_the_cut(spark):
    n, held = 24 * 400, 24 * 28
    values = [float((i * 7) % 100) for i in range(n)]
    first, second = backtest(spark, values), backtest(spark, values[:-held] + [v + 1000.0 for v in values[-held:]])
    # The bias in kWh moves by exactly what was added to the actual reads.
    for m in ("replay", "weekly", "seasonal_mean"):
        total = sum(values[-held:])
        before, after = first[m]["bias_pct"] / 100 * total, second[m]["bias_pct"] / 100 * (total + 1000.0 * held)
        assert before - after == pytest.approx(1000.0 * held)


def test_equal_errors_go_to_the_first_method_by_name(spark):
    got = backtest(spark, [2.0] * 24 * 400)
    assert [m for m, r in got.items() if r["best"]] == ["replay"]
    assert set(backtest(spark, [2.0] * 24 * 40)) == {"seasonal_mean", "weekly"}


@pytest.mark.parametrize("huge", [1e17, float("inf")])
def test_a_huge_read_changes_only_its_own_periods(spark, huge):
    reads = series(spark, [huge] + [1.5] * 71)
    periods = [("M", T0 - HOUR, T0, 1.0), ("M", T0, T0 + 24 * HOUR, 36.0), ("M", T0 + 24 * HOUR, T0 + 48 * HOUR, 36.0),
               ("M", T0, T0 + 48 * HOUR, 72.0), ("M", T0 + 5 * HOUR, T0 + 5 * HOUR, 0.0), ("M", T0 + 90 * HOUR, T0 + 99 * HOUR, 0.0)]
    got = {(r["start_ts"], r["stop_ts"]): (r["sum"], r["count"]) for r in P.sum_over_periods(reads, spark.createDataFrame(periods, PERIODS)).collect()}
    assert list(got[p[1], p[2]] for p in periods) == [(huge, 1), (36.0, 24), (36.0, 24), (72.0, 48), (None, 0), (None, 0)]


def meter(spark, *rows):
    """Meters with one metadata version each, given as (meter, {key: value})."""
    return spark.createDataFrame([(m, None, [("metadata", T0, list(tags.items()))] if tags is not None else []) for m, tags in rows], TAGGED)


def test_hours_of_nested_periods_take_the_period_that_holds_them(spark):
    shape = [("P_X", "Usage", T0 - 9 * DAY + i * HOUR, 1.0) for i in range(24 * 30)]
    profiles = spark.createDataFrame(shape, "profile_id string, classifier string, local_ts timestamp_ntz, value double")
    meters = meter(spark, ("M", {"market": "PJM", "discocode": "P", "profileclass": "X"}))
    # Days 0 to 3 with day 1 inside, a day without a bill, and a last bill.
    periods = [("M", T0, T0 + 3 * DAY, 72.0), ("M", T0 + DAY, T0 + 2 * DAY, 240.0), ("M", T0 + 4 * DAY, T0 + 5 * DAY, 480.0)]
    got = {r["ts"]: r["value"] for r in P.scalar_to_interval(spark.createDataFrame(periods, PERIODS), meters, profiles).collect()}
    assert [got[T0 + d * DAY + HOUR] for d in range(5)] == [1.0, 10.0, 1.0, 20.0, 20.0]
    assert [got[T0 + d * DAY] for d in range(1, 6)] == [1.0, 10.0, 1.0, 20.0, 20.0]
    assert len(got) == 120


def test_missing_profiles_by_template(spark):
    profiles = spark.createDataFrame([("nstar_g3", "Usage"), ("ALL_ERCOT_BUS", "Usage"), ("PJM_R9", "Usage"), ("PJM_R8", "Losses"), ("X_R7", "Usage")],
                                     "profile_id string, classifier string")
    meters = meter(
        spark, ("by class", {"market": "NEPOOL", "discocode": " nstar", "rateclass": "r1", "profileclass": "G3 "}),
        ("ercot", {"market": "ERCOT", "discocode": "AEP", "rateclass": "r1", "profileclass": "bus"}),
        ("by rate", {"market": "pjm", "discocode": "X", "rateclass": "R9"}),
        ("other classifier", {"market": "PJM", "discocode": "X", "rateclass": "R8"}),
        ("same rate", {"market": "PJM", "discocode": "X", "rateclass": "R8 "}),
        ("third template", {"market": "PJM", "discocode": "X", "rateclass": "R7"}),
        ("no rate", {"market": "PJM", "discocode": "X", "rateclass": " "}), ("no metadata", None))
    periods = spark.createDataFrame([("same rate", T0, T0 + DAY, 5.0), ("same rate", T0 + DAY, T0 + 2 * DAY, None), ("by rate", T0, T0 + DAY, 9.0)], PERIODS)
    rows = lambda **options: {tuple(r) for r in P.missing_profile_report(meters, profiles, periods, **options).collect()}
    common = {("PJM", "X", "R8", 2, 2, 5.0), ("PJM", "X", None, 1, 1, 0.0), (None, None, None, 1, 1, 0.0)}
    assert rows() == common | {("PJM", "X", "R7", 1, 1, 0.0)}
    assert rows(templates=[*P.PROFILE_TEMPLATES, ("discocode", "rateclass")]) == common
    with pytest.raises(ValueError):
        rows(templates=[("city",)])


def test_rolling_medians_equal_sorted_frames():
    rng = random.Random(3)
    for half, n in ((1, 5), (3, 2), (3, 40), (20, 130)):
        values = [rng.choice([0.0, 1.5, rng.gauss(0, 9)]) for _ in range(n)]
        for i, got in enumerate(O.rolling_medians(values, half)):
            frame = values[max(0, i - half):i + half]
            med = statistics.median(frame)
            assert got == (med, statistics.median(abs(x - med) for x in frame))
