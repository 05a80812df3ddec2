"""Small hand-worked cases of the jobs on booked volumes, peaks, profiles, recovered reads and pricing readiness."""

import datetime as dt
import json
import math

import pytest

from wattline.operators import load as L
from wattline.operators import pricing as P
from wattline.operators.series import missing_hours
from wattline.sources.payloads import recover_missing_reads

HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)
T0 = dt.datetime(2023, 5, 31)
SERIES = "meter_id string, channel string, ts timestamp, value double, heartbeat_s long"
TAGS = "meter_id string, tag_type string, start_ts timestamp, stop_ts timestamp, tag double, updated_ts timestamp"
CAP = "CAPACITY_TAG_OVRD"


def reads(spark, meter, values, start=T0, step=HOUR):
    rows = [(meter, "1", start + (i + 1) * step, v, int(step.total_seconds())) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SERIES)


def test_peak_hour_of_the_market_and_the_tag_in_force_then(spark):
    # The last hour of May ends on 1 June; of its equal hours the first is the peak.
    a = reads(spark, "PJM_X_1", [1.0] * 22 + [5.0, 5.0] + [2.0])
    b = reads(spark, "PJM_X_2", [7.0])
    other = reads(spark, "MISO_X_3", [3.0])
    tags = [("PJM_X_1", CAP, T0 - DAY, T0 + DAY, 0.004, T0), ("PJM_X_1", CAP, T0 - DAY, T0 + DAY, 0.002, T0 + DAY),
            ("PJM_X_1", "TRANSMISSION_TAG_OVRD", T0, T0 + DAY, 9.0, T0), ("PJM_X_2", CAP, T0 - DAY, T0, 1.0, T0)]
    got = {(r["meter_id"], r["month"].month): r for r in L.coincident_peak_report(
        L.hourly_load(a.union(b).union(other)), spark.createDataFrame(tags, TAGS)).collect()}
    assert set(got) == {("PJM_X_1", 5), ("PJM_X_1", 6), ("PJM_X_2", 5), ("MISO_X_3", 5)}
    may = got["PJM_X_1", 5]
    assert (may["cp_ts"], may["system_kwh"], may["cp_kwh"], may["peak_kwh"]) == (T0 + HOUR, 8.0, 1.0, 5.0)
    assert may["tag_kw"] == 2.0 and may["diff_pct"] == -50.0
    assert got["PJM_X_2", 5]["tag_kw"] is None and got["PJM_X_2", 5]["diff_pct"] is None
    assert got["PJM_X_1", 6]["cp_ts"] == T0 + 25 * HOUR


def test_absent_in_the_peak_hour(spark):
    both = reads(spark, "PJM_X_1", [1.0]).union(reads(spark, "PJM_X_2", [9.0], start=T0 + HOUR))
    got = {r["meter_id"]: r["cp_kwh"] for r in L.coincident_peak_report(L.hourly_load(both), spark.createDataFrame([], TAGS)).collect()}
    assert got == {"PJM_X_1": 0.0, "PJM_X_2": 9.0}


def test_booked_volume_shrinks_to_the_time_with_usage(spark):
    day = T0.date()
    items = spark.createDataFrame([(1, "C", 0, m, day, day + 3 * DAY) for m in ("metered", "metered", "billed")] + [(2, "C", 1, "metered", day, day)],
                                  "contract_uid long, contract_id string, revision int, meter_id string, start_date date, stop_date date")
    requests = spark.createDataFrame([(1, "C", 0, 99.0, T0), (2, "C", 0, 0.365, T0 + DAY)],
                                     "request_id long, quote_num string, revision int, annual_usage_mwh double, created_ts timestamp")
    # Bills of the metered meter don't count; the other's runs from noon on 31 May to noon on 2 June.
    bills = spark.createDataFrame([("metered", T0, T0 + 9 * DAY, 1e6), ("billed", T0 + DAY / 2, T0 + 2.5 * DAY, 40.0), ("billed", T0, T0, 7.0)],
                                  "meter_id string, start_ts timestamp, stop_ts timestamp, value double")
    series = reads(spark, "metered", [2.0] * 36)
    got = {r["month"].month: r for r in L.booked_vs_actual_volumes(series, bills, items, requests).collect()}
    assert set(got) == {5, 6}  # the second revision has no request
    may, june = got[5], got[6]
    assert may["actual_kwh"] == pytest.approx(48 + 10) and may["covered"] == pytest.approx(0.75)
    assert may["booked_kwh"] == pytest.approx(0.75) and may["deviation_pct"] == pytest.approx(100 * (58 - 0.75) / 0.75)
    # Three days of June remain in the term: half a day metered and a day and a half billed, of six.
    assert june["actual_kwh"] == pytest.approx(24 + 30) and june["covered"] == pytest.approx(2 / 6)
    assert june["booked_kwh"] == pytest.approx(1.0)


def test_profile_that_fits_best_on_the_meters_clock(spark):
    shape = {"A": lambda h: math.sin(h / 3), "B": lambda h: math.cos(h / 5), "B2": lambda h: 3 * math.cos(h / 5) + 1, "flat": lambda h: 1.0}
    profiles = spark.createDataFrame([(n, "Usage", T0 + h * HOUR, f(h)) for n, f in shape.items() for h in range(-12, 80)],
                                     "profile_id string, classifier string, local_ts timestamp, value double").selectExpr(
        "profile_id", "classifier", "CAST(local_ts AS timestamp_ntz) AS local_ts", "value")
    # New York is four hours behind UTC in June.
    values = [10 + shape["B"](h + 1 - 4) for h in range(60)]
    series = reads(spark, "east", values).union(reads(spark, "halved", [v / 2 for v in values])).union(reads(spark, "still", [4.0] * 60))
    meters = spark.createDataFrame([(m, "America/New_York") for m in ("east", "halved", "still")], "meter_id string, timezone string")
    assigned = spark.createDataFrame([("east", "A", "ok"), ("halved", "A", "missing profile")], "meter_id string, profile_id string, status string")
    assigned = meters.select("meter_id").join(assigned, "meter_id", "left")
    got = {r["meter_id"]: r for r in L.profile_fit_report(L.hourly_load(series), meters, profiles, assigned).collect()}
    assert set(got) == {"east", "halved"}
    assert got["east"]["best_profile"] == "B" and got["east"]["best_fit"] == pytest.approx(1.0)
    assert got["east"]["assigned_profile"] == "A" and got["east"]["assigned_fit"] < 0.9
    assert got["halved"]["best_fit"] == got["east"]["best_fit"] and got["halved"]["assigned_profile"] is None


def test_missing_hours_come_from_the_newest_history_payload(spark):
    values = [1.0, None, None, 4.0, None, 6.0, None]
    series = reads(spark, "M", values)
    quarter = reads(spark, "Q", [1.0, None, None, None, None, 1.0, None, None, None, 1.0], step=HOUR / 4)
    missing = missing_hours(series.union(quarter))
    assert sorted((r["meter_id"], (r["ts"] - T0) // HOUR) for r in missing.collect()) == [("M", 2), ("M", 3), ("M", 5)]

    def file(i, read_only, updated, hours, heartbeat=3600):
        block = {"channel": "1", "heartbeat": heartbeat, "reads": [{"t": f"{T0 + h * HOUR:%Y-%m-%dT%H:%M:%SZ}", "v": v} for h, v in hours]}
        return i, "M", f"{i}.json", None, read_only, T0, T0 + updated * DAY, json.dumps({"account": {"timeseriesdataidr": [block]}})

    files = [file(1, True, 1, [(2, "20"), (3, 30), (4, 40)]), file(2, True, 2, [(2, 21), (2, 22), (3, None), (7, 70)]),
             file(3, False, 3, [(2, 99), (5, 99)]), file(4, True, 4, [(5, 50)], heartbeat=900)]
    files = spark.createDataFrame(files, "file_id long, meter_id string, filename string, tags array<string>, read_only boolean, "
                                         "created_ts timestamp, updated_ts timestamp, body string")
    got = [((r["ts"] - T0) // HOUR, r["value"], r["file_id"], r["files"], r["conflict"]) for r in recover_missing_reads(files, missing).collect()]
    assert sorted(got) == [(2, 22.0, 2, 2, True), (3, 30.0, 1, 1, False)]


def test_what_keeps_requests_from_being_priced(spark):
    now = dt.datetime(2024, 3, 7)
    requests = spark.createDataFrame([(1, "ready", "Y"), (2, "held", "Y"), (2, "held", "Y"), (3, "empty", "Y"), (4, "held", "N")],
                                     "request_id long, quote_num string, active string")
    items = spark.createDataFrame([("ready", "ERCOT_A_1"), ("held", "PJM_A_2"), ("held", "PJM_A_2"), ("held", "PJM_A_3"), ("held", "ERCOT_A_1")],
                                  "contract_id string, meter_id string")
    values = "meter_id string, value double"
    intervals = spark.createDataFrame([("ERCOT_A_1", 1.0), ("PJM_A_2", float("nan")), ("PJM_A_3", None)], values)
    bills = spark.createDataFrame([("PJM_A_2", 5.0)], values)
    resolved = spark.createDataFrame([("PJM_A_2", "P", "missing profile")], "meter_id string, profile_id string, status string")
    tags = spark.createDataFrame([("PJM_A_2", CAP, now - DAY, now, 1.0, now), ("PJM_A_3", CAP, now - DAY, now, None, now)], TAGS)
    blockers = P.pricing_blockers(requests, items, intervals, bills, resolved, tags)
    got = {r["request_id"]: tuple(r)[1:] for r in P.pricing_readiness(blockers).collect()}
    assert got == {1: (1, 1, 0, 0, 0, "ready"), 2: (3, 1, 1, 1, 1, "blocked"), 3: (0, 0, 0, 0, 0, "no meters")}
