"""Dropped export files: malformed lines, overlapping files and failure reasons. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from wattline.operators import intake as I
from wattline.plans import intake
from wattline.sources import files as R

SCHEMA = ("utility string, source_file string, file_modified_ts timestamp, account string, read_date string, "
          "channel string, units string, " + ", ".join(f"{h} double" for h in I.HOURS))
JULY, AUGUST = dt.datetime(2023, 7, 20), dt.datetime(2023, 8, 20)


def day(account, date, hours, file="a.csv", channel="D 1", units="kWh", utility="U", modified=JULY):
    hours = [hours] * 24 if not isinstance(hours, list) else hours + [1.0] * (24 - len(hours))
    return (utility, file, modified, account, date, channel, units, *hours)


@pytest.fixture
def drop_dir(tmp_path):
    def write(name, *lines, modified="2023-07-20 10:00:00"):
        folder = tmp_path / "utility=CLP" / f"source_file={name}" / f"file_modified_ts={modified.replace(':', '%3A')}"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"part-{len(list(folder.iterdir()))}.csv").write_text("\n".join(lines) + "\n")
    return tmp_path, write


HEADER = "Account,Date,Channel,Units," + ",".join(f"Hour {i}" for i in range(1, 25))


def test_export_lines_are_read_as_text_and_malformed_ones_kept_apart(spark, drop_dir):
    path, write = drop_dir
    hours = ",".join(["1.5"] * 23)
    write("x.csv", HEADER, f" 0012 ,7/1/2023,D 1,kWh,n/a,{hours}", "0013,7/1/2023")
    write("x.csv", f'"00,""14""",7/2/2023,D 1,kWh,,{hours}\r', HEADER, f"0015,7/2/2023,D 1,kWh,2,{hours},9", "")
    rows, malformed = R.read_export_lines(spark, str(path))
    got = {r["account"]: r for r in rows.collect()}
    assert set(got) == {" 0012 ", '00,"14"'}
    assert got[" 0012 "]["h01"] is None and got['00,"14"']["h01"] is None and got[" 0012 "]["h24"] == 1.5
    assert {r["file_modified_ts"] for r in got.values()} == {dt.datetime(2023, 7, 20, 10)}
    bad = {r["line"]: (r["utility"], r["source_file"], r["file_name"]) for r in malformed.collect()}
    assert bad == {"0013,7/1/2023": ("CLP", "x.csv", "part-0.csv"), f"0015,7/2/2023,D 1,kWh,2,{hours},9": ("CLP", "x.csv", "part-1.csv")}


def test_csv_intake_writes_series_and_quarantine(spark, drop_dir, tmp_path_factory):
    path, write = drop_dir
    write("x.csv", HEADER, "0012,7/1/2023,D 1,kWh," + ",".join(["1.5"] * 24), "0012,7/2/2023")
    write("y.csv", HEADER, "0012,7/1/2023,D 1,kWh," + ",".join(["2.5"] * 24), modified="2023-08-20 10:00:00")
    out = str(tmp_path_factory.mktemp("intake"))
    series = intake.export_csv_intake(spark, str(path), out)
    assert [(r["utility"], r["account"], r["channel"], r["value"]) for r in series.collect()] == [("CLP", "0012", "1", 2.5)] * 24
    assert [r["line"] for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["0012,7/2/2023"]
    assert spark.read.parquet(f"{out}/series/utility=CLP/account=0012/channel=1").count() == 24


@pytest.mark.parametrize("reverse", [False, True])
def test_splice_report(spark, tmp_path, reverse):
    rows = [day("1", f"7/{d}/2023", 1.0) for d in (1, 2, 3, 4)]
    rows += [day("1", "7/2/2023", [None, 2.0], "b.csv", modified=AUGUST)]         # a blank and another value
    rows += [day(" 1 ", "7/3/2023", [None, None], "b.csv", modified=AUGUST)] * 2  # blanks only, and the line twice
    rows += [day("1", "7/4/2023", 1.0, "b.csv", modified=AUGUST), day("1", "7/9/2023", 1.0, "b.csv", modified=AUGUST)]
    rows += [day("1", "7/8/2023", [None] * 20, "b.csv"), day("1", "bad", 1.0, "b.csv")]          # unusable rows
    rows += [day("2", "7/1/2023", 1.0), day("2", "7/1/2023", 3.0)]                               # one file only
    rows += [day("3", "7/1/2023", 1.0), day("3", "7/2/2023", 1.0, "b.csv")]                      # no overlap
    spark.createDataFrame(rows[::-1] if reverse else rows, SCHEMA).write.parquet(str(tmp_path / "day_rows.parquet"))
    got = {tuple(r) for r in intake.export_splice_report(spark, str(tmp_path), str(tmp_path / "merged")).collect()}
    date = lambda d: dt.date(2023, 7, d)
    assert got == {("U", "1", "D 1", 2, date(1), date(9), 3, 1, date(4)), ("U", "3", "D 1", 2, date(1), date(2), 0, 0, None)}
    merged = spark.read.parquet(str(tmp_path / "merged/utility=U/account=1"))
    assert merged.count() == 8
    assert {(r["source_file"], r["segment"]) for r in merged.collect()} == {("a.csv", 1), ("b.csv", 2)}


def test_outcome_reasons(spark):
    rows = [day("dates", "x", 1.0), day("demand", "7/1/2023", 1.0, units="kW", channel="D 2"),
            # The only energy row has an unreadable date; the account does have an energy channel.
            day("energy", "x", 1.0), day("energy", "7/1/2023", 1.0, units="kW", channel="D 2"),
            day("sparse", "7/1/2023", [None] * 20), day("zeros", "7/1/2023", 0.0), day("good", "7/1/2023", 1.0)]
    rows = spark.createDataFrame(rows, SCHEMA)
    series, _ = I.meter_file_intake(rows)
    assert {r["account"]: r["reason"] for r in I.run_outcomes(rows, series).collect()} == {
        "dates": "no parsable rows", "demand": "no energy channel", "energy": "gated out", "sparse": "all rows sparse",
        "zeros": "gated out", "good": None}


def test_equal_files_keep_the_row_with_the_greater_first_hour(spark):
    rows = [day("1", "7/1/2023", [1.0, 9.0]), day("1", "7/1/2023", [2.0, 1.0]), day("1", "7/1/2023", [None, 50.0])]
    series, _ = I.meter_file_intake(spark.createDataFrame(rows, SCHEMA))
    assert [r["value"] for r in series.orderBy("ts").limit(2).collect()] == [2.0, 1.0]
