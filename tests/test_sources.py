"""Readers and file helpers: exact round trips through the formats they read."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wattline.functions import keys as K
from wattline.operators import intake as I
from wattline.session import read_table
from wattline.sources import files as R


def test_wide_csv_round_trip(spark, small, tmp_path):
    rows = read_table(spark, small, "day_rows")
    out = tmp_path / "exports"
    cols = ["account", "read_date", "channel", "units", *I.HOURS]
    for name in [r["source_file"] for r in rows.select("source_file").distinct().collect()]:
        (rows.filter(F.col("source_file") == name).select(*cols).coalesce(1).write.option("header", True)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(str(out / name)))
    back = R.read_wide_csv(spark, str(out / "*" / "*.csv"))
    assert back.filter(F.col("corrupt_record").isNotNull()).count() == 0
    got = back.select("account", "read_date", "channel", "units", *I.HOURS)
    want = rows.select(*cols)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert back.filter(F.col("utility").isNull()).count() == 0


def test_file_listing_sees_every_file(spark, small, tmp_path):
    rows = read_table(spark, small, "notices")
    rows.repartition(3).write.parquet(str(tmp_path / "n"))
    listed = R.file_listing(spark, str(tmp_path / "n")).filter(F.col("filename").endswith(".parquet"))
    assert listed.count() == 3
    assert listed.filter(F.col("bytes") <= 0).count() == 0


def test_key_helpers(spark):
    df = spark.createDataFrame([("NEPOOL", "WMECO", " 0054000 ", "1-ABC12_3", "PR7_NEPOOL_WMECO_0054000.csv"),
                                ("PJM", None, "1", "noversion", "202301_CLP_x.csv")],
                               "market string, utility string, account string, prrev string, file string")
    out = df.select(K.meter_id(F.col("market"), F.col("utility"), F.col("account")).alias("m"),
                    K.split_contract_revision(F.col("prrev")).alias("pr"),
                    K.meter_from_filename(F.col("file")).alias("f"),
                    K.utility_from_filename(F.col("file")).alias("u")).collect()
    assert out[0]["m"] == "NEPOOL_WMECO_0054000" and out[1]["m"] is None
    assert (out[0]["pr"]["contract_id"], out[0]["pr"]["revision"]) == ("1-ABC12", 3)
    assert out[1]["pr"]["revision"] is None
    assert out[0]["f"] == "NEPOOL_WMECO_0054000"
    assert out[0]["u"] == "PR7" and out[1]["u"] == "CLP"


def test_segments_and_splice_date(spark):
    hours = [f"h{i:02d}" for i in range(1, 25)]
    schema = ("utility string, source_file string, file_modified_ts timestamp, account string, read_date string, "
              "channel string, units string, " + ", ".join(f"{h} double" for h in hours))
    t = dt.datetime(2023, 7, 1)
    rows = [("U", "a.csv", t, "1", f"7/{d}/2023", "D 1", "kWh", *[1.0] * 24) for d in (1, 2, 3)]
    rows += [("U", "b.csv", t, "1", "7/3/2023", "D 1", "kWh", *([1.0] * 23 + [None]))]
    rows += [("U", "b.csv", t, "1", f"7/{d}/2023", "D 1", "kWh", *[1.0] * 24) for d in (2, 4)]
    staged = I.stage_day_rows(spark.createDataFrame(rows, schema))
    merged = I.merge_channel_segments(staged)
    seg = {r["source_file"]: r["segment"] for r in merged.select("source_file", "segment").distinct().collect()}
    assert seg == {"a.csv": 1, "b.csv": 2}
    best = I.splice_check_date(merged).first()
    assert best["date"] == dt.date(2023, 7, 2) and best["cells"] == 48


def test_wide_csv_keeps_malformed_lines(spark, tmp_path):
    # Made-up export lines for the test; the second has a cell that is not a number.
    header = "account,read_date,channel,units," + ",".join(I.HOURS)
    good = "0012,7/1/2023,D 1,kWh," + ",".join(["1.5"] * 24)
    bad = "0013,7/1/2023,D 1,kWh,1.5,abc," + ",".join(["1.5"] * 22)
    path = tmp_path / "CLP_0001_20230701.csv"
    path.write_text("\n".join([header, good, bad]) + "\n")
    rows = R.read_wide_csv(spark, str(path)).select("utility", "account", "h01", "corrupt_record").collect()
    by_account = {r["account"]: r for r in rows}
    assert by_account["0012"]["corrupt_record"] is None and by_account["0012"]["h01"] == 1.5
    assert by_account["0013"]["corrupt_record"] is not None and by_account["0013"]["h01"] == 1.5
    assert {r["utility"] for r in rows} == {"CLP"}
