"""Daily usage under late reads, corrections, restarts and any order of arrival."""

from __future__ import annotations

import datetime as dt
import random

from wattline.streaming.restatement import READ_SCHEMA, read_daily_restatement, run_daily_restatement

DAY = dt.datetime(2023, 7, 1)


def read(hours, value, arrived, meter="M", beat=3600):
    return (meter, "1", DAY + dt.timedelta(hours=hours), value, beat, DAY + dt.timedelta(days=arrived))


READS = [
    read(1, 1.0, 1), read(2, 2.0, 1), read(24, 4.0, 2),        # midnight belongs to the day before
    read(2, 5.0, 300),                                         # corrected most of a year later
    read(2, 5.0, 300),                                         # and sent twice
    read(3, 7.0, 2), read(3, 8.0, 2),                          # two values that arrive together: the greater one counts
    read(25, 10.0, 2), read(26, None, 2), read(26, float("nan"), 3),
    read(24.25, 3.0, 2, beat=900), read(24.25, 3.5, 4, beat=3600),  # the final row covers the day before
]
WANT = [("M", "1", DAY.date(), 5, 1.0 + 2.0 + 4.0 + 8.0 + 3.0, 1.0 + 5.0 + 4.0 + 8.0 + 3.5, 2, DAY + dt.timedelta(days=300)),
        ("M", "1", DAY.date() + dt.timedelta(days=1), 1, 10.0, 10.0, 0, DAY + dt.timedelta(days=2))]


def test_any_order_batches_and_restarts_give_the_same_table(spark, tmp_path):
    rng = random.Random(2)
    for run in range(2):
        reads, drop, out, checkpoint = READS[:], *(str(tmp_path / f"{n}-{run}") for n in ("drop", "out", "checkpoint"))
        rng.shuffle(reads)
        cuts = sorted(rng.sample(range(1, len(reads)), 3))
        lots = [reads[a:b] for a, b in zip([0, *cuts], [*cuts, None])]
        # Two lots at once, one file a batch; then a restart for each of the others.
        spark.createDataFrame(lots[0], READ_SCHEMA).coalesce(1).write.parquet(drop)
        for lot in lots[1:]:
            spark.createDataFrame(lot, READ_SCHEMA).coalesce(1).write.mode("append").parquet(drop)
            assert run_daily_restatement(spark, drop, out, checkpoint, files_per_batch=1) > 0
        assert run_daily_restatement(spark, drop, out, checkpoint) == 0  # nothing new
        assert sorted(map(tuple, read_daily_restatement(spark, out).collect())) == WANT


def test_table_without_any_file_is_empty(spark, tmp_path):
    spark.createDataFrame([], READ_SCHEMA).write.parquet(str(tmp_path / "drop"))
    run_daily_restatement(spark, str(tmp_path / "drop"), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert read_daily_restatement(spark, str(tmp_path / "out")).count() == 0


def test_a_year_of_reads_needs_few_groups(spark, tmp_path):
    drop, out = str(tmp_path / "drop"), str(tmp_path / "out")
    spark.createDataFrame([read(24 * d + 1, 1.0, d + 1) for d in range(364)], READ_SCHEMA).write.parquet(drop)
    run_daily_restatement(spark, drop, out, str(tmp_path / "checkpoint"))
    assert spark.read.parquet(out).select("home").distinct().count() <= 14
    assert read_daily_restatement(spark, out).where("reads = 1 AND final_kwh = 1").count() == 364
