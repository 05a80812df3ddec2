"""Partitioned files: one for a usual key, and keys that read back as written."""

from pyspark.sql import functions as F

from wattline.session import read_partitioned, run_dir, write_partitioned


def test_small_keys_have_one_ordered_file_and_keep_leading_zeros(spark):
    rows = spark.range(3000).select(F.format_string("%04d", F.col("id") % 3).alias("meter_id"), (3000 - F.col("id")).alias("ts"))
    path = run_dir(spark, "storage-test")
    write_partitioned(rows.repartition(7), path, ["meter_id"], sort=["ts"])
    back = read_partitioned(rows, path)
    assert {r["meter_id"] for r in back.distinct().collect()} == {"0000", "0001", "0002"}
    files = back.select("meter_id", F.input_file_name().alias("file")).distinct().groupBy("meter_id").count()
    assert [r["count"] for r in files.collect()] == [1, 1, 1]
    assert [r["ts"] for r in back.where("meter_id = '0001'").collect()] == list(range(2, 3001, 3))


def test_a_large_key_is_written_by_several_tasks(spark):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        rows = spark.range(200_000).repartition(8).select(F.lit("7").alias("meter_id"), F.rand(1).alias("value"))
        path = run_dir(spark, "storage-test")
        write_partitioned(rows, path, ["meter_id"])
    finally:
        spark.conf.set(size, before)
    back = read_partitioned(rows, path)
    assert back.count() == 200_000
    assert back.select(F.input_file_name()).distinct().count() > 1
