"""Readers of the file formats meter data arrives in.

Each reader takes a folder (or glob) and reads every file in it in parallel:
one task per file split, never the whole input through one task.  Meter ids
come from the file path, so a folder of per-meter files becomes one long
table keyed by meter.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.values import to_double

# Times of per-meter interval CSV files, UTC.
INTERVAL_CSV_TIME = "M/d/yyyy H:mm"
# Times of desktop-tool block exports, UTC.
BLOCK_TIME = "yyyy-MM-dd HH:mm:ss"
# Date and time of the notices in a keyed JSON file, UTC.
KEYED_JSON_TIME = "MM/dd/yyyy HH:mm:ss"


def meter_from_path(path: Column) -> Column:
    """The meter id of a file: a ``meter_id=<id>`` folder, else the file name without extension."""
    part = F.regexp_extract(path, r"meter_id=([^/]+)", 1)
    stem = F.regexp_extract(path, r"([^/]+?)(\.[^./]*)?$", 1)
    return F.when(part != "", F.url_decode(part)).otherwise(stem)


def read_interval_csv(spark: SparkSession, path: str, bad_as_zero: bool = False) -> DataFrame:
    """Read ``t,v`` interval CSV files (header line) into meter_id, ts, value.

    t is ``M/d/yyyy H:mm`` UTC; lines whose t does not parse are dropped.
    Empty, non-numeric or NaN v gives null, or 0 with ``bad_as_zero``.
    """
    raw = spark.read.schema("t string, v string").option("header", True).csv(path)
    raw = raw.select("t", "v", meter_from_path(F.col("_metadata.file_path")).alias("meter_id"))
    ts = F.try_to_timestamp(F.trim("t"), F.lit(INTERVAL_CSV_TIME))
    value = to_double(F.col("v"))
    if bad_as_zero:
        value = F.coalesce(value, F.lit(0.0))
    return raw.select("meter_id", ts.alias("ts"), value.alias("value")).filter(F.col("ts").isNotNull())


def read_block_export(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless desktop-tool exports in either block layout into meter_id, ts, value.

    Layout A has the value in field 1 and the time in field 3; layout B the
    value in field 0 and the time in field 2.  Preamble and block header lines
    are skipped because their time field does not parse, wherever they sit.
    """
    lines = spark.read.text(path).select("value", meter_from_path(F.col("_metadata.file_path")).alias("meter_id"))
    f = F.split(F.col("value"), ",")

    def at(i: int) -> Column:
        return F.trim(F.try_element_at(f, F.lit(i + 1)))

    t_a = F.try_to_timestamp(at(3), F.lit(BLOCK_TIME))
    t_b = F.try_to_timestamp(at(2), F.lit(BLOCK_TIME))
    ts = F.coalesce(t_a, t_b)
    value = F.when(t_a.isNotNull(), to_double(at(1))).otherwise(to_double(at(0)))
    return lines.select("meter_id", ts.alias("ts"), value.alias("value")).filter(F.col("ts").isNotNull())


def read_keyed_json(spark: SparkSession, path: str) -> DataFrame:
    """Read files each holding one JSON string that encodes an object of id → notice.

    Every file is one record (read whole); the decoded object is exploded to
    one row per notice: message_id, sender, body, received_ts.
    """
    raw = spark.read.text(path, wholetext=True)
    inner = F.from_json(F.concat(F.lit("["), F.trim("value"), F.lit("]")), "array<string>").getItem(0)
    obj = F.from_json(inner, "map<string, struct<sender: string, body: string, date: string>>")
    d = raw.select(F.explode(obj).alias("key", "n"))
    return d.select(
        F.col("key").cast("long").alias("message_id"), F.col("n.sender").alias("sender"), F.col("n.body").alias("body"),
        F.try_to_timestamp(F.col("n.date"), F.lit(KEYED_JSON_TIME)).alias("received_ts"),
    )


PAGE_SCHEMA = (
    "metadata struct<fields: array<struct<field: string>>, totalRows: string>, "
    "rows array<struct<f: array<struct<v: string>>>>, pageToken string"
)


def decode_result_pages(spark: SparkSession, path: str, types: Mapping[str, str]) -> DataFrame:
    """Decode stored query-result pages (one JSON page per line) into typed columns.

    ``types`` maps each wanted field to a Spark type; ``timestamp`` fields hold
    epoch seconds.  Fields are found by name in each page's own metadata, so
    pages may list them in any order.
    """
    pages = spark.read.text(path).select(F.from_json("value", PAGE_SCHEMA).alias("p")).filter(
        F.col("p").isNotNull())
    names = F.transform("p.metadata.fields", lambda x: x["field"])
    rows = pages.select(names.alias("_names"), F.explode("p.rows").alias("r"))
    rows = rows.select(F.map_from_arrays("_names", F.transform("r.f", lambda c: c["v"])).alias("_m"))
    cols = []
    for name, kind in types.items():
        text = F.col("_m")[name]
        if kind == "timestamp":
            c = F.timestamp_seconds(text.try_cast("double").cast("long"))
        else:
            c = text.try_cast(kind)
        cols.append(c.alias(name))
    return rows.select(*cols)


def read_wide_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read utility day-row export CSVs (header; account, read_date, channel, units, h01..h24).

    A line with a non-blank cell that is not a number is kept, with that
    cell null and the line's fields in ``corrupt_record``; blank cells are
    null.  The check is explicit, so it does not depend on which columns a
    later query selects.  The utility is the first non-numeric token of the
    file name; source_file and file_modified_ts come from the file itself.
    Accounts stay text (leading zeros and spaces are kept).
    """
    from wattline.functions.keys import utility_from_filename
    from wattline.operators.intake import HOURS

    fields = ["account", "read_date", "channel", "units", *HOURS]
    raw = (spark.read.schema(", ".join(f"{c} string" for c in fields)).option("header", True)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    bad = F.exists(F.array(*[F.col(h) for h in HOURS]),
                   lambda c: c.isNotNull() & (F.trim(c) != "") & F.trim(c).try_cast("double").isNull())
    name = F.col("_metadata.file_name")
    return raw.select(
        utility_from_filename(name).alias("utility"), name.alias("source_file"),
        F.col("_metadata.file_modification_time").alias("file_modified_ts"), "account", "read_date", "channel",
        "units", *[to_double(F.col(h)).alias(h) for h in HOURS],
        F.when(bad, F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in fields])).alias("corrupt_record"),
    )


# Columns of a utility's day-row export, before its 24 hours.
EXPORT_FIELDS = ["Account", "Date", "Channel", "Units"]
# A comma outside quotes: an even number of quotes follows it.
_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def read_export_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read dropped day-row exports line by line: (export rows, malformed lines).

    ``path`` holds the files in folders that name the utility, the export and
    its modification time (``utility=../source_file=../file_modified_ts=..``); an
    export may be cut into several files. Lines have 28 fields: account, date,
    channel, units and 24 hours. Everything is read as text, so accounts keep
    zeros and spaces, and hours that aren't numbers are blank. Header lines are
    skipped wherever they stand. A line with more or fewer fields is malformed:
    it is returned with its utility, source_file, file_name and text.
    """
    from wattline.operators.intake import HOURS

    lines = spark.read.schema("line string, utility string, source_file string, file_modified_ts string").text(path)
    quoted = F.col("line").contains('"')
    fields = F.when(quoted, F.transform(F.split("line", _SEPARATOR), lambda f: F.when(
        f.rlike('^".*"$'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))).otherwise(F.split("line", ","))
    lines = lines.select("*", F.col("_metadata.file_name").alias("file_name"), fields.alias("f"))
    head = F.transform(F.slice("f", 1, len(EXPORT_FIELDS)), lambda f: F.lower(F.trim(F.replace(f, F.lit("\ufeff")))))
    lines = lines.where((F.col("line") != "") & (head != F.array(*[F.lit(f.lower()) for f in EXPORT_FIELDS])))
    whole = F.size("f") == len(EXPORT_FIELDS) + len(HOURS)
    rows = lines.where(whole).select(
        "utility", "source_file", F.col("file_modified_ts").cast("timestamp").alias("file_modified_ts"),
        *[F.get("f", i).alias(c) for i, c in enumerate(["account", "read_date", "channel", "units"])],
        *[to_double(F.get("f", i + len(EXPORT_FIELDS))).alias(h) for i, h in enumerate(HOURS)])
    return rows, lines.where(~whole).select("utility", "source_file", "file_name", "line")


def file_listing(spark: SparkSession, path: str) -> DataFrame:
    """Path, name, size and modification time of every file below ``path``, without reading contents."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.select("path", F.regexp_extract("path", r"([^/]+)$", 1).alias("filename"),
                        F.col("length").alias("bytes"), F.col("modificationTime").alias("updated_ts"))
