"""Boilerplate lines of web sites: lines that a large share of a host's pages repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.common import stored

# Elements whose content is no text, and elements that end a line.
HIDDEN = r"(?is)<!--.*?-->|<(script|style|head)\b.*?</\1\s*>"
BREAKS = r"(?i)</?(address|article|aside|blockquote|br|dd|div|dl|dt|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b[^>]*>"
TAG = r"<[^>]*>"


def host_of(url: Column) -> Column:
    """Host of a URL in lower case, without port or user; null where there is none."""
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def text_of_html(html: Column) -> Column:
    """Visible text of a page, one line for each block element."""
    text = F.regexp_replace(F.regexp_replace(F.regexp_replace(html, HIDDEN, "\n"), BREAKS, "\n"), TAG, "")
    for entity, char in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


def drop_site_boilerplate(pages: DataFrame, key: str = "page_id", host: str = "host", text: str = "text",
                          max_ratio: float = 0.1, min_pages: int = 3) -> DataFrame:
    """Remove from each page the lines that its host repeats on many pages.

    A line is boilerplate if it stands on more than ``max_ratio`` of its host's
    pages, and on at least ``min_pages`` of them or, on small sites, on two or
    more that are over half of all. Lines are compared without
    white space around them; blank lines are dropped. A line counts once a page.

    Returns the key, the host, ``text`` (remaining lines), ``n_lines`` and
    ``n_dropped``, one row per input row. Pages without a host form a site of
    their own, a null text has no lines, and repeated rows count as pages of
    their own. Other columns are ignored.

    Line counts are summed before they are shuffled, and only the hashes of
    boilerplate lines return to their pages, so a hot host or line is no hot task.
    """
    line = F.transform(F.split(F.coalesce(F.col(text), F.lit("")), "[\n\r]+"), lambda x: F.btrim(x, F.lit(" \t\u000b\u000c\u00a0")))
    rows = stored(pages.select(F.col(key).alias("k"), F.col(host).alias("h"), F.filter(line, lambda x: x != "").alias("lines"))
                  .withColumn("row", F.monotonically_increasing_id()), "page-lines")
    seen = rows.select("row", "h", F.explode(F.array_distinct(F.transform("lines", lambda x: F.xxhash64(x)))).alias("line"))

    totals = rows.groupBy("h").agg(F.count("*").alias("pages"))
    common = stored(
        seen.groupBy("h", "line").count().where(F.col("count") >= min(2, min_pages)).alias("c")
        .join(totals.alias("t"), F.col("c.h").eqNullSafe(F.col("t.h")))
        .where((F.col("count") > max_ratio * F.col("pages")) & ((F.col("count") >= min_pages) | (2 * F.col("count") > F.col("pages")))).select("c.h", "line"), "site-lines")
    found = (seen.alias("s").join(common.alias("c"), (F.col("s.line") == F.col("c.line")) & F.col("s.h").eqNullSafe(F.col("c.h")))
             .groupBy("row").agg(F.collect_set("s.line").alias("found")))
    keep = F.when(F.col("found").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda x: ~F.array_contains(F.col("found"), F.xxhash64(x))))
    return rows.join(found, "row", "left").withColumn("keep", keep).select(
        F.col("k").alias(key), F.col("h").alias(host), F.array_join("keep", "\n").alias(text),
        F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size("keep")).cast("long").alias("n_dropped"))
