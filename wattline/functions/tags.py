"""Versioned metadata tags of a meter, read inside the row.

``meters.tags`` is ``array<struct<tag, version, properties array<struct<key,
value>>>>``.  The latest version of a tag is the entry with the greatest
version, ties broken by the later array position.  Inside one version a
repeated key keeps its last value.  All helpers here are higher-order array
expressions, so they run without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def latest_version(tags: Column, name: str) -> Column:
    """Latest entry of tag ``name`` as struct<version, pos, tag, properties>, or null."""
    ranked = F.transform(
        tags,
        lambda t, i: F.struct(
            t["version"].alias("version"),
            i.alias("pos"),
            t["tag"].alias("tag"),
            t["properties"].alias("properties"),
        ),
    )
    return F.array_max(F.filter(ranked, lambda x: x["tag"] == F.lit(name)))


def prop(entry: Column, key: str) -> Column:
    """Value of ``key`` in a tag entry; the last occurrence wins."""
    hits = F.filter(entry["properties"], lambda p: p["key"] == F.lit(key))
    return F.try_element_at(hits, F.lit(-1))["value"]


def latest_prop(tags: Column, name: str, key: str) -> Column:
    """Value of ``key`` in the latest version of tag ``name``."""
    return prop(latest_version(tags, name), key)


def last_per_key(props: Column) -> Column:
    """Keep the last occurrence of each key, in first-seen order of survivors."""
    return F.filter(
        props,
        lambda p, i: ~F.exists(
            F.slice(props, i + 2, F.greatest(F.size(props), F.lit(1))),
            lambda q: q["key"] == p["key"],
        ),
    )


def latest_entries(tags: Column) -> Column:
    """The latest version of every tag name, keys made unique (last wins)."""
    ranked = F.transform(
        tags,
        lambda t, i: F.struct(
            t["version"].alias("version"),
            i.alias("pos"),
            t["tag"].alias("tag"),
            t["properties"].alias("properties"),
        ),
    )
    names = F.array_distinct(F.transform(tags, lambda t: t["tag"]))
    latest = F.transform(names, lambda n: F.array_max(F.filter(ranked, lambda x: x["tag"] == n)))
    return F.transform(
        latest,
        lambda e: F.struct(
            e["tag"].alias("tag"),
            e["version"].alias("version"),
            e["pos"].alias("pos"),
            last_per_key(e["properties"]).alias("properties"),
        ),
    )
