"""Secret scan with a trigram index: each rule's regex becomes a Boolean query over trigrams.

The index lists, for each segment of documents, which of them hold a trigram.
A rule looks up its trigrams, intersects their lists, and only the documents left
are searched with the regex. A rule without a mandatory trigram, such as long
hexadecimal numbers, searches every document.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections.abc import Iterator
from re import _constants as ops
from re import _parser as parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.common import stored


class Rule(NamedTuple):
    kind: str
    pattern: str
    group: int = 0      # the group whose length counts
    least: int = 0      # matches with fewer characters in it are dropped
    any_case: bool = False
    span: int = 0       # the group that is the secret; what a pattern needs before it is left out


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    # Only the first "eyJ" of a run is tried: if what follows the run doesn't fit it, it fits no later one
    # either, and trying them all would take quadratic time on long runs.
    Rule("signed_token", r"(?<![A-Za-z0-9_-])(?:(?!eyJ)[A-Za-z0-9_-])*+(eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]++)", span=1),
)

# Strings that a part of a pattern may stand for before they are given up as too many.
MOST_STRINGS = 64

Query = list[list[frozenset[str]]]  # all of: one of: all of these trigrams


def trigram_query(pattern: str) -> Query:
    """Trigrams, in lower case, that any match of ``pattern`` must hold; an empty query allows everything."""
    strings, query = _strings(parser.parse(pattern))
    return query + _clause(strings)


def _clause(strings: set[str] | None) -> Query:
    if not strings or min(map(len, strings)) < 3:
        return []
    return [[frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in sorted(strings)]]


def _strings(node) -> tuple[set[str] | None, Query]:
    """All strings that ``node`` can stand for, if they are few; else None and the trigrams it demands."""
    now, query, exact = {""}, [], True
    for op, arg in node:
        found, more = None, []
        if op is ops.LITERAL:
            found = {chr(arg).lower()}
        elif op is ops.SUBPATTERN:
            found, more = _strings(arg[-1])
        elif op is ops.BRANCH:
            parts = [_strings(x)[0] for x in arg[1]]
            found = None if None in parts else set().union(*parts)
        elif op is ops.IN and all(kind is ops.LITERAL for kind, _ in arg):
            found = {chr(c).lower() for _, c in arg}
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and arg[:2] == (0, 1):
            inner = _strings(arg[2])[0]
            found = None if inner is None else inner | {""}
        elif op in (ops.AT, ops.ASSERT, ops.ASSERT_NOT):
            found = {""}
        query += more
        if found is not None and len(now) * len(found) <= MOST_STRINGS:
            now = {a + b for a, b in itertools.product(now, found)}
        else:
            query, now, exact = query + _clause(now), found or {""}, False
    return (now, []) if exact else (None, query + _clause(now))


def build_index(docs: DataFrame, trigrams: list[str], key: str, text: str) -> DataFrame:
    """Postings (segment, trigram, docs) of the given trigrams; a segment is one batch of rows."""
    def run(batches) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(batches):
            keys, texts = batch.column(0).to_pylist(), [(t or "").lower() for t in batch.column(1).to_pylist()]
            lists = [(t, found) for t in trigrams if (found := [k for k, x in zip(keys, texts) if t in x])]
            yield pa.RecordBatch.from_arrays([
                pa.array([task << 32 | number] * len(lists), pa.int64()), pa.array([t for t, _ in lists], pa.string()),
                pa.array([found for _, found in lists], pa.list_(pa.int64()))], ["segment", "trigram", "docs"])
    return docs.select(F.col(key), F.col(text)).mapInArrow(run, "segment long, trigram string, docs array<long>")


def search_index(index: DataFrame, queries: list[Query]) -> DataFrame:
    """Documents that satisfy any of the queries: ``doc`` and the numbers of these queries as bits of ``rules``."""
    def run(table: pa.Table) -> pa.Table:
        lists = {t: np.asarray(d.values) for t, d in zip(table["trigram"].to_pylist(), table["docs"])}
        none, docs, rules = np.zeros(0, np.int64), [], []
        for number, query in enumerate(queries):
            if query:
                clauses = [functools.reduce(np.union1d, [functools.reduce(np.intersect1d, [lists.get(t, none) for t in every]) for every in one]) for one in query]
                docs.append(functools.reduce(np.intersect1d, clauses))
                rules.append(np.full(len(docs[-1]), 1 << number))
        return pa.table({"doc": pa.array(np.concatenate([none, *docs]), pa.int64()), "rules": pa.array(np.concatenate([none, *rules]), pa.int64())})
    return index.groupBy("segment").applyInArrow(run, "doc long, rules long").groupBy("doc").agg(F.bit_or("rules").alias("rules"))


def find_spans(text: str, rules: tuple[Rule, ...], chosen: int) -> list[tuple[str, int, int]]:
    """Matches of the rules whose bit is set in ``chosen``, by start and then in the order of the rules."""
    out = []
    for number, rule in enumerate(rules):
        if chosen >> number & 1:
            regex = re.compile(rule.pattern, re.ASCII | re.IGNORECASE if rule.any_case else re.ASCII)
            out += [(m.start(rule.span), number, m.end(rule.span)) for m in regex.finditer(text) if m.end(rule.group) - m.start(rule.group) >= rule.least]
    return [(rules[number].kind, start, end) for start, number, end in sorted(out)]


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Spans of likely secrets in every text.

    Returns one row per input row: the key and ``spans``, an array of (kind,
    start, stop) in characters, the end exclusive. Matches of one rule don't
    overlap; those of different rules may. Null and empty texts have no spans.
    Rows that repeat a key, or have none, are searched each for itself. An empty
    table gives an empty result, and other columns are ignored.
    """
    queries = [trigram_query(r.pattern) for r in rules]
    everywhere = sum(1 << i for i, q in enumerate(queries) if not q)
    needed = sorted({t for q in queries for one in q for every in one for t in every})
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))).alias("k"), F.col(key).alias("key"), F.col(text).alias("t"))
    found = stored(search_index(build_index(rows, needed, "k", "t"), queries), "secret-candidates")

    def run(batches) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))
        for batch in batches:
            texts, chosen = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            spans = [[dict(zip(("kind", "start", "stop"), s)) for s in find_spans(t or "", rules, c)] for t, c in zip(texts, chosen)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["key", "spans"])

    searched = rows.join(found, F.col("k") == F.col("doc"), "left").select("key", "t", F.coalesce("rules", F.lit(0)).bitwiseOR(F.lit(everywhere)).alias("rules"))
    key_type = docs.schema[key].dataType.simpleString()
    return searched.mapInArrow(run, f"key {key_type}, spans array<struct<kind:string,start:long,stop:long>>").withColumnRenamed("key", key)
