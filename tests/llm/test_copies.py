"""Exact copies, near copies and boilerplate lines against brute force."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, frame
from wattline.llm import exact_dedup, jobs, line_dedup, near_dedup
from wattline.llm.common import connected_components

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def test_exact_copies(spark):
    rows = documents()
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(SPACE.sub(" ", text or ""), []).append(i)
    want = {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.exact_copies(frame(spark), prefix=8).collect()}
    assert got == want


def test_exact_copies_of_repeated_rows_and_an_empty_table(spark):
    rows = [(1, "a  b", None, None, 0, None)] * 2 + [(None, "a b", None, None, 0, None)]
    got = sorted(map(tuple, exact_dedup.exact_copies(frame(spark, rows)).collect()), key=str)
    assert got == [(1, 1, 3, True), (1, 1, 3, True), (None, 1, 3, False)]
    assert exact_dedup.exact_copies(frame(spark, [])).collect() == []


def test_exact_copies_job_returns_every_row_once(spark, tmp_path):
    rows = [(1, "a  b", None, None, 0, None), (1, "c", None, None, 0, None), (None, "a b", None, None, 0, None)]
    frame(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    got = jobs.exact_copies(spark, str(tmp_path)).select("doc_id", "group_size", "text_sha256").collect()
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert sorted(map(tuple, got), key=str) == sorted([(1, 2, digest("a b")), (1, 1, digest("c")), (None, 2, digest("a b"))], key=str)


def shingles(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_components(rows):
    sets = {i: shingles(t) for i, t, *_ in rows}
    of = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((of[a], of[b]))
                of = {i: low if c == high else c for i, c in of.items()}
    return {i: (len(sets[i]), of[i], of[i] == i) for i in sets}


@pytest.mark.parametrize("tile", [near_dedup.TILE_SHINGLES, 300])
def test_near_copies(spark, monkeypatch, tile):
    monkeypatch.setattr(near_dedup, "TILE_SHINGLES", tile)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_dedup.near_duplicates(frame(spark)).collect()}
    assert got == brute_components(documents())


def test_near_copies_with_null_and_repeated_keys(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(None, text), (5, text + " end"), (5, "another text altogether, of six words"), (8, text.upper()), (None, "alone without any key at all"), (None, None)]
    got = sorted((tuple(r) for r in near_dedup.near_duplicates(frame(spark, [(k, t, None, None, 0, None) for k, t in rows])).collect()), key=str)
    assert got == sorted([(None, 56, 5, False), (5, 57, 5, True), (5, 2, 5, True), (8, 56, 5, False), (None, 2, None, True), (None, 0, None, True)], key=str)


def test_near_copies_of_an_empty_table(spark):
    assert near_dedup.near_duplicates(frame(spark, [])).collect() == []


def test_linked_groups_across_two_lists():
    a, b, c = (np.array(x, np.uint64) for x in ([1, 2, 3, 4], [1, 2, 3, 4, 5], [9, 10]))
    assert near_dedup.linked_groups([a, c], [b], 75).tolist() == [0, 1, 0]
    assert near_dedup.linked_groups([a, c, b], [], 75).tolist() == [0, 1, 0]


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 102), (101, 102), (7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long"), "test").collect()))
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}


def test_site_boilerplate(spark):
    pages = [(i, "a.org", f"menu\nonly {i}\n\n menu \nfooter {i % 2}", 1) for i in range(10)]
    pages += [(20 + i, None, f"menu\r\nown {i}", 1) for i in range(3)] + [(30, "b.org", None, 1), (31, "b.org", "menu", 1)]
    df = spark.createDataFrame(pages, "page_id long, host string, text string, line int")
    got = {r["page_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in line_dedup.drop_site_boilerplate(df, max_ratio=0.5, min_pages=3).collect()}
    want = {i: (f"only {i}\nfooter {i % 2}", 4, 2) for i in range(10)}
    want |= {20 + i: (f"own {i}", 2, 1) for i in range(3)} | {30: ("", 0, 0), 31: ("menu", 1, 0)}
    assert got == want
    assert line_dedup.drop_site_boilerplate(df.limit(0)).collect() == []


def test_menu_of_a_small_site(spark):
    pages = [(i, "a.org", f"menu\nown {i}") for i in range(3)] + [(10 + i, "b.org", "by chance" if i < 2 else f"own {i}") for i in range(4)]
    df = spark.createDataFrame(pages, "page_id long, host string, text string")
    got = {r["page_id"]: r["text"] for r in line_dedup.drop_site_boilerplate(df).collect()}
    assert got == {i: f"own {i}" for i in range(3)} | {10: "by chance", 11: "by chance", 12: "own 2", 13: "own 3"}


def test_lines_are_compared_without_white_space_around_them(spark):
    pages = [(i, "a.org", "\t" * (i % 3) + f"menu\x0b\nown {i}" if i < 4 else f"own {i}") for i in range(20)]
    got = {r["page_id"]: r["text"] for r in line_dedup.drop_site_boilerplate(spark.createDataFrame(pages, "page_id long, host string, text string")).collect()}
    assert got == {i: f"own {i}" for i in range(20)}


def test_text_and_host_of_a_page(spark):
    html = "<html><head><title>x</title></head><body><!-- c --><p>One &amp; <b>two</b></p><script>no()</script><div>three</div></body></html>"
    df = spark.createDataFrame([("https://u:p@Www.A.org:80/x?y", html), (None, None)], "url string, html string")
    rows = df.select(line_dedup.host_of(F.col("url")), line_dedup.text_of_html(F.col("html"))).collect()
    assert rows[0][0] == "www.a.org"
    assert [x for x in rows[0][1].split("\n") if x] == ["One & two", "three"]
    assert tuple(rows[1]) == (None, None)
