"""Spelling variants against brute force. All words are made up."""

import random
from collections import Counter

import pytest

from tests.llm.rows import frame
from wattline.llm import spelling as S


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def vocabulary(seed, size, letters="abé"):
    rng = random.Random(seed)
    return sorted({"".join(rng.choice(letters) for _ in range(rng.randint(5, 8))) for _ in range(size)})


def test_sorted_scan_finds_exactly_the_words_one_edit_away():
    for seed in range(30):
        words = vocabulary(seed, 60)
        shared = S.shared_beginnings(words)
        for query in words[::7] + ["abab", "abababababa", "zzzzz"]:
            assert [words[i] for i in S.one_edit_away(query, words, shared)] == [w for w in words if near(query, w)]


def brute(words, min_length=5, min_count=3):
    n = {w: c for w, c in Counter(words).items() if w is not None and len(w) >= min_length and c >= min_count}
    forms, out = {}, []
    for w in n:
        around = [v for v in n if near(w, v)]
        best = min(around, key=lambda v: (-n[v], v), default=None)
        forms[w] = (best if best is not None and n[best] >= 2 * n[w] else None, len(around))
    for w in n:
        root = w
        while forms[root][0] is not None:
            root = forms[root][0]
        out.append((w, forms[w][0], root, n[w], forms[w][1], n.get(forms[w][0])))
    return sorted(out)


def occurrences():
    rng = random.Random(8)
    words = [w for w in vocabulary(4, 250) for _ in range(rng.choice([1, 2, 3, 3, 4, 6, 9, 20, 50]))]
    return words + ["abcd"] * 9 + ["naïveté"] * 3 + ["naiveté"] * 6 + ["naivete"] * 12 + [None, ""]


def test_variants_equal_brute_force(spark):
    words = occurrences()
    assert sorted(map(tuple, S.spelling_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n int")).collect())) == brute(words)


@pytest.mark.parametrize("tile", [S.TILE_WORDS, 3])
def test_large_groups_are_compared_in_tiles(spark, tile):
    n = {w: c for w, c in Counter(occurrences()).items() if w and len(w) > 4}
    got = S.near_words(spark.createDataFrame(list(n.items()), "word string, n long"), 5, tile)
    assert sorted(map(tuple, got.collect())) == sorted((a, b, n[b]) for a in n for b in n if near(a, b))


def test_words_are_runs_of_letters(spark):
    rows = [(1, "Don't STOP; Été×naïve x2y \U00010330", None, None, 0, None), (2, None, None, None, 0, None), (3, "", None, None, 0, None)]
    assert [tuple(r) for r in S.words_of(frame(spark, rows)).collect()] == [(1, w) for w in ("don", "t", "stop", "Été×naïve", "x", "y")]


def test_no_words(spark):
    assert S.spelling_variants(spark.createDataFrame([], "word string")).collect() == []
