"""The n-gram similarity join against brute force over all pairs. All texts are made up."""

import random
import re

import pytest

from tests.llm.rows import documents, frame, sentence
from wattline.llm import ngram_join as J


def shingles(text, n=4):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute(rows, percent=85):
    """(key, set size, smallest key in reach) of each row."""
    sets, of = [shingles(r[1]) for r in rows], list(range(len(rows)))
    for a, x in enumerate(sets):
        for b in range(a):
            both = len(x & sets[b])
            if both and 100 * both >= percent * (len(x) + len(sets[b]) - both) and of[a] != of[b]:
                of = [of[b] if c == of[a] else c for c in of]
    least = {c: min((r[0] for r, d in zip(rows, of) if d == c and r[0] is not None), default=None) for c in of}
    return sorted(((r[0], len(s), least[c]) for r, s, c in zip(rows, sets, of)), key=str)


def joined(spark, rows, **options):
    return sorted(map(tuple, J.similarity_join(frame(spark, rows), **options).collect()), key=str)


def family(seed, n, words=80, least=1, most=9):
    """Near copies of one text and a passage that unrelated texts share."""
    rng = random.Random(seed)
    base, passage = sentence(rng, words).split(), sentence(rng, 30)
    out = []
    for _ in range(n):
        copy = base[:]
        for at in rng.sample(range(words), rng.randint(least, most)):
            copy[at] = f"x{rng.randint(0, 999)}"
        out.append(" ".join(copy))
    return out + [sentence(rng, rng.randint(5, 60)) + " " + passage for _ in range(n)]


def test_classes_equal_brute_force(spark):
    rows = documents() + [(1000 + i, t, None, None, 0, None) for i, t in enumerate(family(1, 40))]
    assert joined(spark, rows) == brute(rows)


@pytest.mark.parametrize("tile", [4000, 300])
def test_costly_families_get_longer_prefixes_and_tiles(spark, monkeypatch, tile):
    monkeypatch.setattr(J, "TILE_SHINGLES", tile)
    rows = [(i, t, None, None, 0, None) for i, t in enumerate(family(2, 60) + family(3, 30, most=4))]
    assert joined(spark, rows) == brute(rows)


def test_null_and_repeated_keys_and_an_empty_table(spark):
    text = "a b c d e f g"
    rows = [(k, t, None, None, 0, None) for k, t in [(None, text), (7, text), (7, "other words that stand alone here"), (3, text.upper()), (None, "no key at all"), (9, None)]]
    assert joined(spark, rows) == brute(rows)
    assert joined(spark, []) == []


def test_prefixes_of_similar_sets_share_the_matches():
    rng = random.Random(5)
    for _ in range(3000):
        n = rng.randint(1, 60)
        a = set(rng.sample(range(200), n))
        b = (a - set(rng.sample(sorted(a), rng.randint(0, n // 5)))) | set(rng.sample(range(200), rng.randint(0, n // 5)))
        if 100 * len(a & b) >= 85 * len(a | b):
            for more in J.LEVELS:
                x, y = (set(sorted(s)[:J.prefix_length(len(s), more, 85)]) for s in (a, b))
                assert len(x & y) >= min(J.matches(len(a), more, 85), J.matches(len(b), more, 85)) >= J.matches(J.least_overlap(len(a), 85), more, 85)
