"""Small documents for the tests, with copies, odd rows and long texts. All of them are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, size int, k string"


def sentence(rng: random.Random, n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 5))) for _ in range(n))


def documents() -> list[tuple]:
    """Rows of SCHEMA; the last two columns have names that the operators use themselves."""
    rng = random.Random(4)
    texts: list[str | None] = [sentence(rng, rng.randint(1, 120)) for _ in range(60)]
    base = texts[7] = sentence(rng, 90)
    for _ in range(12):  # near copies, with one to twelve words changed
        words = base.split()
        for i in rng.sample(range(len(words)), rng.randint(1, 12)):
            words[i] = "new" + str(rng.randint(0, 999))
        texts.append(" ".join(words))
    texts += [base.upper(), base.replace(" ", "\n\t"), f"  {base} ", base, base]
    texts += [None, None, "", " \t\n", "one", "one two three four", "ONE two three four", "Été \U00010330   naïve", "a\x00b c", "12 34 --- ###"]
    texts += [sentence(rng, 9000) + " " + base, base + " " + base]
    rows = [(i, t, ("en", "fr", None)[i % 3], (None, "s1", "s2", "S3", "")[min(i % 7, 4)], i, None) for i, t in enumerate(texts)]
    return rows


def frame(spark, rows=None):
    return spark.createDataFrame(documents() if rows is None else rows, SCHEMA)
