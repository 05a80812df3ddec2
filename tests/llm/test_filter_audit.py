"""Filter interactions against filtering the documents once for every order. All texts are made up."""

import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from tests.llm.rows import documents, frame
from wattline.llm import filter_audit as A


def fails(rows):
    """Letters of the failed filters of each row."""
    first, out = {}, []
    for key, text, *_ in rows:
        first[text or ""] = min(first.get(text or "", key), key)
    for key, text, *_ in rows:
        text = text or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        out.append("".join(name for name, bad in [
            ("A", len(words) < 50), ("B", 100 * len(set(words)) < 65 * len(words)), ("C", 100 * len(re.findall("[A-Z]", text)) > 5 * len(text)),
            ("D", re.search(r"[#$%&*|]", text)), ("E", key > first[text])] if bad))
    return out


def brute(rows, labels):
    failed, out = fails(rows), {}
    for part in {r[3] or "" for r in rows}:
        here = [(r[0], f) for r, f in zip(rows, failed) if (r[3] or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = here
            for step, name in enumerate(order, 1):
                gone, left = [d for d in left if name in d[1]], [d for d in left if name not in d[1]]
                shapley[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f for _, f in here) - len(gone), sum(f == name for _, f in here),
                    sum(labels.get(k, (0, 0))[0] == 1 for k, _ in gone), sum(labels.get(k, (0, 0))[1] == 1 for k, _ in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return out


def audit(spark, rows, labels):
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, good int, toxic int")
    counts = A.failure_counts(frame(spark, rows), A.failed_text_filters(F.col("text")), marks)
    return {(r[0], r[1], r[2]): list(r[3:]) for r in A.audit_filters(counts, "ABCDE").collect()}


def test_every_order_equals_filtering_in_that_order(spark):
    rng = random.Random(3)
    rows = documents()
    odd = ["a b # c", "SHOUT " * 60, "same words " * 40, " ".join(f"w{i}" for i in range(80)), " ".join(f"W{i}" for i in range(80)) + " $"]
    rows += [(500 + i, rng.choice(odd), None, rng.choice(["s1", "", None]), 0, None) for i in range(60)]
    labels = {r[0]: (rng.choice([0, 1, None]), rng.choice([0, 1])) for r in rows if rng.random() < 0.7}
    assert audit(spark, rows, labels) == brute(rows, labels)


def test_repeated_rows_and_rows_without_a_key_are_copies(spark):
    text = " ".join(f"w{i}" for i in range(80))
    got = audit(spark, [(k, text, None, "s", 0, None) for k in (4, 4, None)], {4: (1, 0)})
    assert got["s", "EABCD", 1][:2] == [1, 2] and len(got) == 600
    assert audit(spark, [], {}) == {}
