"""Differences between table versions, against a plain count of rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from tillbook.operators.compare import table_diff

SCHEMA = "id long, name string, tags array<string>, at timestamp"


def expected(old, new):
    out = {}
    for key in {r[0] for r in old + new}:
        a, b = ([r for r in rows if r[0] == key] for rows in (old, new))
        frozen = lambda rows: Counter((r[1], None if r[2] is None else tuple(r[2]), r[3]) for r in rows)
        a, b = frozen(a), frozen(b)
        if a != b:
            change = "added" if not a else "removed" if not b else "changed"
            names = [n for i, n in enumerate(["name", "tags", "at"]) if {r[i] for r in a} != {r[i] for r in b}]
            out[key] = (change, a.total(), b.total(), sorted(names) if change == "changed" else None)
    return out


def test_differences_count_repeated_rows_and_mirror(spark):
    rng = random.Random(7)
    at = dt.datetime(2024, 1, 1, 12, 0, 0, 1)

    def rows():
        return [(rng.choice([None, *range(40)]), rng.choice([None, "a", "A", "null"]),
                 rng.choice([None, [], ["a", None], [None, "a"], ["null", "a"]]), rng.choice([at, at + dt.timedelta(microseconds=1)]))
                for _ in range(70)]
    shared = rows() + [(99, "x", None, at)] * 500
    old, new = shared + rows(), shared + rows()[:30] + [(99, "x", None, at)]
    frames = spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA)
    found = {r[0]: tuple(r)[1:] for r in table_diff(*frames).collect()}
    assert found == expected(old, new)
    assert {r[0]: tuple(r)[1:] for r in table_diff(*reversed(frames)).collect()} == expected(new, old)
    assert found[99] == ("changed", 500, 501, []) and table_diff(frames[0], frames[0]).isEmpty()
