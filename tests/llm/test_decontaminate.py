from __future__ import annotations

import random

from tillbook.llm import decontaminate


def brute_force(docs, items, window=10):
    out = []
    for doc_id, text in docs:
        words, hit, found = decontaminate.words_of(text), set(), set()
        for item_id, item in items:
            test = decontaminate.words_of(item)
            size = min(window, len(test))
            wanted = {tuple(test[i:i + size]) for i in range(len(test) - size + 1)} if size else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in wanted:
                    hit.update(range(i, i + size))
                    found.update([] if item_id is None else [str(item_id)])
        out.append((doc_id, len(words), len(hit), sorted(found)))
    return sorted(out, key=str)


def test_equals_comparing_every_window(spark):
    rng = random.Random(11)
    vocabulary = ["a", "b", "c", "Der", "é", "x1", "y"]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 4, 9, 10, 11, 30, 30, 40]) + 3)) for i in range(14)]
    items += [(90, None), (91, ""), (92, items[5][1]), (None, text(15)), (93, "one two THREE")]
    docs = []
    for i in range(60):
        words = text(rng.choice([0, 5, 60, 200])).split(" ")
        for _ in range(rng.choice([0, 1, 3])):
            passage = (rng.choice(items)[1] or "").split(" ")
            at, cut = rng.randrange(len(words) + 1), rng.randrange(len(passage) + 1)
            words[at:at] = passage[:cut] if rng.random() < 0.5 else passage[cut:]
        docs.append((i, " ".join(words)))
    docs += [(70, None), (71, "one-two three"), (71, "one-two three"), (71, "one two"), (None, items[5][1])]
    items += [(94, items[-2][1])]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, row int")
    tests = spark.createDataFrame(items, "item_id long, text string")
    found = [tuple(r) for r in decontaminate.leaks(frame, tests).drop("row").collect()]
    assert sorted(found, key=str) == brute_force(docs, items)
    assert sum(r[2] > 0 for r in found) > 10


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert [tuple(r) for r in decontaminate.leaks(docs, items.limit(0)).drop("row").collect()] == [(1, 2, 0, [])]
    assert decontaminate.leaks(docs.limit(0), items).collect() == []
    assert [tuple(r) for r in decontaminate.leaks(docs, items).drop("row").collect()] == [(1, 2, 2, ["1"])]
