from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tillbook.llm import quality
from tillbook.llm.common import read_corpus


def test_held_out_accuracy(spark, small_dir):
    larger = small_dir.replace("sf0.001", "sf0.01")
    rows = (quality.document_quality(spark, larger).join(read_corpus(spark, larger, "labels"), "doc_id")
            .filter("held_out").collect())
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([a > b for a in good for b in bad]) > 0.9
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.9


def test_odd_rows(spark):
    rows = [(i, "a fine text about it" if i % 2 else "BAD!! BAD!! TEXT!!", i % 2) for i in range(60)]
    labelled = spark.createDataFrame(rows + [(70, None, 1), (71, "x", None)], "doc_id long, text string, quality int")
    odd = spark.createDataFrame([(1, None, 1.0), (2, "", 1.0), (2, "", 1.0), (None, "a fine text", 0.0),
                                 (4, "BAD!! " * 200_000, 1.0)], "doc_id long, text string, score double")
    found = {r.doc_id: r.score for r in quality.score(odd, quality.fit(labelled)).collect()}
    assert all(0 <= s <= 1 for s in found.values()) and found[None] > 0.5 > found[4] and found[1] == found[2]
    assert quality.fit(labelled.limit(0)) is None
    assert [r.score for r in quality.score(odd.filter(F.col("doc_id") == 4), None).collect()] == [0.5]
