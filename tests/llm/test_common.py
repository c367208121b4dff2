from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import functions as F

from tillbook.llm.common import map_rows, sample_limit


def test_samples_keep_their_size_in_any_table(spark):
    for total in (10 ** 4, 10 ** 9, 10 ** 13):
        share = (sample_limit(3000, total) + 2 ** 63 + 1) / 2 ** 64
        assert math.isclose(share * total, 3000, rel_tol=1e-6)
    assert sample_limit(3000, 0) == sample_limit(3000, 3000) == 2 ** 63 - 1
    drawn = spark.range(200_000).filter(F.xxhash64("id") <= sample_limit(2000, 200_000)).count()
    assert 1800 < drawn < 2200


def test_results_leave_in_small_batches(spark):
    """Large results of many rows must not pile up in a task's memory."""
    class Rows:
        def mapInArrow(self, run, schema):
            return [b.num_rows for b in run(iter([pa.record_batch({"n": list(range(1200))})]))]

    assert map_rows(Rows(), lambda: lambda n: [(n,)], "n long") == [500, 500, 200]
    assert sum(map_rows(Rows(), lambda: lambda n: [(n,)] * 100, "n long")) == 120_000
