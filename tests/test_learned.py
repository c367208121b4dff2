"""Learned queries meet their quality bars on held-out data (sf0.01)."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillbook.operators import history, learned
from tillbook.sources.ledger import read_ledger


@pytest.fixture(scope="module")
def ledger(spark):
    from conftest import data_root
    return read_ledger(spark, os.path.join(data_root(), "sf0.01"))


def test_category_suggestions_beat_the_majority_label(ledger):
    training, _ = learned.labelled_expenses(ledger.transactions, ledger.categories)
    held_out = training.filter(F.col("id") % 5 == 0)
    model = learned.train_naive_bayes(training.filter(F.col("id") % 5 != 0))
    scored = (learned.score_naive_bayes(model, held_out.select("id", "description"))
              .join(held_out.select("id", "label"), "id"))
    accuracy = scored.agg(F.avg((F.col("suggested_category") == F.col("label")).cast("double"))).first()[0]
    majority = (held_out.groupBy("label").count().agg(F.max("count")).first()[0]) / held_out.count()
    assert accuracy >= 0.45 and accuracy > majority
    assert scored.filter((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0


def test_monthly_model_beats_the_rule_based_forecast(ledger):
    tx, cats = ledger.transactions, ledger.categories
    # Refit as of the end of April 2024 and predict May 2024.
    predicted = learned.monthly_spend_model(tx, cats, dt.date(2024, 4, 30))
    actual = (tx.filter((F.col("type") == "expense") & (F.col("date") >= F.lit(dt.date(2024, 5, 1)))
                        & (F.col("date") < F.lit(dt.date(2024, 6, 1))))
                .join(cats.filter(F.col("type") == "expense")
                          .select(F.col("id").alias("category_id"), "user_id"), ["category_id", "user_id"], "left_semi")
                .groupBy("user_id", "category_id").agg(F.sum("amount").cast("double").alias("a")))
    error = (predicted.join(actual, ["user_id", "category_id"], "full")
                      .agg(F.sum(F.abs(F.coalesce("predicted_spend", F.lit(0.0)) - F.coalesce("a", F.lit(0.0)))))
                      .first()[0])
    baseline = (history.forecast_backtest(tx, cats).filter(F.col("month") == F.lit(dt.date(2024, 4, 1)))
                       .agg(F.sum("abs_error")).first()[0])
    assert error <= baseline
    assert predicted.filter(F.col("predicted_spend") < 0).count() == 0


def test_suggestions_equal_a_plain_classifier(spark):
    """Rows made up for the test: repeated tokens, texts without tokens or with unknown ones only, and a tie."""
    training = [("food", "Corner Bakery"), ("food", "corner market market"), ("travel", "Night train"), ("travel", "corner cab"), ("rest", "--")]
    docs = [(1, "Corner bakery"), (2, "corner corner TRAIN"), (3, "zzz"), (4, "!!"), (5, "Corner bakery"), (6, "")]

    def tokens(text):
        return re.findall(r"[^\W_]+", text.lower())

    labels = {label: Counter(t for l, text in training if l == label for t in tokens(text)) for label, _ in training}
    vocabulary = len({t for counts in labels.values() for t in counts})
    expected = {}
    for i, text in docs:
        scores = {label: math.log(sum(l == label for l, _ in training) / len(training)) + sum(
            math.log((counts[t] + 1) / (sum(counts.values()) + vocabulary)) for t in tokens(text)) for label, counts in labels.items()}
        best = max(scores, key=lambda label: (round(scores[label], 9), label))
        expected[i] = best, 1 / sum(math.exp(s - scores[best]) for s in scores.values())
    model = learned.train_naive_bayes(spark.createDataFrame(training, "label string, description string"))
    found = learned.score_naive_bayes(model, spark.createDataFrame(docs, "id long, description string")).collect()
    assert {r.id: r.suggested_category for r in found} == {i: best for i, (best, _) in expected.items()}
    assert all(math.isclose(r.confidence, expected[r.id][1], rel_tol=1e-9) for r in found) and len(found) == len(docs)
    empty = learned.train_naive_bayes(spark.createDataFrame([], "label string, description string"))
    assert learned.score_naive_bayes(empty, spark.createDataFrame(docs, "id long, description string")).filter(
        "suggested_category is null and confidence is null").count() == len(docs)
