"""Learned models over the ledger, trained and applied as Spark jobs.

``suggest_categories`` is a multinomial naive Bayes text classifier.  Counts of
tokens per label are grouped aggregates; each token then holds one array of
weights, with a place for every label.  A description's score is the sum of its
tokens' arrays, so equal descriptions are scored once and no row is made for a
pair of description and label.

``monthly_spend_model`` predicts next month's expense per category from the
median of the last complete months, zero months included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import add_months, month_end, month_start, to_date
from tillbook.functions.text import normalized_name
from tillbook.session import checkpoint_root

OTHER = "Other"
SMOOTHING = 1.0
# Letters and digits form tokens; everything else separates them.
TOKEN_SPLIT = r"[^\p{L}\p{N}]+"
# Complete months used by the monthly spend model.
MONTHLY_DECAY = 0.8
DEFAULT_AS_OF = dt.date(2024, 6, 28)


def description_tokens(description: F.Column) -> F.Column:
    return F.filter(F.split(F.lower(description), TOKEN_SPLIT), lambda t: F.length(t) > 0)


def labelled_expenses(transactions: DataFrame, categories: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(training, scored): expenses with a description, outside and inside ``Other``."""
    cats = categories.select(F.col("id").alias("category_id"), "user_id", "name")
    rows = (transactions.filter((F.col("type") == "expense") & F.col("description").isNotNull())
                        .join(cats, ["category_id", "user_id"]))
    training = (rows.filter(F.col("name") != OTHER)
                    .select("id", normalized_name(F.col("name")).alias("label"), "description"))
    scored = rows.filter(F.col("name") == OTHER).select("id", "description")
    return training, scored


def train_naive_bayes(training: DataFrame, alpha: float = SMOOTHING) -> dict[str, DataFrame]:
    """Token weights and per-label constants of a text model.

    The count tables (one row per label and token, one per label) are
    checkpointed into the session's checkpoint folder, so the training rows
    are tokenized once however often the model is used.
    """
    checkpoint_root(training.sparkSession)
    tokens = training.select("label", F.explode(description_tokens(F.col("description"))).alias("token"))
    pair_counts = tokens.groupBy("label", "token").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    vocab = pair_counts.select("token").distinct().agg(F.count(F.lit(1)).alias("v"))
    label_tokens = pair_counts.groupBy("label").agg(F.sum("n").alias("label_tokens"))
    docs = training.groupBy("label").agg(F.count(F.lit(1)).alias("docs")).checkpoint()
    total_docs = docs.agg(F.sum("docs").alias("total")).scalar()
    v = vocab.scalar()
    labels = (docs.join(label_tokens, "label", "left")
                  .select("label",
                          (F.log(F.col("docs")) - F.log(total_docs)).alias("log_prior"),
                          F.log(F.lit(alpha) / (F.coalesce("label_tokens", F.lit(0)) + F.lit(alpha) * v))
                          .alias("log_unseen")))
    # Labels in one order, which the places of the weights follow.
    ordered = labels.agg(F.sort_array(F.collect_list(F.struct("label", "log_prior", "log_unseen"))).alias("labels"))
    # Extra log-likelihood of a token seen n times under a label, over an unseen one.
    bonus = F.log(F.col("n") + F.lit(alpha)) - F.log(F.lit(alpha))
    weights = (pair_counts.groupBy("token")
                          .agg(F.map_from_entries(F.collect_list(F.struct("label", bonus))).alias("bonus"))
                          .withColumn("labels", ordered.scalar())
                          .select("token", F.transform("labels", lambda l: F.coalesce(
                              F.element_at("bonus", l["label"]), F.lit(0.0))).alias("weights")))
    return {"labels": ordered, "weights": weights}


def score_naive_bayes(model: dict[str, DataFrame], docs: DataFrame) -> DataFrame:
    """Best label and its posterior probability for each (id, description).

    Both are null for a model without labels.
    """
    checkpoint_root(docs.sparkSession)
    # Tokens hold no blanks, so joined by blanks they stand for the description.
    docs = docs.select("id", F.array_join(description_tokens(F.col("description")), " ").alias("words")).checkpoint()
    texts = docs.select("words").distinct()
    found = (texts.select("words", F.explode(F.split("words", " ")).alias("token")).join(model["weights"], "token")
                  .groupBy("words").agg(F.collect_list("weights").alias("found")))
    tokens = F.when(F.col("words") == "", 0).otherwise(F.size(F.split("words", " ")))
    unseen = F.transform("labels", lambda l: l["log_prior"] + F.col("tokens") * l["log_unseen"])
    scores = F.aggregate(F.coalesce("found", F.array().cast("array<array<double>>")), F.col("unseen"),
                         lambda total, w: F.zip_with(total, w, lambda x, y: x + y))
    scored = (texts.join(found, "words", "left").withColumn("labels", model["labels"].scalar())
                   .withColumn("tokens", tokens).withColumn("unseen", unseen)
                   .select("words", F.zip_with(scores, "labels", lambda x, l: F.struct(
                       x.alias("score"), l["label"].alias("label"))).alias("scores"))
                   .withColumn("best", F.array_max("scores")))
    total = F.aggregate("scores", F.lit(0.0), lambda t, x: t + F.exp(x["score"] - F.col("best.score")))
    return docs.join(scored.select("words", F.col("best.label").alias("suggested_category"),
                                   F.when(F.col("best").isNotNull(), 1 / total).alias("confidence")), "words").drop("words")


def suggest_categories(transactions: DataFrame, categories: DataFrame) -> DataFrame:
    """Suggested category (a trained label) and confidence for each ``Other`` expense."""
    training, scored = labelled_expenses(transactions, categories)
    return score_naive_bayes(train_naive_bayes(training), scored)


def monthly_expense_series(transactions: DataFrame, categories: DataFrame, as_of) -> DataFrame:
    """Monthly expense per expense category for months up to ``as_of``'s, dated by ``as_of``."""
    as_of = to_date(as_of)
    owned = categories.filter(F.col("type") == "expense").select(
        F.col("id").alias("category_id"), "user_id")
    return (transactions.filter((F.col("type") == "expense") & (F.col("date") <= F.lit(as_of)))
                        .groupBy("user_id", "category_id", F.trunc("date", "month").alias("month"))
                        .agg(F.sum("amount").cast("double").alias("spent"))
                        .join(owned, ["category_id", "user_id"], "left_semi"))


def monthly_spend_model(transactions: DataFrame, categories: DataFrame, as_of=DEFAULT_AS_OF,
                        decay: float = MONTHLY_DECAY) -> DataFrame:
    """Predicted expense of the month after ``as_of``'s, per expense category.

    The model is the weighted median of all months up to ``as_of``'s, where a
    month counts ``decay`` times as much as the one after it and months
    without spend count as zero.  The running month is scaled up to a whole
    one and weighs as much as has passed of it.
    """
    as_of = to_date(as_of)
    current, target = month_start(as_of), add_months(month_start(as_of), 1)
    passed = as_of.day / month_end(as_of).day
    age = F.months_between(F.lit(current), F.col("month")).cast("int")
    running = F.col("month") == F.lit(current)
    months = monthly_expense_series(transactions, categories, as_of).select(
        "user_id", "category_id",
        F.struct(F.when(running, F.col("spent") / passed).otherwise(F.col("spent")).alias("spent"),
                 (F.pow(F.lit(decay), age) * F.when(running, passed).otherwise(1.0)).alias("weight")).alias("_m"))
    # One entry per month of the history, so the arrays stay short.
    series = months.groupBy("user_id", "category_id").agg(F.sort_array(F.collect_list("_m")).alias("_months"))
    every = passed + decay / (1 - decay)
    seen = F.aggregate("_months", F.lit(0.0), lambda total, m: total + m["weight"])
    # Months without spend come first in the order of spend.
    start = F.struct((F.lit(every) - seen).alias("reached"), F.lit(0.0).alias("median"))
    median = F.aggregate("_months", start, lambda s, m: F.struct(
        (s["reached"] + m["weight"]).alias("reached"),
        F.when(s["reached"] < every / 2, m["spent"]).otherwise(s["median"]).alias("median")), lambda s: s["median"])
    model = series.select("user_id", "category_id", median.alias("predicted_spend"))
    cats = (categories.filter(F.col("type") == "expense")
                      .select("user_id", F.col("id").alias("category_id")))
    return (cats.join(model, ["user_id", "category_id"], "left")
                .select("user_id", "category_id", F.lit(target).alias("month"),
                        F.greatest(F.coalesce("predicted_spend", F.lit(0.0)), F.lit(0.0))
                         .alias("predicted_spend")))


__all__ = ["suggest_categories", "monthly_spend_model"]
