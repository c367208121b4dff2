"""Training samples keep their size when one text or url makes up all rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillbook.llm import language, quality, urls


def test_copies_are_drawn_one_by_one(spark, monkeypatch):
    sizes = {}
    monkeypatch.setattr(quality, "QualityModel", lambda texts, labels: sizes.update(quality=len(texts)))
    monkeypatch.setattr(urls, "UrlModel", lambda found, blocked, shares: sizes.update(urls=len(found)))
    rows = spark.range(100_000)
    for text in ("a good text", "another one", "and a third"):
        quality.fit(rows.select(F.col("id").alias("doc_id"), F.lit(text).alias("text"), F.lit(1).alias("quality")), sample=1000)
        urls.fit(rows.select(F.col("id").alias("page_id"), F.lit(text).alias("url"), F.lit(True).alias("blocked"),
                             F.lit(0.5).alias("host_share"), F.lit(0.5).alias("file_share")), sample=1000)
        assert 800 < sizes["quality"] < 1200 and 800 < sizes["urls"] < 1200


def test_a_language_of_copies_is_learned(spark):
    texts = F.when(F.col("id") < 5, "der hund und die katze").otherwise("the dog and the cat")
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), texts.alias("text"),
                                      F.when(F.col("id") < 5, "de").otherwise("en").alias("lang"))
    models = language.fit(docs, texts_per_language=100)
    assert [models.identify(t)[0] for t in ("der hund und die katze", "the dog and the cat")] == ["de", "en"]
