from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tillbook.llm import language
from tillbook.llm.common import read_corpus


def test_held_out_accuracy_and_rejection(spark, small_dir):
    docs = read_corpus(spark, small_dir)
    rows = language.document_languages(spark, small_dir).join(docs.select("doc_id", "lang"), "doc_id") \
                   .filter("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.95
    assert not any(r.rejected for r in rows) and all(0 <= r.score <= 1 for r in rows)


def test_unlearned_languages_are_rejected_despite_a_wrong_label(spark, small_dir):
    docs = read_corpus(spark, small_dir.replace("sf0.001", "sf0.01")).select("text", "lang")
    # A French text labelled as English, made up for the test; it is among those that set the limits.
    wrong = (docs.filter("lang = 'fr' and pmod(xxhash64(text), 10) = 0").orderBy("text").limit(1)
                 .withColumn("lang", F.lit("en")))
    models = language.fit(docs.union(wrong))
    for text in ("Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja "
                 "omatunto, ja heidän on toimittava toisiaan kohtaan veljeyden hengessä.",
                 "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem "
                 "i sumieniem i powinni postępować wobec innych w duchu braterstwa.",
                 "Bütün insanlar hür, haysiyet ve haklar bakımından eşit doğarlar. Akıl ve vicdana sahiptirler ve "
                 "birbirlerine karşı kardeşlik zihniyeti ile hareket etmelidirler."):
        assert models.identify(text)[2]
    assert not any(models.identify(r.text)[2] for r in docs.filter("lang is not null").limit(200).collect())


def test_probabilities_sum_to_one_and_odd_texts(spark):
    rows = [(i, "the cat and the hat sat", "en") for i in range(8)] + [(i, "der hund und die katze " * 2 + str(i), "de")
                                                                       for i in range(8, 40)]
    docs = spark.createDataFrame(rows + [(50, None, "en"), (51, "x", None)], "doc_id long, text string, lang string")
    models = language.fit(docs)
    assert models.languages == ["de", "en"]
    context = language.grams("hun", 3)[-1]
    every = (np.full(65536, context, np.uint64) << np.uint64(16)) | np.arange(65536, dtype=np.uint64)
    assert np.allclose(np.exp(models.score(4, every).astype(float)).sum(0), 1, atol=1e-3)
    odd = [(1, None), (2, ""), (3, "12 !?"), (4, "the hat"), (4, "the hat"), (None, "die katze"), (6, "漢字" * 400_000)]
    found = [tuple(r) for r in language.identify(spark.createDataFrame(odd, "doc_id long, text string"), models)
             .orderBy(F.col("doc_id").asc_nulls_last()).collect()]
    assert [(r[0], r[1], r[3]) for r in found if r[0] != 6] == [
        (1, "und", True), (2, "und", True), (3, "und", True), (4, "en", False), (4, "en", False), (None, "de", False)]
    assert [r[3] for r in found if r[0] == 6] == [True]
    nothing = language.fit(docs.limit(0))
    assert language.identify(docs.limit(1), nothing).first().lang_pred == "und"
