from __future__ import annotations

import corpus_pipeline as pipeline
from tillbook.llm import bpe
from tillbook.llm.common import read_corpus


def test_each_stage_takes_effect(spark, scratch_dir):
    # All credentials here are made up for the test.
    def text(i):
        return " ".join(f"the {a}{b} of {b}{a}s" for a in "abcdefgh" for b in ("cat", "tree", f"num{'xyz'[i % 3]}", "on" * (i + 1)))
    leak = "these exact twelve words are in the public test set and nowhere else"
    rows = [(i, text(i), "en", "s", len(text(i))) for i in range(20)]
    rows += [(30, text(1), "en", "s", 1), (31, "42 !!", "en", "s", 5), (32, None, "en", "s", None), (33, "", "en", "s", 0),
             (34, text(25) + " " + leak, "en", "s", 1), (35, text(26) + " AKIA" + "Q7" * 10, "en", "s", 1),
             (36, text(27), None, None, None), (36, text(27), None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, leak.upper())], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs, ids = read_corpus(spark, scratch_dir), []
    for _, stage in pipeline.STAGES[:4]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        ids.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    assert ids[0] == [*range(20), 30, 34, 35, 36, 36]
    assert ids[1] == [*range(20), 34, 35, 36]
    assert ids[2] == ids[3] == [*range(20), 35, 36]
    kept = {r.doc_id: r for r in docs.collect()}
    assert kept[35].text == text(26) + " [secret]" and kept[35].n_chars == len(kept[35].text)
    encoded = pipeline.run(spark, scratch_dir)
    decoded = {r.doc_id: bytes(r.data).decode() for r in bpe.decode_ids(encoded, bpe.read_vocabulary()).collect()}
    assert decoded == {i: r.text for i, r in kept.items()}


def test_near_duplicates_are_told_apart_by_row(spark):
    def text(word):
        return " ".join(f"{word}{i} {i}{word}" for i in range(40))
    rows = [(1, text("tree")), (2, text("tree")), (2, text("river")), (3, text("cloud")), (3, text("stone")),
            (None, text("lamp")), (None, text("lamp")), (None, text("LAMP")), (None, text("tree")), (None, text("moss")),
            (4, text("glass")), (4, text("glass"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text.split()[0].lower()) for r in kept) == [
        (0, "lamp0"), (0, "moss0"), (1, "tree0"), (2, "river0"), (3, "cloud0"), (3, "stone0"), (4, "glass0")]


def test_stages_accept_an_empty_table(spark, small_dir):
    docs = read_corpus(spark, small_dir).limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, small_dir).collect() == []


def test_columns_of_any_name_come_back_unchanged(spark, small_dir):
    # The credential is made up for the test.
    names = ["key", "found_spans", "found_blob", "leaking_row", "row", "blob", "spans", "doc", "a.b", "fp"]
    rows = [(i, f"the house number {i} stands near the river of town {i * i} " * 5 + ("AKIA" + "Q7" * 10 if i == 3 else ""), "en", *names)
            for i in range(6)]
    schema = "doc_id long, text string, lang string, " + ", ".join(f"`{n}` string" for n in names)
    docs = spark.createDataFrame(rows, schema)
    for _, stage in pipeline.STAGES[:4]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == ["doc_id", "text", "lang", *names]
    found = docs.collect()
    assert len(found) > 3 and all(tuple(r)[3:] == tuple(names) for r in found)
