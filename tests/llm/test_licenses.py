from __future__ import annotations

import random

from tillbook.llm import licenses
from tillbook.llm.decontaminate import words_of


def test_equals_comparing_every_block(spark, scratch_dir):
    rng = random.Random(4)
    parts = ["cc", "CC by", "by", "all rights", "Reserved", "general", "public", "license", "GENERAL PUBLIC LICENSE",
             "all rights reserved", "é", "the", "of", licenses.TEMPLATES[4].text,
             licenses.TEMPLATES[3].text.replace("file", "x").title(), "a b c d e f g h"]
    texts = [rng.choice([" ", "-", "\n"]).join(rng.choice(parts) for _ in range(rng.choice([1, 8, 40])))
             for _ in range(120)] + [None, "", "cc by", "ccby", "CC\nBY " * 3000]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(118, texts[118], "x"), (None, "cc by", "x")]
    spark.createDataFrame(rows, "doc_id long, text string, words string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = licenses.document_licenses(spark, scratch_dir).collect()
    half = max(len(t.text.split()) for t in licenses.TEMPLATES)
    assert len(found) == len(rows)
    for row in found:
        words = [w.decode() for w in words_of("cc by" if row.doc_id is None else texts[row.doc_id])]
        places, base, labels = [], set(), set()
        for t in licenses.TEMPLATES:
            wanted = t.text.split()
            if t.phrase:
                at = [i for i in range(len(words)) if words[i:i + len(wanted)] == wanted]
                places += at
                base |= {t.label} if at else set()
            elif any(len(set(wanted) & set(words[i:i + 2 * half])) >= t.containment * len(set(wanted))
                     for i in range(0, len(words), half)):
                labels.add(t.label)
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((min(places), max(places)) if places else (None, None))
        assert row.base_labels == ",".join(sorted(base)) and row.labels == ",".join(sorted(base | labels))
        assert (row.score > 0) == bool(row.labels)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert [df.collect() for df in licenses.matching_blocks(docs)] == [[], []]
