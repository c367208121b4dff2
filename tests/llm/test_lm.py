from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tillbook.llm import lm
from tillbook.llm.bpe import read_vocabulary
from tillbook.llm.common import read_corpus


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


def test_base_scores_equal_their_definition_and_attention_learns(spark, small_dir, vocabulary, monkeypatch):
    monkeypatch.setattr(lm, "FREQUENT_WORDS", 500)
    rows = {r.doc_id: lm.text_words(r.text) for r in read_corpus(spark, small_dir).collect()}
    train = {i: w for i, w in rows.items() if zlib.crc32(str(i).encode()) % 5 != 1}
    counts = Counter(w for words in train.values() for w in words)
    tokens, kinds = sum(counts.values()) + len(train), len(counts) + 1
    found = lm.document_scores(spark, small_dir).collect()
    assert len(found) == len(rows)
    cut = lm.Subwords(vocabulary.ranks).cut
    unigram = np.zeros(max(vocabulary.pieces) + 2)
    for words in train.values():
        np.add.at(unigram, [i for w in words for i in cut(w)] + [len(unigram) - 1], 1)
    log_p = np.log10((unigram + 0.5) / (unigram + 0.5).sum())
    model = plain = 0
    for r in found:
        words = rows[r.doc_id]
        seen = [counts[w] for w in words] + [len(train)]
        assert r.held_out == (r.doc_id not in train)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(seen), sum(c > 0 for c in seen), tokens)
        expected = sum(math.log10((c + 0.5) / (tokens + 0.5 * (kinds + 1))) for c in seen)
        assert math.isclose(r.base_score, expected, rel_tol=1e-9)
        if r.held_out:
            model += r.score
            plain += sum(log_p[i] for w in words for i in cut(w)) + log_p[-1]
    assert model > 0.97 * plain  # likelier than by the frequency of subwords alone


def test_each_id_is_scored_once_and_slopes_are_right(vocabulary):
    rng = np.random.default_rng(0)
    model = lm.AttentionModel(lm.Subwords(vocabulary.ranks), rng.integers(0, 50, max(vocabulary.pieces) + 2).astype(float))
    for n in (1, 23, 24, 25, 100):
        ids = rng.integers(0, 5000, n)
        inputs, wanted = model.windows(ids)
        assert wanted[wanted >= 0].tolist() == ids.tolist()
        assert (inputs[0, :lm.CONTEXT + 1] == model.end).all()
    model.weights = {k: w.astype(np.float64) for k, w in model.weights.items()}
    inputs, wanted = model.windows(rng.integers(0, 5000, 60))
    _, slopes = model.slopes(inputs, wanted)
    for name, w in model.weights.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), w.shape)
        old, losses = w[at], []
        for shift in (1e-4, -1e-4):
            w[at] = old + shift
            losses.append(model.slopes(inputs, wanted)[0])
        w[at] = old
        assert np.isclose((losses[0] - losses[1]) / 2e-4, slopes[name][at], rtol=1e-3, atol=1e-7)


def test_words_of_many_texts_are_cut_as_one_by_one(vocabulary):
    texts = ["left out", " The cat\tsees\x0bthe CAT\n", None, "", "  ", "\u00c9t\u00e9\u00a0x \u00e0 la \x1cfin", "x" * 500 + " y",
             " ".join(f"word{i}ing" for i in range(200))]
    words, codes, counts = lm.coded_words(pa.array(texts)[1:])
    expected = [lm.text_words(t) for t in texts[1:]]
    assert counts.tolist() == [len(t) for t in expected]
    assert [words[c].as_py() for c in codes.tolist()] == [w for t in expected for w in t]
    subwords = lm.Subwords(vocabulary.ranks)
    ids, sizes = subwords.cut_all(words)
    alone = [subwords.cut(w) for w in words.to_pylist()]
    assert ids.tolist() == [i for w in alone for i in w] and sizes.tolist() == [len(w) for w in alone]
    model = lm.AttentionModel(subwords, np.ones(max(vocabulary.pieces) + 2))
    ids, lengths = model.batch_ids(words, codes, counts)
    assert ids.tolist() == [i for t in expected for i in [*(i for w in t for i in subwords.cut(w)), model.end]]
    assert lengths.sum() == len(ids)


def test_scores_equal_a_plain_computation(vocabulary):
    """One subword at a time, with its own window and a softmax over all classes."""
    rng = np.random.default_rng(1)
    model = lm.AttentionModel(lm.Subwords(vocabulary.ranks), rng.integers(0, 50, max(vocabulary.pieces) + 2).astype(float))
    texts = [[], ["one"], "a longer text about rivers and bridges with many different words in it".split() * 9]
    model.train(texts, rounds=3, rate=0.05)
    w = {k: v.astype(np.float64) for k, v in model.weights.items()}

    def softmax(x):
        return np.exp(x - x.max()) / np.exp(x - x.max()).sum()

    def expected(ids):
        total = 0.0
        for i, came in enumerate(ids):
            first = i // (lm.WINDOW - lm.CONTEXT) * (lm.WINDOW - lm.CONTEXT) - lm.CONTEXT
            before = [model.end if j < 1 else ids[j - 1] for j in range(first, i + 1)]
            x = w["embed"][model.row[before]] + w["place"][:len(before)]
            h = x[-1] + softmax(x @ w["k"] @ (x[-1] @ w["q"]) / lm.SIZE ** 0.5) @ x @ w["v"] @ w["o"]
            within = [softmax(h @ w["out"][g] + w["bias"][g]) for g in range(lm.GROUPS)]
            classes = np.concatenate([p * q for p, q in zip(softmax(h @ w["group"] + w["group_bias"]), within)])
            assert np.isclose(classes.sum(), 1)
            total += np.log(classes[model.kind[came]]) + model.log_within[came]
        return total
    assert np.allclose(model.log_probabilities(texts), [expected(model.ids(t)) for t in texts], rtol=1e-4)


def test_every_training_text_changes_the_weights(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(lm, "FIRST_DOCUMENTS", 0)
    texts = [f"the {a} sees {b} and {b} sees the {a}" for a in ("cat", "dog", "bird") for b in ("rain", "snow", "sun")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = lm.fit(docs, lm.word_counts(docs), vocabulary)
    counts = np.zeros(max(vocabulary.pieces) + 2)
    for text in texts:
        np.add.at(counts, found.ids(lm.text_words(text)), 1)
    expected = lm.AttentionModel(found.subwords, counts)
    expected.train([lm.text_words(t) for t in texts], rounds=1, rate=0.002)
    for name, w in expected.weights.items():
        assert np.allclose(found.weights[name], w, atol=1e-5)


def test_odd_rows(spark, vocabulary):
    rows = [(1, None, 0.0), (2, "", 0.0), (2, "", 0.0), (None, "A b\nb", 0.0), (4, "b " * 50_000, 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, base double")
    found = {r.doc_id: r for r in lm.score(docs, docs, vocabulary).collect()}
    assert {i: r.n_tokens for i, r in found.items()} == {1: 1, 2: 1, None: 4, 4: 50_001}
    assert found[1].score == found[2].score < 0 and found[4].n_known == 50_001
    alone = lm.score(docs, docs.limit(0), vocabulary).collect()
    assert len(alone) == 5 and all(r.n_known == 0 and r.train_tokens == 0 for r in alone)
    assert lm.score(docs.limit(0), docs, vocabulary).collect() == []
