"""Quality classifier: random-indexing word vectors, pooled per document, and a small network.

Every token (a word in its letter case's shape, or a run of punctuation) has a
fixed random vector.  A token's meaning is the sum of the random vectors found
around it; a document is the mean over its tokens.  A two-layer network turns
that into a probability, with a temperature fitted on labelled texts that the
training did not see.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.common import drawn, in_fold, map_rows, read_corpus, sample_limit

SIZE = 48          # of a word vector
BUCKETS = 1 << 15  # tokens share vectors by hash, so the vectors have a fixed size
HIDDEN = 32
AROUND = 2         # tokens to each side that make a token's context

#: Labelled texts that the model is fitted on, at most about this many.
SAMPLE = 6000

_tokens = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+|\n").findall


class Tokens:
    """Numbers the tokens of texts; one object serves one task."""

    def __init__(self):
        self.known: dict[str, tuple[int, int]] = {}

    def _number(self, token: str) -> tuple[int, int]:
        """Bucket of the token itself, and of its shape."""
        if token.isalpha():
            shape = "Aa" if token.istitle() else "AA" if token.isupper() else "aa" if token.islower() else "aA"
        else:
            shape = "00" if token.isdigit() else token[:3]
        return (zlib.crc32(token.lower().encode("utf-8", "replace")) % BUCKETS,
                zlib.crc32(f"shape {shape}".encode("utf-8", "replace")) % BUCKETS)

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        tokens, known = _tokens(text), self.known
        if len(known) > 300_000:
            known.clear()
        for t in set(tokens).difference(known):
            known[t] = self._number(t)
        both = np.array([known[t] for t in tokens], np.int32).reshape(-1, 2)
        return both[:, 0], both[:, 1]


def index_vectors() -> np.ndarray:
    """The random vector of each bucket: four entries of 1 or -1, the rest 0."""
    rng = np.random.default_rng(20)
    out = np.zeros((BUCKETS, SIZE), np.float32)
    at = rng.permuted(np.tile(np.arange(SIZE), (BUCKETS, 1)), axis=1)[:, :4]
    np.put_along_axis(out, at, rng.choice(np.array([-1, 1], np.float32), (BUCKETS, 4)), axis=1)
    return out


def word_vectors(texts: list[str]) -> np.ndarray:
    """Sum of the random vectors around each token, plus its own, scaled to length 1."""
    index, tokens = index_vectors(), Tokens()
    meaning = np.zeros_like(index)
    for text in texts:
        words, shapes = tokens(text)
        for ids in (words, shapes):
            for gap in range(1, AROUND + 1):
                np.add.at(meaning, ids[gap:], index[ids[:-gap]])
                np.add.at(meaning, ids[:-gap], index[ids[gap:]])
    length = np.linalg.norm(meaning, axis=1, keepdims=True)
    meaning = meaning / np.maximum(length, 1) + index / 2
    return meaning / np.linalg.norm(meaning, axis=1, keepdims=True)


class QualityModel:
    """Word vectors, network weights and temperature."""

    def __init__(self, texts: list[str], labels: np.ndarray, rounds: int = 400):
        self.vectors, self.tokens, self.temperature = word_vectors(texts), Tokens(), 1.0
        x, y = np.stack([self.pool(t) for t in texts]), labels.astype(np.float32)
        self.center, self.spread = x.mean(0), x.std(0) + 1e-4
        x = (x - self.center) / self.spread
        held = np.arange(len(x)) % 5 == 4 if len(x) >= 50 else np.zeros(len(x), bool)
        self._train(x[~held], y[~held], rounds)
        if held.any():
            logits = self.logits(x[held])
            losses = {t: np.logaddexp(0, np.where(y[held] > 0, -1, 1) * logits / t).mean() for t in np.geomspace(0.3, 10, 40)}
            self.temperature = float(min(losses, key=losses.get))

    def pool(self, text: str) -> np.ndarray:
        """Mean vectors of a text's tokens and of their shapes, and the share of different tokens."""
        words, shapes = self.tokens(text)
        n = max(len(words), 1)
        sums = []
        for ids in (words, shapes):
            kinds, count = np.unique(ids, return_counts=True)
            sums.append(count.astype(np.float32) @ self.vectors[kinds] / n)
        return np.concatenate([*sums, [len(np.unique(words)) / n, np.log1p(n) / 10]]).astype(np.float32)

    def _train(self, x: np.ndarray, y: np.ndarray, rounds: int) -> None:
        """Adam on the log loss, with weight decay; small steps over all rows at once."""
        rng = np.random.default_rng(7)
        share = np.clip(y.mean(), 0.01, 0.99)
        self.weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
                        rng.normal(0, 0.1, HIDDEN), np.log(share / (1 - share))]
        first, second = [0.0] * 4, [0.0] * 4
        for step in range(1, rounds + 1):
            w1, b1, w2, b2 = self.weights
            hidden = np.tanh(x @ w1 + b1)
            error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -30, 30))) - y) / len(y)
            back = np.outer(error, w2) * (1 - hidden ** 2)
            slopes = [x.T @ back + 1e-3 * w1, back.sum(0), hidden.T @ error + 1e-3 * w2, error.sum()]
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope ** 2
                self.weights[i] = self.weights[i] - 0.01 * (first[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh(x @ w1 + b1) @ w2 + b2

    def score(self, text: str | None) -> float:
        """Probability that a text is of good quality; null counts as empty."""
        x = (self.pool(text or "") - self.center) / self.spread
        return float(1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30))))


def fit(labelled: DataFrame, sample: int = SAMPLE) -> QualityModel | None:
    """Model from rows with ``text`` and ``quality`` (0 or 1); rows without either are left out.

    About ``sample`` whole texts are used, chosen by the hash of their ``doc_id`` (if given) and text.  None without any rows.
    """
    labelled = labelled.filter("text is not null and quality in (0, 1)")
    limit = sample_limit(sample, labelled.count())
    rows = labelled.filter(drawn(labelled, "doc_id", "text") <= limit).select("text", "quality").collect()
    rows.sort(key=lambda r: zlib.crc32(r["text"].encode("utf-8", "replace")))
    return QualityModel([r["text"] for r in rows], np.array([r["quality"] for r in rows])) if rows else None


def score(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id`` and ``score`` of every row; 0.5 without a model. Other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        own = shared.value
        return lambda doc_id, text: [(doc_id, own.score(text) if own else 0.5)]

    return map_rows(docs.select("doc_id", "text"), prepare, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, learned from the labels of four fifths of them."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(F.col("doc_id"), 5, 0)
    labels = read_corpus(spark, data_dir, "labels").filter(~held_out).select("doc_id", "quality")
    model = fit(docs.select("doc_id", "text").join(labels, "doc_id"))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                     (F.col("score") >= threshold).cast("int").alias("predicted"))
