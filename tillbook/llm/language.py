"""Language identification by character language models.

Each language has an interpolated Kneser-Ney model of character 4-grams.  The
n-grams of all languages stand in one sorted array per order, beside a row of
log probabilities with one column per language.  A text gets the language with
the lowest cross-entropy per character; texts that no model explains about as
well as it explains labelled text are rejected.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.common import drawn, in_fold, map_rows, read_corpus, sample_limit

ORDER = 4
UNKNOWN = "und"

#: Labelled texts per language that the models are fitted on, about.
TEXTS_PER_LANGUAGE = 3000

#: Characters scored at once; longer texts are scored in overlapping pieces.
PIECE = 1 << 20

_between_words = re.compile(r"[\W\d_]+").sub

_CHARACTER = np.uint64(16)  # bits of a character in an n-gram; rarer planes fold into them


def grams(text: str, order: int) -> np.ndarray:
    """The n-grams of a text as integers, the last character lowest.

    Only letters tell languages apart: all between two words counts as one blank.
    """
    letters = _between_words(" ", text.lower())
    codes = np.frombuffer((" " * (order - 1) + letters).encode("utf-32-le", "replace"), "<u4")
    codes = (codes & 0xFFFF).astype(np.uint64)
    n = len(codes) - order + 1
    out = codes[:n].copy()
    for i in range(1, order):
        out = (out << _CHARACTER) | codes[i:i + n]
    return out


def _find(array: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(array, codes), max(len(array) - 1, 0))
    return at, (array[at] == codes) if len(array) else np.zeros(len(codes), bool)


class LanguageModels:
    """Character models of several languages, with the limits set on held-out texts."""

    def __init__(self, languages: list[str], counts: pd.DataFrame):
        """``counts`` has ``gram`` (unsigned), ``language`` (number) and ``count`` of each 4-gram."""
        self.languages = languages
        self.temperature, self.limit = 1.0, np.full(len(languages), np.inf)
        self.codes: list[np.ndarray] = []      # by order - 1: sorted n-grams
        self.log_p: list[np.ndarray] = []      # their log probabilities by language
        self.contexts: list[np.ndarray] = []   # sorted contexts of each order
        self.log_backoff: list[np.ndarray] = []
        tables = [(counts["gram"].to_numpy(np.uint64), counts["language"].to_numpy(), counts["count"].to_numpy(float))]
        for order in range(ORDER - 1, 0, -1):  # lower orders count the different characters before an n-gram
            gram, language, _ = tables[0]
            shorter = pd.DataFrame({"g": gram & np.uint64((1 << 16 * order) - 1), "l": language})
            shorter = shorter.groupby(["g", "l"]).size().reset_index(name="n")
            tables.insert(0, (shorter["g"].to_numpy(np.uint64), shorter["l"].to_numpy(), shorter["n"].to_numpy(float)))
        for order, table in enumerate(tables, 1):
            self._add_order(order, *table)

    def _add_order(self, order: int, gram: np.ndarray, language: np.ndarray, count: np.ndarray) -> None:
        width = len(self.languages)
        codes, row = np.unique(gram, return_inverse=True)
        table = np.zeros((len(codes), width))
        table[row, language] = count
        once, twice = (table == 1).sum(0), (table == 2).sum(0)
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.95)
        contexts, of = np.unique(codes >> _CHARACTER, return_inverse=True)
        total, kinds = np.zeros((len(contexts), width)), np.zeros((len(contexts), width))
        np.add.at(total, of, table)
        np.add.at(kinds, of, table > 0)
        backoff = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        lower = np.exp(self.score(order - 1, codes & np.uint64((1 << 16 * (order - 1)) - 1)))
        p = np.maximum(table - discount, 0) / np.maximum(total, 1)[of] + backoff[of] * lower
        self.codes.append(codes)
        self.log_p.append(np.log(p).astype(np.float32))
        self.contexts.append(contexts)
        self.log_backoff.append(np.log(backoff).astype(np.float32))

    def score(self, order: int, codes: np.ndarray) -> np.ndarray:
        """Log probability of the last character of each n-gram, by language."""
        if order == 0:
            return np.full((len(codes), len(self.languages)), -np.log(65536), np.float32)
        at, known = _find(self.codes[order - 1], codes)
        if known.all() and len(codes):
            return self.log_p[order - 1][at]
        out = np.zeros((len(codes), len(self.languages)), np.float32)
        out[known] = self.log_p[order - 1][at[known]]
        rest = codes[~known]
        context, seen = _find(self.contexts[order - 1], rest >> _CHARACTER)
        lower = self.score(order - 1, rest & np.uint64((1 << 16 * (order - 1)) - 1))
        lower[seen] += self.log_backoff[order - 1][context[seen]]
        out[~known] = lower
        return out

    def cross_entropy(self, text: str) -> np.ndarray:
        """Nats per character in each language."""
        codes, total = grams(text, ORDER), np.zeros(len(self.languages))
        for at in range(0, len(codes), PIECE):
            total -= self.score(ORDER, codes[at:at + PIECE]).sum(0, dtype=np.float64)
        return total / len(codes)

    def _posterior(self, entropy: np.ndarray) -> np.ndarray:
        weight = np.exp((entropy.min(-1, keepdims=True) - entropy) * self.temperature)
        return weight / weight.sum(-1, keepdims=True)

    def calibrate(self, entropy: np.ndarray, language: np.ndarray) -> None:
        """Fit the sharpness of the confidence and the limits for rejection to held-out texts.

        A text is rejected two nats per character beyond the cross-entropy that 99 in
        100 held-out texts of its language stay below, so text like the labelled one
        stays and a few wrong labels do not widen the limit; a language without
        held-out texts gets the widest limit of the others.
        """
        right, losses = np.arange(len(language)), {}
        for temperature in 2.0 ** np.arange(-2, 8):
            self.temperature = temperature
            losses[temperature] = -np.log(self._posterior(entropy)[right, language] + 1e-9).mean()
        self.temperature = min(losses, key=losses.get)
        for i in set(language.tolist()):
            self.limit[i] = np.quantile(entropy[language == i, i], 0.99, method="lower") + 2
        self.limit[np.isinf(self.limit)] = self.limit[np.isfinite(self.limit)].max()

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, confidence from 0 to 1, and whether the text is rejected."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        entropy = self.cross_entropy(text)
        best = int(entropy.argmin())
        limit = self.limit[best] + 8 * len(text) ** -0.5  # a few characters say little
        return self.languages[best], float(self._posterior(entropy)[best]), bool(entropy[best] > limit)


def fit(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModels:
    """Models from rows with ``text`` and ``lang``; rows without either are left out.

    Each language is learned from about ``texts_per_language`` whole texts, chosen
    by the hash of ``doc_id`` (if given) and text; a tenth of them sets the limits instead.
    """
    labelled = labelled.filter("length(text) > 0 and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModels([], pd.DataFrame({"gram": [], "language": [], "count": []}, dtype="int64"))
    limit = F.create_map(*[x for lang in languages
                           for x in (F.lit(lang), F.lit(sample_limit(texts_per_language, sizes[lang])).cast("long"))])
    number = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")).cast("int") - 1
    sample = labelled.filter(drawn(labelled, "doc_id", "text") <= limit[F.col("lang")]).select(
        "text", number.alias("language"), (F.pmod(F.xxhash64("text"), F.lit(10)) == 0).alias("held_out"))

    def prepare():
        def counted(text, language):
            gram, count = np.unique(grams(text, ORDER), return_counts=True)
            return zip(gram.view(np.int64).tolist(), [language] * len(gram), count.tolist())
        return counted

    counts = (map_rows(sample.filter("not held_out").select("text", "language"), prepare,
                       "gram long, language int, count long")
              .groupBy("gram", "language").agg(F.sum("count").alias("count")).toPandas())
    counts["gram"] = counts["gram"].to_numpy(np.int64).view(np.uint64)
    models = LanguageModels(languages, counts)
    shared = labelled.sparkSession.sparkContext.broadcast(models)

    def entropies(texts: DataFrame) -> pd.DataFrame:
        return map_rows(texts.select("text", "language"),
                        lambda: lambda text, language: [(language, shared.value.cross_entropy(text).tolist())],
                        "language int, entropy array<double>").toPandas()

    checked = entropies(sample.filter("held_out"))
    if not len(checked):  # a handful of texts, none of them held out
        checked = entropies(sample)
    if len(checked):
        models.calibrate(np.stack(checked["entropy"].to_numpy()), checked["language"].to_numpy())
    return models


def detector(spark: SparkSession, models: LanguageModels) -> Callable[[str], Column]:
    """Function of a text column that gives ``lang_pred``, ``score`` and ``rejected``."""
    shared = spark.sparkContext.broadcast(models)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def detect(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.identify(None if pd.isna(t) else t) for t in texts]
        return pd.DataFrame(found, columns=["lang_pred", "score", "rejected"])
    return detect


def identify(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``rejected`` of every row.

    Texts that are null or have no letter are ``und`` and rejected.  Ties go to the
    first language by name; repeated rows stay; other columns are ignored.
    """
    found = detector(docs.sparkSession, models)("text")
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """A third of the documents is kept from learning, to measure on."""
    return in_fold(F.col(doc_id) if isinstance(doc_id, str) else doc_id, 3, 1)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by models learned from the labelled documents not held out."""
    docs = read_corpus(spark, data_dir)
    return identify(docs, fit(docs.filter(~held_out()))).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
