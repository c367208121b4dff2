"""Benchmark decontamination: passages that documents share with test items.

Every document is reduced to winnowed fingerprints: of each run of
consecutive five-word hashes the smallest is kept.  A passage as long as one
window then has a fingerprint in common with every copy of it.  Fingerprints
are joined with those of the benchmark; around each hit the document's windows
are compared word for word with the items' windows.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.llm.common import map_rows, read_corpus, row_key, staged

#: Words in the window that counts as a leak, and in a fingerprinted gram.
WINDOW, GRAM = 10, 5

_words = re.compile(rb"[0-9a-z\x80-\xff]+").findall


def words_of(text: str | None) -> list[bytes]:
    """Words of letters and digits (any character beyond ASCII counts as a letter), A-Z as a-z."""
    return _words((text or "").encode("utf-8", "replace").lower())


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their order is random."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


class Winnower:
    """Fingerprints of word lists.  One object serves one task and remembers the hashes of words."""

    def __init__(self, window: int = WINDOW, gram: int = GRAM):
        self.window, self.gram, self.known = window, gram, {}

    def word_hashes(self, words: list[bytes]) -> np.ndarray:
        known = self.known
        if len(known) > 300_000:
            known.clear()
        for w in set(words).difference(known):
            known[w] = int.from_bytes(hashlib.blake2b(w, digest_size=8).digest(), "little")
        return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))

    def gram_hashes(self, words: list[bytes], gram: int) -> np.ndarray:
        hashes, n = self.word_hashes(words), len(words) - gram + 1
        out = np.zeros(max(n, 0), np.uint64)
        for i in range(gram if n > 0 else 0):
            out = out * np.uint64(0x2545F4914F6CDD1D) + hashes[i:i + n]
        return _mixed(out)

    def chosen(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """For every full window of a text, the hash kept for it; and all gram hashes."""
        hashes, span = self.gram_hashes(words, self.gram), self.window - self.gram + 1
        if len(words) < self.window:
            return hashes[:0], hashes
        return np.lib.stride_tricks.sliding_window_view(hashes, span).min(1), hashes


def _signed(hashes: np.ndarray) -> list[int]:
    return np.unique(hashes).view(np.int64).tolist()


def item_windows(items: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """``item_id``, ``size``, ``fp`` and ``words`` of every window of the items.

    An item of fewer words than a window is one window; its fingerprint is the
    hash of all its words.  Items without words have none.
    """
    def prepare():
        winnower = Winnower(window, gram)

        def windows(item_id, text):
            words = words_of(text)
            if not words:
                return []
            if len(words) < window:
                return [(item_id, len(words), int(winnower.gram_hashes(words, len(words)).view(np.int64)[0]),
                         b" ".join(words).decode("utf-8", "replace"))]
            kept, _ = winnower.chosen(words)
            return [(item_id, window, fp, b" ".join(words[i:i + window]).decode("utf-8", "replace"))
                    for i, fp in enumerate(kept.view(np.int64).tolist())]
        return windows

    return map_rows(items.select(F.col("item_id").cast("string"), "text"), prepare,
                    "item_id string, size int, fp long, words string")


def leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``row`` (its ``row_key``), ``n_words``, ``n_hit`` and ``item_ids``.

    ``n_hit`` counts the words inside any occurrence of an item's window,
    ``item_ids`` lists the items (as sorted strings) with such a window.  Null
    texts have no words.  Repeated rows get equal results; rows that share an
    id are told apart by their text.  Items without an id count for ``n_hit``, but can't be listed.
    """
    tests = staged(item_windows(items, window, gram), "windows")
    # Shorter items need their own grams: at most one size for each length below a window.
    short = sorted(r["size"] for r in tests.filter(F.col("size") < window).select("size").distinct().collect())
    docs = docs.select("doc_id", "text")
    row = row_key().alias("row")

    def prepare_fingerprints():
        winnower = Winnower(window, gram)

        def fingerprints(doc_id, row, text):
            words = words_of(text)
            kept = [winnower.chosen(words)[0], *(winnower.gram_hashes(words, n) for n in short)]
            return [(doc_id, row, len(words), _signed(np.concatenate(kept)))]
        return fingerprints

    marked = staged(map_rows(docs.select("doc_id", row, "text"), prepare_fingerprints,
                             "doc_id long, row string, n_words long, fps array<long>"), "fingerprints")
    hits = staged(marked.select("row", F.explode("fps").alias("fp"))
                        .join(tests.select("fp").distinct(), "fp", "left_semi")
                        .groupBy("row").agg(F.collect_set("fp").alias("fps")), "hits")

    def prepare_candidates():
        winnower = Winnower(window, gram)

        def candidates(row, text, fps):
            words, wanted = words_of(text), np.array(fps, np.int64).view(np.uint64)
            for n in [*short, window]:
                keys = winnower.chosen(words)[0] if n == window else winnower.gram_hashes(words, n)
                for i in np.flatnonzero(np.isin(keys, wanted)).tolist():
                    yield row, i, n, b" ".join(words[i:i + n]).decode("utf-8", "replace")
        return candidates

    # Equal rows carry the same windows, so one of them is enough.
    suspects = (docs.select(row, "text").join(hits, "row").groupBy("row")
                    .agg(F.first("text").alias("text"), F.first("fps").alias("fps")))
    windows = map_rows(suspects, prepare_candidates, "row string, start int, size int, words string")
    named = tests.groupBy("words").agg(F.collect_set("item_id").alias("items"))
    found = staged(windows.join(named, "words").select("row", "start", "size", "items"), "found")
    before = Window.partitionBy("row").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1)
    stop = F.col("start") + F.col("size")
    covered = (found.select("row", "start", "size", F.coalesce(F.max(stop).over(before), F.lit(0)).alias("done"))
                    .groupBy("row").agg(F.sum(F.greatest(stop - F.greatest("start", "done"), F.lit(0))).alias("n_hit")))
    sources = (found.select("row", F.explode("items").alias("item_id")).groupBy("row")
                    .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")))
    return (marked.select("doc_id", "row", "n_words")
                  .join(covered.join(sources, "row", "left"), "row", "left")
                  .select("doc_id", "row", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                          F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and items of the benchmark found in every document, by windows of ten words."""
    found = leaks(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
