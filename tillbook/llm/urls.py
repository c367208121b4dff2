"""URL filters: rules for hosts and paths, and boosted trees for urls that no rule covers.

The urls that a rule judges are the labelled ones.  Regression trees learn from
their lexical features (length, depth, digits, entropy, parameters, and how
often urls of the same host suffix or file suffix were blocked) and judge the
rest.  The suffixes are counted over all labelled urls, the trees are fitted on
a sample.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.common import ascii_lower, drawn, read_corpus, sample_limit, staged


class Rule(NamedTuple):
    """Judges urls of a host and its subdomains whose path starts with ``path``."""
    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

#: Labelled urls that the trees are fitted on, about.
SAMPLE = 20_000
TREES, DEPTH, BINS, RATE = 60, 3, 24, 0.2


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z as a-z) and path; both empty for null or without ``://``."""
    return (F.coalesce(ascii_lower(F.regexp_extract(url, "://([^/?#]*)", 1)), F.lit("")),
            F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit("")))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Position of the longest rule that fits, else null."""
    order = sorted(range(len(rules)), key=lambda i: -len(rules[i].host + rules[i].path))
    fits = [F.when(((host == rules[i].host) | host.endswith("." + rules[i].host)) & path.startswith(rules[i].path), i)
            for i in order]
    return F.coalesce(*fits, F.lit(None).cast("int"))


def url_suffixes(url: Column) -> tuple[Column, Column]:
    """The last two labels of the host, and the file suffix or closing slash; null counts as empty."""
    url = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^(?s:.*?://)?([^/?]*)", 1))
    return (F.concat(F.lit("host "), F.substring_index(host, ".", -2)),
            F.concat(F.lit("file "), F.regexp_extract(url, r"(?s)(\.\w{1,6}|/)?(?:[?#].*)?$", 1)))


def with_suffix_shares(pages: DataFrame) -> DataFrame:
    """Add ``host_share`` and ``file_share``: how much of the labelled urls with the same suffix is blocked.

    Labelled rows have ``url`` and ``blocked`` (boolean).  The shares of rare suffixes lean towards
    that of all labelled urls, which suffixes with fewer than 5 of them get.
    """
    host, file = url_suffixes(F.col("url"))
    pages = pages.withColumn("host_suffix", host).withColumn("file_suffix", file)
    labelled = pages.filter("url is not null and blocked is not null")
    share = labelled.agg(F.avg(F.col("blocked").cast("double"))).first()[0] or 0.0
    shares = staged(labelled.select(F.explode(F.array("host_suffix", "file_suffix")).alias("suffix"), "blocked")
                            .groupBy("suffix").agg(F.count(F.lit(1)).alias("n"), F.count_if("blocked").alias("hits"))
                            .filter("n >= 5")
                            .select("suffix", ((F.col("hits") + 10 * share) / (F.col("n") + 10)).alias("share")), "suffixes")
    for name in ("host", "file"):
        own = shares.select(F.col("suffix").alias(f"{name}_suffix"), F.col("share").alias(f"{name}_share"))
        pages = pages.join(own, f"{name}_suffix", "left").fillna(share, [f"{name}_share"])
    return pages.drop("host_suffix", "file_suffix")


class UrlModel:
    """Boosted regression trees on lexical features; 1 stands for a blocked url."""

    def __init__(self, urls: list[str], blocked: np.ndarray, shares: np.ndarray | None = None):
        """``shares`` has the blocked shares of each url's host suffix and file suffix."""
        self.share = float(blocked.mean())
        x, y = self.features(urls, shares), blocked.astype(float)
        self.cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
        binned = self._binned(x)
        share = np.clip(self.share, 0.01, 0.99)
        self.start, self.trees = float(np.log(share / (1 - share))), []
        total = np.full(len(y), self.start)
        for _ in range(TREES):
            p = 1 / (1 + np.exp(-total))
            tree = self._grow(binned, y - p, p * (1 - p))
            self.trees.append(tree)
            total += self._apply(tree, binned)

    def features(self, urls: list[str], shares: np.ndarray | None = None) -> np.ndarray:
        """One row per url; without ``shares`` every suffix counts as average."""
        rows = []
        for url in urls:
            n, count = max(len(url), 1), Counter(url)
            entropy = -sum(c / n * np.log2(c / n) for c in count.values())
            rows.append((len(url), url.count("/"), sum(map(str.isdigit, url)) / n, entropy, url.count("&") + url.count("?"),
                         url.count("="), url.count("-"), url.count(".")))
        shares = np.full((len(urls), 2), self.share) if shares is None else shares
        return np.hstack([np.array(rows, float).reshape(-1, 8), shares])

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(cuts, c, "left") for cuts, c in zip(self.cuts, x.T)], 1)

    @staticmethod
    def _grow(x: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Features and bins of the inner nodes (children of i are 2i+1 and 2i+2), and the leaves' values."""
        inner = 2 ** DEPTH - 1
        feature, cut, node = np.zeros(inner, int), np.full(inner, BINS + 1), np.zeros(len(x), int)
        for i in range(inner):
            own = node == i
            best = 1e-6
            for f in range(x.shape[1]):
                g = np.cumsum(np.bincount(x[own, f], slope[own], BINS + 1))
                h = np.cumsum(np.bincount(x[own, f], curve[own], BINS + 1))
                gain = g ** 2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1)
                if gain[:-1].max() > best:
                    best, feature[i], cut[i] = gain[:-1].max(), f, int(gain[:-1].argmax())
            node[own] = 2 * i + 1 + (x[own, feature[i]] > cut[i])
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (slope, curve))
        return feature, cut, RATE * g / (h + 1)

    @staticmethod
    def _apply(tree: tuple[np.ndarray, np.ndarray, np.ndarray], x: np.ndarray) -> np.ndarray:
        feature, cut, leaves = tree
        node = np.zeros(len(x), int)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > cut[node])
        return leaves[node - len(feature)]

    def predict(self, urls: list[str], shares: np.ndarray | None = None) -> np.ndarray:
        """Probability that each url is to be blocked."""
        x = self._binned(self.features(urls, shares))
        total = np.full(len(urls), self.start) + sum(self._apply(t, x) for t in self.trees)
        return 1 / (1 + np.exp(-total))


def fit(labelled: DataFrame, sample: int = SAMPLE) -> UrlModel | None:
    """Trees from rows with ``url``, ``blocked`` (boolean) and the shares of their suffixes.

    About ``sample`` of them are used, chosen by the hash of their ``page_id`` (if given) and url.
    """
    labelled = labelled.filter("url is not null and blocked is not null")
    limit = sample_limit(sample, labelled.count())
    rows = (labelled.filter(drawn(labelled, "page_id", "url") <= limit)
                    .select("url", "blocked", "host_share", "file_share").orderBy("url").collect())
    return UrlModel([r["url"] for r in rows], np.array([int(r["blocked"]) for r in rows]),
                    np.array([(r["host_share"], r["file_share"]) for r in rows])) if rows else None


def judge(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_score`` of every row.

    The longest rule that fits decides; else the trees do, which block from 0.5.
    A null url counts as empty, and is allowed where no url is labelled.  Repeated
    rows stay, other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    pages = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    pages = pages.withColumn("number", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.get(F.array(*[F.lit(r.verdict) for r in rules]), F.col("number"))
    pages = with_suffix_shares(pages.withColumn("blocked", verdict == "block"))
    model = fit(pages)
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def blocked_score(urls: pd.Series, host_share: pd.Series, file_share: pd.Series) -> pd.Series:
        own, shares = shared.value, np.stack([host_share, file_share], 1)
        return pd.Series(own.predict(["" if pd.isna(u) else u for u in urls], shares) if own else np.zeros(len(urls)))

    name = F.get(F.array(*[F.lit(r.host + r.path) for r in rules]), F.col("number"))
    return (pages.withColumn("blocked_score", blocked_score("url", "host_share", "file_share"))
                 .select("page_id", "host", "path", name.alias("rule"),
                         F.coalesce(verdict, F.when(F.col("blocked_score") >= 0.5, "block").otherwise("allow"))
                          .alias("verdict"), "blocked_score"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return judge(read_corpus(spark, data_dir, "pages"))
