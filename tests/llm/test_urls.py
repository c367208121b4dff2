from __future__ import annotations

import numpy as np

from tillbook.llm import urls


def test_rules_hosts_and_paths(spark):
    cases = [("http://WWW.Example.com/en/1?x#y", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
             ("https://m.example.com/en/2", "m.example.com", "/en/2", "example.com/en/", "block"),
             ("https://m.example.com/En/2", "m.example.com", "/En/2", "com/", "allow"),
             ("ftp://a.net/fr/://b.com/", "a.net", "/fr/://b.com/", "net/fr/", "block"),
             ("http://anet/es/", "anet", "/es/", None, None), ("http://com?q=/", "com", "", None, None),
             ("http://x.com/a\nb", "x.com", "/a\nb", "com/", "allow"), ("x.com/en/", "", "", None, None),
             ("http://x.net#/es/", "x.net", "", None, None), ("", "", "", None, None), (None, "", "", None, None)]
    pages = spark.createDataFrame([(i, c[0], "h") for i, c in enumerate(cases)] + [(None, cases[0][0], "h")],
                                  "page_id long, url string, host string")
    for row in urls.judge(pages).collect():
        _, host, path, rule, verdict = cases[row.page_id or 0]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")
    assert [r.verdict for r in urls.judge(pages.filter("url is null")).collect()] == ["allow"]
    assert urls.judge(pages.limit(0)).collect() == []


def test_trees_learn_lexical_signs():
    rng = np.random.default_rng(1)

    def url(bad):
        words = "".join(rng.choice(list("abcdef0123456789" if bad else "abcdefghij"), 20))
        return f"http://{words}.org/{'/'.join(words[:6]) if bad else 'page'}?a=1{'&b=2' * int(bad)}"
    labels = rng.random(1200) < 0.4
    texts = [url(b) for b in labels]
    model = urls.UrlModel(texts[:800], labels[:800])
    assert np.mean((model.predict(texts[800:]) > 0.5) == labels[800:]) > 0.95


def test_suffixes_are_counted_over_all_labelled_urls(spark, monkeypatch):
    rows = [(f"http://{'bad' if i % 100 == 0 else 'good'}.org/{i}.html", i % 100 == 0) for i in range(2000)]
    pages = spark.createDataFrame(rows + [("http://www.BAD.org/x", None), ("new.org", None), (None, None)],
                                  "url string, blocked boolean")
    found = {r.url: r for r in urls.with_suffix_shares(pages).collect()}
    assert len(found) == 2003
    assert np.isclose(found["http://www.BAD.org/x"].host_share, 20.1 / 30)
    assert np.isclose(found["new.org"].host_share, 0.01) and np.isclose(found[None].file_share, 0.01)
    # Trees fitted on few rows see the shares of all.
    drawn = []
    monkeypatch.setattr(urls, "UrlModel", lambda texts, blocked, shares: drawn.append((texts, shares)))
    urls.fit(urls.with_suffix_shares(pages), sample=200)
    texts, shares = drawn[0]
    assert 100 < len(texts) < 300
    assert all(np.isclose(s[0], found[t].host_share) for t, s in zip(texts, shares))
