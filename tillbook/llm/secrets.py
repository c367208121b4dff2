"""Secret scans over versioned texts, with a ledger of what has been scanned.

Every text is addressed by its content.  A rule set has a version; the ledger
holds one row for each pair of content and rule version that was scanned, with
the spans found.  A scan reads the ledger, searches only pairs that it lacks,
appends them, and joins the findings back to every row that holds the content.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.common import read_corpus, staged
from tillbook.session import work_dir


class Rule(NamedTuple):
    """Spans of ``pattern`` count if its group ``group`` has at least ``least`` characters."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", "AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", "[0-9a-f]{24,}"),
    # Up to the END line whatever stands between, but for another key's BEGIN; without an END, as far as it looks like a key.
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
                        r"(?:(?:[^-]++|-(?!----(?:BEGIN|END) [A-Z ]*PRIVATE KEY-----))*+-----END [A-Z ]*PRIVATE KEY-----"
                        r"|[A-Za-z0-9+/=\s]*)"),
    Rule("web_token", r"\beyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]*"),
    Rule("code_host", r"\bgh[pousr]_[A-Za-z0-9]{30,}"),
    Rule("chat_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("url_login", r"://[^\s/:@]{1,200}:[^\s/:@]{1,200}@"),
)

#: The rules whose findings are reported by kind; they are the first of RULES.
REPORTED = ("assign", "access", "hex")

SPANS = "array<struct<start:int,kind:int,stop:int>>"


def rule_version(rules: tuple[Rule, ...]) -> Column:
    """A rule set is named by its content, so that any change makes a new version."""
    return F.sha2(F.lit(repr([tuple(r) for r in rules])).cast("binary"), 256)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Combines every element of an array with all before it, as a running sum does.

    Each pass doubles the stretch that an element covers, so long arrays take few passes over them.
    """
    passes = F.ceil(F.log2(F.greatest(F.size(values), F.lit(2)))).cast("int")
    return F.aggregate(F.sequence(F.lit(0), passes - 1), values, lambda seen, k: F.transform(
        seen, lambda x, i: F.coalesce(combine(x, F.get(seen, i - F.pow(F.lit(2), k).cast("int"))), x)))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """An expression that uses a value several times, which is computed once."""
    return F.transform(F.array(value), use)[0]


def rule_spans(text: Column, number: int, rule: Rule) -> Column:
    """Leftmost non-overlapping matches of one rule in code points; ``stop`` is exclusive.

    Cutting the text at the matches gives the gaps before them, and the lengths
    of gaps and matches add up to the positions.
    """
    pattern = F.lit(rule.pattern)
    pieces = F.zip_with(F.split(text, rule.pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)), lambda gap, match: F.struct(
        (F.length(gap) + F.coalesce(F.length(match), F.lit(0))).alias("both"), F.length(match).alias("match")))
    parts = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)

    def spans(found: Column) -> Column:
        stops = running(found["pieces"]["both"], lambda x, before: x + before)
        placed = F.zip_with(stops, F.arrays_zip(found["pieces"]["match"].alias("match"), found["parts"].alias("part")),
                            lambda stop, m: F.struct((stop - m["match"]).alias("start"), F.lit(number).alias("kind"),
                                                     stop.alias("stop"), (m["part"] >= rule.least).alias("counts")))
        return F.transform(F.filter(placed, lambda s: s["counts"]), lambda s: s.dropFields("counts"))

    return F.when(text.rlike(rule.pattern), bound(F.struct(pieces.alias("pieces"), parts.alias("parts")), spans).cast(SPANS)) \
            .otherwise(F.array().cast(SPANS))


def find_spans(text: Column, rules: tuple[Rule, ...]) -> Column:
    """Spans of all rules by start, then by the order of the rules."""
    return F.sort_array(F.flatten(F.array(*[rule_spans(text, i, r) for i, r in enumerate(rules)])))


def scan(versions: DataFrame, ledger: DataFrame | None = None,
         rules: tuple[Rule, ...] = RULES) -> tuple[DataFrame, DataFrame]:
    """Findings of every row of ``versions`` (``doc_id``, ``text``), and the new ledger rows.

    ``ledger`` holds ``blob``, ``rules`` and ``spans`` of earlier scans.  Findings
    are ``doc_id``, ``blob`` and ``spans``, one row for each input row; a null text is
    scanned as an empty one, repeated rows stay, other columns are ignored.
    """
    paths = versions.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
                    .withColumn("blob", F.sha2(F.col("text").cast("binary"), 256))
    version = rule_version(rules)
    known = None
    unseen = paths.select("blob", "text")
    if ledger is not None:
        known = ledger.filter(F.col("rules") == version).select("blob", "spans").dropDuplicates(["blob"])
        unseen = unseen.join(known, "blob", "left_anti")
    scanned = staged(unseen.groupBy("blob").agg(F.first("text").alias("text"))
                           .select("blob", version.alias("rules"), find_spans(F.col("text"), rules).alias("spans")),
                     "blobs")
    findings = scanned.select("blob", "spans")
    if known is not None:
        findings = findings.unionByName(known)
    findings = findings.filter(F.size("spans") > 0)
    joined = paths.select("doc_id", "blob").join(findings, "blob", "left")
    return joined.select("doc_id", "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans")), scanned


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""
    def cut(found: Column) -> Column:
        # Where the text goes on after each span and all before it.
        after = running(found["stop"], F.greatest)
        ends = F.concat(F.array(F.lit(0)), after)
        kept = F.zip_with(F.concat(found["start"], F.array(F.length(text))), ends, lambda start, end: F.when(
            start >= end, F.substring(text, end + 1, start - end)))
        return F.array_join(F.filter(kept, lambda piece: piece.isNotNull()), mark)

    return F.when(F.size(spans) == 0, text).otherwise(bound(spans, cut))


def span_text(spans: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Spans as ``kind:start:stop``, joined by commas."""
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["stop"])), ",")


def scan_new(versions: DataFrame, folder: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings of every row, as ``scan`` gives them, with the ledger kept as a table in ``folder``.

    Contents that the table holds for these rules are not scanned again; all others are appended to it.
    """
    try:
        ledger = versions.sparkSession.read.schema(f"blob string, rules string, spans {SPANS}").parquet(folder)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        ledger = None
    found, scanned = scan(versions, ledger, rules)
    scanned.write.mode("append").parquet(folder)
    return found


def document_secrets(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document: counts of the reported kinds, and all spans.

    Runs that are given the same ``ledger`` folder scan only what is new; without one, a run scans all texts and
    starts a ledger of its own.
    """
    found = scan_new(read_corpus(spark, data_dir), ledger or work_dir(spark, "llm", "secret-ledger", uuid.uuid4().hex))
    reported = F.filter("spans", lambda s: s["kind"] < len(REPORTED))

    def number_of(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    counts = [number_of(i).alias(f"n_{kind}") for i, kind in enumerate(REPORTED)]
    return found.select("doc_id", *counts, F.sha2(span_text(reported).cast("binary"), 256).alias("base_sha256"),
                        span_text(F.col("spans")).alias("spans"))
