"""From raw documents to token ids: a training corpus in five stages.

``STAGES`` names the stages in order.  Each takes the session, the documents
that the stage before kept, and the data folder; all but the last return
documents with their own columns.  ``run`` writes every stage's result as
Parquet and hands the written table to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import bpe, decontaminate, language, secrets, simhash
from tillbook.llm.common import read_corpus, row_key, staged


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that no language model explains, and those without letters.

    The models are learned from the documents that name their language; where
    none does, no language is known and every document goes.
    """
    detect = language.detector(spark, language.fit(docs))
    return docs.filter(~detect("text")["rejected"])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near-duplicate rows keep one: that with the smallest id, and of several texts with this id any fixed one.

    Null and empty texts are near-duplicates of each other.  Rows without an id come last, so one of them stays only
    where no row of its group has an id.
    """
    # Ids may be missing or shared by different texts; with the text's hash they tell rows apart.
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                   F.xxhash64("text").alias("text"))
    found = staged(simhash.near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle_words=3, max_bits=2)
                          .select(F.col("doc_id").alias("key"), (F.col("doc_id") != F.col("component_id")).alias("copy")),
                   "groups")
    copies = staged(found.filter("copy").select("key").distinct(), "copies")
    repeated = staged(found.filter("not copy").groupBy("key").count().filter("count > 1").select("key"), "repeated")
    kept = docs.select(F.struct("*").alias("doc"), key.alias("key")).join(copies, "key", "left_anti")
    if not repeated.isEmpty():
        kept = kept.join(repeated, "key", "left_anti").unionByName(
            kept.join(repeated, "key", "left_semi").dropDuplicates(["key"]))
    return kept.select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words, or a whole shorter item, with the benchmark.

    Texts without words stay; repeated rows stay or go together.
    """
    found = decontaminate.leaks(docs, read_corpus(spark, data_dir, "benchmark"))
    leaking = staged(found.filter("n_hit > 0").select("row").distinct(), "leaking")
    return docs.select(F.struct("*").alias("doc"), row_key().alias("row")).join(leaking, "row", "left_anti").select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark, and count the characters of changed texts anew.

    Every row stays; null texts stay null.
    """
    _, scanned = secrets.scan(docs)
    found = scanned.filter(F.size("spans") > 0).select("blob", "spans")
    rows = docs.select(F.struct("*").alias("doc"), F.sha2(F.col("text").cast("binary"), 256).alias("blob")).join(found, "blob", "left")
    clean = F.col("doc").withField("text", secrets.redact(F.col("doc.text"), F.col("spans")))
    if "n_chars" in docs.columns:
        clean = clean.withField("n_chars", F.length(clean["text"]).cast(docs.schema["n_chars"].dataType))
    return rows.select(F.when(F.col("spans").isNull(), F.col("doc")).otherwise(clean).alias("doc")).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document; ``bpe.decode_ids`` gives the texts back."""
    return bpe.encode_texts(docs, bpe.read_vocabulary())


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret redaction", redact_secrets),
    ("token encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_corpus(spark, data_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
