"""What the corpus operators share: table scans, staged tables and Arrow-batched text functions."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.plans.io import stage
from tillbook.session import work_dir

#: Words of letters and digits, on text whose A-Z are lower-cased: every character but ASCII
#: punctuation, white space, controls and capitals.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_corpus(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """A corpus table (file or folder of Parquet files) of the data folder."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it back.

    What follows reads the written table: it is computed once, survives lost
    executors, and its size is known to the optimizer.
    """
    return stage(df, work_dir(df.sparkSession, "llm", name, uuid.uuid4().hex))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, UPPER, LOWER)


def row_key() -> Column:
    """Tells the rows of ``doc_id`` and ``text`` apart, whichever of them is null or repeated."""
    return F.concat_ws(":", "doc_id", F.xxhash64("text"))


def in_fold(doc_id: Column, folds: int, held_out: int) -> Column:
    """True for ids whose CRC-32 (of the id as text) leaves the remainder ``held_out``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == held_out, F.lit(False))


def sample_limit(wanted: int, total: int) -> int:
    """Highest 64-bit hash (as ``xxhash64`` gives it) of about ``wanted`` rows out of ``total``.

    The limit is a share of the whole range of hashes, so the sample keeps its expected size in any table.
    """
    return max(int(min(1.0, wanted / max(total, 1)) * 2 ** 64) - 1, 0) - 2 ** 63


def drawn(rows: DataFrame, row_id: str, content: str) -> Column:
    """Hash that decides whether a row joins a sample, compared with ``sample_limit``.

    It covers the row's id, if ``rows`` have that column, so that each of many
    copies is drawn by itself and the sample keeps its size.
    """
    return F.xxhash64(*[c for c in (row_id, content) if c in rows.columns], F.lit("sample"))


def map_rows(df: DataFrame, prepare: Callable[[], Callable[..., Iterable[tuple]]],
             schema: str | StructType) -> DataFrame:
    """Replace each row by the tuples that a Python function makes of its columns.

    ``prepare`` runs once per task and returns the function.  Rows travel in
    Arrow batches; results leave after every 500 of them, so few large results lie in memory at once.
    """
    schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    arrow = to_arrow_schema(schema)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = prepare()
        for incoming in batches:
            for start in range(0, incoming.num_rows, 500):
                rows: list[tuple] = []
                part = incoming.slice(start, 500)
                for values in zip(*(c.to_pylist() for c in part.columns)):
                    rows.extend(function(*values))
                    if len(rows) >= 10_000:
                        yield batch(rows)
                        rows = []
                if rows:
                    yield batch(rows)

    return df.mapInArrow(run, schema)
