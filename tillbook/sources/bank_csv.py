"""Bank statement CSV text stored one line per row, parsed with built-ins.

Each file's line 1 is its header.  Two layouts occur (signed
``Date,Description,Amount,Type,Category`` and unsigned
``date,amount,description,category,type``) in any column order, sometimes
with extra columns.  Fields are split by RFC 4180 rules with a regular
expression that only splits on commas outside quotes, then unquoted
(doubled quotes become one).  Columns are bound by header name, never by
position, so reordered files cannot swap values.

The header of each file is reduced to five column positions (one small row
per file) and joined to the records on ``file_id``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.plans.io import stage
from tillbook.session import work_dir

# The five statement fields, each with the capitalized header spelling that
# maps onto it; the lower-case spelling is accepted as it is.
FIELDS = ("date", "description", "amount", "type", "category")
CAPITALIZED = {"Date": "date", "Description": "description", "Amount": "amount",
               "Type": "type", "Category": "category"}

# A comma followed by an even number of quotes up to the end of the line.
_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def split_fields(line: Column) -> Column:
    """RFC 4180 fields of one CSV line, unquoted."""
    def unquote(field: Column) -> Column:
        quoted = field.rlike(r'(?s)^".*"$')
        inner = F.regexp_replace(F.regexp_extract(field, r'(?s)^"(.*)"$', 1), '""', '"')
        return F.when(quoted, inner).otherwise(field)
    return F.transform(F.split(line, _SPLIT, -1), unquote)


def _header_name(field: Column) -> Column:
    out = None
    for written, name in CAPITALIZED.items():
        test = field == written
        out = F.when(test, F.lit(name)) if out is None else out.when(test, F.lit(name))
    return out.when(field.isin(*FIELDS), field)


def read_bank_csv(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Records of every statement file as named string fields.

    One row per non-empty line after the header: ``file_id, line_no`` and
    the five fields as written (null when the file lacks the column, all
    null when the line's field count differs from its header's).
    """
    known = lines.join(files.select("file_id"), "file_id", "left_semi")
    headers = (known.filter(F.col("line_no") == 1)
                    .select("file_id", F.transform(split_fields(F.col("line")), _header_name)
                            .alias("names")))
    positions = headers.select(
        "file_id", F.size("names").alias("_width"),
        *[F.array_position("names", name).alias(f"_pos_{name}") for name in FIELDS])
    records = (known.filter((F.col("line_no") > 1) & (F.col("line") != ""))
                    .select("file_id", "line_no", split_fields(F.col("line")).alias("_cells")))
    joined = records.join(positions, "file_id")
    fits = F.size("_cells") == F.col("_width")
    cols = []
    for name in FIELDS:
        pos = F.col(f"_pos_{name}")
        cols.append(F.when(fits & (pos > 0), F.get(F.col("_cells"), (pos - 1).cast("int")))
                     .alias(name))
    return joined.select("file_id", "line_no", *cols)


def read_statement_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Records of a folder of CSV files as ``file_id, line_no, line``, the header as line 1.

    A file is named by its id (``17.csv``), or lies in a folder ``file_id=17``.
    Records end in LF or CRLF; quoted fields may hold line breaks, which stay
    in ``line``.  Empty lines between records are skipped and not counted.

    Files are read line by line, so a large one is shared by many tasks.
    Whether a line starts a record depends on the quotes before it: they are
    counted within each piece of a file, then over the few pieces of the file.
    """
    raw = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
    file_id = F.regexp_extract("_metadata.file_path", r"(?:/|/file_id=)(\d+)(?:\.csv|/[^/]+)$", 1)
    piece = ["file_id", "piece"]
    lines = raw.select(file_id.cast("long").alias("file_id"), F.col("_metadata.file_block_start").alias("piece"),
                       F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    upto = Window.partitionBy(*piece).orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    before = F.sum(quotes).over(upto) - quotes
    blank = F.col("line").isin("", "\r")
    # Records begun so far in the piece, if it starts outside or inside of quotes.
    counted = stage(lines.withColumn("quotes", quotes).withColumn("before", before)
                         .withColumn("outside", F.sum((~blank & (F.col("before") % 2 == 0)).cast("long")).over(upto))
                         .withColumn("inside", F.sum((~blank & (F.col("before") % 2 == 1)).cast("long")).over(upto)),
                    work_dir(spark, "staging", "statement_lines", uuid.uuid4().hex))
    earlier = Window.partitionBy("file_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (counted.groupBy(*piece).agg(F.sum("quotes").alias("quotes"), F.max("outside").alias("outside"),
                                          F.max("inside").alias("inside"))
                     .withColumn("open", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1)
                     .withColumn("begun", F.when(F.col("open"), F.col("inside")).otherwise(F.col("outside")))
                     .select(*piece, "open", F.coalesce(F.sum("begun").over(earlier), F.lit(0)).alias("begun")))
    numbered = counted.join(starts, piece).select(
        "file_id", "piece", "place", "line",
        (F.col("begun") + F.when(F.col("open"), F.col("inside")).otherwise(F.col("outside"))).alias("line_no"),
        (blank & ((F.col("before") + F.col("open").cast("int")) % 2 == 0)).alias("skipped"))
    parts = F.sort_array(F.collect_list(F.struct("piece", "place", "line")))
    whole = F.array_join(F.transform(parts, lambda part: part["line"]), "\n")
    return (numbered.filter(~F.col("skipped")).groupBy("file_id", "line_no")
                    .agg(F.regexp_replace(whole, r"\r\z", "").alias("line"))
                    .select("file_id", F.col("line_no").cast("int").alias("line_no"), "line"))
