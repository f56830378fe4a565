"""CSV export files on storage: read with a declared schema, or infer one.

With a declared schema every field is first read as text and then typed with
flowlake's own parsers, so `Infinity`, `inf`, `-Inf` and `nan` in any case
become non-finite doubles and malformed numbers become null, instead of the
CSV reader's narrower token list. Columns are mapped by header name: a file
with or without the export-index column reads the same way. Short rows are
null-padded and extra fields are ignored (Spark's permissive CSV mode).

The files of a folder may have different headers: each row's fields are then
named by its own file's. Subfolders are read, too, and their names add no columns.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlake.functions import parse as P
from flowlake.functions.columns import col
from flowlake.schema import BRONZE_COLUMNS, EXPORT_HEADER, column_type
from flowlake.sizing import broadcast_if_small

MAX_BROADCAST_FILES = 200_000


def _reader(spark: SparkSession):
    return (spark.read.option("header", "true").option("nullValue", "").option("mode", "PERMISSIVE")
            .option("recursiveFileLookup", "true"))


def csv_headers(spark: SparkSession, path: str) -> DataFrame:
    """The first line of each CSV file that is not blank: file, header. Reads the files' lines once."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("nth"), "value")
    return lines.where("block = 0 AND trim(value) <> ''").groupBy("file").agg(F.min_by("value", "nth").alias("header"))


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Every column as text, named by the files' headers; empty fields are null.

    A column that a row's file lacks is null. Lines that repeat their file's header are left out.
    """
    headers = csv_headers(spark, path).checkpoint()
    layouts = sorted(r.header for r in headers.select("header").distinct().collect())  # a few, whatever the number of files
    names = [next(csv.reader([line])) for line in layouts]
    places = [f"_{n}" for n in range(max(map(len, names), default=0))]
    rows = _reader(spark).schema(T.StructType([T.StructField(p, T.StringType()) for p in places])).csv(path)
    if len(layouts) > 1:
        layout = F.array_position(F.array(*map(F.lit, layouts)), F.col("header")).alias("layout")
        rows = rows.select("*", F.col("_metadata.file_path").alias("file")).join(
            broadcast_if_small(headers.select("file", layout), MAX_BROADCAST_FILES), "file")
    else:
        rows = rows.withColumn("layout", F.lit(1))
    repeated = F.lit(False)
    for n, columns in enumerate(names, 1):
        same = F.col("layout") == n
        for place, name in zip(places, columns):
            same &= F.col(place).eqNullSafe(name or None)
        repeated |= same
    out = []
    for name in dict.fromkeys(name for columns in sorted(names, key=len, reverse=True) for name in columns):
        value = F.lit(None).cast("string")
        for n, columns in enumerate(names, 1):
            if name in columns:
                value = F.when(F.col("layout") == n, F.col(places[columns.index(name)])).otherwise(value)
        out.append(value.alias(name))
    return rows.where(~repeated).select(*out)


def read_csv_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Let Spark infer column types from a fraction of the rows (all rows by default).

    Sampling can type a column from values that miss the exceptions: with 10%
    of 2,000 integers sampled, a single 1.5 may be left out and then read as
    null. Prefer a declared schema; sample only when the data is known to be
    uniform.
    """
    return _reader(spark).option("inferSchema", "true").option("samplingRatio", sampling_ratio).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read columns by header name and type them as `schema` declares, with lenient parsing.

    Columns of the schema that the file lacks come back null.
    """
    text = read_csv_text(spark, path)
    present = set(text.columns)
    out = []
    for f in schema.fields:
        raw = col(f.name) if f.name in present else F.lit(None).cast("string")
        out.append(P.parse_field(raw, f.dataType.simpleString()).cast(f.dataType).alias(f.name))
    return text.select(*out)


def export_schema() -> T.StructType:
    """The documented export header with each column's flow type (names as in the file)."""
    type_names = {"int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(),
                  "timestamp": T.TimestampType(), "string": T.StringType()}
    return T.StructType([T.StructField(h, type_names[column_type(c)], True) for h, c in EXPORT_HEADER])


def infer_text_columns(text: DataFrame, names: list[str]) -> DataFrame:
    """Type text columns by all their values, in one pass: bigint, double or string, the first that fits."""
    if not names:
        return text
    fits = lambda c, ok: F.coalesce(F.bool_and(F.when(c.isNotNull(), ok)), F.lit(False))
    found = text.agg(*[F.struct(
        fits(col(n), P.is_integer_text(col(n)) & col(n).try_cast("bigint").isNotNull()).alias("bigint"),
        fits(col(n), P.parse_field(col(n), "double").isNotNull()).alias("double")).alias(str(k)) for k, n in enumerate(names)]).first()
    kinds = {n: "bigint" if found[k].bigint else "double" if found[k].double else "string" for k, n in enumerate(names)}
    return text.select(*[P.parse_field(col(c), kinds[c]).alias(c) if c in kinds else col(c) for c in text.columns])


def bronze_from_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed bronze rows from CSV export files, export index and flow id left out.

    Documented columns get their flow names and types. Any other column follows
    under its own name, typed by all its values, so that cleaning treats it like
    the rest and rows that differ only there stay apart.
    """
    names = dict(EXPORT_HEADER)
    text = read_csv_text(spark, path)
    more = [c for c in text.columns if c not in names]
    typed = infer_text_columns(text, more)
    kinds = {f.name: f.dataType for f in export_schema()}
    known = {names[h]: (P.parse_field(col(h), kinds[h].simpleString()) if h in text.columns else F.lit(None)).cast(kinds[h])
             for h, _ in EXPORT_HEADER}
    return typed.select(*[known[n].alias(n) for n, _ in BRONZE_COLUMNS], *[col(c) for c in more])
