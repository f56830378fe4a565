"""Small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, as doc_id and text; a null text is empty.

    Operators start from these two columns, so further columns of any name
    cannot clash with those they add.
    """
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(key: str | Column, n: int) -> Column:
    """A bucket from 0 to n - 1 for a key, evenly spread."""
    return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
