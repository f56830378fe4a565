"""Stored layers: typed tables written whole, read back with the writer's schema.

Parquet is the default format; JSON Lines stays available. JSON keeps no schema
of its own, so a JSON layer is always read back with the schema it was written
with, which keeps types, column order, all-null columns and non-finite doubles.

A layer is exposed as complete only through its commit record, written after
the data: a reader that finds no complete record treats the layer as absent,
so a stopped write is never mistaken for a finished one.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlake.storage import if_written

FORMATS = ("parquet", "json")
# JSON keeps milliseconds only, unless told otherwise.
_OPTIONS: dict[str, dict[str, str]] = {"parquet": {}, "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}}


def write_layer(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = (),
                mode: str = "overwrite", replace_partitions_only: bool = False) -> None:
    """Write df to path, replacing what was there.

    With replace_partitions_only, only the partitions present in df are replaced
    and every other partition keeps its files.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown layer format {fmt!r}; use one of {FORMATS}")
    if partition_by:  # rows of a partition meet in a few tasks, so that each date or file is not written by all of them
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    writer = df.write.mode(mode).format(fmt).options(**_OPTIONS[fmt])
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if replace_partitions_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def read_layer(spark: SparkSession, path: str, schema: T.StructType | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Read a layer; with a schema, columns come back in that order and with those types."""
    reader = spark.read.format(fmt).options(**_OPTIONS[fmt])
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    if schema is not None:
        df = df.select(*[F.col("`" + f.name + "`") for f in schema.fields])
    return df


@dataclass(frozen=True)
class Commit:
    """What a commit record says about a layer."""

    layer: str
    fingerprint: str
    schema: T.StructType
    fmt: str
    complete: bool


_RECORD_SCHEMA = "layer string, fingerprint string, schema string, fmt string, complete boolean"


def _group(layer: str) -> str:
    """Records of a layer's parts ("gold.top_source_ips") live in the layer's record file ("gold")."""
    return layer.split(".", 1)[0]


def commit_path(root: str, layer: str) -> str:
    return f"{root.rstrip('/')}/_commits/{_group(layer)}"


def write_commit(spark: SparkSession, root: str, commit: Commit, parts: list[Commit] = ()) -> None:
    """Record a layer's state, and its parts' schemas, as one small JSON file (one write job)."""
    rows = [(c.layer, c.fingerprint, c.schema.json(), c.fmt, c.complete) for c in [commit, *parts]]
    spark.createDataFrame(rows, _RECORD_SCHEMA).coalesce(1).write.mode("overwrite").json(
        commit_path(root, commit.layer))


def read_commit(spark: SparkSession, root: str, layer: str) -> Commit | None:
    """The record of a layer (or of one of its parts), or None when there is none."""
    rows = if_written(lambda: spark.read.schema(_RECORD_SCHEMA).json(commit_path(root, layer)).collect())
    if rows is None:
        return None
    group = [r for r in rows if r.layer == _group(layer)]
    match = [r for r in rows if r.layer == layer]
    if len(group) != 1 or len(match) != 1 or not group[0].complete:
        return None if len(match) != 1 else Commit(layer, "", T.StructType(), match[0].fmt, False)
    r = match[0]
    return Commit(r.layer, r.fingerprint, T.StructType.fromJson(json.loads(r.schema)), r.fmt, bool(r.complete))


def mark_writing(spark: SparkSession, root: str, layer: str, schema: T.StructType, fmt: str) -> None:
    """Invalidate the layer before its data is replaced.

    Skipped when there is no complete record: then nothing claims the old data
    is whole, and a stop before the final record leaves it unclaimed.
    """
    current = read_commit(spark, root, layer)
    if current is not None and current.complete:
        write_commit(spark, root, Commit(layer, "", schema, fmt, False))


def committed_layer(spark: SparkSession, root: str, layer: str, path: str) -> DataFrame:
    """Read a layer that has a complete commit record; raise otherwise."""
    commit = read_commit(spark, root, layer)
    if commit is None or not commit.complete:
        raise FileNotFoundError(f"layer {layer!r} under {root!r} has no complete commit")
    return read_layer(spark, path, commit.schema, commit.fmt)
