"""Best-fit packing: put tokenized documents into as few training sequences as possible.

Bulk-synchronous best-fit decreasing. Documents are ranked by length across
the cluster. Then each round takes all documents of the next smaller length at
once, sweeps the gaps from the smallest that fits upwards, gives documents and
gaps to each other by rank, and updates the gaps; documents left over open new
sequences. Documents of one length are alike and so are gaps of one size, so a
sweep handles runs of both: the rounds need the number of documents of each
length, at most as many numbers as a sequence has tokens, whatever the size of
the corpus. Every document then finds its own place by its rank, in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlake.llm.byte_bpe import load
from flowlake.llm.rows import partitions, spread, texts

# Columns of a plan's row: documents of a length from `rank` on go into sequences from `sequence` on,
# `each` to a sequence, from `offset` on.
PLAN = ("length", "rank", "each", "sequence", "offset")


def best_fit(counts: dict[int, int], size: int) -> np.ndarray:
    """Place documents, given how many have each length, in sequences of `size` tokens; one row for each run.

    Best-fit decreasing: the longest first, each into the smallest gap that holds it.
    """
    plan: list[tuple[int, ...]] = []
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]  # for each gap, runs of sequences: first, number
    opened = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        for gap in range(length, size + 1):
            while left and (gaps[gap] or gap == size):
                each = gap // length
                if gaps[gap]:
                    first, number = gaps[gap].pop()
                else:
                    first, number = opened, -(-left // each)
                    opened += number
                plan.append((length, rank, each, first, size - gap))
                full, rest = divmod(min(left, number * each), each)
                if full:
                    gaps[gap - each * length].append((first, full))
                if rest:
                    gaps[gap - rest * length].append((first + full, 1))
                if (used := full + bool(rest)) < number:
                    gaps[gap].append((first + used, number - used))
                rank, left = rank + full * each + rest, left - full * each - rest
    return np.array(sorted(plan), np.int64).reshape(-1, len(PLAN))


def pieces(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Tokenize documents, add the end token and cut those that are longer than a sequence.

    Returns doc_id, piece, start, length and ids_crc32. All pieces but a document's first are full.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(tokenizer)
        for batch in batches:
            out: list[tuple] = []
            for at, text in enumerate(batch.column(1)):
                ids = np.append(bpe.encode(text.as_py()), end_id).astype("<u4")
                first = (len(ids) - 1) % size + 1
                edges = [0, *range(first, len(ids) + 1, size)]
                out += [(at, n, a, b - a, zlib.crc32(ids[a:b].tobytes())) for n, (a, b) in enumerate(zip(edges, edges[1:]))]
            at, *rest = (pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * 5))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), rest[0].cast(pa.int32()), *rest[1:]],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = texts(docs, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Pack documents into sequences of at most `size` tokens.

    Returns a row for each piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset (its place there, without gaps from 0). A null or
    empty text is its end token alone. Rows that repeat an id are packed each.
    An empty table gives no rows.
    """
    rows = pieces(docs, tokenizer, size, end_id, id_col, text_col).withColumn(
        "bucket", spread("doc_id", partitions(docs))).checkpoint()
    # Rank the pieces of each length in buckets, so that a common length is not sorted in one task.
    sizes = rows.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    own = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")
    ranked = rows.withColumn("nth", F.row_number().over(own)).join(starts, ["length", "bucket"])
    ranked = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("nth") - 1).alias("rank"))
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most `size` rows
    plan = best_fit(counts, size)
    widest = 1 << 44
    runs = plan[:, 0] * widest + plan[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(n).to_numpy() for n in (3, 5))
            run = plan[np.searchsorted(runs, length * widest + rank, "right") - 1]
            sequence, nth = np.divmod(rank - run[:, 1], run[:, 2])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(run[:, 3] + sequence), pa.array(run[:, 4] + nth * length)],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return ranked.mapInArrow(place, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, "
                                    "sequence_id long, offset long")
