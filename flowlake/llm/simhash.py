"""SimHash near-duplicates: documents whose fingerprints differ in a few bits.

A fingerprint has one bit per hash bit, set where most of the document's word
shingles have it set. Fingerprints are compared by pigeonring filtering (Qin
and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search",
VLDB 2018): cut two fingerprints into 16 segments on a ring. If they differ in
at most d bits in all, some segment starts a chain in which the first l
segments differ in at most l * d / 16 bits, for every l. The first segments
of that chain are therefore equal and serve as a join key, together with one half
of the segments after them; the longer chains are checked before the whole distance.

Copies share a fingerprint and are compared once, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlake.llm.rows import texts
from flowlake.operators.graph import connected_components

SEGMENTS = 16
WIDTH = 64 // SEGMENTS
SEED = 42
KEY = 28  # bits of a join key that are enough; shorter ones are lengthened


def fingerprint(text: str, words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer; 0 without words.

    A to Z are lower-cased and words are split at ASCII white space. A text with
    fewer words is one shingle. A bit is set if over half of the shingles set it.
    """
    parts = text.encode().lower().split()  # bytes: only A to Z and ASCII white space are touched
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    k = min(words, len(parts))
    starts = [0, *(ends[: len(parts) - k] + 1).tolist()]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[k - 1:].tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):  # blocks: a long text needs no more memory than a short one
        ones += np.unpackbits(hashes[at:at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and fingerprint of every document; a null text is empty."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    rows = texts(docs, id_col, text_col)
    return rows.mapInArrow(each, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _bits(start: int, count: int) -> int:
    """A mask of `count` bits after the first `start`, as a signed integer."""
    mask = ((1 << count) - 1) << (64 - start - count)
    return mask - 2**64 if mask >= 2**63 else mask


def _turned(x: Column, by: Column) -> Column:
    """A fingerprint turned left on the ring; Java shifts by 64 - 0 like by 0."""
    return F.call_function("shiftleft", x, by).bitwiseOR(F.call_function("shiftrightunsigned", x, F.lit(64) - by))


def _pairs(parts: DataFrame, max_bits: int) -> DataFrame:
    """Fingerprints x < y of different parts that differ in at most max_bits bits, with their parts; pairs may repeat.

    The segments that start a chain are equal. If that makes a short key, those that follow
    with room for one bit are cut into halves, one of which is equal, too, and lengthens it.
    """
    budget = [n * max_bits // SEGMENTS for n in range(SEGMENTS + 1)]
    same = WIDTH * max(n for n in range(SEGMENTS + 1) if budget[n] == 0)
    half = (WIDTH * max(n for n in range(SEGMENTS + 1) if budget[n] <= 1) - same) // 2 if same < KEY else 0
    masks = [_bits(0, same) | _bits(same + half * k, half) for k in range(2 if half else 1)]
    turns = F.array(*[F.struct(F.lit(WIDTH * n).alias("by"), F.lit(k).alias("half")) for n in range(SEGMENTS) for k in range(len(masks))])
    ring = parts.select("x", "part", F.explode(turns).alias("t")).select("x", "part", "t.by", "t.half")
    a, b = ring.alias("a"), ring.alias("b")

    def key(side: str) -> Column:  # computed on both sides of the shuffle, so that rows stay short
        mask = F.when(F.col(f"{side}.half") == 0, masks[0]).otherwise(masks[-1])
        return _turned(F.col(f"{side}.x"), F.col(f"{side}.by")).bitwiseAND(mask)

    differ = _turned(F.col("a.x").bitwiseXOR(F.col("b.x")), F.col("a.by"))
    near = (F.col("a.x") < F.col("b.x")) & (F.col("a.part") != F.col("b.part"))
    for n in range(1, SEGMENTS + 1):
        if n == SEGMENTS or budget[n + 1] > budget[n]:  # the longest chain of each budget includes the shorter ones
            near &= F.bit_count(differ.bitwiseAND(_bits(0, WIDTH * n))) <= budget[n]
    found = a.join(b, (F.col("a.by") == F.col("b.by")) & (F.col("a.half") == F.col("b.half")) & (key("a") == key("b")) & near)
    return found.select("a.x", F.col("b.x").alias("y"), F.col("a.part").alias("part_x"), F.col("b.part").alias("part_y"))


def _alone(prints: DataFrame, max_bits: int) -> DataFrame:
    """Each distinct fingerprint as a part of its own."""
    if not 0 <= max_bits < SEGMENTS:
        raise ValueError(f"max_bits must be from 0 to {SEGMENTS - 1}")
    return prints.select(F.col("fingerprint").alias("x")).distinct().withColumn("part", F.col("x")).checkpoint()


def links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs x < y of distinct fingerprints that differ in at most max_bits bits, each pair once."""
    return _pairs(_alone(prints, max_bits), max_bits).select("x", "y").distinct()


def part_links(parts: DataFrame, max_bits: int) -> DataFrame:
    """Pairs x < y of parts that hold fingerprints with at most max_bits differing bits, each pair once."""
    return _pairs(parts, max_bits).select(F.least("part_x", "part_y").alias("x"), F.greatest("part_x", "part_y").alias("y")).distinct()


def linked_parts(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Each distinct fingerprint, x, and the smallest one that a chain of links joins it to, part.

    Links of one bit are joined first, then those of two, and so on. Pairs that are
    in one part by then are skipped, so a dense cluster doesn't emit all its pairs.
    """
    parts = _alone(prints, max_bits)
    for bits in range(1, max_bits + 1):
        joined = connected_components(part_links(parts, bits))
        parts = parts.join(joined, parts["part"] == joined["node"], "left").select("x", F.coalesce("component", "part").alias("part")).checkpoint()
    return parts


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Each document's fingerprint and component: doc_id, fingerprint, component_id.

    Documents belong together when a chain of links joins them; component_id is
    the smallest id there. Texts without words have fingerprint 0 and link like
    any other. Rows that repeat an id are returned each. An empty table gives no rows.
    """
    prints = fingerprints(docs, words, id_col, text_col).checkpoint()
    parts = linked_parts(prints, max_bits).select(F.col("x").alias("fingerprint"), F.col("part").alias("component"))
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).join(parts, "fingerprint").checkpoint()
    ids = firsts.groupBy("component").agg(F.min("first").alias("component_id"))
    named = firsts.join(ids, "component").select("fingerprint", "component_id").checkpoint()
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
