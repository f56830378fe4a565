"""Store token ids as small grammars: Re-Pair compression with access to any document.

Documents are tokenized in the order of their ids and gathered in shards of
some million tokens. Within a shard the most frequent pairs of neighbouring
symbols are replaced by new symbols, again and again, until no pair is worth a
rule. The shard keeps the rules and how many tokens each symbol stands for, so
that any stretch of any document is decoded without the rest.

A shard is one row of a Parquet table, in the columns of SHARD.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlake.llm.byte_bpe import load
from flowlake.llm.ordering import sorted_parts
from flowlake.llm.rows import texts

END = 0  # the symbol that ends a document; no rule contains it
SLOTS = 18  # bits of the table that finds pairs by their hash
FACTOR = 0x9E3779B1  # odd, for multiplicative hashing
# part and nth give the order of shards, vocabulary the token id of each plain symbol, rules the two symbols that each
# further symbol stands for, lengths the number of tokens of every symbol, ends the place after each document's last symbol.
SHARD = ("part int, nth int, n_ids long, doc_ids array<{kind}>, symbols binary, vocabulary binary, rules binary, "
         "lengths binary, ends binary")


@dataclass
class Grammar:
    """A sequence of symbols, of which the first stand for token ids and the others for two symbols each."""

    symbols: np.ndarray
    vocabulary: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray

    def decode(self) -> np.ndarray:
        """All token ids."""
        return self._expand(self.symbols)

    def stretch(self, first: int, last: int, start: int, stop: int) -> np.ndarray:
        """Of the token ids that those symbols stand for, the ones from `start` up to `stop`; no symbol beside them is decoded."""
        symbols = self.symbols[first:last]
        ends = np.cumsum(self.lengths[symbols])
        a, b = np.searchsorted(ends, [start, max(start, stop - 1)], "right")
        before = ends[a - 1] if a else 0
        return self._expand(symbols[a:b + 1])[start - before:max(start, stop) - before]

    def _expand(self, symbols: np.ndarray) -> np.ndarray:
        plain = len(self.vocabulary)
        while len(at := np.flatnonzero(symbols >= plain)):
            wide = np.ones(len(symbols), np.int64)
            wide[at] = 2
            to = np.cumsum(wide) - wide
            out = np.empty(len(symbols) + len(at), symbols.dtype)
            out[to] = symbols
            out[to[at]], out[to[at] + 1] = self.rules[symbols[at] - plain].T
            symbols = out
        return self.vocabulary[symbols]


def _choose(priority: np.ndarray) -> np.ndarray:
    """Places of pairs to replace: those that no overlapping pair outranks, and every other one in a run of the same pair."""
    before, after = np.zeros_like(priority), np.zeros_like(priority)
    before[1:], after[:-1] = priority[:-1], priority[1:]
    at = np.flatnonzero((priority > 0) & (priority >= before) & (priority >= after))
    joined = np.zeros(len(at), bool)
    joined[1:] = at[1:] == at[:-1] + 1  # neighbours can only both be highest if they are the same pair, as in `a a a`
    if joined.any():
        nth = np.arange(len(at))
        at = at[(nth - np.maximum.accumulate(np.where(joined, 0, nth))) % 2 == 0]
    return at


def compress(ids: np.ndarray, ends: np.ndarray, least: int = 4, worth: float = 0.02) -> Grammar:
    """Re-Pair over token ids. `ends` gives the places of the documents' last ids, which stay outside all rules.

    All pairs of a round that occur `least` times are replaced at once: where
    two overlap, the more frequent one. Ends when a round would shorten the
    sequence by less than the share `worth`, or when the symbols, 65,536 at
    least, are used up.
    """
    seen = np.zeros(int(ids.max(initial=0)) + 1, bool)
    seen[ids] = True
    vocabulary = np.concatenate([ids[ends[:1]], np.flatnonzero(seen)]).astype("<u4")
    room = 1 << max(16, len(vocabulary).bit_length() + 1)
    small, key, bits = (np.uint16, np.uint32, 16) if room == 1 << 16 else (np.uint32, np.uint64, 32)
    symbols = np.cumsum(seen).astype(small)[ids]
    symbols[ends] = END
    lengths, rules = np.ones(len(vocabulary), np.int64), [np.empty((0, 2), np.int64)]
    at = symbols
    while len(at) > worth * len(symbols) and len(lengths) < room:
        keys = symbols[:-1].astype(key) << key(bits) | symbols[1:]
        ordered = np.sort(keys)
        edges = np.flatnonzero(np.diff(ordered, prepend=~ordered[:1], append=~ordered[-1:]))
        counts, found = np.diff(edges), ordered[edges[:-1]]
        frequent = np.flatnonzero((counts >= least) & (found >> key(bits) != END) & (found & key((1 << bits) - 1) != END))
        found = found[frequent[np.argsort(counts[frequent], kind="stable")][-((room - len(lengths) + 1) // 2):]]
        # Look up each place's pair in a table by its hash. Of pairs that share a slot the most frequent stays; the others wait.
        slot = lambda keys: (keys * key(FACTOR + 2 * len(rules)) >> key(2 * bits - SLOTS)).astype(np.int64)
        holder, rank = np.zeros(1 << SLOTS, key), np.zeros(1 << SLOTS, np.int32)
        holder[slot(found)], rank[slot(found)] = found, np.arange(1, len(found) + 1)
        slots = slot(keys)
        priority = np.where(holder.take(slots) == keys, rank.take(slots), 0)
        at = _choose(priority)
        kept = np.flatnonzero(np.bincount(priority[at], minlength=len(found) + 1) >= least)
        name = np.zeros(len(found) + 1, small)
        name[kept] = len(lengths) + np.arange(len(kept))
        at = at[name[priority[at]] > 0]
        symbols[at] = name[priority[at]]
        left = np.ones(len(symbols), bool)
        left[at + 1] = False
        symbols = symbols[left]
        pairs = np.stack([found[kept - 1] >> key(bits), found[kept - 1] & key((1 << bits) - 1)], 1).astype(np.int64)
        rules.append(pairs)
        lengths = np.concatenate([lengths, lengths[pairs].sum(1)])
    return Grammar(symbols, vocabulary, np.concatenate(rules).astype(small), lengths)


def _shard(documents: list[np.ndarray]) -> tuple[bytes, ...]:
    """The binary columns of a shard that holds these documents' ids."""
    found = compress(np.concatenate(documents), np.cumsum([len(ids) for ids in documents]) - 1)
    ends = np.flatnonzero(found.symbols == END) + 1
    return tuple(a.tobytes() for a in (found.symbols, found.vocabulary, found.rules, found.lengths, ends))


def _open(symbols: bytes, vocabulary: bytes, rules: bytes, lengths: bytes, ends: bytes) -> tuple[Grammar, np.ndarray]:
    """A shard's grammar, and where each document's symbols end."""
    stops = np.frombuffer(ends, np.int64)
    kind = np.dtype(f"u{len(symbols) // stops[-1]}")  # the last document ends with the last symbol
    return Grammar(np.frombuffer(symbols, kind), np.frombuffer(vocabulary, "<u4"), np.frombuffer(rules, kind).reshape(-1, 2),
                   np.frombuffer(lengths, np.int64)), stops


def write_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int, shard: int = 1 << 20, id_col: str = "doc_id",
              text_col: str = "text") -> None:
    """Tokenize documents, end each with `end_id`, and write them in ascending order of their ids to a new folder.

    A shard closes after the document that brings it to `shard` ids or more. A
    null text is empty: its end alone. Rows without an id come first; rows that
    repeat an id are all written, next to each other.
    """
    rows = texts(docs, id_col, text_col).withColumn("hash", F.xxhash64("text"))
    rows = sorted_parts(rows, "doc_id", "hash").select(F.spark_partition_id().alias("part"), "doc_id", "text")
    schema = SHARD.format(kind=rows.schema["doc_id"].dataType.simpleString())
    names = [c.split()[0] for c in schema.split(", ")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, nth = load(tokenizer), 0
        keys: list = []
        documents: list[np.ndarray] = []

        def row() -> pa.RecordBatch:
            columns = (part, nth, sum(map(len, documents)), keys, *_shard(documents))
            kinds = (pa.int32(), pa.int32(), pa.int64(), pa.list_(kind), *[pa.binary()] * 5)
            return pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(columns, kinds)], names)

        size = 0
        for batch in batches:
            kind = batch.schema.field(1).type
            for part, key, text in zip(*(c.to_pylist() for c in batch.columns)):
                keys.append(key)
                documents.append(np.append(bpe.encode(text), end_id).astype(np.uint32))
                size += len(documents[-1])
                if size >= shard:
                    yield row()
                    nth, size, keys, documents = nth + 1, 0, [], []
        if documents:
            yield row()

    rows.mapInArrow(pack, schema).write.parquet(path)


def read_ids(spark: SparkSession, path: str, first: int = 0, last: int | None = None) -> DataFrame:
    """Read a folder back: for each document doc_id, start, n_tokens and ids.

    `start` is the number of ids of all documents before it and `n_tokens` its
    own, end included. `ids` holds 32-bit little-endian numbers: all of the
    document's, or those from place `first` up to `last`, for which only the
    symbols that cover them are decoded.
    """
    shards = spark.read.parquet(path)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))  # a row for each task that wrote
    before = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("part").orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("part", "nth", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("own")).join(
        parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("all")), "part")
    rows = shards.join(starts, ["part", "nth"]).select((F.col("own") + F.col("all")).alias("start"), *shards.columns[3:])
    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                start, _, *blobs = (c[n].as_py() for c in batch.columns)
                grammar, stops = _open(*blobs)
                tokens = np.cumsum(grammar.lengths[grammar.symbols])[stops - 1]
                begins = np.concatenate([[0], tokens[:-1]])
                if first == 0 and last is None:
                    every = grammar.decode().astype("<u4")
                    ids = [every[a:b].tobytes() for a, b in zip(begins, tokens)]
                else:
                    ids = [grammar.stretch(a, b, *slice(first, last).indices(size)[:2]).astype("<u4").tobytes()
                           for a, b, size in zip([0, *stops[:-1]], stops, tokens - begins)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1)[n].values, pa.array(begins + start), pa.array(tokens - begins), pa.array(ids, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return rows.mapInArrow(unpack, f"doc_id {kind}, start long, n_tokens long, ids binary")
