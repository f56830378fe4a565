"""Exact token counts of every prefix of a text, so that budgets need no second encoding.

Cutting a text changes its last tokens, so the tokens of a prefix are not a
prefix of the tokens. They follow from a recurrence: of the tokens that end at
a position, exactly one may follow the last token of the shorter prefix before
it, and the count there is one more. Two tokens may be neighbours if encoding
their joined bytes gives the two back. The recurrence runs within the units
that the tokenizer never merges across; units repeat, so each is counted once.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from flowlake.llm.byte_bpe import SPLIT, ByteBpe, load
from flowlake.llm.rows import texts

BLANKS = regex.compile(r"\s{2,}")
MEMO = 500_000  # units and token pairs that a process remembers; it forgets all and starts again beyond that


class PrefixCounter:
    """Counts the tokens of all prefixes of texts with one tokenizer."""

    def __init__(self, bpe: ByteBpe) -> None:
        self._bpe, self._longest = bpe, max(map(len, bpe.ranks))
        self._units: dict[str, bytes] = {}
        self._pairs: dict[tuple[bytes, bytes], bool] = {}

    def _neighbours(self, a: bytes, b: bytes) -> bool:
        if (known := self._pairs.get((a, b))) is None:
            if len(self._pairs) > MEMO:
                self._pairs.clear()
            ranks = self._bpe.ranks
            known = self._pairs[a, b] = self._bpe.merge(a + b) == [ranks[a], ranks[b]]
        return known

    def _merged(self, unit: str) -> array:
        """The recurrence: token counts after each character of a unit that is merged as a whole."""
        raw, ranks = unit.encode(), self._bpe.ranks
        last, count = [b""] * (len(raw) + 1), [0] * (len(raw) + 1)
        for end in range(1, len(raw) + 1):
            # Most often the last token grows by a byte, or that byte is a token of its own.
            grown = end - 1 - len(last[end - 1])
            for start in (grown, end - 1, *range(max(0, end - self._longest), end - 1)):
                token = raw[start:end]
                if token in ranks and (start == 0 or self._neighbours(last[start], token)):
                    last[end], count[end] = token, count[start] + 1
                    break
        if len(raw) == len(unit):
            return array("i", count[1:])
        return array("i", [count[n] for n in range(1, len(raw) + 1) if n == len(raw) or raw[n] & 0xC0 != 0x80])

    def _unit(self, unit: str) -> bytes:
        if len(self._units) > MEMO:
            self._units.clear()
        found = self._merged(unit)
        if unit[0] == "'" and len(unit) == 3 and unit[1].isalpha():
            found[1] = 2  # "'r" is an apostrophe and a letter; only "'re" is one unit
        self._units[unit] = packed = found.tobytes()
        return packed

    def counts(self, text: str) -> np.ndarray:
        """The number of tokens of text[:k], for every k from 0 to its length."""
        out, base, start = [np.zeros(1, np.int32)], 0, 0
        while True:
            # A special string is one token when complete, and ordinary text before that.
            at, special = min(((k, s) for s in self._bpe.special if (k := text.find(s, start)) >= 0), default=(len(text), ""))
            out.append(self._plain(text[start:at] + special[:-1]) + base)
            if not special:
                return np.concatenate(out)
            base = (int(out[-1][at - start - 1]) if at > start else base) + 1
            out.append(np.array([base], np.int32))
            start = at + len(special)

    def _plain(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        units, known = SPLIT.findall(text), self._units
        counts = np.frombuffer(b"".join([known.get(u) or self._unit(u) for u in units]), np.int32)
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        totals = counts[np.cumsum(sizes) - 1]
        out = counts + np.repeat((np.cumsum(totals) - totals).astype(np.int32), sizes)
        for blank in BLANKS.finditer(text):
            # A prefix that ends in white space has all of it in one unit, however the longer text is cut.
            a, b = blank.span()
            out[a:b] = np.frombuffer(known.get(blank[0]) or self._unit(blank[0]), np.int32) + (out[a - 1] if a else 0)
        return out


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024, prefixes: bool = False, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Token counts of whole texts: doc_id, n_bytes, n_tokens, over_limit, fitting_chars.

    fitting_chars is the length of the longest prefix with at most `limit`
    tokens. With `prefixes`, the column prefix_tokens holds the count after each
    character, from 0 on, and answers any other budget. Null texts are empty and
    have no tokens. Rows that repeat an id are counted each.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(load(tokenizer))
        for batch in batches:
            out, tables = [], []
            for text in batch.column(1):
                found = counter.counts(text.as_py())
                total = int(found[-1])
                fits = len(found) - 1 if total <= limit else int(np.flatnonzero(found <= limit)[-1])
                out.append((len(text.as_buffer()) if text.as_py() else 0, total, total > limit, fits))
                if prefixes:
                    tables.append(found)
            size, total, over, fits = zip(*out) if out else [[]] * 4
            columns = [batch.column(0), pa.array(size, pa.int64()), pa.array(total, pa.int64()), pa.array(over, pa.bool_()),
                       pa.array(fits, pa.int64())]
            names = ["doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars"]
            if prefixes:
                columns.append(pa.array(tables, pa.list_(pa.int32())))
                names.append("prefix_tokens")
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = texts(docs, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long"
    return rows.mapInArrow(count, schema + ", prefix_tokens array<int>" * prefixes)
