"""Token ids stored as grammars: exact round trips, whole and in part."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from flowlake.llm import grammar

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("kinds", [1, 3, 500, 70_000])
def test_compressed_ids_come_back(kinds):
    draw = np.random.default_rng(kinds)
    phrase = draw.integers(0, kinds, 200)
    for sizes in ([1], [2, 1, 1], [400, 1, 3000, 77], draw.integers(1, 9000, 40)):
        documents = [np.append(np.where(draw.random(n - 1) < 0.1, draw.integers(0, kinds, n - 1), np.resize(phrase, n - 1)), 2) for n in sizes]
        ids, ends = np.concatenate(documents).astype(np.uint32), np.cumsum(sizes) - 1
        found = grammar.compress(ids, ends)
        assert (found.decode() == ids).all() and found.lengths[found.symbols].sum() == len(ids)
        assert (found.symbols == grammar.END).sum() == len(sizes) and not (found.rules == grammar.END).any()
        stops = np.flatnonzero(found.symbols == grammar.END) + 1
        for first, last, document in zip([0, *stops], stops, documents):
            for start, stop in ((0, 1), (0, len(document)), (len(document) - 1, len(document)), (len(document) // 3, len(document) // 2), (1, 1)):
                assert (found.stretch(first, last, start, stop) == document[start:stop]).all()
    assert len(found.symbols) < len(ids) / 2  # repeated phrases shrink


def test_runs_of_one_id_need_few_symbols():
    ids = np.append(np.full(4096, 7), 2).astype(np.uint32)
    assert len(grammar.compress(ids, np.array([4096])).symbols) < 16


def test_documents_come_back_in_order(spark, tmp_path):
    texts = [None, "", "one", "one", "<|endoftext|> x", "é" * 3000, "the same line\n" * 500, "word " * 9000, " \n"]
    rows = [(n * 3 % 11 if n != 4 else None, text, "x", n) for n, text in enumerate(texts * 3)]
    table = spark.createDataFrame(rows, "doc_id long, text string, part string, start int").repartition(5)
    library = Tokenizer.from_file(TOKENIZER)
    encode = lambda text: [*library.encode(text or "", add_special_tokens=False).ids, 2]
    grammar.write_ids(table, str(tmp_path / "ids"), TOKENIZER, end_id=2, shard=5000)
    found = sorted(grammar.read_ids(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    ids = [np.frombuffer(r.ids, "<u4").tolist() for r in found]
    assert sorted((str(r.doc_id), i) for r, i in zip(found, ids)) == sorted((str(d), encode(t)) for d, t, *_ in rows)
    assert [r.doc_id or -1 for r in found] == sorted(r.doc_id or -1 for r in found)
    assert [r.start for r in found] == [sum(map(len, ids[:n])) for n in range(len(ids))]
    assert [r.n_tokens for r in found] == [len(i) for i in ids]
    part = sorted(grammar.read_ids(spark, str(tmp_path / "ids"), first=10, last=-1).collect(), key=lambda r: r.start)
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in part] == [i[10:-1] for i in ids]
    grammar.write_ids(table.limit(0), str(tmp_path / "none"), TOKENIZER, end_id=2)
    assert grammar.read_ids(spark, str(tmp_path / "none")).count() == 0
