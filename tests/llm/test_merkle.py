"""Merkle manifests against a tree built in plain Python."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from flowlake.llm import merkle


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(nodes):
    """The root over digests, and for each the siblings on its way up."""
    proofs, owners = [""] * len(nodes), [[n] for n in range(len(nodes))]
    while len(nodes) > 1:
        above, over = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at:at + 16]
            for n in range(len(run)):
                for leaf in owners[at + n]:
                    proofs[leaf] += "".join(run[:n] + run[n + 1:])
            above.append(_hash("".join(run)))
            over.append([leaf for group in owners[at:at + 16] for leaf in group])
        nodes, owners = above, over
    return nodes[0], proofs


def _value(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _expected(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0] is not None, row[0] or 0, _hash("".join(map(_value, row)))))
    trees = {}
    for name in sorted(groups, key=lambda s: (s is not None, (s or "").encode())):
        groups[name].sort()
        trees[name] = _tree([leaf for *_, leaf in groups[name]])
    root, above = _tree([subroot for subroot, _ in trees.values()])
    return {(key if has else None, leaf, trees[name][0], root, _hash(own + up)) for name, up in zip(trees, above)
            for (has, key, leaf), own in zip(groups[name], trees[name][1])}


def _proved(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    leaves = table.select("*", merkle.leaf(*map(F.col, table.columns)).alias("leaf"), F.lit(7).alias("root_note"))
    return merkle.prove(leaves).withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof")))


@pytest.mark.parametrize("sizes", [[1], [1, 2], [16, 17, 1], [256, 257], [700, 40, 3] + [1] * 20])
def test_every_proof_leads_to_the_root(spark, sizes):
    names = [None, "", "a", "é", "-", "=", *[f"s{n}" for n in range(20)]]
    rows = [(n * 7 + k, names[k], f"text {n}" if n % 5 else None) for k, size in enumerate(sizes) for n in range(size)]
    found = _proved(spark, rows).select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")), "folded", "root_note").collect()
    assert len(found) == len(rows)
    assert {tuple(r)[:5] for r in found} == _expected(rows)
    assert all(r.folded == r.root and r.root_note == 7 for r in found)


def test_odd_rows(spark):
    """Null and repeated ids and repeated rows have places of their own; the layout doesn't change the root."""
    rows = [(None, "a", "x"), (None, "a", "x"), (None, None, None), (3, "a", "x"), (3, "a", "y"), (3, "a", "x"), (2, "a", "")] * 9
    found = _proved(spark, rows).collect()
    assert len(found) == len(rows) and all(r.folded == r.root for r in found)
    assert {r.root for r in found} == {r.root for r in _proved(spark, rows[::-1]).collect()} == {next(iter(_expected(rows)))[3]}
    assert _proved(spark, rows).limit(0).count() == 0 and _proved(spark, []).count() == 0


def test_a_changed_row_no_longer_fits(spark):
    proved = _proved(spark, [(n, "a", f"t{n}") for n in range(40)])
    other = merkle.leaf(F.col("doc_id"), F.col("source"), F.lit("changed"))
    assert proved.where(merkle.fold(other, F.col("proof")) == F.col("root")).count() == 0
    # Lengths keep values apart that would read the same side by side, and null apart from its sign.
    assert proved.select(merkle.leaf(F.lit("1"), F.lit("23")) == merkle.leaf(F.lit("12"), F.lit("3"))).first()[0] is False
    assert proved.select(merkle.leaf(F.lit(None)) == merkle.leaf(F.lit("-"))).first()[0] is False
