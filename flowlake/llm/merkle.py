"""Merkle manifests: one digest for a whole dataset, and for each row a proof that it belongs to it.

A row's leaf is the SHA-256 digest of its columns. Leaves are ordered within
their source; every run of 16 neighbours is hashed into a parent, parents
likewise, until the source has one digest, and the sources' digests are hashed
into the dataset's root in the same way.

An aligned block of 256 nodes is one row, which keeps each level as a single
string of hexadecimal digests side by side. A node's parent is the digest of a
substring, and the siblings that prove a node are the substrings to its left
and right. The blocks' own digests are the nodes of the next round, so a round
has 256 times fewer rows than the one before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlake.llm.ordering import numbered, stored

RUN = 16  # nodes hashed into one parent
LEVELS = 2  # levels of a block
BLOCK = RUN**LEVELS
HEX = 64  # characters of a digest


def leaf(*columns: Column) -> Column:
    """The digest of a row's values, each with its length in bytes so that no two rows read the same; `-` is null."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _level(n: int) -> Column:
    return F.col(f"level{n}")


def _hashed(level: Column) -> Column:
    """Whether a level gets parents: unless it is the only node left."""
    return (F.col("total") > BLOCK) | (F.length(level) > HEX)


def _parents(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (RUN * HEX)).cast("int"))
    return F.array_join(F.transform(runs, lambda n: F.sha2(F.substring(level, n * (RUN * HEX) + 1, F.lit(RUN * HEX)), 256)), "")


def _siblings(level: Column, at: Column) -> Column:
    """What stands to the left and right of a level's node in its run."""
    within = at % RUN
    return F.struct(F.substring(level, (at - within) * HEX + 1, within * HEX).alias("left"),
                    F.substring(level, at * HEX + HEX + 1, (RUN - 1 - within) * HEX).alias("right"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Gather nodes (grp, pos, total, node, item) in blocks and hash them upwards; `level2` is the block's own digest."""
    members = F.array_sort(F.collect_list(F.struct("pos", "node", "item")))
    rows = nodes.groupBy("grp", F.floor(F.col("pos") / BLOCK).alias("block"), "total").agg(members.alias("members"))
    rows = rows.select("grp", "block", "total", F.transform("members", lambda m: m["item"]).alias("items"),
                       F.array_join(F.transform("members", lambda m: m["node"]), "").alias("level0"))
    for n in range(LEVELS):
        rows = rows.withColumn(f"level{n + 1}", F.when(_hashed(_level(n)), _parents(_level(n))).otherwise(_level(n)))
    return stored(rows, "merkle")


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of every round, up to the one where each group is a single block."""
    rounds = [_blocks(nodes)]
    while (rounds[-1].agg(F.max("total")).first()[0] or 0) > BLOCK:
        rounds.append(_blocks(rounds[-1].select(
            "grp", F.col("block").alias("pos"), F.ceil(F.col("total") / BLOCK).alias("total"), _level(LEVELS).alias("node"),
            F.lit(None).cast("int").alias("item"))))
    return rounds


def _descend(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """Give every node of the first round its proof; `above` has grp, subroot, root and the proof from the group upwards."""
    above = above.withColumn("pos", F.lit(0).cast("long"))
    for blocks in reversed(rounds):
        rows = blocks.join(above.withColumnRenamed("pos", "block"), ["grp", "block"])

        def member(item: Column, at: Column) -> Column:
            nodes = [F.floor(at / RUN**n).cast("int") for n in range(LEVELS)]
            steps = [F.when(_hashed(_level(n)), _siblings(_level(n), nodes[n])) for n in range(LEVELS)]
            return F.struct((F.col("block") * BLOCK + at).alias("pos"), F.substring("level0", at * HEX + 1, F.lit(HEX)).alias("node"),
                            item.alias("item"), F.concat(F.filter(F.array(*steps), lambda s: s.isNotNull()), "proof").alias("proof"))

        above = rows.select("grp", "subroot", "root", F.inline(F.transform("items", member)))
        if blocks is not rounds[0]:
            above = above.drop("node", "item")
    return above


def prove(leaves: DataFrame, group: str = "source", order: str = "doc_id") -> DataFrame:
    """Build the tree over leaves (their digest in the column `leaf`) and prove each of them.

    Returns the columns of `leaves`, the group's digest `subroot`, the
    dataset's `root` and `proof`: from the leaf up to the root, the digests to
    the `left` and `right` at each step, as `fold` takes them.

    Leaves with equal order values are ordered by their digest, so that rows
    that repeat an id, or have none, still give one root whatever their
    layout. Null ids come first, and null is a group of its own, the first. An
    empty table gives no rows.
    """
    # Keys that order as the groups do, with null first and never null themselves.
    rows = leaves.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-")).alias("grp"),
                         F.col(order).alias("key"), F.col("leaf").alias("node"),
                         F.struct(*[F.col(f"`{c}`") for c in leaves.columns if c != "leaf"]).alias("item"))
    rounds = _climb(numbered(rows, "grp", "key", "node"))
    groups = rounds[-1].select(F.lit("").alias("grp"), F.col("grp").alias("item"), _level(LEVELS).alias("node"))
    top = _climb(numbered(groups, "grp", "item"))
    no_proof = F.array().cast("array<struct<left:string,right:string>>")
    roots = top[-1].select("grp", F.lit(None).cast("string").alias("subroot"), _level(LEVELS).alias("root"), no_proof.alias("proof"))
    subroots = _descend(top, roots).select(F.col("item").alias("grp"), F.col("node").alias("subroot"), "root", "proof")
    proved = _descend(rounds, stored(subroots, "merkle"))
    return proved.select(*[F.col("node").alias("leaf") if c == "leaf" else F.col(f"item.`{c}`").alias(c) for c in leaves.columns],
                         "subroot", "root", "proof")


def fold(digest: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to: the dataset's, if the row is unchanged."""
    return F.aggregate(proof, digest, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """One digest for a proof: all its siblings in a row, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)

