"""Balanced sharding: documents that share a text move to one shard, and the shards stay even.

Balanced label propagation (Ugander and Backstrom, "Balanced Label Propagation
for Partitioning Massive Graphs", WSDM 2013): every document starts in a shard
drawn from its id. In each round the documents of a link group ask for the
shard that holds most of the group, and quotas per pair of shards say how many
may move. Ties are drawn by a hash, so that all shards are asked for equally,
and small groups that were refused ask for a shard with room. The last step evens the counts out exactly, moving documents without
links first. A group's votes are counts per shard, so a group of any size costs
a few rows, and no group is gathered.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from flowlake.llm.rows import partitions, spread, texts

SHARES = 1_000_000


def _quotas(moves: dict[tuple[int, int], int], load: dict[int, int], capacity: int) -> dict[tuple[int, int], float]:
    """The share of each requested move from shard to shard that may happen.

    Opposite moves cancel out and are free; the rest shares the room that the
    target shard has left.
    """
    even = {(a, b): min(n, moves.get((b, a), 0)) for (a, b), n in moves.items()}
    asked: dict[int, int] = {}
    for (a, b), n in moves.items():
        asked[b] = asked.get(b, 0) + n - even[a, b]
    room = {b: max(0, capacity - load.get(b, 0)) for b in asked}
    return {(a, b): (even[a, b] + (n - even[a, b]) * min(1.0, room[b] / asked[b] if asked[b] else 1.0)) / n
            for (a, b), n in moves.items()}


def _choose(pairs: dict, key: Column, default: Column) -> Column:
    """A value for each key, as one map literal."""
    if not pairs:
        return default
    return F.coalesce(F.create_map(*[F.lit(x) for kv in pairs.items() for x in kv])[key], default)


def _draw(room: dict[int, int], key: Column, default: Column) -> Column:
    """A shard drawn by a hash, each as likely as it has room."""
    if not (total := sum(room.values())):
        return default
    place = F.pmod(key, F.lit(total))
    return F.coalesce(*[F.when(place < end, F.lit(s)) for s, end in zip(room, accumulate(room.values()))])


def propagate(rows: DataFrame, shards: int, rounds: int) -> DataFrame:
    """Add a shard near to the documents of the same link, and the number of rows that share it.

    Until the last round, quotas keep the linked documents of a shard within its
    size. Documents without links are left to even the shards out afterwards.
    """
    now = rows.withColumn("shard", spread("doc_id", shards)).withColumn("group", F.lit(1).cast("long")).checkpoint()
    capacity = now.count() // shards
    heavy = F.col("group") * 4 > capacity
    room: dict[int, int] = {}
    for turn in range(rounds):
        votes = now.groupBy("link", "shard").agg(F.count(F.lit(1)).alias("n"))
        tie = F.xxhash64("link", "shard", F.lit(turn)).alias("tie")
        refused = (F.col("parts") > 1) & ~heavy & F.lit(turn > 0)
        other = _draw(room, F.xxhash64("link", F.lit(-1 - turn)), F.col("top.shard"))
        asked = votes.groupBy("link").agg(
            F.max(F.struct("n", tie, "shard")).alias("top"), F.sum("n").alias("group"),
            F.count(F.lit(1)).alias("parts")).where("group > 1").select(
            "link", F.when(refused, other).otherwise(F.col("top.shard")).alias("wanted"), "group").checkpoint()
        # Both sides are plain tables here, so adaptive execution can split a link that holds many rows.
        wish = now.drop("group").join(asked, "link", "left").withColumns({
            "wanted": F.coalesce("wanted", "shard"), "group": F.coalesce("group", F.lit(1).cast("long"))}).checkpoint()
        counts = wish.where("group > 1").groupBy("shard", "wanted", heavy.alias("heavy")).agg(
            F.count(F.lit(1)).alias("n")).collect()  # at most 2 x shards x shards
        load = dict.fromkeys(range(shards), 0)
        share = {}
        for kind in (False, True):  # groups that fill much of a shard get the room that the others leave
            for r in counts:
                load[r.shard] += r.n if r.heavy == kind else 0
            moves = {(r.shard, r.wanted): r.n for r in counts if r.shard != r.wanted and r.heavy == kind}
            # At last every small group comes together: those beyond a shard's size are moved on side by side afterwards.
            free = turn == rounds - 1 and not kind
            for (a, b), part in (dict.fromkeys(moves, 1.0) if free else _quotas(moves, load, capacity)).items():
                share[(kind * shards + a) * shards + b] = part
                load[a] -= int(moves[a, b] * part)
                load[b] += int(moves[a, b] * part)
            if not kind:
                room = {s: max(0, capacity - n) for s, n in load.items()}
        # A group moves as one, unless it fills much of a shard.
        unit = F.when(heavy, F.xxhash64("doc_id", F.lit(turn))).otherwise(F.xxhash64("link", F.lit(turn)))
        allowed = _choose(share, (heavy.cast("int") * shards + F.col("shard")) * shards + F.col("wanted"), F.lit(0.0))
        now = wish.withColumn("shard", F.when(F.pmod(unit, F.lit(SHARES)) < allowed * SHARES, F.col("wanted")).otherwise(
            F.col("shard"))).drop("wanted")
        if not share:
            break
    return now.checkpoint()


def _places(rows: DataFrame, shards: int) -> DataFrame:
    """Number the rows of each shard from 0, documents with links first, and groups together.

    Rows are numbered in buckets and the buckets' counts added up, so a shard is never sorted in one task.
    """
    n = partitions(rows)
    heavy = F.col("group") * shards * 4 > F.lit(rows.count())
    # A group that is larger than a shard must be divided anyway, so it gives way before small groups do.
    rows = rows.withColumn("loner", F.when(F.col("group") == 1, 2).when(heavy, 1).otherwise(0)).withColumn(
        "bucket", F.when(heavy, spread("doc_id", n)).otherwise(spread("link", n)))
    keys = ["shard", "loner", "bucket"]
    before = Window.partitionBy("shard").orderBy("loner", "bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "start", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    own = Window.partitionBy(*keys).orderBy("link", "doc_id")
    return rows.withColumn("nth", F.row_number().over(own)).join(starts, keys).withColumn(
        "slot", F.col("start") + F.col("nth") - 1)


def shard_documents(docs: DataFrame, shards: int = 16, rounds: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Put documents into shards whose row counts differ by one at most.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard and
    slot (from 0, without gaps in a shard). Equal texts are linked and share a
    shard where the balance allows it. Null texts are empty, and equal; rows
    that repeat an id are placed each; an empty table gives no rows.
    """
    link = F.xxhash64(F.col("text"), F.length("text"))
    rows = texts(docs, id_col, text_col).select(
        "doc_id", (F.octet_length("text") + 1).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"), link.alias("link"))
    placed = _places(propagate(rows, shards, rounds), shards)
    load = {r.shard: r.n for r in placed.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(load.values())
    fullest = sorted(range(shards), key=lambda s: (-load.get(s, 0), s))
    quota = {s: total // shards + (k < total % shards) for k, s in enumerate(fullest)}
    # Rows beyond a shard's quota are numbered through and fill the places that other shards have left.
    first, free, over, left = {}, [], 0, 0
    for s in range(shards):
        first[s] = over - quota[s]
        over += max(0, load.get(s, 0) - quota[s])
        if (gap := quota[s] - load.get(s, 0)) > 0:
            free.append((left, left + gap, s, load.get(s, 0)))
            left += gap
    extra = _choose(first, F.col("shard"), F.lit(0)) + F.col("slot")
    stays = F.col("slot") < _choose(quota, F.col("shard"), F.lit(0))
    shard, slot = F.when(stays, F.col("shard")), F.when(stays, F.col("slot"))
    for start, end, s, held in free:
        shard, slot = shard.when(extra < end, F.lit(s)), slot.when(extra < end, extra - start + held)
    return placed.select("doc_id", "size", "text_crc32", shard.cast("int").alias("shard"), slot.cast("long").alias("slot"))
