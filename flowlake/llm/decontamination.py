"""Benchmark decontamination: find documents that quote test items, some words changed or not.

Spaced seeds (Ma, Tromp and Li, "PatternHunter", 2002): a mask keeps five words
of a short window and ignores the others, so a changed word in an ignored place
does not hide a match. The hashes of all windows of the documents are joined
with those of the test items; around each hit the two texts are laid side by
side and compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlake.llm.rows import spread, texts
from flowlake.sizing import broadcast_if_small

# Places of the five words that count; the others in the window are ignored.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 3, 5, 6), (0, 2, 3, 4, 7))
# In items of fewer words than SHORT, a changed word can touch all windows of these masks; four words are kept there, too.
SHORT, SHORT_MASKS = 11, ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4))
WORDS = 5
BLOCK = 200_000  # seeds broadcast at once; each has at most 450 bytes
LISTED = 500_000  # quoting documents, about 50 MB, that are sent to every task
# Scripts written without spaces between words.
SPACELESS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"


def words_of(text: Column) -> Column:
    """Lower-cased runs of letters and digits; in scripts without spaces every letter stands alone."""
    return F.regexp_extract_all(F.lower(text), F.lit(rf"[{SPACELESS}]|[\p{{L}}\p{{N}}&&[^{SPACELESS}]]+"), F.lit(0))


def _hashes(words: Column) -> Column:
    """Words as numbers, so that long ones take no more room than short ones."""
    return F.transform(words, lambda w: F.xxhash64(w))


def text_hash(text: Column) -> Column:
    """Tells documents apart whose ids are null or repeated; a null text is empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _seeds(words: str, at: str, masks: tuple[tuple[int, ...], ...]) -> Column:
    """The hashes of all masks at a position; null where a mask passes the end."""
    return F.array(*[
        F.when(F.col(at) + mask[-1] < F.size(words), F.xxhash64(
            F.lit(n), *[F.get(words, F.col(at) + k) for k in mask])) for n, mask in enumerate(masks)])


def _windows(rows: DataFrame, words: str, at: str, masks: tuple[tuple[int, ...], ...]) -> DataFrame:
    """One row for each window of each text and mask, with its position and seed."""
    last = F.size(words) - min(map(len, masks))
    return rows.withColumn(at, F.explode(F.when(last >= 0, F.sequence(F.lit(0), last)))).withColumn(
        "seed", F.explode(_seeds(words, at, masks))).where("seed IS NOT NULL")


def _nearby(windows: DataFrame, reach: int) -> DataFrame:
    """The windows with only the words within `reach` of them, and `at` as the place in these.

    Every hit carries its words. With whole documents that would be the square of a long document's length.
    """
    before = F.least("at", F.lit(reach))
    return windows.select("doc_id", "text_hash", "seed", before.alias("at"), F.slice("words", F.col("at") - before + 1, before + reach).alias("words"))


def _overlap(share: float) -> Column:
    """The most equal words in any stretch of the item around a hit, laid beside the document; null below the share.

    `near` holds the item's words from `shift` before the hit, and `length` says how long a stretch is.
    """
    equal = F.transform("near", lambda w, i: F.coalesce(
        F.get("words", F.col("at") - F.col("shift") + i) == w, F.lit(False)).cast("int"))
    # Running totals turn every stretch into one difference. The one-element list computes them once.
    totals = F.aggregate(equal, F.array(F.lit(0)), lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))
    best = F.transform(F.array(totals), lambda t: F.array_max(F.transform(
        F.sequence(F.col("length"), F.size("near")), lambda end: F.get(t, end) - F.get(t, end - F.col("length")))))[0]
    return F.transform(F.array(best), lambda n: F.when(n >= F.ceil(F.col("length") * share), n))[0]


def _item_seeds(items: DataFrame, stretch: int) -> DataFrame:
    """Every seed of the items with the words around it: as far as a stretch that holds the seed can reach."""
    letters = F.size(F.filter("item", lambda w: w.rlike(f"^[{SPACELESS}]$")))
    # Two letters of a script without spaces say as much as a word.
    items = items.withColumn("weight", F.when(letters * 2 > F.size("item"), 2).otherwise(1)).where(F.size("item") >= F.col("weight") * WORDS)
    items = items.select("item_id", _hashes(F.col("item")).alias("item"), F.least(F.col("weight") * stretch, F.size("item")).alias("length"))
    short = F.size("item") < SHORT
    seeds = _windows(items.where(~short), "item", "item_at", MASKS).unionByName(
        _windows(items.where(short), "item", "item_at", MASKS + SHORT_MASKS))
    first = F.greatest(F.lit(0), F.col("item_at") - F.col("length") + 1)
    return seeds.select("seed", "item_id", "length", short.alias("short"), (F.col("item_at") - first).alias("shift"),
                        F.slice("item", first + 1, F.col("item_at") - first + F.col("length")).alias("near"))


def contamination(docs: DataFrame, benchmark: DataFrame, stretch: int = 13, share: float = 0.8, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Each document that quotes a test item: doc_id, text_hash, item_id, equal_words.

    A quote is a stretch of 13 words (or the whole item, if shorter) in which at
    least 80% of the words are equal, place by place. equal_words is the most in
    any such stretch. Case and punctuation do not count. In Chinese, Japanese,
    Thai and other scripts without spaces every letter is a word, and items take
    a stretch of 26. Items of fewer than five words, or ten such letters, are no
    evidence and match nothing; null texts are empty. Documents with the same id
    and text count as one, and so do items with the same id. Without documents
    or items there are no rows.

    The test items' seeds are broadcast in blocks of a fixed size, so any number
    of items works; each block reads the documents once.
    """
    items = texts(benchmark, item_col, item_text_col).select(F.col("doc_id").alias("item_id"), words_of(F.col("text")).alias("item"))
    seeds = _item_seeds(items, stretch).checkpoint()
    masks = MASKS + SHORT_MASKS if seeds.where("short").limit(1).count() else MASKS
    blocks = max(1, -(-seeds.count() // BLOCK))
    rows = texts(docs, id_col, text_col).select(
        "doc_id", text_hash(F.col("text")).alias("text_hash"), _hashes(words_of(F.col("text"))).alias("words"))
    found = None
    for block in range(blocks):
        part = seeds.where(spread("seed", blocks) == block) if blocks > 1 else seeds
        # In scripts without spaces a stretch has twice as many words.
        hits = _nearby(_windows(rows, "words", "at", masks), 2 * stretch).join(F.broadcast(part), "seed").select(
            "doc_id", "text_hash", "item_id", _overlap(share).alias("equal_words"))
        found = hits if found is None else found.unionByName(hits)
    return found.groupBy("doc_id", "text_hash", "item_id").agg(F.max("equal_words").alias("equal_words")).where(
        "equal_words IS NOT NULL")


def drop_quoting(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 **options: object) -> DataFrame:
    """The documents that quote no test item, all columns kept.

    The quoting documents are found first. Unless they are too many for a
    broadcast, the others then stay in the tasks that read them: no text is
    shuffled or sorted.
    """
    quotes = contamination(docs, benchmark, id_col=id_col, text_col=text_col, **options).select(
        F.col("doc_id").alias("quoting"), F.col("text_hash").alias("quoting_hash")).distinct().checkpoint()
    same = docs[id_col].eqNullSafe(quotes["quoting"]) & (text_hash(docs[text_col]) == quotes["quoting_hash"])
    return docs.join(broadcast_if_small(quotes, LISTED), same, "left_anti")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           **options: object) -> DataFrame:
    """Every document with the test items that it quotes: doc_id, contaminated, item_ids, equal_words."""
    quotes = contamination(docs, benchmark, id_col=id_col, text_col=text_col, **options).groupBy(
        F.col("doc_id").alias("quoting"), F.col("text_hash").alias("quoting_hash")).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.max("equal_words").alias("equal_words"))
    # Hashed before the join, so that no text is shuffled.
    rows = docs.select(F.col(id_col).alias("doc_id"), text_hash(F.col(text_col)).alias("text_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("quoting")) & (F.col("text_hash") == F.col("quoting_hash"))
    return rows.join(quotes, same, "left").select(
        "doc_id", F.col("item_ids").isNotNull().alias("contaminated"), "item_ids", "equal_words")
