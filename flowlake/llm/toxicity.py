"""Toxicity scores for texts, learnt from labelled ones with a gapped-subsequence kernel.

An insult is a word, so a text is as toxic as its worst word. Labels are known
for whole texts only: of a toxic text, the words count as insults that toxic
texts share and others lack. A support vector machine generalises from those to
other endings and to spellings with letters put in between.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.llm import string_kernel
from flowlake.llm.rows import texts

MEMO = 500_000  # words whose decision a process remembers; it forgets all and starts again beyond that
TURNS = 4  # fits of the machine at most
SPACED = re.compile(r"(?<!\S)(?:\S ){2,}\S(?!\S)")  # single characters in a row are read as one word, too


@dataclass(frozen=True)
class Model:
    """Weights of the subsequences, the bias, and the curve from a text's worst word to a probability."""

    table: np.ndarray
    bias: float
    slope: float = 4.0
    middle: float = 0.0


class Scorer:
    """The worst word's decision for texts."""

    def __init__(self, model: Model) -> None:
        self._model, self._known = model, dict[str, float]()

    def worst(self, batch: list[str]) -> np.ndarray:
        """The highest decision among each text's words; a text without words has the bias."""
        words = [set(t.split()).union("".join(m[0].split(" ")) for m in SPACED.finditer(t)) for t in batch]
        if len(self._known) > MEMO:
            self._known.clear()
        if new := list({w for ws in words for w in ws if w not in self._known}):
            self._known.update(zip(new, string_kernel.decide(new, self._model.table, self._model.bias).tolist()))
        return np.array([max(map(self._known.__getitem__, ws), default=self._model.bias) for ws in words])


def _worst(rows: DataFrame, model: Model) -> DataFrame:
    """doc_id and the worst word's decision."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            found = [scorer.worst(batch.column(1).slice(k, 256).to_pylist()) for k in range(0, batch.num_rows, 256)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate([np.zeros(0), *found]), pa.float64())], ["doc_id", "worst"])

    return rows.select("doc_id", "text").mapInArrow(each, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, worst double")


def _curve(worst: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Platt's fit of a probability to decisions; returns slope and middle."""
    ones, zeros = toxic.sum(), (1 - toxic).sum()
    goal = np.where(toxic > 0, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    x, w = np.column_stack([worst, np.ones(len(worst))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - goal) + 1e-3 * w)
        w = w - np.clip(step, -5, 5)
    return (float(w[0]), float(-w[1] / w[0])) if w[0] > 0.1 else (4.0, 0.0)


def train(docs: DataFrame, labels: DataFrame, max_texts: int = 6000, step: int = 6000, landmarks: int = 256,
          id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Model:
    """Learn from labelled texts: at most `max_texts` of each class, drawn by a hash of the id.

    All words of these texts count. Spark counts them, and the machine is trained
    on the driver: with all insults and, turn by turn, the harmless words that it
    judges worst, `step` at least, until it has seen all that it judges wrongly.
    Labels other than 0 and 1 are left out, and so are the words that toxic texts
    share with others. Without texts of both classes every score is low.
    """
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    drawn = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts) for kind in (0, 1)]
    sample = texts(docs, id_col, text_col).join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id").checkpoint()
    sizes = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        return Model(np.zeros(string_kernel.SHAPES), -1.0)
    plain = F.regexp_replace(F.lower("text"), r"[^\p{L}\p{M}\s]+", "")
    words = sample.select("doc_id", "toxic", F.explode(F.array_distinct(F.split(plain, r"\s+"))).alias("word")).where("word <> ''")
    counts = words.groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).checkpoint()
    # How much more often toxic texts have a word than others, weighted by how sure that is.
    odds = F.log((F.col("bad") + 0.5) / (F.col("good") + 0.5) * (sizes[0] / sizes[1]))
    suspects = counts.where("bad > 1").withColumns({"odds": odds, "proof": odds * F.sqrt("bad")}).where("odds > 3")
    own = words.where("toxic = 1").join(suspects, "word").groupBy("doc_id").agg(F.max("proof").alias("most"))
    insults = words.where("toxic = 1").join(suspects, "word").join(own, "doc_id").where("proof >= 0.5 * most").groupBy("word").agg(
        F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "word").collect()
    bad = {r.word: r.n for r in insults}
    # The harmless words stay in Arrow's compact form; only those in use become Python strings.
    harmless = counts.where("good > 0").select("word", "good").toArrow()
    harmless = harmless.filter(pc.invert(pc.is_in(harmless["word"], pa.array(list(bad), harmless.schema.field("word").type)))).sort_by("word")
    pool, good = harmless["word"], harmless["good"].to_numpy()
    if not bad or not len(pool):
        return Model(np.zeros(string_kernel.SHAPES), -1.0)
    near = np.arange(0, len(pool), max(1, len(pool) // step))
    for turn in range(TURNS):
        target = np.array([1.0] * len(bad) + [-1.0] * len(near))
        weight = np.minimum(10.0, [*bad.values(), *good[near]])
        words = pool.take(pa.array(near)).to_pylist()
        marks = [*list(bad)[:landmarks // 2], *words[:landmarks // 4], *words[landmarks // 4::max(1, len(words) // (landmarks // 4))]]
        model = Model(*string_kernel.train([*bad, *words], target, weight, marks))
        judged = np.concatenate([string_kernel.decide(pool.slice(k, 20_000).to_pylist(), model.table, model.bias)
                                 for k in range(0, len(pool), 20_000)])
        wrong = np.count_nonzero(judged > -1)
        worst = np.argsort(-judged, kind="stable")[:max(step, wrong)]
        if turn and np.isin(worst[:wrong], near).all():
            break
        near = np.array(list(dict.fromkeys([*worst.tolist(), *near.tolist()])))
    scored = _worst(sample, model).join(sample.select("doc_id", "toxic"), "doc_id").select("worst", "toxic").collect()
    return Model(model.table, model.bias, *_curve(*np.array(scored, float).T))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and score, from 0 to 1, of every whole text; a null text is empty and scores low."""
    curve = 1 / (1 + F.exp(-F.lit(model.slope) * (F.col("worst") - model.middle)))
    return _worst(texts(docs, id_col, text_col), model).select("doc_id", curve.alias("score"))


def keep_harmless(docs: DataFrame, model: Model, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The documents that score below the threshold, with all their columns; null texts are judged as empty."""
    at = docs.columns.index(text_col)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, least = Scorer(model), np.log(threshold / (1 - threshold)) / model.slope + model.middle
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                yield part.filter(pa.array(scorer.worst([t or "" for t in part.column(at).to_pylist()]) < least))

    return docs.mapInArrow(each, docs.schema)
