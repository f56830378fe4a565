"""The corpus pipeline, stage by stage and as a whole."""

import os
import tempfile

import corpus_pipeline
from data_paths import data_dir

BASE = " ".join(f"item{n}" for n in range(600))


def test_one_document_of_each_near_group_stays(spark):
    # Made-up documents: near copies with and without ids, and others without ids.
    rows = [(1, BASE), (2, BASE + " end"), (None, BASE + " more"), (None, "something else altogether"), (None, "and another text"), (3, None), (3, "x y z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, [r for r in docs.collect() if r.text not in (rows[1][1], rows[2][1])]))


def test_long_documents_that_repeat_a_quote_are_dropped(spark):
    # Made-up texts: the first document repeats the benchmark's item for 24,000 words.
    item = BASE[:BASE.index(" item30 ")]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{(folder := tempfile.mkdtemp())}/benchmark.parquet")
    docs = spark.createDataFrame([(1, f"{item} " * 800), (2, "other words " * 12000)], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_benchmark_quotes(spark, docs, folder).collect()] == [2]


def test_no_text_is_shuffled_to_drop_quotes(spark):
    spark.createDataFrame([(1, BASE)], "item_id long, text string").write.parquet(f"{(folder := tempfile.mkdtemp())}/benchmark.parquet")
    docs = spark.createDataFrame([(1, f"so: {BASE}"), (2, "other words"), (None, BASE), (None, None)], "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_quotes(spark, docs, folder)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert sorted(map(str, kept.collect())) == ["Row(doc_id=2, text='other words')", "Row(doc_id=None, text=None)"]


def test_the_whole_pipeline(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    packed = corpus_pipeline.run(spark, folder).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    ids = {r.doc_id for r in packed}
    assert 0.3 * len(texts) < len(ids) < len(texts) and ids <= set(texts)
    assert len({texts[n] for n in ids}) == len(ids)  # no copy is left
    used = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 2048
