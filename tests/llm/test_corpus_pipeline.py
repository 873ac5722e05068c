"""Every stage of the corpus pipeline on small made-up documents, odd rows among them."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies string, copy string, row string"


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(n))


def frame(spark, rows):
    return spark.createDataFrame([(k, t, None, s, None, "c", "d", "e") for k, t, s in rows], SCHEMA)


def ids(df):
    return sorted((r.doc_id for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def odd(spark):
    return frame(spark, [(1, None, "a"), (2, "", None), (3, words(3, 50), None), (3, words(3, 50), None), (None, words(4, 50), "a"),
                         (5, words(5, 60_000), "b"), (6, words(6, 80), "b")])


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_and_empty_tables(spark, tables_dir, odd, name):
    last = name == corpus_pipeline.STAGES[-1][0]
    docs = odd.where("doc_id is not null") if last else odd
    for table in (docs, docs.limit(0)):
        out = STAGES[name](spark, table, tables_dir)
        assert last or out.columns == table.columns
        assert out.count() <= 3 * table.count()


def test_clean_documents_stay(spark, tables_dir, odd):
    for name in ("toxicity", "decontamination"):
        assert ids(STAGES[name](spark, odd, tables_dir)) == [1, 2, 3, 3, 5, 6, None]
    assert ids(STAGES["near_dedup"](spark, odd, tables_dir)) == [1, 2, 3, 5, 6, None]


def test_near_copies_leave_one_document(spark, tables_dir):
    text = words(9, 100).split()
    edited = " ".join([*text[:50], "other", *text[51:]])
    docs = frame(spark, [(1, words(8, 100), "a"), (2, " ".join(text), "a"), (3, edited, "b"), (3, edited, "b")])
    assert ids(STAGES["near_dedup"](spark, docs, tables_dir)) == [1, 2]


def test_benchmark_passages_leave(spark, tables_dir):
    item = spark.read.parquet(f"{tables_dir}/benchmark.parquet").where("length(text) > 100").first().text
    docs = frame(spark, [(1, words(1, 40) + " " + item + " " + words(2, 40), "a"), (2, words(1, 120), "a")])
    assert ids(STAGES["decontamination"](spark, docs, tables_dir)) == [2]


def test_repeated_rows_are_mixed_once(spark, tables_dir):
    rows = [(i, words(i, 20 + i % 7), "abc"[i % 3]) for i in range(30)]
    once, thrice = (STAGES["source_mix"](spark, frame(spark, r), tables_dir) for r in (rows, rows * 3))
    count = lambda df: Counter(r.doc_id for r in df.collect())
    assert count(once) == count(thrice) and max(count(once).values()) <= 3
    assert {(r.copies, r.copy, r.row) for r in once.collect()} == {("c", "d", "e")}


def test_texts_are_not_shuffled_for_the_mix(spark, tables_dir):
    docs = frame(spark, [(i, words(i, 20 + i % 7), "abc"[i % 3]) for i in range(6000)])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    try:
        plan = STAGES["source_mix"](spark, docs, tables_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_stages_follow_each_other(spark, tables_dir):
    small = os.path.join(os.path.dirname(tables_dir), "sf0.001")
    found = corpus_pipeline.run(spark, small)
    assert found.count() > 0 and found.where(F.col("n_tokens") < 1).isEmpty()
